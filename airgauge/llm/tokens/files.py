"""Store a corpus as range-coded token ids, in files that Spark writes and reads in parallel.

The directory holds one Parquet file per shard, each covering a range of ``doc_id``. Each row is a block of whole
documents: its position (``shard`` and token offset ``shard_start``), its document ids and lengths, the encoded
``payload``, and the CRC-32 of the token ids as little-endian 32-bit integers. Parquet is used because Spark commits it
safely on any file system when tasks are retried, and because the index can be read without the payloads.
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airgauge.llm.batches import lengths_to_offsets, slice_text_batches
from airgauge.llm.corpus import doc_sort_key, select_keyed_texts
from airgauge.llm.tokens.range_coder import MAX_VOCABULARY, decode_block, encode_block
from airgauge.llm.tokens.tokenizing import CachingTokenizer

BLOCKS_SCHEMA = (
    "shard int, shard_start long, n_ids long, vocabulary int, doc_ids array<long>, lengths array<long>, "
    "crc32 long, payload binary"
)

# Caps the shard offset table that readers broadcast. Beyond this count, shards grow in size instead.
MAX_SHARDS = 500_000

_TOKENIZE_BATCH_SIZE = 1 << 20

_DocumentBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4", copy=False))


def _group_into_blocks(
    batches: Iterable[_DocumentBatch], block_ids: int
) -> Iterator[_DocumentBatch]:
    """Rebatch document ids, lengths and token ids into blocks, ending each at the document that reaches ``block_ids``."""
    doc_ids = pa.array([], pa.int64())
    lengths = np.empty(0, np.int64)
    ids = np.empty(0, np.uint16)
    for batch_doc_ids, batch_lengths, batch_token_ids in batches:
        doc_ids = pa.concat_arrays([doc_ids, batch_doc_ids])
        lengths = np.concatenate([lengths, batch_lengths])
        ids = np.concatenate([ids, batch_token_ids])
        while len(ids) >= block_ids:
            offsets = lengths_to_offsets(lengths)
            n_docs = np.searchsorted(offsets, block_ids)
            yield doc_ids[:n_docs], lengths[:n_docs], ids[: offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            ids = ids[offsets[n_docs] :]
    if len(ids):
        yield doc_ids, lengths, ids


def write_token_blocks(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    block_ids: int = 1 << 21,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenize every text, append ``end_id``, and write the ids in ascending ``doc_id`` order to a new directory.

    A block holds about ``block_ids`` ids and a shard about ``shard_bytes`` of text, or less to keep all cores busy.
    The tokenizer file is needed only on the driver, and may define up to 65,536 ids.

    A null or empty text is stored as just the end id, and a very long one extends its block. Every row is stored,
    including duplicates. Null ids sort last, and rows with the same id are ordered by a hash of their text. Other
    columns are ignored. Empty input produces a directory with no blocks.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    if vocab_size > MAX_VOCABULARY:
        raise ValueError(
            f"the coder takes up to {MAX_VOCABULARY} different ids, not {vocab_size}"
        )
    sc = docs.sparkSession.sparkContext
    tokenizer_broadcast = sc.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[_DocumentBatch]:
        tokenizer = None
        for batch in slice_text_batches(batches, _TOKENIZE_BATCH_SIZE):
            tokenizer = tokenizer or CachingTokenizer(tokenizer_broadcast.value)
            ids, lengths = tokenizer.encode(batch["text"])
            yield batch["doc_id"], lengths + 1, np.insert(
                ids, np.cumsum(lengths), end_id
            )

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for doc_ids, lengths, ids in _group_into_blocks(tokenize(batches), block_ids):
            yield pa.record_batch(
                {
                    "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "shard_start": [token_offset],
                    "n_ids": [len(ids)],
                    "vocabulary": pa.array([vocab_size], pa.int32()),
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [lengths],
                    "crc32": [_checksum(ids)],
                    "payload": [encode_block(ids, vocab_size)],
                }
            )
            token_offset += len(ids)

    texts = select_keyed_texts(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_shards = max(
        1,
        -(-total_bytes // shard_bytes),
        min(sc.defaultParallelism, total_bytes // block_ids),
    )
    sort_keys = (doc_sort_key(), "doc_key")
    sorted_texts = texts.repartitionByRange(
        min(n_shards, MAX_SHARDS), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    blocks = sorted_texts.select("doc_id", "text").mapInArrow(
        encode_shard, BLOCKS_SCHEMA
    )
    # Payloads are already compressed, and so large that the writer must check its buffer size after every row.
    parquet_options = {
        "parquet.enable.dictionary": "false",
        "parquet.page.size.row.check.min": "1",
    }
    blocks.write.options(
        **parquet_options, **{"parquet.block.size": str(8 << 20)}
    ).parquet(path, compression="none")


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            block = batch.slice(row, 1).to_pylist()[0]
            ids = decode_block(
                block["payload"], block["n_ids"], block["vocabulary"]
            ).astype("<u4")
            offsets = lengths_to_offsets(block["lengths"])
            if _checksum(ids) != block["crc32"] or offsets[-1] != len(ids):
                raise ValueError(
                    f"the block at id {block['shard_start']} of shard {block['shard']} is damaged"
                )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": offsets[:-1]
                    + block["ids_before_shard"]
                    + block["shard_start"],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        ids[start:end].tobytes() for start, end in pairwise(offsets)
                    ],
                }
            )


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Decode a directory of blocks into ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned 32-bit integers,
    readable with ``numpy.frombuffer``. A checksum mismatch in any block fails the job.
    """
    blocks = spark.read.schema(BLOCKS_SCHEMA).parquet(path)
    shard_sizes = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
    shard_offset = F.sum("n_ids").over(Window.orderBy("shard")) - F.col("n_ids")
    with_offsets = blocks.join(
        F.broadcast(
            shard_sizes.select("shard", shard_offset.alias("ids_before_shard"))
        ),
        "shard",
    )
    return with_offsets.mapInArrow(
        _decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def token_digest(tokens: DataFrame) -> DataFrame:
    """Replace ``ids`` in the output of :func:`read_token_blocks` with its checksum, ``ids_crc32``."""
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
