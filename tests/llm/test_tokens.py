"""Tests for token blocks: exact token ids, lossless round trips and corruption detection."""

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from airgauge.llm import queries
from airgauge.llm.tokens import (
    read_token_blocks,
    token_digest,
    tokenizing,
    write_token_blocks,
)
from airgauge.llm.tokens.range_coder import decode_block, encode_block
from tests.compare import assert_rows, read_table
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_text, table

RNG = np.random.default_rng(1)
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85  　,.!'<|>aZ9é日😀",
    "  ",
    "'s",
    "word",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer_file():
    return str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))


@pytest.fixture(scope="module", params=[queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def both_tokenizers(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text("utf-8")
    return (
        tokenizing.CachingTokenizer(tokenizer_json).encode,
        Tokenizer.from_str(tokenizer_json).encode,
    )


def compute_token_digests(rows, tokenizer_file):
    encode = Tokenizer.from_file(tokenizer_file).encode
    encoded_docs = [
        np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs), initial=0)
    return [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, _), start, ids in zip(rows, offsets, encoded_docs)
    ]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_tokenizer_matches_reference(both_tokenizers, texts):
    cached_encode, reference_encode = both_tokenizers
    expected = [reference_encode(text, add_special_tokens=False).ids for text in texts]
    ids, lengths = cached_encode(pa.array(texts))
    assert (ids.tolist(), lengths.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_caching_tokenizer_matches_reference_when_cache_is_full(
    both_tokenizers, monkeypatch
):
    monkeypatch.setattr(tokenizing, "MAX_REMEMBERED_BYTES", 2000)
    cached_encode, reference_encode = both_tokenizers
    for text in (generate_text(200, seed % 2) for seed in range(4)):
        assert (
            cached_encode(pa.array([text]))[0].tolist()
            == reference_encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    "ids",
    [
        [0],
        [65535] * 3,
        [7] * 90_000,
        RNG.integers(65536, size=513),
        RNG.zipf(1.3, 300_001),
        [1, 2, 1, 3] * 9999,
    ],
    ids=["one", "highest", "constant", "uniform", "skewed", "periodic"],
)
def test_block_round_trip_is_lossless(ids):
    ids = np.array(ids, np.uint16)
    assert np.array_equal(decode_block(encode_block(ids, 65536), len(ids), 65536), ids)


@pytest.mark.parametrize(("order", "bits"), [(0, 5.5), (1, 3.5), (2, 4.2)])
def test_each_context_order_improves_compression(order, bits):
    first, second = RNG.integers(0, 16, (2, 100_000))
    columns = [
        [first, second + 16],
        [first, first + 16],
        [first, second + 16, (first + second) % 16 + 32],
    ][order]
    ids = np.column_stack(columns).ravel().astype(np.uint16)
    assert 8 * len(encode_block(ids, 50_257)) / len(ids) < bits


def test_sample_token_blocks_match_reference_digests(
    spark, sample_data, tokenizer_file
):
    docs_pdf = read_table(sample_data / "sf0.001", "documents").sort_values("doc_id")
    expected = compute_token_digests(
        list(zip(docs_pdf.doc_id, docs_pdf.text)), tokenizer_file
    )
    assert_rows(queries.token_blocks(spark, str(sample_data / "sf0.001")), expected)


def test_edge_case_rows_are_ordered_across_shards_and_blocks(
    spark, tmp_path, tokenizer_file
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(30_000, 0),
        *(generate_text(40, seed) for seed in range(30)),
    ]
    rows = [*enumerate(texts, -5), (99, "twice"), (99, "twice"), (None, "last")]
    path = str(tmp_path / "tokens")
    write_token_blocks(
        table(spark, rows[::-1]),
        path,
        tokenizer_file,
        block_ids=500,
        shard_bytes=50_000,
    )
    assert spark.read.parquet(path).filter("shard > 1 AND shard_start > 0").count()
    assert_rows(
        token_digest(read_token_blocks(spark, path)),
        compute_token_digests(rows, tokenizer_file),
    )


def test_read_fails_on_corrupted_block(spark, tmp_path, tokenizer_file):
    write_token_blocks(
        make_documents_df(spark, [generate_text(100, 0)]),
        str(tmp_path / "sound"),
        tokenizer_file,
    )
    # Simulate corruption by overwriting two payload bytes.
    corrupted_payload = F.overlay("payload", F.lit(b"\x55\xaa"), 20)
    spark.read.parquet(str(tmp_path / "sound")).withColumn(
        "payload", corrupted_payload
    ).write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(Exception, match="is damaged"):
        read_token_blocks(spark, str(tmp_path / "damaged")).collect()
