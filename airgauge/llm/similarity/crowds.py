"""Group near-duplicate sets into crowds and resolve their pairs with exact Jaccard bounds where possible.

The centre of a dense bucket is the set of shingles present in a majority of its members. Every run encounters the
same near-duplicates, so the sets of all buckets with the same centre are merged into one group, called a crowd.

Two sets that contain ``a`` and ``b`` of a centre's ``c`` shingles share at least ``a + b - c``. Sets close enough to
the centre therefore form a clique, whose links can be counted with a sum. A set with too many shingles unique within
its crowd cannot link to any other member. Centres are estimated from samples, which affects only performance.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgauge.llm.batches import to_list_array, slice_text_batches
from airgauge.llm.similarity.shingles import compute_shingle_sets
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize

_CENTRE_SAMPLES = 31


def _compute_centres(dense: DataFrame, members: DataFrame, width: int) -> DataFrame:
    """Compute each bucket's ``centre`` and its hash, ``crowd_id``. Buckets with empty centres get distinct ids."""

    def compute_majority_centre(samples: pa.Table) -> pa.Table:
        shingles, counts = np.unique(
            compute_shingle_sets(samples["text"].combine_chunks(), width)[0],
            return_counts=True,
        )
        centre = shingles[2 * counts > len(samples)].view(np.int64)
        path = samples["path"][:1]
        crowd_id = centre.sum(keepdims=True) if len(centre) else path
        return pa.table(
            {
                "path": path,
                "crowd_id": crowd_id,
                "centre": to_list_array(centre, np.array([len(centre)])),
            }
        )

    sample_exprs = (
        F.min_by("set_id", F.xxhash64("path", "set_id", F.lit(seed)))
        for seed in range(_CENTRE_SAMPLES)
    )
    sampled_ids = dense.groupBy("path").agg(
        F.array_distinct(F.array(*sample_exprs)).alias("picks")
    )
    samples = sampled_ids.select("path", F.explode("picks").alias("set_id")).join(
        members.select("set_id", "text"), "set_id"
    )
    return samples.groupBy("path").applyInArrow(
        compute_majority_centre, "path long, crowd_id long, centre array<long>"
    )


def _compare_to_centre(members: DataFrame, width: int) -> DataFrame:
    """Compute each member's ``size``, its centre's size, and its ``extra`` shingles that are not in the centre."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, sizes = compute_shingle_sets(batch["text"], width)
            pairs = zip(
                np.split(shingles.view(np.int64), np.cumsum(sizes)[:-1]),
                batch["centre"],
            )
            extra = [
                np.setdiff1d(member, centre.values.to_numpy(), assume_unique=True)
                for member, centre in pairs
            ]
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ("set_id", "copies", "crowd_id")},
                    "size": sizes,
                    "centre_size": batch["centre"].value_lengths().cast(pa.int64()),
                    "extra": to_list_array(
                        np.concatenate(extra), np.array([len(diff) for diff in extra])
                    ),
                }
            )

    schema = "set_id long, copies long, crowd_id long, size long, centre_size long, extra array<long>"
    return members.mapInArrow(compare_batches, schema)


def _with_shingle_counts(compared: DataFrame) -> DataFrame:
    """Replace ``extra`` with counts of centre shingles (``held``) and extra shingles ``unique`` within the crowd."""
    extra = compared.select("crowd_id", "set_id", F.explode("extra").alias("shingle"))
    frequencies = extra.groupBy("crowd_id", "shingle").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("set_id")
    )
    unique_counts = (
        frequencies.filter("holders = 1")
        .groupBy("set_id")
        .agg(F.count("*").alias("unique"))
    )
    overlap_counts = compared.withColumn("held", F.col("size") - F.size("extra")).drop(
        "extra"
    )
    return overlap_counts.join(unique_counts, "set_id", "left").fillna(0, "unique")


def find_crowds(
    dense: DataFrame, sets: DataFrame, texts: DataFrame, width: int, threshold: float
) -> DataFrame:
    """Return one row per set in ``dense``, with the ``crowd_id`` of its largest dense bucket.

    ``may_link`` is false if the set provably has no links within its crowd. For members of the crowd's clique,
    ``root`` is the clique's lowest set id and ``links`` counts the documents in its other sets. Otherwise both are null.
    """
    largest_buckets = dense.groupBy("set_id").agg(
        F.max_by("path", F.struct("crowd", "path")).alias("path")
    )
    member_keys = materialize(
        largest_buckets.join(sets.select("set_id", "doc_key", "copies"), "set_id")
    )
    members = materialize(
        lookup_join(
            texts.select("doc_key", "text"), member_keys, ["doc_key"]
        ).dropDuplicates(["doc_key"])
    )
    centres = materialize(_compute_centres(dense, members, width))
    # A centre is as large as a text, so count each of its shingles as a row towards the broadcast limit.
    effective_rows = centres.agg(F.sum(F.size("centre") + 1)).first()[0]
    compared = materialize(
        _compare_to_centre(
            lookup_join(members, centres, ["path"], at_most=effective_rows), width
        )
    )

    # Jaccard lower bound for two members with equal counts. Any other pair's is the mediant, which lies between theirs.
    size = F.col("size")
    min_overlap = 2 * F.col("held") - F.col("centre_size")
    in_clique = min_overlap / (2 * size - min_overlap) >= threshold
    shingle_counts = materialize(_with_shingle_counts(compared))
    crowd_stats = shingle_counts.groupBy("crowd_id").agg(
        F.min("unique").alias("least_unique"),
        F.min("size").alias("least_size"),
        F.sum(F.when(in_clique, F.col("copies"))).alias("clique_copies"),
        F.min(F.when(in_clique, F.col("set_id"))).alias("clique_root"),
    )
    max_overlap = size - F.col("unique")
    min_union = size + F.greatest("least_unique", F.col("least_size") - max_overlap)
    return lookup_join(shingle_counts, materialize(crowd_stats), ["crowd_id"]).select(
        *("set_id", "crowd_id"),
        (max_overlap / min_union >= threshold).alias("may_link"),
        F.when(in_clique, F.col("clique_copies") - F.col("copies")).alias("links"),
        F.when(in_clique, F.col("clique_root")).alias("root"),
    )
