"""End-to-end n-gram Jaccard self-join: MinHash signatures, bucketing, verification and connected components."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airgauge.llm.corpus import doc_sort_key, select_keyed_rows, select_keyed_texts
from airgauge.llm.similarity.crowds import find_crowds
from airgauge.llm.similarity.paths import build_candidate_buckets
from airgauge.llm.similarity.shingles import compute_minhash_signatures
from airgauge.llm.similarity.tiles import (
    assign_tiles,
    build_large_bucket_blocks,
    promising_members,
    build_small_bucket_blocks,
    find_verified_links,
    split_tiles_by_size,
)
from airgauge.operators.components import connected_components
from airgauge.operators.skew import lookup_join
from airgauge.sources.scratch import materialize, materialize_and_clean_up


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``shingle_words``-grams have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the minimum probability of finding a link exactly at the threshold. Buckets of up to ``bucket_limit``
    distinct sets are compared by brute force; larger ones are split or tiled. ``tile_bytes`` is the approximate
    maximum amount of text that a task compares at once. Neither limit causes links to be dropped.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_limit: int = 1000
    tile_bytes: int = 16 << 20

    def __post_init__(self):
        sizes_valid = (
            self.shingle_words > 0 and self.bucket_limit > 1 and self.tile_bytes > 0
        )
        if not (sizes_valid and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(f"out of range: {self}")


def _find_tile_links(
    texts: DataFrame, members: DataFrame, settings: JoinSettings
) -> DataFrame:
    candidates = promising_members(members, settings.threshold)
    tile_members = materialize(split_tiles_by_size(candidates, settings.tile_bytes))
    assignments = F.collect_list(F.struct(*tile_members.drop("doc_key").columns)).alias(
        "places"
    )
    with_text = texts.join(
        tile_members.groupBy("doc_key").agg(assignments), "doc_key"
    ).dropDuplicates(["doc_key"])
    return find_verified_links(
        with_text.select("text", F.inline("places")),
        settings.shingle_words,
        settings.threshold,
    )


def _find_similarity_links(
    texts: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    limit = settings.bucket_limit
    small, dense = build_candidate_buckets(
        sets, settings.threshold, settings.recall, limit
    )
    blocks = build_small_bucket_blocks(small)
    if dense is None:
        return _find_tile_links(
            texts,
            assign_tiles(blocks, sets.withColumn("group", F.lit(None).cast("long"))),
            settings,
        )

    # Count each pair once, in order of precedence: in its clique, its crowd's tiles, or a bucket's tiles.
    crowds = materialize_and_clean_up(
        lambda: find_crowds(
            dense, sets, texts, settings.shingle_words, settings.threshold
        )
    )
    clique_links = crowds.filter("links > 0").select("set_id", "links", "root")
    candidates = crowds.filter("may_link").select(
        "set_id", F.col("crowd_id").alias("path"), F.col("root").alias("group")
    )
    crowd_tiles = assign_tiles(
        build_large_bucket_blocks(candidates, limit),
        sets.join(candidates.drop("path"), "set_id"),
    )
    groups = crowds.select("set_id", F.col("crowd_id").alias("group"))
    blocks = blocks.union(
        build_large_bucket_blocks(dense.join(groups, "set_id"), limit)
    )
    bucket_tiles = assign_tiles(blocks, sets.join(groups, "set_id", "left"))
    return _find_tile_links(texts, crowd_tiles.union(bucket_tiles), settings).union(
        clique_links
    )


def _cluster_documents(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    texts = select_keyed_texts(docs)
    signatures = materialize(
        compute_minhash_signatures(texts, settings.shingle_words).dropDuplicates(
            ["doc_key"]
        )
    )
    first_doc = F.min(
        F.struct(doc_sort_key().alias("order"), "doc_key", "doc_id")
    ).alias("first")
    minhash_cols = (F.any_value(name).alias(name) for name in ("signature", "sketch"))
    sets = signatures.groupBy("set_id").agg(
        F.count("*").alias("copies"),
        F.max("bytes").alias("bytes"),
        first_doc,
        *minhash_cols,
    )
    sets = materialize(sets.withColumn("doc_key", F.col("first.doc_key")))

    links = materialize_and_clean_up(
        lambda: _find_similarity_links(texts, sets, settings)
    )
    components = connected_components(
        links.select(F.col("set_id").alias("a"), F.col("root").alias("b"))
    )
    link_counts = links.groupBy("set_id").agg(F.sum("links").alias("links"))
    link_counts = link_counts.join(
        components.withColumnRenamed("node", "set_id"), "set_id"
    )
    sets = materialize(
        sets.join(link_counts, "set_id", "left").select(
            *("set_id", "copies", "first"),
            F.coalesce("component", "set_id").alias("component"),
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
        )
    )
    classes = sets.filter("n_links > 0").groupBy("component")
    class_stats = materialize(
        classes.agg(F.min("first").alias("head"), F.sum("copies").alias("n"))
    )
    clustered_sets = materialize(
        lookup_join(sets, class_stats, ["component"]).select(
            "set_id", "head", "n", "n_links"
        )
    )
    representative = F.coalesce(
        "head", F.struct(doc_sort_key().alias("order"), "doc_key", "doc_id")
    )
    return lookup_join(
        signatures.select("doc_id", "doc_key", "set_id"),
        clustered_sets,
        ["set_id"],
        "left",
    ).select(
        *("doc_id", "doc_key"),
        representative["doc_id"].alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        F.coalesce("n", F.lit(1)).alias("class_size"),
        (representative["doc_key"] == F.col("doc_key")).alias("kept"),
    )


def similarity_classes(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``class_id``, ``n_links``, ``class_size`` and ``kept``.

    A class is a connected component of the similarity graph, identified by its lowest ``doc_id``; ``kept`` marks its
    first document. ``n_links`` counts the other documents similar to this one, including exact duplicates. Words are
    split on ASCII whitespace and compared exactly. Every link is verified on the full sets of 64-bit shingle hashes.

    Documents with identical sets are deduplicated first, so exact duplicates add no comparisons. Within a group of
    near-duplicates, exact bounds resolve the sets that must all be linked and those that cannot be. Only the rest take
    quadratic time, which counting their links requires. That work is spread over tiles and emits no row per link.

    Null, empty and blank texts are duplicates of one another. A text shorter than an n-gram links only to its
    duplicates. Texts are never truncated. Duplicate rows count as one document, different texts with the same id count
    separately, and null ids sort last. Other columns are ignored, and empty input returns no rows.
    """
    return materialize_and_clean_up(lambda: _cluster_documents(docs, settings)).drop(
        "doc_key"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the lowest id in each class of :func:`similarity_classes`, preserving all columns."""
    representative_keys = materialize_and_clean_up(
        lambda: _cluster_documents(docs, settings).filter("kept").select("doc_key")
    )
    return (
        select_keyed_rows(docs)
        .join(representative_keys, "doc_key", "left_semi")
        .dropDuplicates(["doc_key"])
        .select("row.*")
    )
