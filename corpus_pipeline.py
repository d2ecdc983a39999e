"""Build a tokenized training mix from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage reads the previous stage's full output from Parquet, so losing an executor recomputes at most part of
one stage. Every stage except the last preserves its input columns, regardless of their names. Empty input produces
empty output at every stage, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from airgauge.llm.corpus import read_table
from airgauge.llm.decontamination import drop_contaminated
from airgauge.llm.mixing import assign_cyclic_weights, mix_documents
from airgauge.llm.quality import drop_rejected
from airgauge.llm.queries import WEIGHT_PATTERN, learn_insults_from_labels, store_tokens
from airgauge.llm.similarity import drop_near_duplicates
from airgauge.sources.scratch import materialize_and_clean_up


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current policy, including null and empty texts. Duplicates get the same verdict."""
    return drop_rejected(docs, learned=learn_insults_from_labels(spark, sf_dir))


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID row (nulls last) of each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing an item from the ``benchmark`` table. Keep null and empty texts and clean duplicates."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target weight. Texts with no words are dropped."""
    return mix_documents(docs, assign_cyclic_weights(docs, WEIGHT_PATTERN))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, as token IDs and return a per-row summary of the data read back.

    A null text is encoded as just the end-of-text token.
    """
    return store_tokens(docs, spark.conf.get("spark.airgauge.corpus.output", None))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_blocks", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's result.

    Token files are written under ``spark.airgauge.corpus.output`` if it is set, otherwise to scratch space.
    Each intermediate table is deleted as soon as the next one is written.
    """

    def run_stages(num_stages: int) -> DataFrame:
        docs = (
            materialize_and_clean_up(lambda: run_stages(num_stages - 1))
            if num_stages > 1
            else read_table(spark, sf_dir, "documents")
        )
        return STAGES[num_stages - 1][1](spark, docs, sf_dir)

    return run_stages(len(STAGES))
