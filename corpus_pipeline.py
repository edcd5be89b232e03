"""Pipeline that turns raw documents into token files for language model training.

Every stage takes `(spark, docs, sf_dir)`, processes the full output of the previous stage, and is
materialized to Parquet before the next one starts. `sf_dir` is the directory with the `documents`,
`labels` and `benchmark` tables. All stages but the last preserve their input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from conferente.llm import decontamination, mixing, simhash, toxicity
from conferente.llm.queries import SOURCE_WEIGHTS, encode_and_read_back
from conferente.llm.tables import (
    read_benchmark,
    read_documents,
    read_labels,
    materialize_with_metrics,
)
from conferente.runtime.scratch import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the documents and their labels, and drop those it flags as toxic."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, read_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a benchmark item or a passage from one."""
    return decontamination.drop_contaminated(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, downsample or truncate documents so each source has its target share of words."""
    return mixing.apply_mix_plan(
        mixing.plan_mix(docs, mixing.round_robin_weights(SOURCE_WEIGHTS))
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write one token record per row and return each record's file location and checksum.

    Without a `folder`, the files go to scratch storage that lasts as long as the session.
    """
    return encode_and_read_back(docs, folder or scratch_path(spark, "records"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("token_records", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing the token files to `folder` if one is given."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs, _ = materialize_with_metrics(stage(spark, docs, sf_dir))
    return materialize_with_metrics(write_tokens(spark, docs, sf_dir, folder))[0]
