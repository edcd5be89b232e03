"""Queries that run each operator with its standard parameters on a data directory's full tables.

Queries return one row per document, with digests instead of text, so that runs can be compared.
Call the operators directly to get the text, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, format_string, lit, sha2, size

from conferente.llm import collection_bwt, mixing, records, relative_lz, toxicity
from conferente.llm.decontamination import with_leaks
from conferente.llm.language_model import score_documents
from conferente.llm.multi_index import find_nearest_neighbours
from conferente.llm.simhash import find_near_duplicate_groups
from conferente.llm.subwords import resolve_tokenizer_path
from conferente.llm.tables import (
    read_benchmark,
    read_documents,
    read_embeddings,
    read_labels,
)
from conferente.runtime.scratch import scratch_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)


def lm_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute log10 probabilities with count-based and self-attention models fit on 6/7 of docs."""
    tokenizer_file = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    return score_documents(
        read_documents(spark, data_dir), _is_in_fold(2, of=7), tokenizer_file
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words removed from each document by deduplicating 13-grams against earlier ones."""
    deduped = relative_lz.remove_repeated_words(read_documents(spark, data_dir))
    return deduped.select(
        "document.doc_id",
        deduped.length.alias("n_words"),
        _total_span_length(deduped.spans).alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain all or part of a benchmark item, and list the leaked items."""
    checked = with_leaks(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir)
    )
    n_leaks = size("leaks").cast("long")
    contaminated = (n_leaks > 0).alias("contaminated")
    return checked.select(
        "document.doc_id", contaminated, n_leaks.alias("n_leaks"), "leaks"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on an 80% split."""
    docs = read_documents(spark, data_dir)
    held_out = _is_in_fold(0, of=5)
    labels = read_labels(spark, data_dir)
    model = toxicity.fit_toxicity(docs.filter(~held_out), labels.filter(~held_out))
    score = model.score(docs.text).alias("score")
    scored = docs.select("doc_id", held_out.alias("held_out"), score)
    return scored.withColumn(
        "predicted", (scored.score >= toxicity.DEFAULT_THRESHOLD).cast("int")
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint = format_string("%016x", "fingerprint").alias("fingerprint")
    return groups.select("doc_id", fingerprint, "component_id")


def token_records(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `encode_and_read_back` on all documents, using a session-scoped scratch directory."""
    output_dir = scratch_path(spark, "records")
    return encode_and_read_back(
        read_documents(spark, data_dir), output_dir, tokenizer_dir
    )


def encode_and_read_back(
    docs: DataFrame, output_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write documents as binary records and return each stored record's position and checksum."""
    records.write_records(
        docs,
        output_dir,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        EOS_TOKEN_ID,
    )
    stored = records.read_records(docs.sparkSession, output_dir)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed per document by deduplicating 50-byte substrings of earlier ones."""
    deduped = collection_bwt.remove_repeated_bytes(read_documents(spark, data_dir))
    return deduped.select(
        "document.doc_id",
        deduped.length.alias("n_bytes"),
        _total_span_length(deduped.spans).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document under round-robin source weights of 5, 2 and 1."""
    plan = mixing.plan_mix(
        read_documents(spark, data_dir), mixing.round_robin_weights(SOURCE_WEIGHTS)
    )
    return plan.select("document.doc_id", "size", "source_size", "target", "taken")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 5 nearest neighbours of those with an id divisible by 50."""
    vectors = read_embeddings(spark, data_dir)
    return find_nearest_neighbours(
        vectors, vectors.filter(vectors.vec_id % 50 == 0), k=5
    )


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership deterministically by the CRC-32 of `doc_id`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _total_span_length(spans: Column) -> Column:
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
