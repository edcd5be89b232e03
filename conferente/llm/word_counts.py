"""A unigram word model with add-one smoothing, used as the baseline for language model scores.

Tokens are the ASCII-lowercased words of a text, plus one end token. The counts cover all training
texts. The most frequent words are looked up in a broadcast table of bounded size and the rest
through a join, which keeps hot keys out of the join and avoids skew.
"""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, log2, when

from conferente.llm.arrays import to_list_array, segment_sum
from conferente.llm.batches import pieces, struct_array
from conferente.llm.tables import materialize_with_metrics
from conferente.llm.words import TokenizedTexts, lookup_word_indices

# Maximum number of words to broadcast.
MAX_FREQUENT_WORDS = 750_000
# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = ""
_TEXT_BYTES_PER_CHUNK = 8 * 2**20
_CHUNKS_PER_MERGE = 4
LOOKUP_SCHEMA = "n_tokens long, n_known long, log_counts double, rare array<string>"


class FrequentWords(NamedTuple):
    """A lookup table of frequent words, their log10(count + 1) and the end token count.

    `log_counts` has a trailing zero, used for words that aren't in the table.
    """

    words: pa.Array
    log_counts: np.ndarray
    ends: int

    def look_up(self, lowercased_texts: TokenizedTexts) -> pa.Array:
        """Return each text's frequent-token totals and remaining words, as `LOOKUP_SCHEMA`."""
        unique_words, word_indices, offsets = lowercased_texts.words
        log_counts = self.log_counts.take(
            lookup_word_indices(self.words, unique_words)
        ).take(word_indices)
        rare_positions = np.flatnonzero(log_counts == 0)
        rare_offsets = np.searchsorted(rare_positions, offsets)
        return struct_array(
            n_tokens=np.diff(offsets) + 1,
            n_known=np.diff(offsets - rare_offsets) + (self.ends > 0),
            log_counts=segment_sum(log_counts, offsets, np.float64)
            + np.log10(self.ends + 1),
            rare=to_list_array(
                unique_words.take(word_indices.take(rare_positions)), rare_offsets
            ),
        )


class WordCounts:
    """Token counts over a DataFrame's `text` column. Nulls are treated as empty texts."""

    def __init__(
        self, training_df: DataFrame, frequent_words: int = MAX_FREQUENT_WORDS
    ):
        partial_counts = training_df.select("text").mapInArrow(
            _count_tokens, "word string, count long"
        )
        self._counts, metrics = materialize_with_metrics(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            tokens=F.sum("count"),
            ends=F.sum(when(col("word") == _END_TOKEN, col("count"))),
        )
        self.tokens, self.distinct, self._ends = (
            metrics[x] for x in ("tokens", "rows", "ends")
        )
        # Collect a histogram of words by floor(log2(count)), which has at most 64 rows.
        bucket = floor(log2("count"))
        histogram = dict(self._counts.groupBy(bucket).count().collect())
        top_buckets = [
            m
            for m in histogram
            if sum(histogram[n] for n in histogram if n >= m) <= frequent_words
        ]
        self._is_frequent = bucket.isin(top_buckets)

    def frequent(self) -> FrequentWords:
        """Collect the frequent-word table for the first scoring stage, which needs no shuffle."""
        table = self._counts.filter(self._is_frequent).toArrow()
        log_counts = np.log10(np.append(table["count"].to_numpy(), 0) + 1)
        return FrequentWords(table["word"].combine_chunks(), log_counts, self._ends)

    def scores(self, lookup_results: DataFrame) -> DataFrame:
        """Return `row`, `n_tokens`, `n_known` and `base_score`, the text's log10 probability.

        `lookup_results` needs a unique `row` and a `words` column from `FrequentWords.look_up`.
        """
        rare_df = (
            lookup_results.select("row", explode("words.rare").alias("word"))
            .join(self._counts.filter(~self._is_frequent), "word")
            .selectExpr("row", "1 AS n_known", "log10(count + 1) AS log_counts")
        )
        frequent_df = lookup_results.select(
            "row", "words.n_tokens", "words.n_known", "words.log_counts"
        )
        log_total = float(np.log10(self.tokens + self.distinct + 1))
        return (
            frequent_df.unionByName(rare_df, allowMissingColumns=True)
            .groupBy("row")
            .agg(
                F.sum("n_tokens").alias("n_tokens"),
                F.sum("n_known").alias("n_known"),
                (F.sum("log_counts") - F.sum("n_tokens") * log_total).alias(
                    "base_score"
                ),
            )
        )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count tokens in each chunk of a partition and yield partial sums over groups of chunks."""
    chunk_counts = map(
        _count_chunk_tokens, pieces(batches, "text", _TEXT_BYTES_PER_CHUNK)
    )
    while tables := list(islice(chunk_counts, _CHUNKS_PER_MERGE)):
        by_word = pa.concat_tables(tables).group_by("word", use_threads=False)
        yield from by_word.aggregate([("n", "sum")]).rename_columns(
            {"n_sum": "count"}
        ).to_batches()


def _count_chunk_tokens(piece: pa.RecordBatch) -> pa.Table:
    unique_words, word_indices, _ = TokenizedTexts(pc.ascii_lower(piece["text"])).words
    words = pa.concat_arrays([unique_words, pa.array([_END_TOKEN])])
    return pa.table(
        {"word": words, "n": np.append(np.bincount(word_indices), len(piece))}
    )
