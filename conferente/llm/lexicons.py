"""Match toxic-term lexicons against texts, and mine such lexicons from labelled texts.

A term is either a lowercased word with punctuation removed, or a stem: the prefix of a longer word
followed by an asterisk, which matches all of its inflections.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
)

from conferente.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    hash_ngrams,
    lengths_to_segment_ids,
)
from conferente.llm.batches import pieces, chunked_udf
from conferente.llm.tables import materialize_with_metrics
from conferente.llm.words import split_words, hash_words

_STEM_LENGTH = 5
_MIN_DOC_FREQUENCY = 1.5
_UNICODE_PUNCTUATION = "¡¿«»‘’‚“”„…–—"
_SHINGLE_WORDS, _SKETCH_SIZE = 5, 4
_TEXT_BYTES_PER_CHUNK = 4 * 2**20


class TermOccurrences:
    """Dictionary-encoded words of a batch of texts, with the row index of each occurrence."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_byte_buffer(pc.utf8_lower(texts))
        punctuation_to_space = bytes.maketrans(
            string.punctuation.encode(), b" " * len(string.punctuation)
        )
        normalized = np.frombuffer(
            data.tobytes().translate(punctuation_to_space), np.uint8
        )
        words, offsets = split_words(to_binary_array(normalized, offsets))
        encoded = words.dictionary_encode()
        self.n_words = np.diff(offsets)
        self._which = encoded.indices.to_numpy()
        self._rows = lengths_to_segment_ids(self.n_words)
        self._words = pc.utf8_trim(encoded.dictionary, _UNICODE_PUNCTUATION)
        prefixes = pc.utf8_slice_codeunits(self._words, 0, _STEM_LENGTH)
        is_long = pc.greater(pc.utf8_length(self._words), _STEM_LENGTH)
        self._stems = pc.if_else(
            is_long, pc.binary_join_element_wise(prefixes, "*", ""), None
        )

    def listed(self) -> set[str]:
        """Return all distinct terms, both whole words and stems."""
        return {*self._words.to_pylist(), *self._stems.drop_null().to_pylist()}

    def hits(self, lexicon: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and lexicon index of each match, preferring whole words over stems."""
        lexicon = pa.array(lexicon, pa.string())
        term_ids = pc.coalesce(
            pc.index_in(self._words, lexicon), pc.index_in(self._stems, lexicon)
        )
        term_ids = term_ids.fill_null(-1).to_numpy().take(self._which)
        matches = np.flatnonzero(term_ids >= 0)
        return self._rows[matches], term_ids[matches]

    def totals(self, **values: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield each `term` with the given per-row values summed over the rows that contain it."""
        for terms in (self._words.dictionary_encode(), self._stems.dictionary_encode()):
            n_terms = len(terms.dictionary)
            term_ids = terms.indices.fill_null(n_terms).to_numpy().take(self._which)
            row_term_keys = np.sort(self._rows * (n_terms + 1) + term_ids)
            rows, term_ids = np.divmod(
                row_term_keys[np.diff(row_term_keys, prepend=-1) > 0], n_terms + 1
            )
            sums = {
                name: np.bincount(term_ids, x[rows])[:n_terms]
                for name, x in values.items()
            }
            if n_terms:
                yield pa.record_batch({"term": terms.dictionary, **sums})


def compute_example_weights(examples: DataFrame) -> DataFrame:
    """Return a bounded sample's `text` and `label` with a `weight` split among near-duplicates.

    Without weighting, every rare word in a heavily duplicated toxic text would look toxic itself.
    Texts are near-duplicates if their MinHash sketches (smallest shingle hashes) share a hash.
    """
    sketch = chunked_udf(_compute_minhash_sketches, "array<long>")("text").alias(
        "sketch"
    )
    examples, _ = materialize_with_metrics(
        examples.select("text", "label", sketch).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    hashes_df = examples.select("row", explode("sketch").alias("hash"))
    duplicates_df = hashes_df.join(
        hashes_df.groupBy("hash").count().filter("count > 1"), "hash"
    )
    weights_df = duplicates_df.groupBy("row").agg((1 / F.max("count")).alias("weight"))
    weighted_df = examples.join(
        broadcast(materialize_with_metrics(weights_df)[0]), "row", "left"
    )
    return weighted_df.fillna({"weight": 1.0}).select("text", "label", "weight")


@dataclass(frozen=True)
class MinedTerms:
    """Terms with their weighted document frequencies in `toxic` texts and in all `texts`."""

    terms: list[str]
    toxic: np.ndarray
    texts: np.ndarray
    toxic_share: float

    def evidence(
        self,
        term_ids: np.ndarray | slice = slice(None),
        own_label: np.ndarray | float = 0.0,
        own_weight: np.ndarray | float = 0.0,
    ) -> np.ndarray:
        """Return the log-likelihood ratio of each term's toxic rate against the base rate.

        For a leave-one-out score of a text the terms were mined from, pass its label and weight.
        """
        toxic = np.maximum(self.toxic[term_ids] - own_weight * own_label, 1e-9)
        clean = np.maximum(self.texts[term_ids] - own_weight - toxic, 1e-9)
        expected_toxic = self.toxic_share * (toxic + clean)
        expected_clean = toxic + clean - expected_toxic
        log_ratio = toxic * np.log(toxic / expected_toxic) + clean * np.log(
            clean / expected_clean
        )
        return log_ratio * (toxic > expected_toxic)


def mine_terms(
    examples: DataFrame, limit: int, min_precision: float = 0.85
) -> MinedTerms:
    """Mine the `limit` most frequent high-precision terms from `compute_example_weights` output."""
    toxic_weight, total_weight = examples.selectExpr(
        "sum(label * weight)", "sum(weight)"
    ).first()
    # Round so that floating-point summation order can't affect tie-breaking.
    sums = (F.round(F.sum(name), 6).alias(name) for name in ("toxic", "texts"))
    top_terms = (
        examples.mapInArrow(_count_terms, "term string, toxic double, texts double")
        .groupBy("term")
        .agg(*sums)
        .filter(
            col("toxic")
            >= greatest(min_precision * col("texts"), lit(_MIN_DOC_FREQUENCY))
        )
        .orderBy(desc("toxic"), "term")
        .limit(limit)
        .toArrow()
    )
    counts = (top_terms[name].to_numpy() for name in ("toxic", "texts"))
    return MinedTerms(
        top_terms["term"].to_pylist(),
        *counts,
        ((toxic_weight or 0) + 1) / ((total_weight or 0) + 2)
    )


def _compute_minhash_sketches(texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts)
    hashes = hash_ngrams(hash_words(words), _SHINGLE_WORDS).view(np.int64)
    ends = np.maximum(offsets[1:] - _SHINGLE_WORDS + 1, offsets[:-1])
    shingles = (
        np.sort(hashes[start:end]) for start, end in zip(offsets, ends, strict=False)
    )
    return pa.array(
        [np.unique(text_hashes[:_SKETCH_SIZE]) for text_hashes in shingles],
        pa.list_(pa.int64()),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in pieces(batches, "text", _TEXT_BYTES_PER_CHUNK):
        weights = chunk["weight"].to_numpy()
        labels = chunk["label"].to_numpy()
        yield from TermOccurrences(chunk["text"]).totals(
            toxic=weights * labels, texts=weights
        )
