"""Word splitting and hashing. All operators here treat ASCII whitespace as the word delimiter."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_count, zeroifnull
from xxhash import xxh64_intdigest

from conferente.llm.arrays import lengths_to_offsets

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# This seed makes `hash_strings` match Spark's `xxhash64`.
_HASH_SEED = 42


def word_count(text: Column) -> Column:
    """Count the words in a text, returning zero for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and each text's offset into it. Nulls yield no words."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    # Leading or trailing whitespace produces empty strings.
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    return (
        parts.values.filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


class TokenizedTexts:
    """Texts that are split into words lazily, with the result cached for reuse across kernels."""

    def __init__(self, texts: pa.Array):
        self.whole = texts

    @cached_property
    def words(self) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The dictionary-encoded words: unique words, dictionary indices and text offsets."""
        words, offsets = split_words(self.whole)
        encoded = words.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy(), offsets


def lookup_word_indices(
    table: pa.Array | pa.ChunkedArray, unique_words: pa.Array
) -> np.ndarray:
    """Return each unique word's index in a larger table, or -1 if it is missing.

    The hash table is built only on the smaller side, `unique_words`.
    """
    reverse_indices = pc.index_in(table, unique_words).fill_null(-1).to_numpy()
    matched_rows = np.flatnonzero(reverse_indices >= 0)
    indices = np.full(len(unique_words), -1)
    indices[reverse_indices[matched_rows]] = matched_rows
    return indices


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = (xxh64_intdigest(value, _HASH_SEED) for value in values)
    return np.fromiter(hashes, np.uint64, len(values))


def hash_words(words: pa.Array) -> np.ndarray:
    """Like `hash_strings`, but hash each distinct value once, which suits low-cardinality input."""
    encoded = words.dictionary_encode()
    return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]
