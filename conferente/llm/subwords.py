"""Encode texts as subword token ids using a `tokenizers` vocabulary file."""

import os
from itertools import chain
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from conferente.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    iter_bounded_slices,
)
from conferente.llm.words import TokenizedTexts, lookup_word_indices, split_words

# Covers every kind of whitespace: leading, trailing and between letters, digits and punctuation.
_WHITESPACE_TEST_TEXT = " Ab  cd\t's\n1 2\r\n. .\x0be\x0c\u0301f "
# Limit the batch size: `tokenizers` holds about 100 bytes per token until the result is released.
_BYTES_PER_CALL = 2**15
_WORDS_PER_LINE, _WORDS_PER_CALL = 64, 1024
# A single token in most vocabularies, and rare in text.
_SEPARATOR = "`"
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A tokenizer for Arrow arrays. Broadcast it so each Python worker reuses it across tasks.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then encoded once and up to `remembered_words` are cached, which is several
    times faster.
    """

    def __init__(self, tokenizer_file: str, remembered_words: int = 1_500_000):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._remembered_words = remembered_words
        self._words = pa.array([], pa.string())
        self._ids_of_words = self._tokenize(self._words)
        test_text = pa.array([_WHITESPACE_TEST_TEXT])
        per_word_ids = self._tokenize(split_words(test_text)[0])
        self._drops_spaces = per_word_ids.values == self._tokenize(test_text).values
        self._separator_ids = self._tokenize(pa.array([_SEPARATOR])).values.to_pylist()
        boundary_chars = filter(self._always_ends_a_word, punctuation)
        self._ends_word = np.isin(np.arange(256), list(map(ord, boundary_chars)))

    def encode(
        self, texts: TokenizedTexts, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and text offsets, with `end_id` appended to each text.

        Nulls are treated as empty texts.
        """
        if self._drops_spaces:
            unique_words, word_indices, text_offsets = texts.words
            ids = self._encode_words(unique_words).take(word_indices)
            offsets = ids.offsets.to_numpy()[text_offsets]
        else:
            ids = self._tokenize(texts.whole.fill_null(""))
            offsets = ids.offsets.to_numpy()
        flat_ids = ids.values.to_numpy().astype(self.id_type(end_id))
        return np.insert(flat_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def id_type(self, end_id: int) -> np.dtype:
        """Return little-endian uint16 if every id fits, otherwise little-endian uint32."""
        return np.dtype(
            "<u2" if max(self.vocabulary_size - 1, end_id) < 2**16 else "<u4"
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, splitting off punctuation so "end", "end." and "end," share a cache key."""
        data, offsets = to_byte_buffer(words)
        splits = (
            np.flatnonzero(_IS_LETTER.take(data[:-1]) & self._ends_word.take(data[1:]))
            + 1
        )
        bounds = np.sort(np.append(offsets, splits))
        segments = to_binary_array(data, bounds).cast(pa.string()).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return to_list_array(
            ids.values, ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def _look_up(self, unique_words: pa.Array) -> pa.ListArray:
        if len(self._words) > self._remembered_words:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._words = self._words[: self._remembered_words // 2]
            self._ids_of_words = self._ids_of_words[: len(self._words)]
        cache_indices = lookup_word_indices(self._words, unique_words)
        misses = unique_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses[i : i + _WORDS_PER_CALL]
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        encoded = map(self._tokenize_words, batches)
        self._ids_of_words = pa.concat_arrays([self._ids_of_words, *encoded])
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids_of_words.take(cache_indices)

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in separator-delimited lines to amortize the library's per-text overhead.

        Falls back to encoding each word separately if the separator's id is ambiguous.
        """
        strings = (words.to_numpy(zero_copy_only=False) + f" {_SEPARATOR} ").tolist()
        starts = range(0, len(strings), _WORDS_PER_LINE)
        ids = self._tokenize(
            pa.array("".join(strings[i : i + _WORDS_PER_LINE]) for i in starts)
        )
        ends = np.flatnonzero(np.isin(ids.values, self._separator_ids))
        if len(ends) != len(words) or len(self._separator_ids) != 1:
            return self._tokenize(words)
        return to_list_array(
            np.delete(ids.values, ends), np.append(0, ends - np.arange(len(ends)))
        )

    def _tokenize(self, texts: pa.Array) -> pa.ListArray:
        # Disable the library's parallelism, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        chunks = [pa.array([], pa.list_(pa.uint32()))]
        for batch_slice in iter_bounded_slices(
            pc.binary_length(texts).to_numpy(), _BYTES_PER_CALL
        ):
            strings = texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            ids = [encoding.ids for encoding in encodings]
            flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32)
            chunks.append(
                to_list_array(flat_ids, lengths_to_offsets(list(map(len, ids))))
            )
        return pa.concat_arrays(chunks)

    def _always_ends_a_word(self, char: str) -> bool:
        """Check whether the tokenizer splits between every ASCII letter and punctuation `char`."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        if pre_tokenizer is None or any(
            char in token.content for token in added_tokens.values()
        ):
            return False
        return all(
            len(pre_tokenizer.pre_tokenize_str(letter + char)) == 2
            for letter in ascii_letters
        )
