"""Test both substring deduplicators against a brute-force reference that indexes every window."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from os.path import commonprefix

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from conferente.llm import collection_bwt, queries, relative_lz
from conferente.llm.arrays import to_byte_buffer
from conferente.llm.repeats import PartitionConfig
from conferente.plain_sql import render_statement
from tests.llm.corpora import (
    WORD_PATTERN,
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    read_stored_rows,
)


def words_of(text):
    return tuple(WORD_PATTERN.findall(text or ""))


def utf8_of(text):
    return (text or "").encode()


def flag_repeated_windows(rows, window):
    """Return per-row flags marking the windows that also occur in a row with a smaller id."""
    windows = [
        [row[i : i + window] for i in range(len(row) - window + 1)] for _, row in rows
    ]
    min_doc_ids = {}
    for (doc_id, _), doc_windows in zip(rows, windows, strict=True):
        if doc_id is not None:
            min_doc_ids |= {
                ngram: min(min_doc_ids.get(ngram, doc_id), doc_id)
                for ngram in doc_windows
            }
    return [
        [doc_id is not None and min_doc_ids[ngram] < doc_id for ngram in doc_windows]
        for (doc_id, _), doc_windows in zip(rows, windows, strict=True)
    ]


def deduplicate_spans(rows, tokenize, window):
    """Yield each row's id, length, removed spans and retained symbols."""
    rows = [(doc_id, tokenize(text)) for doc_id, text in rows]
    for (doc_id, symbols), flags in zip(
        rows, flag_repeated_windows(rows, window), strict=True
    ):
        removed = {
            i + offset
            for i, flag in enumerate(flags)
            if flag
            for offset in range(window)
        }
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(symbols)), removed.__contains__)
            if is_removed
        ]
        retained = [symbol for i, symbol in enumerate(symbols) if i not in removed]
        yield doc_id, len(symbols), tuple(
            (span[0], span[-1] + 1) for span in spans
        ), retained


def test_word_dedup_digests_match_reference(spark, corpus):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, size, _, retained in deduplicate_spans(
            read_stored_rows(corpus), words_of, 13
        )
    )
    assert to_multiset(queries.substring_dedup(spark, corpus)) == expected
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW documents AS FROM '{corpus}/documents.parquet'")
        assert (
            Counter(conn.execute(render_statement("substring_dedup")).fetchall())
            == expected
        )


def test_byte_dedup_digests_match_reference(spark, corpus):
    expected = Counter(
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            sha256(bytes(retained)).hexdigest(),
        )
        for doc_id, size, spans, retained in deduplicate_spans(
            read_stored_rows(corpus), utf8_of, 50
        )
    )
    assert to_multiset(queries.suffix_array_dedup(spark, corpus)) == expected


@pytest.mark.parametrize(
    ("remove", "symbols_of", "spell", "window"),
    [
        (relative_lz.remove_repeated_words, words_of, " ".join, 13),
        (relative_lz.remove_repeated_words, words_of, " ".join, 2),
        (collection_bwt.remove_repeated_bytes, utf8_of, bytes, 50),
        (collection_bwt.remove_repeated_bytes, utf8_of, bytes, 14),
    ],
)
def test_small_blocks_and_salted_anchors_match_reference(
    spark, like_a_cluster, remove, symbols_of, spell, window
):
    rows = make_edge_case_rows(seed=2)
    config = PartitionConfig(
        shard_bytes=20_000, block_passages=1_000, anchor_passages=5
    )
    actual = Counter(
        (row.document.doc_id, row.length, tuple(map(tuple, row.spans)), row.kept)
        for row in remove(make_documents_df(spark, rows), window, config).collect()
    )
    expected = deduplicate_spans(rows, symbols_of, window)
    assert actual == Counter((*row[:3], spell(row[3])) for row in expected)


passages = st.lists(
    st.tuples(st.integers(0, 4), st.text("abc", min_size=4, max_size=14)),
    min_size=1,
    max_size=12,
)


@given(passages, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_lz_factors_and_boundaries_cover_all_repeated_windows(rows, window):
    texts = pa.array(" ".join(text) for _, text in rows)
    ids = np.array([i for i, _ in rows])
    actual = relative_lz.repeated_windows(texts, ids, window)
    assert actual.tolist() == sum(flag_repeated_windows(rows, window), [])


def test_factorization_is_greedy_and_detects_window_spanning_two_factors():
    texts = pa.array(["a b c x", "b c d e", "a b c d e z"])
    doc_ids = np.arange(3, dtype=np.int32)
    reference = relative_lz.ReferenceBlock(texts, doc_ids)
    factors = reference.factorize(
        reference.offsets[2:3], reference.offsets[3:], doc_ids[2:]
    )
    assert factors.lengths.tolist() == [3, 2, 0]
    assert relative_lz.repeated_windows(texts, doc_ids, 4)[2:].tolist() == [
        False,
        True,
        False,
    ]


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 2, 254, 255]), min_size=1).map(bytes),
        min_size=1,
    ),
    st.sampled_from([1, 6, 1000]),
)
@settings(deadline=None, max_examples=150)
def test_bwt_matches_naive_suffix_sort(tmp_path_factory, strings, bucket_rows):
    folder = tmp_path_factory.getbasetemp() / "transforms"
    data, offsets = to_byte_buffer(pa.array(strings))
    result = collection_bwt.build_bwt(data, offsets, f"file:{folder}", bucket_rows)
    suffixes = sorted(
        (s[i:], n, i) for n, s in enumerate(strings) for i in range(len(s) + 1)
    )
    texts = [suffix for suffix, _, _ in suffixes]
    assert result.bwt.tolist() == [
        strings[n][i - 1] + 1 if i else 0 for _, n, i in suffixes
    ]
    assert result.lcp.tolist() == [
        len(commonprefix(p)) for p in zip([b"", *texts], texts)
    ]
    assert [texts[row] for row in result.whole_strings] == strings
    assert not any(folder.iterdir())
