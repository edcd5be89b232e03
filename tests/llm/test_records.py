import io
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from conferente.llm import queries, records
from conferente.llm.batches import pieces
from conferente.llm.subwords import Encoder, resolve_tokenizer_path
from conferente.llm.words import TokenizedTexts
from tests.llm.corpora import (
    make_edge_case_rows,
    to_multiset,
    make_documents_df,
    read_stored_rows,
    to_tuples,
)


def encode_sequentially(rows, tokenizer_file, end_id=2):
    def sort_key(row):
        text_hash = 42 if row[1] is None else xxh64_intdigest(row[1].encode(), 42)
        return row[0] is None, row[0] or 0, text_hash ^ 2**63

    tokenizer = Tokenizer.from_file(tokenizer_file)
    start = 0
    for doc_id, text in sorted(rows, key=sort_key):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, start, len(ids), np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_round_trip(spark, corpus, tokenizer_file):
    expected = encode_sequentially(read_stored_rows(corpus), tokenizer_file)
    expected = Counter((*row[:3], zlib.crc32(row[3])) for row in expected)
    assert to_multiset(queries.token_records(spark, corpus)) == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_preserves_token_ids(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    encoder = Encoder(resolve_tokenizer_path(name), remembered_words=100)
    texts = [text for _, text in make_edge_case_rows()]
    for start in range(0, len(texts), 7):
        ids, offsets = encoder.encode(
            TokenizedTexts(pa.array(texts[start : start + 7], pa.string())), 2
        )
        for text, token_ids in zip(
            texts[start:], np.split(ids, offsets[1:-1]), strict=False
        ):
            assert token_ids.tolist() == [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                2,
            ]


@pytest.fixture(scope="module")
def both_encoders(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file), Encoder(tokenizer_file)


FRAGMENTS = [
    *"aJsé1 \n.'`<=|\u030c\u0338\u212a\xa0",
    "'re",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
@settings(deadline=None, max_examples=500)
def test_splitting_and_joining_words_preserves_token_ids(both_encoders, texts):
    tokenizer, encoder = both_encoders
    ids, offsets = encoder.encode(TokenizedTexts(pa.array(texts)), 2)
    expected = [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_shuffled_reads_with_32_bit_ids_and_corrupt_shard_detection(
    spark, tmp_path, tokenizer_file
):
    rows = make_edge_case_rows()
    folder = tmp_path / "dataset"
    docs = make_documents_df(spark, rows)
    records.write_records(
        docs, str(folder), tokenizer_file, 70_000, text_bytes_per_shard=10_000
    )
    expected = list(encode_sequentially(rows, tokenizer_file, 70_000))
    shuffled, same_seed, other_seed = (
        to_tuples(records.read_shuffled(spark, str(folder), s)) for s in (1, 1, 2)
    )
    assert shuffled == same_seed and shuffled not in (other_seed, expected)
    assert sorted(shuffled, key=lambda row: row[1]) == expected
    with pytest.raises(FileExistsError):
        records.write_records(docs, str(folder), tokenizer_file, 2)

    shard = min(folder.glob("*.rec"))
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="CorruptRecord"):
        records.read_records(spark, str(folder)).collect()


def test_failed_task_attempt_leaves_no_partial_shard(
    spark, tmp_path, tokenizer_file, monkeypatch
):
    def fail_on_first_attempt(*args):
        yield from pieces(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    monkeypatch.setattr(records, "pieces", fail_on_first_attempt)
    rows = make_edge_case_rows()
    folder = str(tmp_path / "dataset")
    records.write_records(make_documents_df(spark, rows), folder, tokenizer_file, 2)
    expected = Counter(encode_sequentially(rows, tokenizer_file))
    assert to_multiset(records.read_records(spark, folder)) == expected


def test_detects_corruption_and_truncation_at_every_byte():
    serialized = records.serialize_record(records.Record(7, np.array([1, 2], "<u2")))
    assert len(serialized) == 8 + 4 + 10 + 4 + 4 and serialized[:8] == (14).to_bytes(
        8, "little"
    )
    assert records.masked_checksum(b"") == bytes.fromhex("d8ea82a2")
    assert records.read_next_record(io.BytesIO(serialized)).ids.tolist() == [1, 2]
    for pos, byte in enumerate(serialized):
        for corrupted in (
            serialized[:pos],
            serialized[:pos] + bytes([byte ^ 1]) + serialized[pos + 1 :],
        ):
            with pytest.raises(records.CorruptRecord):
                records.read_next_record(io.BytesIO(corrupted))
