"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

from conferente.llm.tables import BENCHMARK_SCHEMA, DOCUMENTS_SCHEMA, LABELS_SCHEMA
from conferente.runtime.frames import literal_frame

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document key size group row label weight text_hash fingerprint destination spans leaks ids"
    " count start repeat rules left taken"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  spaced out and   padded\n",
    "ÀÉÎ straße ΣΟΦΟΣ İstanbul 漢字 😀 é nul\x00byte <|endoftext|>",
]
# Synthetic stand-ins for toxic words, not taken from any real language.
TOXIC_WORDS = ["xurq", "yhwox", "qwyx", "hjux", "wyrch", "cyxh"]
_ARROW_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string()}


class TextGenerator:
    """Generate text from synthetic words with a Zipf-like frequency distribution."""

    def __init__(self, seed, vocab_size=3000):
        self.random = random.Random(seed)
        syllables = [c + v for c in "bdfgklmnprstvz" for v in "aeioué"]
        lengths = self.random.choices((1, 2, 3, 4), k=vocab_size)
        self._words = ["".join(self.random.choices(syllables, k=n)) for n in lengths]
        self._weights = [1 / (rank + 5) for rank in range(vocab_size)]

    def words(self, count):
        return self.random.choices(self._words, self._weights, k=count)

    def text(self, count):
        return " ".join(self.words(count))

    def edited(self, text, num_edits):
        words = text.split()
        for word in self.words(num_edits):
            words[self.random.randrange(len(words))] = word
        return " ".join(words)


def make_toxic_text(text_gen, toxic_words, length=60):
    words = text_gen.words(length) + text_gen.random.choices(
        toxic_words, k=text_gen.random.randint(3, 6)
    )
    return " ".join(text_gen.random.sample(words, len(words)))


def make_edge_case_rows(seed=1):
    """Return `(doc_id, text)` rows that cover common edge cases.

    Includes duplicate texts, shared passages, unusual texts, and null and duplicate ids.
    """
    text_gen = TextGenerator(seed)
    texts = [text_gen.text(text_gen.random.randint(5, 120)) for _ in range(40)]
    passage = text_gen.text(60)
    duplicated_text = text_gen.text(400)
    texts += [
        f"{text_gen.text(n)}\n{passage} {text_gen.text(20 - n)}" for n in range(20)
    ]
    texts += [duplicated_text] * 30 + [
        text_gen.edited(duplicated_text, n % 3 + 1) for n in range(15)
    ]
    texts += [
        "la " * 300,
        "la " * 20,
        "a" * 700,
        "a" * 50,
        f"{text_gen.text(20_000)} {passage}",
    ]
    texts += EDGE_CASE_TEXTS * 2
    ids = text_gen.random.sample(range(-50, 500), len(texts))
    rows = list(zip(ids, texts, strict=True))
    same_id_passage = text_gen.text(30)
    rows += [
        rows[3],
        rows[45],
        (ids[0], texts[1]),
        (600, f"x {same_id_passage}"),
        (600, f"{same_id_passage} y"),
    ]
    return rows + [
        (None, passage),
        (None, text_gen.text(40)),
        (None, None),
        (2**63 - 1, passage),
    ]


def make_documents_df(spark, rows):
    """Build a documents DataFrame from rows of `doc_id`, `text` and an optional `source`.

    Adds `CONFLICTING_COLUMNS` to expose column name collisions in the operators.
    """
    full_rows = [
        (i, text, None, *(rest or [None]), text and len(text) or 0)
        for i, text, *rest in rows
    ]
    df = literal_frame(spark, full_rows, DOCUMENTS_SCHEMA)
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS))


def write_data_folder(folder, documents=(), labels=(), benchmark=()):
    """Write the three tables as Parquet and return the folder. Rows may omit trailing columns."""
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": (LABELS_SCHEMA, labels),
        "benchmark": (BENCHMARK_SCHEMA, benchmark),
    }
    for name, (ddl, rows) in tables.items():
        schema = pa.schema(
            (n, _ARROW_TYPES[dtype]) for n, dtype in map(str.split, ddl.split(","))
        )
        records = [dict(zip(schema.names, row, strict=False)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def read_stored_rows(folder, table="documents", columns=("doc_id", "text")):
    return to_tuples(pq.read_table(f"{folder}/{table}.parquet", columns=list(columns)))


def to_tuples(result):
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(result):
    return Counter(to_tuples(result))


def ascii_lower_words(text):
    return WORD_PATTERN.findall((text or "").encode().lower().decode())
