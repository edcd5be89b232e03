import random
import re

import pyarrow as pa
import pytest

from conferente.llm import decontamination, queries
from conferente.llm.decontamination import MatchConfig, drop_contaminated, with_leaks
from conferente.llm.tables import BENCHMARK_SCHEMA
from conferente.runtime.frames import literal_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents_df,
    read_stored_rows,
    to_tuples,
)


def normalized(text):
    return " ".join(re.findall(r"[^\W_]+", (text or "").casefold()))


def min_substring_edit_distance(probe, text):
    """Return the minimum edit distance from `probe` to any substring, using the full DP table."""
    costs = [0] * (len(text) + 1)
    for prefix_length, probe_char in enumerate(probe, 1):
        prev_costs, costs = costs, [prefix_length]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (probe_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return min(costs)


def find_expected_leaks(text, items, config):
    for item_id, item in enumerate(map(normalized, items)):
        last_start = max(len(item) - config.probe_length, 0)
        probes = [
            item[start : start + config.probe_length] for start in range(last_start + 1)
        ]
        edits = [
            min_substring_edit_distance(probe, normalized(text)) for probe in probes
        ]
        within_budget = [n for n in edits if n <= config.edit_budget(len(probes[0]))]
        if within_budget and len(item) >= config.min_length:
            yield {
                "item_id": item_id,
                "edits": min(within_budget),
                "coverage": len(within_budget) / len(probes),
            }


@pytest.mark.parametrize("seed", range(4))
def test_filtered_banded_search_matches_full_edit_distance(monkeypatch, seed):
    monkeypatch.setattr(decontamination, "_WORK_AT_ONCE", 200)
    rng = random.Random(seed)
    config = MatchConfig(24, 8, error_rate=0.2, q=3 + seed % 2)

    def random_text(max_length):
        return "".join(rng.choices("abcdé ", k=rng.randint(0, max_length)))

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 9)):
            pos = rng.randint(0, len(text))
            text = text[:pos] + random_text(2) + text[pos + rng.randint(0, 2) :]
        return text

    items = [random_text(50) for _ in range(8)] + ["a" * 30]
    texts = [
        random_text(20) + apply_random_edits(rng.choice(items)) + random_text(3)
        for _ in range(70)
    ]
    index = decontamination._ProbeIndex(
        pa.table({"item_id": range(9), "text": items}), config
    )
    actual = index.search(pa.array(texts)).to_pylist()
    actual = [sorted(leaks, key=lambda leak: leak["item_id"]) for leaks in actual]
    assert actual == [list(find_expected_leaks(text, items, config)) for text in texts]
    assert 10 < sum(map(bool, actual)) < 70


@pytest.mark.parametrize(
    ("length", "typos", "edits"),
    [(97, 0, [0]), (80, 0, [0]), (72, 0, [8]), (71, 0, []), (80, 8, [8]), (80, 9, [])],
)
def test_quote_detection_is_independent_of_offset(length, typos, edits):
    # The synthetic item is random letters; digits serve as typos and padding.
    item = "".join(random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=300))
    quotes = [item[start : start + length] for start in range(len(item) - length + 1)]
    for pos in range(7, 8 * typos, 8):
        quotes = [f"{quote[:pos]}0{quote[pos + 1 :]}" for quote in quotes]
    texts = [
        f"{'1' * (n % 13)}{quote}{'2' * (n % 5)}" for n, quote in enumerate(quotes)
    ]
    index = decontamination._ProbeIndex(
        pa.table({"item_id": [0], "text": [item]}), MatchConfig()
    )
    actual = index.search(pa.array(texts)).to_pylist()
    assert [[leak["edits"] for leak in leaks] for leaks in actual] == [edits] * len(
        texts
    )


@pytest.mark.parametrize("block_characters", [400, 10**6])
def test_detects_obfuscated_and_partial_leaks(spark, block_characters):
    text_gen = TextGenerator(3)
    items = [text_gen.text(40) for _ in range(4)]
    edge_case_items = [(0, items[0]), (7, None), (8, ""), (9, "one")]
    benchmark = literal_frame(
        spark, [*enumerate(items), *edge_case_items], BENCHMARK_SCHEMA
    )
    leaked = [
        (1, items[0]),
        (1, items[0]),
        (2, f"{text_gen.text(30_000)} {items[1].upper().replace(' ', '!!  ')}"),
        (3, f"{text_gen.text(9)} {items[2][70:200]} {text_gen.text(9)}"),
        (None, re.sub("(.{14}).", r"\1q", items[3])),
    ]
    short_fragments = [(4, items[0][:45]), (5, items[0][45:100])]
    docs = make_documents_df(
        spark, leaked + short_fragments + [(6, text) for text in EDGE_CASE_TEXTS]
    ).coalesce(1)
    actual = with_leaks(docs, benchmark, block_characters=block_characters)
    actual = to_tuples(
        actual.filter("size(leaks) > 0").select("document.doc_id", "leaks.item_id")
    )
    assert actual == [(1, [0]), (1, [0]), (2, [1]), (3, [2]), (None, [3])]
    assert (
        to_tuples(drop_contaminated(docs, benchmark)) == to_tuples(docs)[len(leaked) :]
    )


def test_flags_exactly_the_documents_containing_benchmark_items(spark, corpus):
    items = [
        normalized(text) for (text,) in read_stored_rows(corpus, "benchmark", ["text"])
    ]
    texts = [(doc_id, normalized(text)) for doc_id, text in read_stored_rows(corpus)]
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in texts]
    result = queries.benchmark_decontamination(spark, corpus).select(
        "doc_id", "contaminated"
    )
    assert sorted(to_tuples(result), key=str) == sorted(expected, key=str)
