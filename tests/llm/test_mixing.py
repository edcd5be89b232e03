from collections import Counter
from itertools import cycle

import pytest

from conferente.llm import queries
from conferente.llm.mixing import (
    apply_mix_plan,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.llm.corpora import (
    WORD_PATTERN,
    TextGenerator,
    to_multiset,
    make_documents_df,
    read_stored_rows,
    to_tuples,
)


def count_words(text):
    return len(WORD_PATTERN.findall(text or ""))


def count_words_by_source(rows):
    totals = Counter()
    for _, text, source in rows:
        totals[source] += count_words(text)
    return totals


def compute_expected_targets(sizes):
    """Cap sources at three epochs and redistribute the remaining budget until all are in bounds."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = dict(zip(names, cycle((5, 2, 1)), strict=False)), {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            newly_capped := {
                n: 3 * sizes[n] for n, share in shares.items() if share > 3 * sizes[n]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.fixture(scope="module")
def skewed_rows():
    text_gen = TextGenerator(4)
    counts = {
        "Zed": 2,
        "hot": 300,
        "ä": 40,
        "b": 25,
        "c": 9,
        "～": 60,
        "😀": 1,
        None: 30,
    }
    sources = [source for source, count in counts.items() for _ in range(count)]
    rows = [
        (i, text_gen.text(text_gen.random.randint(1, 40)), s)
        for i, s in enumerate(sources)
    ]
    return rows + [
        (-1, None, "empty"),
        (-2, " ", "hot"),
        (None, text_gen.text(3_000), "hot"),
    ]


def test_sizes_and_targets_match_reference(spark, corpus):
    rows = read_stored_rows(corpus, columns=("doc_id", "text", "source"))
    sizes = count_words_by_source(rows)
    targets = compute_expected_targets(sizes)
    actual = to_tuples(queries.source_mix(spark, corpus))
    expected = Counter(
        (i, count_words(t), sizes[s], round(targets[s], 5)) for i, t, s in rows
    )
    assert Counter((*row[:3], round(row[3], 5)) for row in actual) == expected
    assert sum(row[4] for row in actual) == pytest.approx(
        sizes.total(), abs=len(sizes) / 2
    )
    assert all(0 <= taken <= 3 * size for _, size, _, _, taken in actual)


def test_each_source_gets_exactly_its_budget(spark, like_a_cluster, skewed_rows):
    docs = make_documents_df(spark, skewed_rows)
    plan = plan_mix(docs, round_robin_weights((5, 2, 1)))
    assert to_multiset(plan.drop("document")) == to_multiset(
        plan_mix(docs.repartition(3), round_robin_weights((5, 2, 1))).drop("document")
    )
    mixed = apply_mix_plan(plan)
    assert mixed.dtypes == docs.dtypes
    assert mixed.filter("n_chars != length(text)").isEmpty()
    rows = to_tuples(mixed.select("doc_id", "text", "source"))
    budgets = {
        name: round(x)
        for name, x in compute_expected_targets(
            count_words_by_source(skewed_rows)
        ).items()
    }
    assert count_words_by_source(rows) == Counter(budgets)
    originals = {doc_id: text for doc_id, text, _ in skewed_rows}
    assert all(originals[doc_id].startswith(text) for doc_id, text, _ in rows)
    assert (
        max(
            Counter(source for i, text, source in rows if text != originals[i]).values()
        )
        == 1
    )
    assert max(Counter(doc_id for doc_id, _, _ in rows).values()) == 3


def test_named_weights_with_oversized_budget_are_capped_at_max_epochs(spark):
    docs = make_documents_df(
        spark, [(1, "a b", "x"), (2, "c d e", "y"), (3, "f", None)]
    )
    plan = plan_mix(docs, weights_by_name({"x": 1, "y": 9}), share=10, max_epochs=2)
    assert dict(to_tuples(plan.select("document.doc_id", "taken"))) == {
        1: 4,
        2: 6,
        3: 0,
    }


def test_duplicate_rows_are_truncated_equally(spark):
    docs = make_documents_df(spark, [(1, " a\tb  c d", "x")] * 3)
    mixed = apply_mix_plan(plan_mix(docs, round_robin_weights([1]), share=0.5))
    assert to_tuples(mixed.select("text")) == [(" a\tb",)] * 3
