import zlib

import numpy as np
import pytest

from conferente.llm import queries
from conferente.llm.label_model import LabelModel
from conferente.llm.tables import LABELS_SCHEMA
from conferente.llm.toxicity import drop_toxic, fit_toxicity
from conferente.runtime.frames import literal_frame
from tests.llm.corpora import (
    TOXIC_WORDS,
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_toxic_text,
    write_data_folder,
    make_documents_df,
    read_stored_rows,
    to_tuples,
)


def test_label_model_recovers_accuracies_and_correlated_labeling_functions():
    rng = np.random.default_rng(0)
    toxic = rng.random(40_000) < 0.2
    rates = np.array([[0.02, 0.05, 0.01, 0.03, 0.3], [0.7, 0.6, 0.4, 0.5, 0.3]])
    votes = rng.random((len(toxic), 5)) < rates[toxic.astype(int)]
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(len(toxic)) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    initial_probs = 1 - 0.5 ** patterns[:, :4].sum(axis=1)
    model = LabelModel(patterns, counts, np.full(len(counts), np.nan), initial_probs)
    assert model.class_shares[1] == pytest.approx(0.2, abs=0.02)
    assert model.rates[:, :5] == pytest.approx(rates, abs=0.05)
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.accuracies[0] > 0.8 > 0.25 > model.accuracies[5]
    assert np.mean((model.posterior(votes) > 0.5) == toxic) > 0.93


def test_held_out_labels_do_not_leak_into_training(spark, like_a_cluster, tmp_path):
    text_gen = TextGenerator(6)
    true_labels = {i: int(i % 7 == 0) for i in range(1_500)}
    rows = [
        (i, make_toxic_text(text_gen, TOXIC_WORDS) if toxic else text_gen.text(60))
        for i, toxic in true_labels.items()
    ]
    duplicated_text = make_toxic_text(text_gen, TOXIC_WORDS, length=300)
    rows += [(i, f"{duplicated_text} {text_gen.text(2)}") for i in range(1_500, 2_000)]
    true_labels |= dict.fromkeys(range(1_500, 2_000), 1)
    held_out = {i for i in true_labels if zlib.crc32(str(i).encode()) % 5 == 0}
    labels = [
        (i, toxic ^ (i in held_out))
        for i, toxic in true_labels.items()
        if i % 2 or i in held_out
    ]
    labels += [(None, 1), (2, None), labels[1]]
    actual = to_tuples(
        queries.toxicity_scores(spark, write_data_folder(tmp_path, rows, labels))
    )
    assert {i for i, is_held_out, _, _ in actual if is_held_out} == held_out
    assert (
        np.mean(
            [
                predicted == true_labels[i]
                for i, _, _, predicted in actual
                if i in held_out
            ]
        )
        > 0.99
    )


def test_learns_toxic_words_outside_lexicons_without_labels(spark):
    text_gen = TextGenerator(7)
    toxic = [
        make_toxic_text(text_gen, ["idiot", "stupid", "vile", "crap"]) + " xurq!"
        for _ in range(100)
    ]
    texts = toxic + [text_gen.text(60) for _ in range(900)]
    model = fit_toxicity(
        make_documents_df(spark, enumerate(texts)),
        literal_frame(spark, [], LABELS_SCHEMA),
    )
    clean = [text_gen.text(50), text_gen.text(30_000), *EDGE_CASE_TEXTS]
    unseen_toxic = [
        "Xurq, xurq, XURQ and xurq.",
        f"{text_gen.text(5_000)} {' '.join(toxic[:3])}",
    ]
    docs = make_documents_df(spark, [(None, text) for text in clean + unseen_toxic])
    assert to_tuples(drop_toxic(docs, model)) == to_tuples(docs)[: len(clean)]


def test_every_row_gets_a_probability(spark, corpus):
    actual = to_tuples(queries.toxicity_scores(spark, corpus))
    assert sorted(str(row[0]) for row in actual) == sorted(
        str(i) for i, _ in read_stored_rows(corpus)
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for *_, score, predicted in actual
    )
