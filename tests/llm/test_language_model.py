import math
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql.functions import col

from conferente.llm import queries
from conferente.llm.attention import Architecture, AttentionNetwork, init_weights
from conferente.llm.language_model import (
    LanguageModel,
    TrainingConfig,
    score_documents,
    train,
)
from conferente.llm.word_counts import WordCounts
from conferente.llm.words import TokenizedTexts
from conferente.runtime.frames import literal_frame
from tests.llm.corpora import (
    TextGenerator,
    ascii_lower_words,
    make_edge_case_rows,
    make_documents_df,
    read_stored_rows,
    to_tuples,
)

TINY_ARCHITECTURE = Architecture(
    context=6, overlap=2, embeddings=7, width=4, hidden=5, classes=3
)
ID_TYPE = np.dtype("<u2")


def random_weights(architecture):
    size = len(init_weights(architecture, np.ones(architecture.classes), 0))
    return np.random.default_rng(0).normal(0, 0.5, size)


def pack_sequences(sequences):
    return pa.array([np.array(ids, ID_TYPE).tobytes() for ids in sequences])


def compute_unigram_scores(texts, train_texts):
    counts = Counter(
        token for text in train_texts for token in [*ascii_lower_words(text), None]
    )
    total = counts.total() + len(counts) + 1
    for text in texts:
        token_counts = [counts[token] for token in [*ascii_lower_words(text), None]]
        score = sum(math.log10((count + 1) / total) for count in token_counts)
        yield len(token_counts), sum(map(bool, token_counts)), counts.total(), round(
            score, 4
        )


def test_word_counts_and_unigram_scores_match_reference(spark, corpus):
    rows = read_stored_rows(corpus)
    folds = [
        (i, i is not None and zlib.crc32(str(i).encode()) % 7 == 2) for i, _ in rows
    ]
    train_texts = [
        text
        for (_, text), (_, held_out) in zip(rows, folds, strict=True)
        if not held_out
    ]
    scores = compute_unigram_scores([text for _, text in rows], train_texts)
    expected = Counter(fold + score for fold, score in zip(folds, scores, strict=True))
    actual = to_tuples(queries.lm_scores(spark, corpus))
    assert Counter((*row[:5], round(row[5], 4)) for row in actual) == expected
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_rare_and_frequent_word_scores_match_reference(spark, like_a_cluster):
    texts = [text for _, text in make_edge_case_rows()]
    docs = make_documents_df(spark, enumerate(texts))
    counts = WordCounts(docs.filter("doc_id % 2 = 0"), frequent_words=300)
    frequent = counts.frequent()
    assert 100 < len(frequent.words) <= 300
    words = frequent.look_up(TokenizedTexts(pc.ascii_lower(texts)))
    words_df = spark.createDataFrame(
        pa.table({"row": range(len(texts)), "words": words})
    )
    actual = sorted(to_tuples(counts.scores(words_df)))
    expected = [(*row[:2], row[3]) for row in compute_unigram_scores(texts, texts[::2])]
    assert [(*row[1:3], round(row[3], 4)) for row in actual] == expected


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    network = AttentionNetwork(TINY_ARCHITECTURE, random_weights(TINY_ARCHITECTURE))
    inputs = rng.integers(7, size=(4, 6))
    targets = rng.integers(3, size=(4, 6))
    loss_mask = rng.random((4, 6)) < 0.7

    def loss(delta):
        perturbed = AttentionNetwork(TINY_ARCHITECTURE, network.weights + delta)
        return -perturbed.log_probabilities(inputs, targets, loss_mask).mean()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6
        for step in 1e-6 * np.eye(len(network.weights))
    ]
    assert network.gradient(inputs, targets, loss_mask) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_attention_is_causal():
    inputs = np.array([[1, 2, 3, 4, 5, 6], [1, 2, 3, 0, 5, 6]])
    scores = AttentionNetwork(
        TINY_ARCHITECTURE, random_weights(TINY_ARCHITECTURE)
    ).log_probabilities(inputs, inputs * 0, inputs >= 0)
    assert np.isclose(scores[:6], scores[6:]).tolist() == [True] * 3 + [False] * 3


@pytest.mark.parametrize("length", [0, 1, 5, 6, 7, 9, 10, 11, 23])
def test_tokens_are_scored_once_and_next_token_probabilities_sum_to_one(length):
    rng = np.random.default_rng(length)
    model = LanguageModel(np.arange(10.0), ID_TYPE, TINY_ARCHITECTURE)
    model.weights = random_weights(TINY_ARCHITECTURE)
    train_batch = pa.record_batch({"ids": pack_sequences([rng.integers(10, size=99)])})
    model.learn_pairs(
        *(
            column.to_numpy()
            for column in next(model.count_pairs([train_batch])).columns
        )
    )
    prefix = rng.integers(9, size=length).tolist()
    scores = model.log_probabilities(
        pack_sequences([*([*prefix, n] for n in range(10)), prefix])
    )
    *extended_scores, prefix_score = scores.to_numpy()
    assert sum(
        10 ** (score - prefix_score) for score in extended_scores
    ) == pytest.approx(1, abs=1e-5)


def test_training_learns_dependencies_beyond_bigrams(spark):
    """Each token repeats the one three positions earlier, which a bigram model cannot capture."""
    rng = np.random.default_rng(2)
    ids = pack_sequences(
        [*np.tile(rng.integers(8, size=3), 10), 8] for _ in range(6_000)
    )
    examples = literal_frame(
        spark, [(row,) for row in ids[500:].to_pylist()], "ids binary"
    )
    architecture = Architecture(embeddings=10, classes=9)
    model = train(
        examples.coalesce(2),
        8,
        ID_TYPE,
        architecture,
        TrainingConfig(windows_per_step=4),
    )
    perplexity = 10 ** -(model.log_probabilities(ids[:500]).to_numpy().mean() / 31)
    assert perplexity < 2.5


def test_seen_bigrams_of_rare_tokens_score_higher_than_unseen():
    """All four ids share the last embedding and a class, so only bigram counts distinguish them."""
    model = LanguageModel(np.array([5.0] * 4 + [50.0] * 6), ID_TYPE, TINY_ARCHITECTURE)
    train_batch = pa.record_batch({"ids": pack_sequences([[0, 1, 9], [2, 3, 9]] * 5)})
    model.learn_pairs(
        *(
            column.to_numpy()
            for column in next(model.count_pairs([train_batch])).columns
        )
    )
    scores = model.log_probabilities(
        pack_sequences([[0, 1], [2, 3], [0, 3], [2, 1]])
    ).to_numpy()
    assert min(scores[:2]) > max(scores[2:]) + 1


@pytest.mark.parametrize("common_pairs", [0, 150, 10**6])
def test_scores_include_both_in_memory_and_joined_bigrams(spark, common_pairs):
    rng, end_id = np.random.default_rng(3), 19
    sequences = [
        [*(rng.zipf(1.3, size=n % 30) % end_id).tolist(), end_id] for n in range(80)
    ]
    ids = pack_sequences(sequences)
    sequences_df = literal_frame(
        spark, list(enumerate(ids.to_pylist())), "row long, ids binary"
    )
    examples = sequences_df.filter("row < 60").select("ids")
    model = train(
        examples,
        end_id,
        ID_TYPE,
        TINY_ARCHITECTURE,
        TrainingConfig(phases=1),
        common_pairs,
    )

    base_model = LanguageModel(
        np.bincount(np.concatenate(sequences[:60])), ID_TYPE, TINY_ARCHITECTURE
    )
    base_model.weights = model.weights
    _, classes, shares = model.vocabulary().to_pydict().values()
    bigram_counts = Counter(
        pair for sequence in sequences[:60] for pair in pairwise([end_id, *sequence])
    )
    class_counts = Counter((a, classes[b]) for a, b in bigram_counts.elements())

    def bigram_adjustment(a, b):
        return math.log10(
            (bigram_counts[a, b] / shares[b] + 2) / (class_counts[a, classes[b]] + 2)
        )

    adjustments = [
        sum(bigram_adjustment(*pair) for pair in pairwise([end_id, *sequence]))
        for sequence in sequences
    ]
    expected = base_model.log_probabilities(ids).to_numpy() + adjustments
    actual = [score for _, score in sorted(to_tuples(model.scores(sequences_df)))]
    assert actual == pytest.approx(expected, abs=1e-4)


def test_held_out_text_scores_higher_than_noise(spark, tokenizer_file):
    text_gen = TextGenerator(5)
    rows = [(i, text_gen.text(200)) for i in range(300)]
    # Generate synthetic noise by shuffling the characters of each text.
    rows += [(-i - 1, "".join(text_gen.random.sample(t, len(t)))) for i, t in rows[:20]]
    scores = score_documents(
        make_documents_df(spark, rows), col("doc_id") < 20, tokenizer_file
    )
    per_subword = dict(
        to_tuples(scores.filter("held_out").selectExpr("doc_id", "score / n_subwords"))
    )
    assert (
        min(per_subword[i] for i in range(20))
        > max(per_subword[-i - 1] for i in range(20)) + 1
    )
