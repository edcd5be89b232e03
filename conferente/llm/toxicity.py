"""A toxicity classifier trained by weak supervision.

1. Labelling functions (voters) based on lexicons and regexes vote on every text. Any available
   labels are used to mine additional lexicons.
2. A generative label model estimates the voters' accuracies and correlations from all the votes,
   and assigns each text a posterior label.
3. A logistic regression on term features is trained on the posterior labels of a sample. It
   generalizes to terms that no voter covers, and is the only model used for scoring.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, lit, pmod, xxhash64

from conferente.llm.adam import Adam
from conferente.llm.arrays import to_list_array
from conferente.llm.batches import chunked_udf, struct_array
from conferente.llm.label_model import LabelModel
from conferente.llm.lexicons import (
    MinedTerms,
    TermOccurrences,
    mine_terms,
    compute_example_weights,
)
from conferente.llm.voters import LEXICONS, Voters
from conferente.runtime.scratch import materialize

DEFAULT_THRESHOLD = 0.5
_FEATURES_SCHEMA = "array<struct<feature: long, value: double>>"
_TIER_EVIDENCE_THRESHOLDS = (4.0, 8.0, 12.0, 20.0)
_TOP_TIER = len(_TIER_EVIDENCE_THRESHOLDS)
_ITERATIONS, _RATE, _PENALTY = 400, 0.1, 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """The voters, their fitted label model, and the classifier's vocabulary and weights."""

    voters: Voters
    label_model: LabelModel
    vocabulary: "Vocabulary"
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic. Nulls are scored as empty texts."""
        return chunked_udf(
            partial(_predict_scores, self.vocabulary, self.weights), "double"
        )(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_size: int = 50_000,
    max_terms: int = 5_000,
) -> ToxicityModel:
    """Fit a toxicity model on `docs` and on `labels` (`doc_id`, `toxic`), which may be empty.

    The label model is fitted on all texts. Lexicons are mined from at most `sample_size` labelled
    ids, and the classifier is fitted on about `sample_size` texts and at most `max_terms` mined
    terms. Null labels are ignored, multiple labels for one id are averaged, and sampled rows are
    deduplicated.
    """
    mean_labels = (
        labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id").agg(avg("toxic"))
    )
    label_sample = mean_labels.orderBy(xxhash64("doc_id")).limit(sample_size)
    label_sample = materialize(label_sample.toDF("doc_id", "label"))
    texts = docs.select("doc_id", "text").join(
        broadcast(label_sample), "doc_id", "left"
    )
    grouped_by_id = texts.dropna(subset="label").groupBy("doc_id", "label")
    labelled = compute_example_weights(grouped_by_id.agg(F.min("text").alias("text")))
    voters = Voters.with_mined(mine_terms(labelled, max_terms))

    vote_mask = chunked_udf(voters.ballots, "long")("text").alias("ballot")
    # Safe to collect: at most three rows for each of the 2 ** 16 vote bitmasks.
    mask_counts = (
        texts.select(vote_mask, F.round("label").alias("label"))
        .groupBy("ballot", "label")
        .count()
    )
    mask_counts = mask_counts.toArrow().sort_by(
        [("ballot", "ascending"), ("label", "ascending")]
    )
    votes = voters.votes(mask_counts["ballot"].to_numpy())
    counts = mask_counts["count"].to_numpy()
    initial_probs = 1 - 0.3 ** votes[:, : len(voters.lexicons)].sum(axis=1)
    label_model = LabelModel(
        votes, counts, mask_counts["label"].to_numpy(), initial_probs
    )

    hash_bucket = pmod(xxhash64("doc_id", "text"), lit(max(int(counts.sum()), 1)))
    posterior = chunked_udf(
        partial(_predict_posteriors, voters, label_model), "double"
    )("text")
    sample = texts.filter(hash_bucket < sample_size).distinct()
    examples = compute_example_weights(
        sample.withColumn("label", coalesce("label", posterior))
    )
    vocabulary = Vocabulary(mine_terms(examples, max_terms))
    features = chunked_udf(vocabulary.features, _FEATURES_SCHEMA)(
        "text", "label", "weight"
    )
    training_data = examples.select(
        features.alias("features"), "label", "weight"
    ).toArrow()
    return ToxicityModel(
        voters, label_model, vocabulary, _fit_weights(training_data, vocabulary.size)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, preserving all columns."""
    return docs.filter(model.score(col("text")) < threshold)


class Vocabulary:
    """The classifier's features: log counts of each term, of each tier of terms, and of all words.

    Terms are binned into tiers by evidence, so rare terms share a weight with similar terms. The
    standard lexicons are in the top tier, and only top-tier terms get individual features.
    """

    def __init__(self, mined: MinedTerms):
        standard_terms = {term for terms in LEXICONS.values() for term in terms}
        missing_terms = sorted(standard_terms - set(mined.terms))
        counts = (
            np.pad(weights, (0, len(missing_terms)))
            for weights in (mined.toxic, mined.texts)
        )
        self._mined = MinedTerms(
            mined.terms + missing_terms, *counts, mined.toxic_share
        )
        self._is_standard = np.array(
            [term in standard_terms for term in self._mined.terms]
        )
        self._first_tier = len(self._mined.terms)
        # Feature layout: terms, tiers, text length, intercept.
        self.size = self._first_tier + _TOP_TIER + 3

    def features(self, texts: pa.Array, *labels_and_weights: pa.Array) -> pa.ListArray:
        """Return a sparse feature vector for each text.

        For training texts, pass labels and weights so that term evidence is computed leave-one-out.
        Otherwise the classifier would overfit to terms that match the label only by chance.
        """
        occurrences = TermOccurrences(texts)
        rows, terms = occurrences.hits(self._mined.terms)
        evidence = self._mined.evidence(
            terms, *(x.to_numpy()[rows] for x in labels_and_weights)
        )
        tiers = np.where(
            self._is_standard[terms],
            _TOP_TIER,
            np.digitize(evidence, _TIER_EVIDENCE_THRESHOLDS),
        )
        row_offsets = np.arange(len(texts) + 1) * self.size
        term_indices = (row_offsets[rows] + terms)[tiers == _TOP_TIER]
        hit_indices = np.append(
            term_indices, row_offsets[rows] + self._first_tier + tiers
        )
        flat_indices, counts = np.unique(hit_indices, return_counts=True)
        flat_indices = np.concatenate(
            [flat_indices, row_offsets[1:] - 2, row_offsets[1:] - 1]
        )
        values = np.append(
            np.log1p(np.append(counts, occurrences.n_words / 1000)), np.ones(len(texts))
        )
        order = np.argsort(flat_indices)
        entries = struct_array(
            feature=flat_indices[order] % self.size, value=values[order]
        )
        return to_list_array(entries, np.searchsorted(flat_indices[order], row_offsets))


def _predict_posteriors(
    voters: Voters, label_model: LabelModel, texts: pa.Array
) -> pa.Array:
    return pa.array(
        label_model.posterior(voters.votes(voters.ballots(texts).to_numpy()))
    )


class _SparseFeatureMatrix:
    """The output of `Vocabulary.features` as a sparse matrix in coordinate (COO) format."""

    def __init__(self, features: pa.ListArray):
        self._height = len(features)
        self._rows = pc.list_parent_indices(features).to_numpy()
        self._columns, self._values = (
            field.to_numpy() for field in features.flatten().flatten()
        )

    def probabilities(self, weights: np.ndarray) -> np.ndarray:
        logits = np.bincount(
            self._rows, weights[self._columns] * self._values, self._height
        )
        return np.exp(-np.logaddexp(0, -logits))

    def column_sums(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        return np.bincount(
            self._columns, row_weights[self._rows] * self._values, num_features
        )


def _predict_scores(
    vocabulary: Vocabulary, weights: np.ndarray, texts: pa.Array
) -> pa.Array:
    return pa.array(
        _SparseFeatureMatrix(vocabulary.features(texts)).probabilities(weights)
    )


def _fit_weights(training_data: pa.Table, num_features: int) -> np.ndarray:
    """Minimize the weighted cross-entropy against the soft labels, with L2 regularization."""
    matrix = _SparseFeatureMatrix(training_data["features"].combine_chunks())
    weights = np.zeros(num_features)
    labels = training_data["label"].to_numpy()
    example_weights = training_data["weight"].to_numpy()
    optimizer = Adam(weights, _RATE)
    for _ in range(_ITERATIONS):
        errors = example_weights * (matrix.probabilities(weights) - labels)
        optimizer.step(matrix.column_sums(errors, num_features) + _PENALTY * weights)
    return weights
