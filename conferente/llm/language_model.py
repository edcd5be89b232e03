"""Score texts with a causal self-attention model over subword ids, trained on the corpus itself.

A full-vocabulary softmax would cost a hundred times as much as the rest of this small network, so
tokens are binned into equal-frequency classes (Mikolov et al., 2011). The network predicts the
next token's class, and the token's probability within that class is estimated from bigram counts.
All bigrams are counted. Bigrams of two frequent tokens are looked up in a dense table, the most
common of the rest in a bounded in-memory array, and all others through a join.

Training runs for a single epoch, split into a few phases. In each phase, every task continues from
the current weights on its own partition of the texts, and Spark averages the resulting weights.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    length,
    lit,
    log10,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from conferente.llm.adam import Adam
from conferente.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_segment_ids,
    concat_ranges,
    segment_sum,
)
from conferente.llm.attention import Architecture, AttentionNetwork, init_weights
from conferente.llm.batches import broadcast, pieces, chunked_udf, struct_array
from conferente.llm.subwords import Encoder
from conferente.llm.tables import (
    compute_num_chunks,
    compute_num_tasks,
    materialize_with_metrics,
)
from conferente.llm.word_counts import LOOKUP_SCHEMA, FrequentWords, WordCounts
from conferente.llm.words import TokenizedTexts

# Maximum number of bigrams containing a rare token to keep in memory.
MAX_COMMON_PAIRS = 500_000
_BYTES_PER_CHUNK = 8 * 2**20
_PAIRS_PER_BATCH = 2**21
_CACHE_CHUNK_BYTES = 2**17
_WINDOWS_PER_BATCH = 100
_COUNTS_SCHEMA = "id long, count long"
# Approximate bounds on tokens per task and phase. Smaller tasks take too few steps to make progress.
_FEWEST_TOKENS, _MOST_TOKENS = 2**19, 2**26
# Additive smoothing, so that tokens unseen in training still have a nonzero probability.
_PSEUDO_COUNT = 0.1
# Weight of the prior (a token's unigram probability within its class), in bigram observations.
_PRIOR_PAIRS = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. After each phase, weights are averaged and the `rate` decays."""

    phases: int = 4
    rate: float = 0.02
    windows_per_step: int = 100
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_file: str,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score the full text of every row.

    Returns `doc_id`, `held_out`, the word counts and `base_score` from `WordCounts`, `score` (the
    model's log10 probability of the text and its end token) and `n_subwords` (the number of tokens
    scored). ASCII letters are lowercased, null texts are treated as empty, and duplicate rows count
    separately. Without training data, the distribution over ids is uniform.
    """
    input_df = docs.select(
        "doc_id", coalesce(held_out, lit(False)).alias("held_out"), "text"
    )
    word_counts = WordCounts(input_df.filter(~input_df.held_out))
    encoder = Encoder(tokenizer_file)
    end_id = encoder.vocabulary_size
    encode_args_bc = broadcast(docs.sparkSession, (encoder, word_counts.frequent()))
    encode_udf = chunked_udf(
        lambda texts: _encode(texts, *encode_args_bc.value),
        f"ids binary, words struct<{LOOKUP_SCHEMA}>",
        _BYTES_PER_CHUNK,
    )
    encoded_df, _ = materialize_with_metrics(
        input_df.withColumn("encoded", encode_udf("text"))
        .select("doc_id", "held_out", "encoded.*")
        .withColumn("row", monotonically_increasing_id())
    )
    train_df = encoded_df.filter(~encoded_df.held_out).select("ids")
    model = train(train_df, end_id, encoder.id_type(end_id), architecture, training)
    n_subwords = (
        (length("ids") / model.id_type.itemsize).cast("long").alias("n_subwords")
    )
    scores_df = model.scores(
        encoded_df.select("row", "doc_id", "held_out", "ids", n_subwords)
    )
    return scores_df.join(word_counts.scores(encoded_df), "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(word_counts.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "n_subwords",
    )


class LanguageModel:
    """Network weights, plus each token's embedding index, class and within-class probability.

    A sequence is stored as the raw bytes of its ids. It ends with the largest id, which also serves
    as the start token. A bigram (pair) is encoded as one integer: the frequency rank of its first
    token times `stride`, plus the rank of its second. Indices past the last rank represent classes.
    """

    def __init__(
        self,
        counts: np.ndarray,
        id_type: np.dtype,
        architecture: Architecture,
        seed: int = 0,
    ):
        self.id_type = id_type
        self.architecture = architecture
        unigram_probs = (counts + _PSEUDO_COUNT) / (counts + _PSEUDO_COUNT).sum()
        ids_by_frequency = np.argsort(-counts, kind="stable")
        ranks = np.argsort(ids_by_frequency)
        self._ranks = ranks.astype(np.int32)
        self.stride = len(counts) + architecture.classes
        self._classes_by_rank = _assign_equal_mass_bins(
            unigram_probs[ids_by_frequency], architecture.classes
        )
        self._classes = self._classes_by_rank[ranks].astype(np.int32)
        class_probs = np.bincount(self._classes, unigram_probs)
        self._shares = (unigram_probs / class_probs[self._classes]).astype(np.float32)
        self.learn_pairs(*np.empty((2, 0), np.int64))
        self.weights = init_weights(architecture, class_probs, seed)

    def __getstate__(self) -> dict:
        """Exclude the DataFrame of joined bigrams when the model is serialized for tasks."""
        return self.__dict__ | {"_joined_pairs": None}

    def vocabulary(self) -> pa.Table:
        """Return each token's `rank`, `class` and within-class unigram probability (`share`)."""
        return pa.table(
            {"rank": self._ranks, "class": self._classes, "share": self._shares}
        )

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield partial bigram counts, with each bigram encoded as a single `id`."""
        size = self.architecture.embeddings
        empty = np.empty(0, np.int64)
        dense_counts = np.zeros((size, size), np.int64)
        rare_buffer = [empty]
        n_buffered = 0
        for chunk in pieces(batches, "ids", _CACHE_CHUNK_BYTES):
            prev_ranks, ranks = self._ranked_pairs(*self._tokens(chunk["ids"]))
            np.add.at(dense_counts.ravel(), self._cells(prev_ranks, ranks), 1)
            rare_buffer.append(self._rare_pairs(prev_ranks, ranks)[1])
            if (n_buffered := n_buffered + len(rare_buffer[-1])) >= _PAIRS_PER_BATCH:
                pairs, counts = np.unique(
                    np.concatenate(rare_buffer), return_counts=True
                )
                yield pa.record_batch({"id": pairs, "count": counts})
                rare_buffer, n_buffered = [empty], 0
        pairs, counts = np.unique(np.concatenate(rare_buffer), return_counts=True)
        prev_ranks, ranks = np.nonzero(dense_counts[:-1, :-1])
        pairs = np.append(pairs, prev_ranks * self.stride + ranks)
        yield pa.record_batch(
            {"id": pairs, "count": np.append(counts, dense_counts[prev_ranks, ranks])}
        )

    def learn_pairs(
        self, pairs: np.ndarray, counts: np.ndarray, joined: DataFrame | None = None
    ) -> None:
        """Store the aggregated counts from `count_pairs`.

        Some bigrams may instead be aggregated by their second token's class. `joined` then holds
        the `id` of each such bigram and its `gain` in log10 probability over an unseen bigram.
        """
        order = np.argsort(pairs)
        self._pairs, self._pair_counts = pairs[order], counts[order].astype(np.float32)
        self._joined_pairs = joined

    @cached_property
    def _pair_tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Dense counts of the frequent tokens and classes following each token, built in tasks."""
        architecture = self.architecture
        prev_ranks, ranks = np.divmod(self._pairs, self.stride)
        is_dense = np.maximum(prev_ranks, ranks) < min(
            architecture.embeddings - 1, len(self._ranks)
        )
        token_counts = np.zeros(
            (architecture.embeddings, architecture.embeddings), np.float32
        )
        token_counts[prev_ranks[is_dense], ranks[is_dense]] = self._pair_counts[
            is_dense
        ]
        class_lookup = np.append(self._classes_by_rank, np.arange(architecture.classes))
        flat_indices = prev_ranks * architecture.classes + class_lookup[ranks]
        class_counts = np.bincount(
            flat_indices, self._pair_counts, len(self._ranks) * architecture.classes
        )
        return token_counts, class_counts.astype(np.float32)

    def scores(self, sequences: DataFrame) -> DataFrame:
        """Replace `ids` with their log10 probability, `score`. Requires a unique `row` column."""
        score_udf = chunked_udf(self.log_probabilities, "double", _CACHE_CHUNK_BYTES)
        scored_df = sequences.withColumn("score", score_udf("ids")).drop("ids")
        if self._joined_pairs is None:
            return scored_df
        missing_pairs_udf = chunked_udf(
            self._missing_pairs, "array<long>", _CACHE_CHUNK_BYTES
        )
        gains_df = (
            sequences.select("row", explode(missing_pairs_udf("ids")).alias("id"))
            .join(self._joined_pairs, "id")
            .groupBy("row")
            .agg(F.sum("gain").alias("gain"))
        )
        scored_df = scored_df.join(gains_df, "row", "left")
        return scored_df.withColumn("score", col("score") + zeroifnull("gain")).drop(
            "gain"
        )

    def log_probabilities(self, sequences: pa.Array) -> pa.Array:
        """Return each sequence's log10 probability, scoring each token once in sliding windows.

        Excludes the gains of the joined bigrams, which `scores` adds afterwards.
        """
        network = AttentionNetwork(self.architecture, self.weights)
        tokens, offsets = self._tokens(sequences)
        windows = self._windows(
            tokens, offsets, self.architecture.overlap, _WINDOWS_PER_BATCH
        )
        log_probs = np.concatenate(
            [network.log_probabilities(*batch) for batch in windows]
        )
        log_probs += np.log(self._share_of_class(tokens, offsets))
        return pa.array(segment_sum(log_probs, offsets, np.float64) / np.log(10))

    def train_on(
        self,
        learning_rate: float,
        training: TrainingConfig,
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Train for one pass over a partition and yield the updated weights and the step count."""
        network = AttentionNetwork(self.architecture, self.weights.copy())
        optimizer = Adam(network.weights, learning_rate)
        rng = np.random.default_rng(training.seed)
        for chunk in pieces(batches, "ids", _BYTES_PER_CHUNK):
            tokens, offsets = self._tokens(chunk["ids"])
            for batch in self._windows(
                tokens, offsets, 0, training.windows_per_step, rng
            ):
                optimizer.step(network.gradient(*batch))
        if optimizer.steps:
            indices = np.arange(len(network.weights))
            steps = np.full(len(indices), optimizer.steps)
            yield pa.record_batch(
                {"place": indices, "weight": network.weights, "steps": steps}
            )

    def _tokens(self, sequences: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = to_byte_buffer(sequences)
        return data.view(self.id_type), offsets // self.id_type.itemsize

    def _ranked_pairs(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the frequency ranks of the previous and current token at each position."""
        ranks = self._ranks.take(tokens)
        prev_ranks = np.roll(ranks, 1)
        prev_ranks[offsets[offsets < len(tokens)]] = self._ranks[-1]
        return prev_ranks, ranks

    def _inputs(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the embedding index of the previous token at each position."""
        return np.minimum(
            self._ranked_pairs(tokens, offsets)[0], self.architecture.embeddings - 1
        )

    def _cells(self, prev_ranks: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Return flat dense-table indices. Rare tokens map to the empty last row or column."""
        size = self.architecture.embeddings
        return np.minimum(prev_ranks, size - 1) * size + np.minimum(ranks, size - 1)

    def _rare_pairs(
        self, prev_ranks: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of the bigrams that contain a rare token."""
        positions = np.flatnonzero(
            np.maximum(prev_ranks, ranks) >= self.architecture.embeddings - 1
        )
        return (
            positions,
            prev_ranks[positions].astype(np.int64) * self.stride + ranks[positions],
        )

    def _held_counts(self, pairs: np.ndarray) -> np.ndarray:
        """Look up each bigram's count, returning zero for bigrams that aren't in memory."""
        if not len(self._pairs):
            return np.zeros(len(pairs), np.float32)
        indices = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return self._pair_counts[indices] * (self._pairs[indices] == pairs)

    def _missing_pairs(self, sequences: pa.Array) -> pa.Array:
        """Return each sequence's rare bigrams that aren't in memory and need the join."""
        tokens, offsets = self._tokens(sequences)
        positions, pairs = self._rare_pairs(*self._ranked_pairs(tokens, offsets))
        is_missing = self._held_counts(pairs) == 0
        return to_list_array(
            pairs[is_missing], np.searchsorted(positions[is_missing], offsets)
        )

    def _share_of_class(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        architecture, (token_table, class_table) = self.architecture, self._pair_tables
        prev_ranks, ranks = self._ranked_pairs(tokens, offsets)
        pair_counts = token_table.take(self._cells(prev_ranks, ranks))
        positions, rare_pairs = self._rare_pairs(prev_ranks, ranks)
        pair_counts[positions] = self._held_counts(rare_pairs)
        class_counts = class_table.take(
            prev_ranks * architecture.classes + self._classes.take(tokens)
        )
        return (pair_counts + _PRIOR_PAIRS * self._shares.take(tokens)) / (
            class_counts + _PRIOR_PAIRS
        )

    def _windows(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        overlap: int,
        batch_size: int,
        rng: np.random.Generator | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of windows as (inputs, targets, loss mask).

        A target is masked out if it overlaps the previous window or lies past the end of the
        sequence. The causal mask keeps positions past the end from affecting the unmasked ones.
        """
        context = self.architecture.context
        inputs, targets = (
            sliding_window_view(np.pad(values, (0, context)), context)
            for values in (self._inputs(tokens, offsets), self._classes.take(tokens))
        )
        lengths = np.diff(offsets)
        n_windows = 1 - np.minimum(context - lengths, 0) // (context - overlap)
        rows = lengths_to_segment_ids(n_windows)
        window_offsets = concat_ranges(0, n_windows) * (context - overlap)
        mask_start = overlap * (window_offsets > 0)
        mask_stop = np.minimum(lengths[rows] - window_offsets, context)
        prefix_masks = np.tri(context + 1, context, -1, bool)
        starts = offsets[rows] + window_offsets
        loss_mask = prefix_masks.take(mask_stop, axis=0) & ~prefix_masks.take(
            mask_start, axis=0
        )
        order = np.arange(len(rows)) if rng is None else rng.permutation(len(rows))
        for batch in np.split(order, range(batch_size, len(order), batch_size)):
            yield inputs[starts[batch]], targets[starts[batch]], loss_mask[batch]


def train(
    examples: DataFrame,
    end_id: int,
    id_type: np.dtype,
    architecture: Architecture = Architecture(),
    training: TrainingConfig = TrainingConfig(),
    max_common_pairs: int = MAX_COMMON_PAIRS,
) -> LanguageModel:
    """Train a model on the `ids` column. Only counts and weights are collected to the driver."""
    partial_counts_df = examples.mapInArrow(
        partial(_count_ids, end_id + 1, id_type), _COUNTS_SCHEMA
    )
    counts = np.bincount(
        *_collect_as_numpy(_sum_counts_by_id(partial_counts_df)), end_id + 1
    )
    model = LanguageModel(counts, id_type, architecture, training.seed)
    tokens_per_phase = int(counts.sum()) // training.phases
    n_tasks = min(
        compute_num_tasks(examples, tokens_per_phase, _MOST_TOKENS),
        compute_num_chunks(tokens_per_phase, _FEWEST_TOKENS),
    )
    for phase in range(training.phases):
        train_partition = partial(
            model.train_on, training.rate * (1 - phase / training.phases), training
        )
        averaged_weights = (
            examples.filter(pmod(xxhash64("ids"), training.phases) == phase)
            .coalesce(n_tasks)
            .mapInArrow(train_partition, "place long, weight float, steps long")
            .groupBy("place")
            .agg(expr("sum(weight * steps) / sum(steps) AS weight"))
            .toArrow()
        )
        model.weights[averaged_weights["place"].to_numpy()] = averaged_weights["weight"]
    _fit_pair_counts(model, examples, max_common_pairs)
    return model


def _fit_pair_counts(
    model: LanguageModel, examples: DataFrame, max_common_pairs: int
) -> None:
    """Count all bigrams, loading those that fit into memory and keeping the rest as a DataFrame."""
    rank = col("id") % model.stride
    prev_rank = expr(f"id div {model.stride}")
    is_rare = greatest(prev_rank, rank) >= model.architecture.embeddings - 1
    pairs_df, metrics = materialize_with_metrics(
        _sum_counts_by_id(examples.mapInArrow(model.count_pairs, _COUNTS_SCHEMA)),
        rare=F.sum(when(is_rare, col("count"))),
        distinct_rare=count_if(is_rare),
    )
    if metrics["distinct_rare"] <= max_common_pairs:
        model.learn_pairs(*_collect_as_numpy(pairs_df))
        return
    keep_in_memory = ~is_rare | (col("count") / metrics["rare"] * max_common_pairs >= 1)
    vocabulary_df = examples.sparkSession.createDataFrame(model.vocabulary())
    overflow_df = pairs_df.filter(~keep_in_memory).join(
        F.broadcast(vocabulary_df), rank == col("rank")
    )
    class_pair_id = (
        (prev_rank + 1) * model.stride - model.architecture.classes + col("class")
    )
    class_counts_df = _sum_counts_by_id(
        overflow_df.select(class_pair_id.alias("id"), "count")
    )
    gain = log10(1 + col("count") / (_PRIOR_PAIRS * col("share"))).alias("gain")
    in_memory_counts = _collect_as_numpy(
        pairs_df.filter(keep_in_memory).unionByName(class_counts_df)
    )
    model.learn_pairs(*in_memory_counts, joined=overflow_df.select("id", gain))


def _sum_counts_by_id(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("id").agg(F.sum("count").alias("count"))


def _collect_as_numpy(df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in df.toArrow().columns]


def _encode(
    texts: pa.Array, encoder: Encoder, frequent_words: FrequentWords
) -> pa.Array:
    lowercased = TokenizedTexts(pc.ascii_lower(texts))
    ids = to_binary_array(*encoder.encode(lowercased, end_id=encoder.vocabulary_size))
    return struct_array(ids=ids, words=frequent_words.look_up(lowercased))


def _count_ids(
    n_ids: int, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_ids, np.int64)
    for chunk in pieces(batches, "ids", _CACHE_CHUNK_BYTES):
        counts += np.bincount(
            to_byte_buffer(chunk["ids"])[0].view(id_type), minlength=n_ids
        )
    yield _to_sparse_batch(counts)


def _to_sparse_batch(counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _assign_equal_mass_bins(probs: np.ndarray, n_bins: int) -> np.ndarray:
    """Bin probabilities sorted in descending order, splitting the remaining mass evenly each time."""
    cumulative = np.append(0, np.cumsum(probs))
    boundaries = [0]
    for remaining_bins in range(n_bins, 1, -1):
        assigned_mass = cumulative[boundaries[-1]]
        boundary = np.searchsorted(
            cumulative, assigned_mass + (1 - assigned_mass) / remaining_bins
        )
        boundaries.append(min(boundary, len(probs) - remaining_bins + 1))
    return lengths_to_segment_ids(np.diff([*boundaries, len(probs)]))
