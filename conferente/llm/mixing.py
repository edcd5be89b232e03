"""Mix sources to target weights with exact word counts.

Each document gets a pseudorandom hash key. Only keys and sizes, not texts, are range-sorted within
each source. After as many full epochs as fit, a distributed prefix sum finds the cutoff key at
which the source's budget runs out. A document's contribution follows from its key and that cutoff.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    create_map,
    explode,
    least,
    length,
    lit,
    nullifzero,
    regexp_extract_all,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from conferente.llm.words import WORD_PATTERN, word_count
from conferente.operators.ordering import (
    group_sum,
    with_window_columns,
    row_number,
    running_sum,
)
from conferente.runtime.scratch import materialize

# Adds a `weight` column to a DataFrame with one row per `source`.
WeightingStrategy = Callable[[DataFrame], DataFrame]


def weights_by_name(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> WeightingStrategy:
    """Look up weights by source name. Unlisted and null sources get `default_weight`."""
    weight_map = create_map(
        *(lit(x) for name in weights for x in (name, float(weights[name])))
    )
    weight = coalesce(try_element_at(weight_map, "source"), lit(default_weight))
    return lambda sources_df: sources_df.withColumn("weight", weight)


def round_robin_weights(weights: Sequence[float]) -> WeightingStrategy:
    """Assign the weights round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        ranked_df = with_window_columns(
            sources_df, [], [asc_nulls_last("source")], rank=row_number()
        )
        weight = lit(list(map(float, weights)))[(ranked_df.rank - 1) % len(weights)]
        return ranked_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: WeightingStrategy,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each `document` as a struct, with `size`, `source_size`, `target` and words `taken`.

    The budget, `share` times the total word count, is split among sources by weight. Each target is
    capped at `max_epochs` times its source's size, and the excess is redistributed to sources with
    spare capacity. Per source, `taken` sums to the rounded `target` and at most one document is
    truncated.

    A null text has zero words, and a null source is treated like any other. Rows with the same
    `doc_id` and text count separately; if the cutoff falls on them, they split the remaining budget
    evenly, rounded to the nearest word.
    """
    keyed_df = docs.select(
        struct("*").alias("document"),
        # Wrap the source in a struct to make the join key null-safe.
        struct("source").alias("group"),
        xxhash64(lit(seed), "doc_id", "text").alias("key"),
        word_count(col("text")).alias("size"),
    )
    sizes_df = materialize(
        keyed_df.groupBy("group", "key").agg(
            F.sum("size").alias("size"), count("*").alias("rows")
        )
    )
    sources_df = materialize(
        sizes_df.groupBy("group").agg(F.sum("size").alias("source_size"))
    )
    targets_df = _allocate_source_targets(
        weighting(sources_df.select("*", "group.source")), share, max_epochs
    )

    key, cutoff_key = col("key"), col("cut_key")
    partial_epoch_words = (
        when(key < cutoff_key, col("size"))
        .when(key == cutoff_key, col("cut_words"))
        .otherwise(0)
    )
    taken = col("epochs") * col("size") + partial_epoch_words
    plan_df = keyed_df.join(_compute_epoch_cutoffs(sizes_df, targets_df), "group")
    return plan_df.select(
        "document", "size", "source_size", "target", taken.alias("taken")
    )


def apply_mix_plan(plan: DataFrame) -> DataFrame:
    """Expand the output of `plan_mix` into one row per sampled copy of each document.

    A truncated copy ends at the last word taken, and its `n_chars` is updated if that column
    exists. Documents with no words are never sampled.
    """
    size = col("size")
    taken = col("taken")
    text = col("document.text")
    copies_df = plan.filter(taken > 0).withColumn(
        "left", explode(sequence(taken, lit(1), -size))
    )
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
    )
    truncated_text = array_join(
        F.slice(words_with_whitespace, 1, col("left").cast("int")), ""
    )
    truncated_doc = col("document").withField("text", truncated_text)
    if "n_chars" in plan.schema["document"].dataType.names:
        truncated_doc = truncated_doc.withField("n_chars", length(truncated_text))
    document = when(col("left") < size, truncated_doc).otherwise(col("document"))
    return copies_df.select(document.alias("document")).select("document.*")


def _allocate_source_targets(
    sources_df: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate targets by water-filling to a common level of words per unit of weight.

    When sorted by capacity per unit of weight, saturated sources come first. Assuming that a given
    source is the first unsaturated one never overestimates the level, so the maximum of these
    estimates is exact.
    """
    size = col("source_size")
    weight = col("weight")
    capacity = when(weight > 0, size * max_epochs).otherwise(0)
    cumulative_df = with_window_columns(
        sources_df,
        [],
        [try_divide(capacity, weight), "source"],
        all_words=group_sum(size),
        all_weight=group_sum(weight),
        capacity_so_far=running_sum(capacity),
        weight_so_far=running_sum(weight),
    )
    remaining_words = cumulative_df.all_words * share - (
        cumulative_df.capacity_so_far - capacity
    )
    remaining_weight = cumulative_df.all_weight - (cumulative_df.weight_so_far - weight)
    words_per_weight = (
        cumulative_df.filter(weight > 0)
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    return cumulative_df.select(
        "group", size, least(capacity, weight * words_per_weight).alias("target")
    )


def _compute_epoch_cutoffs(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return each source's full `epochs`, its partial epoch's `cut_key` and that key's `cut_words`."""
    budget = F.round("target").cast("long")
    epochs = zeroifnull(_safe_int_div(budget, col("source_size")))
    budgets_df = targets_df.withColumns(
        {"epochs": epochs, "rest": budget - epochs * targets_df.source_size}
    )
    budgets_df = materialize(budgets_df)
    cumulative_df = with_window_columns(
        sizes_df, ["group"], ["key"], so_far=running_sum("size")
    )
    remaining_words = col("rest") - (col("so_far") - col("size"))
    cutoffs_df = (
        cumulative_df.join(budgets_df, "group")
        .filter(remaining_words.between(1, col("size")))
        .select("group", "key", F.round(remaining_words / col("rows")).cast("long"))
        .toDF("group", "cut_key", "cut_words")
    )
    # Spark splits a skewed source in the join above only if no other join relies on its partitioning.
    return materialize(budgets_df.join(materialize(cutoffs_df), "group", "left"))


def _safe_int_div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, nullifzero(divisor))
