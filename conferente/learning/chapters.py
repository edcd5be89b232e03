"""Predict an item's NCM chapter from its description.

The classifier uses weighted voting: each word votes for chapters in proportion to how often they
co-occur in training. Words that identify the product type concentrate their weight on one chapter,
while colours, sizes and brands spread it over many. The model is stored as a DataFrame, so the
vocabulary size is not limited.
"""

from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    ceil,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    md5,
    min_by,
    struct,
    when,
)

from conferente.functions.classification import extract_ncm_chapter
from conferente.functions.identifiers import is_digits
from conferente.functions.text import distinct_words, fold
from conferente.operators.joins import join_skewed_groups
from conferente.runtime.scratch import materialize
from conferente.schemas import ITEMS, LOADED_AT
from conferente.sources.tables import read_table

# Votes are fixed-point integers, so their sums don't depend on row order.
_VOTE_SCALE = 10**9


@dataclass(frozen=True)
class ChapterModel:
    """Weighted-voting classifier. `votes` has one row per `word` and `chapter`.

    `chapters` lists the chapters (at most 100) by descending frequency. This order breaks ties,
    so a description with no known words falls back to the most frequent chapter.
    """

    votes: DataFrame
    chapters: list[str]

    @classmethod
    def train(cls, items: DataFrame) -> "ChapterModel":
        """Train on items with `descricao_produto` and `declared_chapter` columns."""
        chapter = items.declared_chapter.alias("chapter")
        description_counts = materialize(
            items.groupBy(_description_or_empty(), chapter).count()
        )
        item_count = F.sum("count").alias("items")
        word_counts = (
            description_counts.withColumn("word", _explode_description_words())
            .groupBy("word", "chapter")
            .agg(item_count)
        )
        # Smoothing: adding 1 to the denominator gives a word seen only once half the weight.
        share = col("items") / (F.sum("items").over(Window.partitionBy("word")) + 1)
        votes = word_counts.select(
            "word", "chapter", ceil(share * _VOTE_SCALE).alias("vote")
        )
        chapter_counts = dict(
            description_counts.groupBy("chapter").agg(item_count).collect()
        )
        return cls(
            materialize(votes),
            sorted(chapter_counts, key=lambda name: (-chapter_counts[name], name)),
        )

    def predict(self, items: DataFrame) -> DataFrame:
        """Add `predicted_chapter`. Each distinct description is scored once."""
        # Key on a hash of the description to avoid shuffling long text with every word.
        items = items.withColumn("text", md5(_description_or_empty()))
        descriptions = materialize(
            items.groupBy("text", _description_or_empty()).agg(
                count("*").alias("items")
            )
        )
        scores = (
            descriptions.select("text", _explode_description_words().alias("word"))
            .join(self.votes, "word")
            .groupBy("text", "chapter")
            .agg(F.sum("vote").alias("score"))
        )
        chapters = lit(self.chapters).cast("array<string>")
        sort_key = struct(-scores.score, array_position(chapters, scores.chapter))
        top_chapters = scores.groupBy("text").agg(
            min_by("chapter", sort_key).alias("best")
        )
        predictions = descriptions.join(top_chapters, "text", "left").select(
            "text",
            "items",
            coalesce("best", get(chapters, 0)).alias("predicted_chapter"),
        )
        return join_skewed_groups(items, predictions, ["text"], size="items").drop(
            "text", "items"
        )


def _description_or_empty() -> Column:
    return coalesce("descricao_produto", lit("")).alias("description")


def _explode_description_words() -> Column:
    return explode(distinct_words(fold("description")))


def ncm_chapter_classifier(
    spark: SparkSession,
    data_dir: str,
    trained_until: datetime = datetime(2024, 7, 1, tzinfo=UTC),
) -> DataFrame:
    """Predict chapters for unlabelled and recent items, flagging declared chapters that differ."""
    items = read_table(spark, data_dir, ITEMS)
    declared_chapter = when(is_digits(items.ncm, 8), extract_ncm_chapter(items.ncm))
    items = items.withColumn("declared_chapter", declared_chapter)
    is_training = items.declared_chapter.isNotNull() & (
        col(LOADED_AT) < lit(trained_until)
    )
    model = ChapterModel.train(items.filter(is_training))
    items_to_score = items.filter(~is_training).select(
        "id", "declared_chapter", "descricao_produto"
    )
    is_mismatch = coalesce(
        col("declared_chapter") != col("predicted_chapter"), lit(False)
    )
    return (
        model.predict(items_to_score)
        .drop("descricao_produto")
        .withColumn("disputed", is_mismatch)
    )
