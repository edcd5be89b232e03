"""Entity resolution for products that issuers describe in different ways.

Each description is normalised for case and accents and reduced to a set of words. Word sets that
differ by only a word or two are used to infer three things: labels that start a note such as
"lote 77", optional words whose removal doesn't change the product, and abbreviation expansions.
Applying these rules gives each word set a canonical form, and equal forms are the same product.

There is no pairwise comparison, and no transitive matching that could merge similar descriptions
into one giant cluster. A word set is identified by the XOR of its word hashes (the `wording`
column), so removing a word takes a single XOR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    greatest,
    left,
    length,
    lit,
    max_by,
    regexp_extract_all,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from conferente.functions.text import distinct_words, fold
from conferente.operators.joins import join_skewed_groups
from conferente.runtime.frames import union_all
from conferente.runtime.scratch import materialize
from conferente.schemas import ITEMS
from conferente.sources.tables import read_table

# A word is optional (a stop word or a note label) if at least this share and number of the word
# sets containing it also occur without it.
OPTIONAL_WORD_MIN_SHARE = 0.4
OPTIONAL_WORD_MIN_VARIANTS = 2
# Candidate note: a label (no digits, not the first word) followed by a code containing a digit.
_LABELLED_CODE_PATTERN = "(?<= )([^ 0-9]+) ([^ 0-9]*[0-9][^ ]*)"


def match_descriptions(items: DataFrame) -> DataFrame:
    """Return each distinct description with its item count and `product_group`."""
    descriptions = materialize(
        items.filter(items.descricao_produto != "")
        .groupBy("descricao_produto")
        .agg(count("*").alias("qtd_itens"))
        .withColumn("folded", fold("descricao_produto"))
        .withColumn("spelling", xxhash64("folded"))
    )
    normalized = materialize(
        _strip_notes(descriptions.select("spelling", "folded").distinct())
    )
    forms = normalized.join(
        _canonicalize_descriptions(normalized), "wording", "left"
    ).select("spelling", "notes", coalesce("canonical", "wording").alias("form"))
    forms = materialize(forms)
    forms_without_notes = (
        forms.filter(forms.notes == 0)
        .select("form", lit(True).alias("is_plain"))
        .distinct()
    )
    # A note like "Série 100" stays in the product key unless the product also occurs without notes.
    product_key = when(col("is_plain"), col("form")).otherwise(expr("form ^ notes"))
    keyed_forms = forms.join(
        materialize(forms_without_notes), "form", "left"
    ).withColumn("product", product_key)
    members = materialize(
        descriptions.join(keyed_forms, "spelling").select(
            "descricao_produto", "qtd_itens", "product"
        )
    )
    products = members.groupBy("product").agg(
        F.min("descricao_produto").alias("product_group"), count("*").alias("members")
    )
    return join_skewed_groups(members, products, ["product"], "members").drop(
        "product", "members"
    )


def _strip_notes(descriptions: DataFrame) -> DataFrame:
    """Strip notes from each `spelling`; return the `words` left, their hash and a `notes` hash."""
    labels, codes = (
        regexp_extract_all("folded", lit(_LABELLED_CODE_PATTERN), n) for n in (1, 2)
    )
    pairs = array_distinct(
        zip_with(labels, codes, lambda label, code: array(label, code))
    )
    words = sort_array(distinct_words(col("folded")))
    descriptions = descriptions.select(
        "spelling", words.alias("words"), pairs.alias("pairs")
    )
    descriptions = materialize(
        descriptions.withColumn("wording", _hash_word_set("words"))
    )
    candidates = materialize(
        descriptions.select("spelling", "wording", explode("pairs").alias("pair"))
        .groupBy("spelling", "wording", col("pair")[0].alias("word"))
        .agg(array_distinct(flatten(collect_list("pair"))).alias("note"))
    )
    remainders = candidates.select(
        "word", candidates.wording.bitwiseXOR(_hash_word_set("note")).alias("rest")
    )
    word_sets = descriptions.select("wording").distinct()
    notes = (
        candidates.join(
            materialize(_find_optional_words(remainders.distinct(), word_sets)),
            "word",
            "left_semi",
        )
        .groupBy("spelling")
        .agg(array_distinct(flatten(collect_list("note"))).alias("note"))
    )
    note_words = coalesce("note", array())
    stripped = descriptions.join(notes, "spelling", "left").select(
        "spelling",
        array_except("words", note_words).alias("words"),
        _hash_word_set(note_words).alias("notes"),
    )
    return stripped.withColumn("wording", _hash_word_set("words"))


def _canonicalize_descriptions(descriptions: DataFrame) -> DataFrame:
    """Map each `wording` to a `canonical` hash, dropping stop words and expanding abbreviations."""
    word_sets = materialize(descriptions.select("wording", "words").distinct())
    tokens = word_sets.select("wording", explode("words").alias("word"))
    tokens = tokens.withColumn("rest", _toggle_word_hash(tokens.wording, tokens.word))
    # Words with digits, such as sizes and model numbers, are never stop words.
    stop_words = _find_optional_words(
        tokens.filter(~tokens.word.rlike("[0-9]")), word_sets
    )
    replacements = (
        union_all(
            [stop_words.withColumn("meaning", lit("")), _find_abbreviations(tokens)]
        )
        .groupBy("word")
        .agg(max_by("meaning", struct("evidence", "meaning")).alias("meaning"))
    )
    return materialize(
        tokens.join(materialize(replacements), "word", "left")
        .select("wording", coalesce("meaning", "word").alias("word"))
        .filter(col("word") != "")
        .groupBy("wording")
        .agg(expr("bit_xor(DISTINCT xxhash64(word))").alias("canonical"))
    )


def _hash_word_set(words: Column | str) -> Column:
    return aggregate(words, lit(0).cast("long"), _toggle_word_hash)


def _toggle_word_hash(wording: Column, word: Column) -> Column:
    """Return the hash of a word set after adding or removing `word`."""
    return wording.bitwiseXOR(xxhash64(word))


def _find_optional_words(tokens: DataFrame, word_sets: DataFrame) -> DataFrame:
    """Find words whose `rest` hash often matches a known word set; `evidence` counts matches."""
    known_sets = word_sets.select(
        word_sets.wording.alias("rest"), lit(True).alias("occurs")
    )
    word_stats = (
        tokens.join(known_sets, "rest", "left")
        .groupBy("word")
        .agg(count("occurs").alias("evidence"), count("*").alias("wordings"))
    )
    threshold = greatest(
        word_stats.wordings * OPTIONAL_WORD_MIN_SHARE, lit(OPTIONAL_WORD_MIN_VARIANTS)
    )
    return word_stats.filter(word_stats.evidence >= threshold).select(
        "word", "evidence"
    )


def _find_abbreviations(tokens: DataFrame) -> DataFrame:
    """Pair words ending in a dot with expansions that share their prefix and remaining words."""
    is_abbreviation = tokens.word.endswith(".")
    abbreviations = tokens.filter(is_abbreviation).select("rest", "word")
    lengths = abbreviations.select("rest", length("word").alias("length")).distinct()
    expansions = (
        tokens.filter(~is_abbreviation)
        .select("rest", tokens.word.alias("meaning"))
        .join(materialize(lengths), "rest")
        .filter(length("meaning") >= col("length") - 1)
        .withColumn("word", concat(left("meaning", col("length") - 1), lit(".")))
    )
    pairs = expansions.join(abbreviations, ["rest", "word"])
    return pairs.groupBy("word", "meaning").agg(count("*").alias("evidence"))


def product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all item descriptions by product, using only their text."""
    return match_descriptions(read_table(spark, data_dir, ITEMS))
