"""Text normalisation for product descriptions."""

import unicodedata
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    regexp_replace,
    split,
    translate,
    trim,
    upper,
)


def _build_unaccent_map() -> dict[str, str]:
    """Map each accented Latin, Greek or Cyrillic letter to its base letter."""
    letters = map(chr, chain(range(0xA0, 0x500), range(0x1E00, 0x2000)))
    bases = {
        letter: "".join(filter(str.isalpha, unicodedata.normalize("NFKD", letter)))
        for letter in filter(str.isalpha, letters)
    }
    return {
        letter: base
        for letter, base in bases.items()
        if len(base) == 1 and base != letter
    }


_UNACCENT_MAP = _build_unaccent_map()


def fold(text: Column | str) -> Column:
    """Normalise text: convert to upper case, strip accents, and collapse and trim whitespace."""
    unaccented = translate(
        text, "".join(_UNACCENT_MAP), "".join(_UNACCENT_MAP.values())
    )
    without_marks = regexp_replace(upper(unaccented), r"\p{M}+", "")
    return trim(regexp_replace(without_marks, r"(?U)\s+", " "))


def distinct_words(normalized_text: Column) -> Column:
    """Split text normalised by `fold` into an array of distinct words."""
    return array_distinct(array_remove(split(normalized_text, " "), ""))
