"""Linear-time tokenization of text into words and character n-grams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, lit, lower, regexp_extract_all


def char_ngrams(text: Column | str, n: int) -> Column:
    """Return all n-grams of ``n`` code points, in order and including duplicates."""
    if n == 0:
        return array(lit(""))
    return regexp_extract_all(text, lit(rf"(?s)(?=(.{{{n}}}))."), 1)


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercased sequences of Unicode letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
