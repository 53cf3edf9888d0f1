"""Tokenization and whitespace normalization for headlines."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace, trim

from tickerlake.functions.unicode_forms import normalize_text


def terms(title: Column | str, min_letters: int = 3) -> Column:
    """Tokenize the normalized title into runs of at least ``min_letters`` letters, in order."""
    return regexp_extract_all(
        normalize_text(title), lit(rf"\p{{L}}{{{min_letters},}}"), 0
    )


def normalise_title(title: Column | str) -> Column:
    """Normalize a title to lowercase NFC, then collapse and trim whitespace."""
    return trim(regexp_replace(normalize_text(title), r"\p{IsWhite_Space}+", " "))
