"""Label normalization, so that values differing only in case or padding map to the same dimension member."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode whitespace characters; U+3000 (ideographic space) has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3000 + 1))))

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_ASCII_WORDS = r"\A[\p{Alpha} ]*+\z"
_CLEAN_ASCII = r"\A[A-Z][a-z]*+(?:[ '-][A-Z][a-z]*+)*+\z"

# Changing the case of a letter yields at most this many code points.
_MAX_CASE_EXPANSION = 3


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace. Spark's ``trim`` removes only plain spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def title_case(text: Column) -> Column:
    """Convert each run of cased letters to title case: ``e-WALLET`` becomes ``E-Wallet``.

    ``initcap`` treats only spaces as word boundaries, so the text is first split on all other separators.
    """
    tokens = F.regexp_extract_all(text, F.lit(f"[{_CASED} ]+|[^{_CASED}]+"), 0)
    return F.array_join(F.transform(tokens, lambda token: F.initcap(token)), "")


def clean_label(text: Column) -> Column:
    """Strip and title-case a label. Nulls and inner spacing are preserved; blank labels become empty strings."""
    already_clean = F.when(text.rlike(_CLEAN_ASCII), text)
    return already_clean.when(
        text.rlike(_ASCII_WORDS), F.initcap(F.trim(text))
    ).otherwise(title_case(strip(text)))


def exceeds_max_length(text: Column, max_length: int) -> Column:
    """Check whether a label exceeds ``max_length`` after cleaning. Returns false for null.

    Only labels that could exceed the limit are actually cleaned.
    """
    length = F.length(text)
    upper_bound = length + (F.octet_length(text) - length) * (_MAX_CASE_EXPANSION - 1)
    return F.when(
        upper_bound > max_length, F.length(title_case(strip(text))) > max_length
    ).otherwise(False)
