"""Text clean-up expressions for feed fields and names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions: (?U) makes \s match every Unicode white-space character, tabs included.
BLANK = r"(?U)^\s*$"
SURROUNDING_SPACE = r"(?U)^\s+|\s+$"
SPACE_RUN = r"(?U)\s+"


def blank_as_null_text(c: Column) -> Column:
    """Empty or all-white-space text becomes the four letters 'null'; real nulls and other text are kept."""
    return F.when(c.rlike(BLANK), F.lit("null")).otherwise(c)


def strip_unicode(c: Column) -> Column:
    """Remove surrounding white space of any Unicode kind."""
    return F.regexp_replace(c, SURROUNDING_SPACE, "")


def strip_or_null(c: Column) -> Column:
    """Remove surrounding white space; text left empty becomes null."""
    stripped = strip_unicode(c)
    return F.when(stripped != "", stripped)


def collapse_space(c: Column) -> Column:
    """Make every run of white space one space and drop surrounding space."""
    return strip_unicode(F.regexp_replace(c, SPACE_RUN, " "))


def full_name(first: Column, last: Column) -> Column:
    """First name, one space, last name; null when either part is null."""
    return F.concat(first, F.lit(" "), last)


def _nfkc_casefold_udf():
    # Built inside a function so the worker receives the code itself rather than an import of this
    # module; executors then need nothing beyond the standard library and pandas.
    def nfkc_casefold(values: pd.Series) -> pd.Series:
        return values.map(lambda s: None if s is None else unicodedata.normalize("NFKC", s).casefold())

    return F.pandas_udf(nfkc_casefold, "string")


def normalize_name(c: Column) -> Column:
    """Search form of a name: Unicode NFKC, case folded, white-space runs made one space, trimmed.

    Spark has no NFKC normalisation or full case folding, so those two steps run in an Arrow-batched
    pandas function; the white-space steps stay on the JVM.
    """
    return collapse_space(_nfkc_casefold_udf()(c))
