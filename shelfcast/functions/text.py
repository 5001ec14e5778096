"""Trimming and normalising text values and column names."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, nullif, regexp_replace, translate

# Characters with the Unicode White_Space property. Spark's trim only removes ASCII spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """True for null, empty or whitespace-only text."""
    return text.isNull() | (strip(text) == "")


def normalize(text: Column) -> Column:
    """Trim and lowercase text; null if the result is empty."""
    return nullif(lower(strip(text)), lit(""))


def clean_name(header_field: Column) -> Column:
    """Convert a header field to a column name: ``' Price (PLN) '`` becomes ``price_pln``."""
    underscored = translate(lower(strip(header_field)), " ", "_")
    return regexp_replace(underscored, r"[^\p{L}\p{N}_]", "")


def clean_column_name(name: str) -> str:
    """Apply the same normalisation as ``clean_name`` to a Python string."""
    return re.sub(r"\W", "", name.strip(WHITE_SPACE).lower().replace(" ", "_"))
