"""Text normalisation and sizing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of non-white-space characters, with Unicode white space.
WORD_PATTERN = r"(?U)\S+"


def normalise_checklist_text(c: Column) -> Column:
    """Checklist wording: '/' becomes '(or)', '.' and '…' are removed, then lower case."""
    replaced = F.replace(c, F.lit("/"), F.lit("(or)"))
    replaced = F.replace(replaced, F.lit("."), F.lit(""))
    replaced = F.replace(replaced, F.lit("…"), F.lit(""))
    return F.lower(replaced)


def word_count(c: Column) -> Column:
    """Number of white-space separated words; 0 for NULL."""
    return F.coalesce(F.regexp_count(c, F.lit(WORD_PATTERN)), F.lit(0)).cast("bigint")


def char_count(c: Column) -> Column:
    """Length in Unicode code points; 0 for NULL."""
    return F.coalesce(F.length(c), F.lit(0)).cast("bigint")


def norm_key(c: Column) -> Column:
    """Lower-cased, trimmed text used to compare names ignoring case and outer spaces."""
    return F.lower(F.trim(c))
