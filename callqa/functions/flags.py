"""Typed flags from the legacy all-text store, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def legacy_bool(c: Column) -> Column:
    """'True' is true, 'False' is false, anything else (such as 'NA') is NULL."""
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def na_to_null(c: Column) -> Column:
    """The legacy store writes 'NA' for missing text."""
    return F.when(c != "NA", c)


def text_to_bool(c: Column) -> Column:
    """Spark's string-to-boolean cast (true/false/1/0/yes/no/t/f/y/n, any case); else NULL."""
    return c.try_cast("boolean")


def legacy_flag_text(c: Column) -> Column:
    """Boolean written the legacy way: 'True', 'False' or 'NA' for NULL."""
    return F.when(c.isNull(), F.lit("NA")).when(c, F.lit("True")).otherwise(F.lit("False"))
