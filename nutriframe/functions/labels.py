"""Label and formatting expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calorie_class(calories: Column, median: Column) -> Column:
    """'LOW' at or below the median, 'HIGH' above it."""
    return F.when(calories <= median, F.lit("LOW")).otherwise(F.lit("HIGH"))


def plain_decimal(value: Column, scale: int = 2) -> Column:
    """Round half to even and print without trailing zeros or a trailing point."""
    fixed = F.bround(value, scale).cast(f"decimal(38,{scale})").cast("string")
    return F.regexp_replace(F.regexp_replace(fixed, r"(\.\d*?)0+$", "$1"), r"\.$", "")


def share_label(group: Column, percent: Column) -> Column:
    """'<group> - <percent>%', e.g. 'Dairy - 12.5%'."""
    return F.concat(group, F.lit(" - "), plain_decimal(percent), F.lit("%"))


def largest(*cols: Column) -> Column:
    """Largest of the given columns (nulls skipped)."""
    return F.greatest(*cols)
