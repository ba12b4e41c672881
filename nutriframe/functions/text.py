"""Text clean-up expressions, all JVM-side column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ingredient-list label prefixes removed from ingredient text, in this order.
# Each is matched anywhere, ASCII case-insensitive; in the first one the star
# repeats the S (INGREDIENT, INGREDIENTS, INGREDIENTSS, ... followed by ": ").
INGREDIENT_LABEL_PATTERNS = (
    "INGREDIENTS*: ",
    "INGREDIENTS: ",
    "INGREDIENT: ",
    "MADE FROM: ",
)


def strip_ingredient_labels(text: Column) -> Column:
    """Missing text becomes ''; then every label pattern is deleted in turn.

    Each removal runs on the result of the previous one, so a removal can
    expose a new match for a later pattern.
    """
    out = F.coalesce(text, F.lit(""))
    for pattern in INGREDIENT_LABEL_PATTERNS:
        out = F.regexp_replace(out, F.lit("(?i)" + pattern), F.lit(""))
    return out


def blank_if_null(text: Column) -> Column:
    """Missing text becomes the empty string."""
    return F.coalesce(text, F.lit(""))


def ingredient_set(text: Column) -> Column:
    """The different ingredients that an ingredient list names, as a sorted array; empty for missing text.

    Pieces end at ``, ; : ( ) [ ] { }`` or a full stop before white space.  They are compared in lower case,
    with single spaces inside and neither spaces nor full stops at their ends.
    """
    pieces = F.split(F.lower(strip_ingredient_labels(text)), r"[,;:()\[\]{}]|\.\s")
    clean = F.transform(pieces, lambda p: F.regexp_replace(F.regexp_replace(p, r"\s+", " "), r"^[ .]+|[ .]+$", ""))
    return F.array_sort(F.array_distinct(F.filter(clean, lambda p: p != "")))
