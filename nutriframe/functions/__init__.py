"""Column expressions: text clean-up, seeded hashing, labels."""

from nutriframe.functions.hashing import DEFAULT_SEED, fold_of, seeded_hash
from nutriframe.functions.labels import calorie_class, plain_decimal, share_label
from nutriframe.functions.text import INGREDIENT_LABEL_PATTERNS, blank_if_null, strip_ingredient_labels

__all__ = [
    "DEFAULT_SEED",
    "INGREDIENT_LABEL_PATTERNS",
    "blank_if_null",
    "calorie_class",
    "fold_of",
    "plain_decimal",
    "seeded_hash",
    "share_label",
    "strip_ingredient_labels",
]
