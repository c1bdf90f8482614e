"""News category constants and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from newsdwell.functions.columns import ColumnOrName, as_column

# Categories used to personalise notifications.
CORE_CATEGORIES = (
    "business",
    "entertainment",
    "miscellaneous",
    "national",
    "politics",
    "science",
    "sports",
    "startup",
    "technology",
    "world",
)

# The only category for which the Hindi editorial team uses a localised name.
HINDI_CORONAVIRUS = "कोरोना_वायरस"


def canonical_category(category: ColumnOrName = "category") -> Column:
    return F.when(as_column(category) == HINDI_CORONAVIRUS, "coronavirus").otherwise(
        F.lower(category)
    )


def is_core(category: ColumnOrName = "category") -> Column:
    return as_column(category).isin(*CORE_CATEGORIES)
