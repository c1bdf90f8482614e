"""Joins and per-group transformations that stay parallel under data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsdwell.functions.columns import all_of

HOT_GROUP_SETTING = "spark.newsdwell.hotGroupRows"
DEFAULT_HOT_GROUP_ROWS = 250_000
# Maximum number of groups to split. A group beyond this cap holds at most 1 / MAX_HOT_GROUPS of all rows.
MAX_HOT_GROUPS = 20_000

_SAMPLED_ROWS_PER_HOT_GROUP = 100

Transform = Callable[[DataFrame], DataFrame]


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed rows to a lookup so that adaptive query execution (AQE) can split the skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle, which is not the case
    when the lookup was just aggregated by the join key. A null-safe comparison hashes differently,
    which forces a shuffle on both sides, and an aggregation after the join still combines map-side.
    Spark's own size check decides whether to broadcast the lookup.

    Null keys match each other, so drop them from the lookup if they should not match. Build the
    lookup with plain joins: one built with ``skew_join`` on the same keys would skip its shuffle.
    """
    key_aliases = {
        key: f"_lookup_{key}" for key in ([on] if isinstance(on, str) else on)
    }
    join_condition = all_of(
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def hot_group_rows(spark: SparkSession) -> int:
    """Return the row count at which a group is considered hot and is split across tasks."""
    return int(spark.conf.get(HOT_GROUP_SETTING, str(DEFAULT_HOT_GROUP_ROWS)))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_groups: int = MAX_HOT_GROUPS
) -> DataFrame | None:
    """Return the keys of the largest hot groups, estimated from a sample, or ``None`` if no group is hot."""
    threshold = hot_group_rows(rows.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    sizes = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_size"))
    )
    hot_groups = (
        sizes.filter(F.col("_size") >= threshold * fraction)
        .orderBy(F.desc("_size"))
        .limit(max_groups)
    )
    hot_keys = hot_groups.drop("_size").toArrow()
    return rows.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def hot_keys_by_column(rows: DataFrame, columns: Sequence[str]) -> dict[str, DataFrame]:
    """Find the hot keys, if any, of each column in a single pass. The columns must have the same type."""
    unpivoted = rows.unpivot([], list(columns), "_column", "_key")
    detected_keys = find_hot_keys(
        unpivoted, unpivoted.columns, len(columns) * MAX_HOT_GROUPS
    )
    hot_keys = unpivoted.limit(0) if detected_keys is None else detected_keys
    return {
        name: hot_keys.filter(F.col("_column") == name).select(
            F.col("_key").alias(name)
        )
        for name in columns
    }


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Apply ``ordinary`` to the groups that fit in one task and ``hot`` to the rest.

    Both must produce the same result, so the choice affects only performance. The input is scanned up
    to three times; materialize it first if it is expensive to compute. Steps over the same groups can
    each save a scan by sharing ``hot_keys`` from :func:`hot_keys_by_column`.
    """
    if hot_keys is None:
        hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None or hot_keys.isEmpty():
        return ordinary(rows)
    ordinary_rows = skew_join(rows, F.broadcast(hot_keys), keys, "left_anti")
    hot_rows = skew_join(rows, F.broadcast(hot_keys), keys, "left_semi")
    return ordinary(ordinary_rows).unionByName(hot(hot_rows))
