"""The single entry point for collecting aggregated rows to the driver, guarded by a row limit."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame


def collect_bounded(df: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect ``df`` as an Arrow table, raising if it exceeds ``limit`` rows. Fetch at most ``limit + 1`` rows."""
    table = df.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return table
