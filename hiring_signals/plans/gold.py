"""Gold: silver unnested into one row per role and technology position, partitioned by run_date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiring_signals.operators.gold import gold_columns, unnest_cross, unnest_zip
from hiring_signals.schemas import GOLD_COLUMNS

PAIRINGS = ("zip", "cross")


def gold_rows(silver: DataFrame, day: str | None = None, pairing: str = "zip") -> DataFrame:
    """Gold rows of silver, optionally for one run_date (null run dates only when no day is given)."""
    if day is not None:
        silver = silver.where(F.col("run_date") == F.lit(day).cast("date"))
    cols = gold_columns(silver)
    if pairing == "zip":
        rows = unnest_zip(cols)
    elif pairing == "cross":
        rows = unnest_cross(cols)
    else:
        raise ValueError(f"pairing must be one of {PAIRINGS}, got {pairing!r}")
    return rows.select(*GOLD_COLUMNS)
