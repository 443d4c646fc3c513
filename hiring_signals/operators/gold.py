"""Gold rows: a post's scalar fields with its roles and technologies unnested."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiring_signals.schemas import GOLD_COLUMNS

_SCALARS = ["run_date", "job_id", "company", "location", "seniority", "description"]


def gold_columns(silver: DataFrame) -> DataFrame:
    """Scalar gold columns of silver (id -> job_id, text_clean -> description) with the two lists."""
    return silver.select(
        "run_date",
        F.col("id").alias("job_id"),
        "company",
        "location",
        "seniority",
        F.col("text_clean").alias("description"),
        F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
        F.coalesce("tech_stack", F.array().cast("array<string>")).alias("tech_stack"),
    )


def unnest_zip(columns: DataFrame) -> DataFrame:
    """Roles and technologies side by side: row i pairs roles[i] with tech_stack[i], null past a list's end.

    A post gives greatest(size(roles), size(tech_stack)) rows; both lists empty gives none.
    """
    zipped = columns.select(*_SCALARS, F.inline(F.arrays_zip("roles", "tech_stack")))
    return zipped.select(*_SCALARS, F.col("roles").alias("role"), F.col("tech_stack").alias("tech"))


def unnest_cross(columns: DataFrame) -> DataFrame:
    """Every role with every technology; an empty list contributes one null; both empty gives none."""
    some = columns.where((F.size("roles") > 0) | (F.size("tech_stack") > 0))
    roles = some.select(*_SCALARS, "tech_stack", F.explode_outer("roles").alias("role"))
    return roles.select(*_SCALARS, "role", F.explode_outer("tech_stack").alias("tech")).select(*GOLD_COLUMNS)


def filter_roles(gold: DataFrame, roles: Sequence[str] = ()) -> DataFrame:
    """Rows whose role equals one of the listed values exactly; an empty list keeps every row."""
    roles = list(roles)
    if not roles:
        return gold
    return gold.where(F.col("role").isin(roles))
