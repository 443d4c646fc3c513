"""Hiring analytics over forum job posts, built on Spark DataFrames.

Layers: raw search hits and thread snapshots -> bronze (landed posts) ->
silver (one enriched row per distinct post) -> gold (one row per role and
technology position) -> small report DataFrames.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "schemas"]
