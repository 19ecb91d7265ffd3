"""Country dimension lookups: regions, populations, capitals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dyadflow.operators.dimensions import broadcast_if_small

UNASSIGNED = "Unassigned"


def with_region(df: DataFrame, countries: DataFrame, country_col: str, region_col: str) -> DataFrame:
    """Add the region of ``country_col`` (exact name match), else 'Unassigned'."""
    regions = countries.select(F.col("name").alias("_rname"), F.col("region").alias("_region")).dropDuplicates(["_rname"])
    joined = df.join(broadcast_if_small(regions), F.col(country_col) == F.col("_rname"), "left")
    return joined.withColumn(region_col, F.coalesce(F.col("_region"), F.lit(UNASSIGNED))).drop("_rname", "_region")
