"""Small lookups joined onto large tables.

The planner knows a lookup's size from its files: it broadcasts a small one and
shuffles a large one, so the joins carry no hints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import canonical_id

def campus_lookup(site_campus: DataFrame) -> DataFrame:
    """Distinct (site, campus) pairs of the site lookup, both as canonical text.

    `site` is the location written as decimal text; `campus` may be null for a
    closed site.  A location listed twice with the same campus counts once.
    """
    return (
        site_campus.select(
            F.col("location").cast("string").alias("site"),
            canonical_id(F.col("campus").cast("string")).alias("campus"),
        )
        .where(F.col("site").isNotNull())
        .distinct()
    )


def roll_up_to_campus(df: DataFrame, site_col: str, lookup: DataFrame) -> DataFrame:
    """Attach every campus of the row's site (null when the site is unmapped).

    `lookup` comes from `campus_lookup`.  A site with several lookup
    rows yields one row per distinct campus.
    """
    return df.join(lookup, df[site_col] == lookup["site"], "left").drop(lookup["site"])


def mapped_sites(site_campus: DataFrame) -> DataFrame:
    """Sites that have at least one lookup row with a campus."""
    return campus_lookup(site_campus).where(F.col("campus").isNotNull()).select("site").distinct()
