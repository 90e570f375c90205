"""Trees stored as (unit, parent) edges: paths from the roots and subtrees.

Every unit knows a stretch of the way up from it. In each round it adds the
stretch of the unit where its own ends, so the stretches double: a tree of a
thousand levels takes ten rounds. Each round is checkpointed, so that the plan
stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ways_up(units: DataFrame, key: str, parent: str, name: str | None = None) -> DataFrame:
    """For every unit its ``path_ids`` (and ``path_names``) down to itself.

    A path begins at a root, whose ``next`` is null, or, where parents form a
    cycle, at a unit that it has twice.
    """
    ids = units.select(F.col(key).alias("next")).distinct()
    start = units.select(F.col(key).alias("unit_id"), F.col(parent).alias("parent"), F.array(F.col(key)).alias("path_ids"),
                         F.array(F.col(name) if name else F.lit(None)).alias("path_names"))
    # a parent that is no unit counts as none
    open_ones = start.join(ids.withColumn("known", F.col("next")), F.col("parent") == F.col("next"), "left").select(
        "unit_id", F.col("known").alias("next"), "path_ids", "path_names").checkpoint()
    known, ended = open_ones, None
    while True:
        done = F.col("next").isNull() | (F.size(F.array_distinct("path_ids")) < F.size("path_ids"))
        part = open_ones.where(done)
        ended = part if ended is None else ended.unionAll(part)
        open_ones = open_ones.where(~done)
        if open_ones.isEmpty():
            return ended
        above = known.select(F.col("unit_id").alias("next"), F.col("next").alias("above"), F.col("path_ids").alias("ids"),
                             F.col("path_names").alias("names"))
        open_ones = open_ones.join(above, "next").select(
            "unit_id", F.col("above").alias("next"), F.concat("ids", "path_ids").alias("path_ids"),
            F.concat("names", "path_names").alias("path_names")).checkpoint()
        known = ended.unionAll(open_ones)


def tree_paths(units: DataFrame, key: str = "unit_id", parent: str = "parent_id", name: str = "name") -> DataFrame:
    """Every unit reachable from a root, with root, depth and the id and name
    paths from the root. A root has no parent or names a missing one; units
    on a cycle or below one are left out."""
    return ways_up(units, key, parent, name).where("next IS NULL AND size(array_distinct(path_ids)) = size(path_ids)").select(
        "unit_id", F.get("path_ids", F.lit(0)).alias("root_id"), (F.size("path_ids") - 1).alias("depth"), "path_ids", "path_names")


def subtrees(units: DataFrame, anchors: DataFrame, key: str = "unit_id", parent: str = "parent_id") -> DataFrame:
    """(anchor_id, unit_id, levels) for every unit at or below each anchor; on a cycle each unit is met once."""
    above = ways_up(units, key, parent).select(
        "unit_id", F.posexplode(F.array_distinct(F.reverse("path_ids"))).alias("levels", "anchor_id"))
    return above.join(anchors.select(F.col(key).alias("anchor_id")), "anchor_id").select("anchor_id", "unit_id", "levels")
