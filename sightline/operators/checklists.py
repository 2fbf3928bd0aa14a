"""Distinct checklists of groups, counted without remembering each checklist in each group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def by_sets_of_groups(rows: DataFrame, keys) -> DataFrame:
    """``groups``, ``individuals`` and ``checklists`` of sightings grouped by ``keys``.

    ``groups`` is the sorted set of all groups in which a checklist lies, and ``checklists``
    tells how many checklists have just this set. Most have one group or a few, so there are
    few sets however many checklists there are. Each single group also has a row, and only
    these rows have ``individuals``. The sightings are shuffled once, by checklist, which
    keeps alike rows side by side, so they compress well.
    """
    parts = (rows.select(*keys, "sub_id", "individual_count").repartition("sub_id")
             .groupBy("sub_id", *keys).agg(F.sum("individual_count").alias("individuals"))
             .groupBy("sub_id").agg(F.collect_list(F.struct(*keys, "individuals")).alias("parts")))

    def group(part):
        return F.struct(*[part[key].alias(key) for key in keys])

    def row(groups, individuals, checklists):
        return F.struct(groups.alias("groups"), individuals.cast("bigint").alias("individuals"),
                        checklists.cast("bigint").alias("checklists"))

    whole = row(F.sort_array(F.transform("parts", group)), F.lit(None), F.when(F.col("sub_id").isNotNull(), 1).otherwise(0))
    single = F.transform("parts", lambda part: row(F.array(group(part)), part["individuals"], F.lit(0)))
    return (parts.select(F.inline(F.concat(F.array(whole), single))).groupBy("groups")
            .agg(F.sum("individuals").alias("individuals"), F.sum("checklists").alias("checklists")))
