"""Areas where species were seen, on a grid of one-degree cells around the globe."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Columns of the grid; its last one touches the first.
COLUMNS = 360


def cell(latitude="latitude", longitude="longitude") -> list[Column]:
    """Row and column of a place's cell; longitude 180 is the same line as -180."""
    lng = F.floor(longitude).cast("int")
    return [F.floor(latitude).cast("int").alias("cell_lat"), F.when(lng == COLUMNS // 2, -COLUMNS // 2).otherwise(lng).alias("cell_lng")]


def on_globe(latitude="latitude", longitude="longitude") -> Column:
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def patch_of_each(cells: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The least cell of each cell's patch, for sorted distinct cells that touch by side or corner."""
    found: dict[tuple[int, int], tuple[int, int] | None] = dict.fromkeys(cells)
    for start in cells:
        if found[start] is not None:
            continue
        found[start], open_ = start, [start]
        while open_:
            lat, lng = open_.pop()
            for row in (lat - 1, lat, lat + 1):
                for step in (-1, 0, 1):
                    near = row, (lng + step + COLUMNS // 2) % COLUMNS - COLUMNS // 2
                    if near in found and found[near] is None:
                        found[near] = start
                        open_.append(near)
    return [found[one] for one in cells]


def patches(cells: DataFrame) -> DataFrame:
    """scientific_name, cell_lat, cell_lng and the patch (patch_lat, patch_lng) of every cell.

    A species has at most 181 x 360 cells however many sightings there are, so its cells fit
    into one task; chains of touching cells cannot be followed by built-in functions.
    """
    import pyarrow as pa

    def label(table):
        table = table.sort_by([("cell_lat", "ascending"), ("cell_lng", "ascending")])
        found = patch_of_each(list(zip(table.column("cell_lat").to_pylist(), table.column("cell_lng").to_pylist())))
        for name, values in zip(("patch_lat", "patch_lng"), zip(*found)):
            table = table.append_column(name, pa.array(values, pa.int32()))
        return table

    return (cells.select("scientific_name", "cell_lat", "cell_lng").groupBy("scientific_name")
            .applyInArrow(label, "scientific_name string, cell_lat int, cell_lng int, patch_lat int, patch_lng int"))


def range_patches(obs_status: DataFrame, stored) -> DataFrame:
    """The separate areas of each species' range with their cells, checklists and individuals.

    The sightings are shuffled once, by checklist. A checklist seldom leaves a cell, so those that
    have a species in one cell are only counted there; the others are kept and told apart within
    each patch. ``stored`` keeps both as an intermediate table, which is read to find the patches
    and to sum them up.
    """
    where = ["scientific_name", "cell_lat", "cell_lng"]
    visits = (obs_status.where(on_globe() & F.col("scientific_name").isNotNull())
              .select("scientific_name", *cell(), "sub_id", "individual_count").repartition("sub_id")
              .groupBy("sub_id", *where).agg(F.sum("individual_count").alias("individuals")))
    place, on_checklist = F.struct("cell_lat", "cell_lng"), Window.partitionBy("sub_id", "scientific_name")
    several = F.min(place).over(on_checklist) != F.max(place).over(on_checklist)
    found = stored(visits.withColumn("several", several)
                   .groupBy(*where, F.when(F.col("several"), F.col("sub_id")).alias("wanderer"))
                   .agg(F.count_if(~F.col("several") & F.col("sub_id").isNotNull()).alias("settled"), F.sum("individuals").alias("individuals")))
    labelled = stored(patches(found.select(*where).distinct()))
    patch = ["scientific_name", "patch_lat", "patch_lng"]
    return (found.join(labelled, where).groupBy(*patch, "wanderer")
            .agg(F.sum("settled").alias("settled"), F.sum("individuals").alias("individuals"), F.lit(0).alias("cells"))
            .unionByName(labelled.groupBy(*patch).agg(F.count("*").alias("cells")), allowMissingColumns=True)
            .groupBy(*patch).agg(F.sum("cells").alias("cells"), (F.coalesce(F.sum("settled"), F.lit(0)) + F.count("wanderer")).alias("checklists"),
                                 F.sum("individuals").alias("individuals")))
