"""Build small raw-table folders from invented rows for tests."""

from __future__ import annotations

import os
import tempfile

from sightline.sources import schemas


def write_tables(spark, tables: dict[str, list[tuple]], root: str | None = None) -> str:
    """Write each table's rows with its declared schema under a new root folder.

    Tables not given are written empty, so every job finds all its inputs.
    """
    root = root or tempfile.mkdtemp(prefix="sightline-rows-")
    for name, ddl in schemas.INPUTS.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, ddl).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(root, f"{name}.parquet"))
    return root


def observation(code, sub, com, sci, dt, how_many, lat=1.0, lng=2.0, country=None, region=None,
                valid=False, reviewed=False, private=False, request_date=None):
    import datetime
    names = {"FR": ("France", "Europe"), "DZ": ("Algeria", "Africa"), "AQ": ("Antarctica", None)}
    country_name, region_name = names.get(code, (country, region))
    return (code, country_name if country is None else country,
            region_name if region is None else region, com, sci, dt, lat, lng, how_many, valid,
            reviewed, private, sub, request_date or datetime.date(2024, 1, 10))
