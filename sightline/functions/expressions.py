"""Column expressions shared by the staging and enrichment models.

Every function takes and returns Columns built from ``pyspark.sql.functions``
only, so the expressions stay inside whole-stage code generation and never
leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel texts written into the data by the models.
NOT_EXIST = "Not Exist"
MISSING_DATA = "Missing data"

# Region filled in for the polar area, spelled exactly as the published tables
# spell it, and the country code it applies to.
POLAR_REGION = "Antartica"
POLAR_CODE = "AQ"

# Accepted shapes of the sighting date text once trimmed: year-month-day with
# optional hour:minute and optional seconds; 1 or 2 digits outside the year.
DATETIME_SHAPE = r"^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}(:\d{1,2})?)?\z"

# Legacy conservation category codes and the current codes they stand for.
# Matching is exact and case-sensitive; any other code is kept as it is.
LEGACY_STATUS_CODES = {
    "LR/lc": "LC",
    "LR/nt": "NT",
    "LR/cd": "NT",
    "nt": "NT",
    "T": "NT",
    "NR": "NE",
}

# Time-of-day bands by inclusive hour range; any other hour, or none, is Night.
TIME_OF_DAY_BANDS = (("Morning", 5, 11), ("Afternoon", 12, 16), ("Evening", 17, 20))
NIGHT = "Night"

# Assessment scopes that get their own status column.
STATUS_SCOPES = {"Global": "global_status", "Europe": "europe_status",
                 "Mediterranean": "mediterranean_status"}

EUROPE = "Europe"

# Categories counted as threatened.
THREATENED = ("VU", "EN", "CR")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_datetime(text) -> Column:
    """Wall-clock datetime of the sighting text, or NULL when it is not one.

    The text is trimmed of surrounding spaces and must have one of the shapes
    in ``DATETIME_SHAPE`` and name a real calendar date and 24-hour time. The
    result is a zone-less timestamp, so the session time zone never shifts it.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DATETIME_SHAPE), trimmed.try_cast("timestamp_ntz"))


def datetime_date(dt) -> Column:
    return _col(dt).cast("date")


def datetime_time(dt) -> Column:
    """Time of day of a zone-less timestamp as ``HH:mm:ss``."""
    return F.substring(_col(dt).cast("string"), 12, 8)


def fill_region(region, code) -> Column:
    """A missing region becomes the polar region name, for the polar code only."""
    region = _col(region)
    return F.when(region.isNull() & (_col(code) == F.lit(POLAR_CODE)),
                  F.lit(POLAR_REGION)).otherwise(region)


def default_count(how_many) -> Column:
    """Individuals counted: half-away-from-zero rounding, 1 when absent or NaN."""
    c = _col(how_many)
    cleaned = F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
    return F.round(F.coalesce(cleaned, F.lit(1.0))).cast("bigint")


def normalize_status(code) -> Column:
    """Map legacy category codes onto current ones, leaving others unchanged."""
    code = _col(code)
    expr = None
    for legacy, current in LEGACY_STATUS_CODES.items():
        expr = (F.when(code == F.lit(legacy), F.lit(current)) if expr is None
                else expr.when(code == F.lit(legacy), F.lit(current)))
    return expr.otherwise(code)


def resolve_name(mapped, observed) -> Column:
    """Backbone name of a sighting.

    The observed name when the crosswalk says it has no backbone name,
    otherwise the crosswalk's name, which is NULL when no crosswalk row
    matched. (A NULL mapped name is not ``Not Exist``, so it stays NULL.)
    """
    mapped = _col(mapped)
    return F.when(mapped == F.lit(NOT_EXIST), _col(observed)).otherwise(mapped)


def coalesce_rank(taxon, mapped) -> Column:
    """Backbone rank, else the crosswalk's rank, else ``Missing data``."""
    return F.coalesce(_col(taxon), _col(mapped), F.lit(MISSING_DATA))


def derive_genus(genus, name) -> Column:
    """Backbone genus, else the first word of the resolved name (NULL for NULL)."""
    return F.coalesce(_col(genus), F.substring_index(_col(name), " ", 1))


def regional_status(region, europe, mediterranean, world) -> Column:
    """In Europe the European, else Mediterranean, else global status; elsewhere global."""
    return (F.when(_col(region) == F.lit(EUROPE),
                   F.coalesce(_col(europe), _col(mediterranean), _col(world)))
             .otherwise(_col(world)))


def hour_of(time_text) -> Column:
    return F.substring(_col(time_text), 1, 2).try_cast("int")


def time_of_day(time_text) -> Column:
    """Band of the day for an ``HH:mm:ss`` time; NULL time is Night."""
    hour = hour_of(time_text)
    expr = None
    for band, lo, hi in TIME_OF_DAY_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return expr.otherwise(F.lit(NIGHT))


def fill_missing_status(status) -> Column:
    return F.coalesce(_col(status), F.lit(MISSING_DATA))


def month_start(d) -> Column:
    return F.trunc(_col(d), "month")


def week_start(d) -> Column:
    """Monday on or before the date."""
    d = _col(d)
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def null_safe_flag(c) -> Column:
    return F.coalesce(_col(c), F.lit(False))
