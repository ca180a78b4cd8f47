"""Deduplicate the supply point register to one location per node."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnotnull,
    isnull,
    trim,
)

from tailrace.functions.parsing import as_double, as_int
from tailrace.operators.ranking import first_per_key

LOCATION_COLUMNS = [
    "island",
    "zone",
    "region",
    "description",
    "nztm_easting",
    "nztm_northing",
]


def deduplicate_grid_points(register: DataFrame) -> DataFrame:
    """Keep one register row per node code, without mixing fields from different rows.

    Prefer current records, then those with coordinates, then the region that sorts first. The
    remaining columns break ties, so the result does not depend on input order.
    """
    records = register.where(isnotnull("poc_code")).withColumns(
        {
            "poc": trim("poc_code"),
            "region": col("network_reporting_region"),
            "current_flag": as_int("current_flag"),
            **{axis: as_double(axis) for axis in ("nztm_easting", "nztm_northing")},
        }
    )
    sort_order = [
        desc_nulls_last("current_flag"),
        isnull("nztm_easting"),
        asc_nulls_first("region"),
        *[asc_nulls_last(name) for name in LOCATION_COLUMNS if name != "region"],
    ]
    return first_per_key(records, ["poc"], sort_order).select("poc", *LOCATION_COLUMNS)
