"""Full reloads of the grid and storage tables from files in the landing zone."""

from pyspark.sql import DataFrame

from tailrace import tables
from tailrace.cleaning.grid import deduplicate_grid_points
from tailrace.cleaning.lakes import lake_storage
from tailrace.sources import deliveries
from tailrace.sources.landing import LandingZone
from tailrace.sources.warehouse import Warehouse


def store_grid_points(warehouse: Warehouse, register: DataFrame) -> DataFrame:
    """Overwrite the clean grid table from raw register rows."""
    return warehouse.replace(
        tables.GRID_POINTS, deduplicate_grid_points(register), "One location per node"
    )


def store_lake_storage(
    warehouse: Warehouse, readings: DataFrame, lake_index: DataFrame
) -> DataFrame:
    """Overwrite the clean storage table from raw readings and the lake index."""
    storage = lake_storage(readings, lake_index)
    return warehouse.replace(
        tables.LAKE_STORAGE, storage, "Level and storage per lake and day"
    )


def refresh_grid_points(zone: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw and clean grid tables. Neither changes if there is no register file."""
    register = deliveries.read_file_set(zone, deliveries.REGISTER_FILES)
    raw_grid = warehouse.replace(
        tables.RAW_GRID, register, "The supply point register as delivered"
    )
    return store_grid_points(warehouse, raw_grid)


def refresh_lake_storage(zone: LandingZone, warehouse: Warehouse) -> DataFrame:
    """Overwrite the raw and clean storage tables. Neither changes if a file is missing."""
    readings = deliveries.read_file_set(zone, deliveries.STORAGE_FILES)
    lake_index = deliveries.read_file_set(zone, deliveries.LAKE_INDEX_FILES)
    raw_storage = warehouse.replace(
        tables.RAW_STORAGE, readings, "Lake readings as delivered"
    )
    return store_lake_storage(warehouse, raw_storage, lake_index)
