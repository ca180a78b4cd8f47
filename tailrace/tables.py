"""Table definitions for the bronze (raw text), silver (cleaned) and gold (analytics) layers."""

from tailrace.cleaning.prices import NODE_DAY_KEY
from tailrace.sources.deliveries import LINEAGE_SCHEMA, RAW_PRICE_SCHEMA
from tailrace.sources.warehouse import PartitionGrain, TableSpec

_KEY_SCHEMA = "trading_date DATE, trading_period INT, poc STRING"
_TYPED_SCHEMA = (
    f"{_KEY_SCHEMA}, price_nzd_mwh DOUBLE, source_file STRING, ingested_at TIMESTAMP"
)
_CLEAN_SCHEMA = (
    f"{_TYPED_SCHEMA}, interval_start_utc TIMESTAMP, interval_start_nz TIMESTAMP_NTZ"
)
_LAYER_SCHEMA = "poc STRING, trading_date DATE, ingested_at TIMESTAMP, source_file STRING, curve ARRAY<DOUBLE>"
_DAILY_SCHEMA = (
    "trading_date DATE, poc STRING, avg_price DOUBLE, max_price DOUBLE, p95_price DOUBLE, "
    "spike_periods BIGINT, periods BIGINT"
)
_LOADED_FILE_SCHEMA = "path STRING, size_bytes BIGINT, modified_at TIMESTAMP, load_number INT, ingested_at TIMESTAMP"

RAW_PRICES = TableSpec(
    "bronze_prices",
    RAW_PRICE_SCHEMA,
    "Every delivered price line, with its file and load time",
    load_time="_ingested_at",
)
# Raw batch name prefixes that identify the ingestion method.
STREAMED = "stream-"
PLANNED = "load-"
MERGED = "merge-"
STREAMED_FILES = TableSpec(
    "price_files_streamed",
    LINEAGE_SCHEMA,
    "The files that the stream had loaded when a planned load last looked",
    load_time="_ingested_at",
)
WITHDRAWN_LOADS = TableSpec(
    "withdrawn_price_loads",
    "_ingested_at TIMESTAMP",
    "The loads whose raw rows count for nothing",
)
LOAD_PLANS = TableSpec(
    "price_load_plans", _LOADED_FILE_SCHEMA, "The files that each load set out to read"
)
MANIFEST = TableSpec(
    "price_file_manifest",
    _LOADED_FILE_SCHEMA,
    "The file versions whose rows are stored",
)
CLEAN_PRICES = TableSpec(
    "silver_prices",
    _CLEAN_SCHEMA,
    "The current valid price of each node and period",
    NODE_DAY_KEY,
)
QUARANTINE = TableSpec(
    "silver_prices_quarantine",
    f"{_TYPED_SCHEMA}, failed_rules ARRAY<STRING>",
    "Rejected price deliveries and the reasons",
)
PRICE_CHANGES = TableSpec(
    "silver_price_changes",
    f"{_TYPED_SCHEMA}, outcome STRING",
    "The prices that each batch of updates inserted or updated",
)
DAILY_NODE_PRICES = TableSpec(
    "gold_daily_node_prices",
    f"{_DAILY_SCHEMA}, min_price DOUBLE, peak_period INT, refreshed_by STRING",
    "Every node's trading days, with the batch of updates that last changed each",
    NODE_DAY_KEY,
    PartitionGrain.YEAR,
)
LIVE_DAILY_PRICES = TableSpec(
    "live_daily_prices",
    _DAILY_SCHEMA,
    "The benchmarks' trading days so far",
    NODE_DAY_KEY,
    PartitionGrain.YEAR,
)
LIVE_BENCHMARK_PRICES = TableSpec(
    "live_benchmark_prices",
    _LAYER_SCHEMA,
    "The current prices behind live_daily_prices",
    NODE_DAY_KEY,
    PartitionGrain.YEAR,
)
LIVE_NODE_PREMIUM = TableSpec(
    "live_node_premium",
    "poc STRING, trading_date DATE, periods BIGINT, premium_vs_ota DOUBLE",
    "Daily premiums over the northern benchmark so far",
    NODE_DAY_KEY,
    PartitionGrain.YEAR,
)
LIVE_NODE_PRICES = TableSpec(
    "live_node_prices",
    _LAYER_SCHEMA,
    "The current prices behind live_node_premium",
    NODE_DAY_KEY,
)
SPIKE_ALERTS = TableSpec(
    "live_spike_alerts",
    f"{_KEY_SCHEMA}, interval_start_utc TIMESTAMP, alert_price DOUBLE",
    "One alert for each node and period that was ever delivered with a spike",
    [*NODE_DAY_KEY, "trading_period"],
)
LOAD_QUALITY_UPDATES = TableSpec(
    "live_load_quality_updates",
    "load_day DATE, raw_rows BIGINT, rejected_rows BIGINT, placeholder_rows BIGINT, "
    "rejected_share DOUBLE, oldest_day DATE, newest_day DATE",
    "Running counts per day of loading, as published after each batch",
    ["load_day"],
)
LATEST_PRICE_UPDATES = TableSpec(
    "live_latest_price_updates",
    _TYPED_SCHEMA,
    "The most recent price of each node, as published after each batch",
    ["poc"],
)

# These tables are fully overwritten and take their schema from their source files or queries.
RAW_GRID = "bronze_grid_points"
RAW_STORAGE = "bronze_hydro_storage"
GRID_POINTS = "silver_grid_points"
LAKE_STORAGE = "silver_hydro_storage"
NODE_TOTALS = "silver_price_totals"
LOAD_QUALITY = "live_load_quality"
LATEST_PRICES = "live_latest_prices"
DAILY_BENCHMARKS = "gold_daily_reference_prices"
MONTHLY_BENCHMARKS = "gold_monthly_prices"
HOURLY_PROFILE = "gold_hourly_profile"
NATIONAL_STORAGE = "gold_hydro_national"
PRICE_VS_STORAGE = "gold_price_vs_storage"
NODE_PREMIUM = "gold_node_premium"
ANALYTICAL_TABLES = (
    DAILY_BENCHMARKS,
    MONTHLY_BENCHMARKS,
    HOURLY_PROFILE,
    NATIONAL_STORAGE,
    PRICE_VS_STORAGE,
    NODE_PREMIUM,
)
