"""Tests for the query plan properties that let jobs scale to large and skewed data."""

import re
import time
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tailrace import tables
from tailrace.cleaning.prices import (
    PRICE,
    clean_prices,
    select_prices,
    valid_layers,
    valid_prices,
)
from tailrace.models.suspects import detect_price_anomalies
from tailrace.operators.joins import (
    broadcast_if_small,
    deduplicate_skewed,
    aggregate_for_skewed_join,
)
from tailrace.plans.corrections import release_quarantine, withdraw_load
from tailrace.plans.export import export_prices
from tailrace.plans.price_store import PriceStore
from tailrace.quality.loads import file_reconciliation
from tailrace.queries.catalog import discover_queries
from tailrace.session import checkpoint_root, checkpointed, run_concurrently
from tailrace.sources.dated_table import DatePartitionedTable
from tailrace.streaming.monitors import get_latest_prices, filter_unalerted_spikes
from tests.builders import (
    TRADING_DATE,
    NORTH,
    make_price_curves_df,
    day,
    make_raw_price_row,
    make_grid_points_df,
    load_time,
    make_prices_df,
    make_raw_prices_df,
    values,
)

QUERIES = discover_queries()


def get_executed_plan(df):
    """Execute the DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def get_shuffle_record_counts(plan):
    """Return the number of records written by each shuffle in the plan."""
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_record_counts(plan.plan())
    metrics = plan.metrics()
    children = plan.children()
    is_shuffle = plan.nodeName() == "Exchange"
    counts = [metrics.apply("shuffleRecordsWritten").value()] if is_shuffle else []
    for index in range(children.size()):
        counts += get_shuffle_record_counts(children.apply(index))
    return counts


def test_skewed_key_shuffles_one_record_per_task(spark):
    num_tasks = 4
    raw_df = spark.range(0, 40_000, 1, num_tasks).selectExpr(
        f"'{TRADING_DATE}' AS tradingdate",
        "string(if(id < 48, id + 1, 7)) AS tradingperiod",
        f"'{NORTH}' AS pointofconnection",
        "string(id) AS dollarspermegawatthour",
        "'a.csv' AS _source_file",
        "timestamp_seconds(0) AS _ingested_at",
    )
    clean_df = clean_prices(raw_df)
    assert max(get_shuffle_record_counts(get_executed_plan(clean_df))) == num_tasks
    assert clean_df.agg(count("*"), F.max(PRICE)).first() == (48, 39_999)


@pytest.mark.parametrize(
    "name",
    [
        "approx_price_quantiles",
        "clean_prices",
        "daily_node_prices",
        "file_reconciliation",
        "price_duration_curve",
        "price_gaps",
        "price_revision_history",
        "prices_as_of",
        "revision_impact",
        "run_report",
        "top_prices",
    ],
)
def test_raw_prices_are_scanned_once_and_reduced_before_shuffle(spark, data_root, name):
    sample_dir = data_root / "sf0.001"
    plan = get_executed_plan(QUERIES[name](spark, str(sample_dir)))
    raw_row_count = spark.read.parquet(str(sample_dir / "price_rows.parquet")).count()
    assert plan.toString().count("FileScan") == 1
    assert max(get_shuffle_record_counts(plan)) < raw_row_count / 10
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan.toString())


@pytest.mark.parametrize(
    "name",
    [
        "daily_benchmark_prices",
        "hourly_profile",
        "period_count_audit",
        "profile_extremes",
    ],
)
def test_benchmark_filter_is_pushed_down_to_raw_scan(spark, data_root, settings, name):
    settings("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(
        QUERIES[name](spark, str(data_root / "sf0.001"))
    ).toString()
    assert re.search(
        rf"PushedFilters: \[[^\]]*StringContains\(pointofconnection,{NORTH}", plan
    )


def test_alert_lookup_prunes_partitions_to_batch_months(spark, warehouse):
    alerts_table = DatePartitionedTable(warehouse, tables.SPIKE_ALERTS)
    spikes_df = make_prices_df(
        spark, [(TRADING_DATE, 1, NORTH, 900), (date(1999, 1, 1), 1, NORTH, 900)]
    )
    alerts_table.upsert(spikes_df.withColumnRenamed(PRICE, "alert_price"))
    unalerted_df = filter_unalerted_spikes(
        make_prices_df(spark, [(TRADING_DATE, 2, NORTH, 900)]), alerts_table
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2026-06",
        get_executed_plan(unalerted_df).toString(),
    )


def test_get_latest_prices_shuffles_only_latest_period(spark):
    rows = [make_raw_price_row(n, n % 48 + 1, on=day(n // 48)) for n in range(480)]
    plan = get_executed_plan(
        get_latest_prices(valid_prices(make_raw_prices_df(spark, *rows)))
    )
    assert (
        get_shuffle_record_counts(plan) == [1]
        and "SortAggregate" not in plan.toString()
    )


def test_undated_rejects_are_aggregated_per_file_before_window(spark):
    rows = [
        make_raw_price_row(1, node=f"N{n}", on="never", file=f"{n % 3}.csv")
        for n in range(300)
    ]
    plan = get_executed_plan(
        file_reconciliation(
            checkpointed(make_raw_prices_df(spark, *rows).repartition(2))
        )
    )
    assert max(get_shuffle_record_counts(plan)) <= 2 * 3


@pytest.mark.parametrize(
    "name", ["clean_prices", "placeholder_runs", "rule_failure_counts"]
)
def test_price_is_parsed_once_across_validation_rules(spark, data_root, name):
    plan = get_executed_plan(QUERIES[name](spark, str(data_root / "sf0.001")))
    assert plan.toString().count("try_cast(dollarspermegawatthour") == 1


def test_filtered_read_uses_partition_pruning_and_predicate_pushdown(
    spark, warehouse, settings
):
    settings("spark.sql.maxMetadataStringLength", "2000")
    store = PriceStore(warehouse)
    store.upsert_valid(
        make_raw_prices_df(
            spark, make_raw_price_row(1), make_raw_price_row(1, on=date(1999, 1, 1))
        )
    )
    plan = get_executed_plan(
        select_prices(store.clean.read(since=TRADING_DATE), [NORTH])
    ).toString()
    assert re.search(r"PartitionFilters: \[[^\]]*>= 2026", plan)
    assert re.search(rf"PushedFilters: \[[^\]]*EqualTo\(poc,{NORTH}\)", plan)


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHash"), (10**4, "SortMerge")]
)
def test_broadcasts_only_below_size_limit(spark, limit, join):
    lookup_df = spark.range(100).selectExpr("id", "sequence(1, 50) AS numbers")
    joined_df = spark.range(1000).join(broadcast_if_small(lookup_df, limit), "id")
    assert join in get_executed_plan(joined_df).toString()


def test_join_to_aggregates_splits_skewed_partition(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "4k")
    skewed_df = spark.range(0, 40_000, 1, 4).selectExpr(
        "if(id % 50 = 0, id, 7) AS key", "id"
    )
    joined_df = skewed_df.join(
        aggregate_for_skewed_join(skewed_df, "key", F.min("id").alias("least")), "key"
    )
    assert "skew=true" in get_executed_plan(joined_df).toString()
    deduplicated_df = deduplicate_skewed(joined_df, "key")
    assert "skew=true" in get_executed_plan(deduplicated_df).toString()
    assert (
        deduplicated_df.columns == joined_df.columns and deduplicated_df.count() == 801
    )


def test_checkpoints_use_configured_directory(spark):
    assert spark.conf.get("spark.checkpoint.dir") in checkpoint_root(spark)


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(9).count())
        )
    assert results == [9]


def test_checkpoint_cleans_up_only_its_own_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().getLocalDiskDirs()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*")
        }

    df = spark.range(1000).repartition(3)
    existing_files = list_shuffle_files()
    checkpointed_df = checkpointed(df)
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    recomputed_df = df.select("id")
    assert sorted(recomputed_df.collect()) == sorted(checkpointed_df.collect())
    assert list_shuffle_files() - existing_files


def make_full_day_prices(spark, price, load):
    """Build a DataFrame of 4800 raw prices: 48 periods for ten days at ten nodes."""
    keys = product(range(1, 49), [f"AAA{n:04}" for n in range(10)], map(day, range(10)))
    return make_raw_prices_df(
        spark, *[make_raw_price_row(price, *key, load=load) for key in keys]
    ).coalesce(1)


def test_withdraw_load_does_not_shuffle_raw_history_or_unaffected_prices(
    spark, warehouse, work_of
):
    raw_df = make_full_day_prices(spark, 10, 1).union(
        make_raw_prices_df(spark, make_raw_price_row(99, node="AAA0001", load=2))
    )
    store = PriceStore(warehouse)
    store.raw.add("history", raw_df)
    store.add_deliveries("history", raw_df)
    assert work_of(withdraw_load, store, load_time(2)).shuffled < 480
    assert store.clean.read().groupBy(PRICE).count().collect() == [(10, 4800)]


@pytest.mark.parametrize("limit", [1500, 0])
def test_sparse_upsert_avoids_shuffling_unaffected_nodes_within_broadcast_limit(
    spark, warehouse, work_of, monkeypatch, limit
):
    monkeypatch.setattr("tailrace.sources.dated_table.MAX_BROADCAST_BYTES", limit)
    store = PriceStore(warehouse)
    store.upsert_valid(make_full_day_prices(spark, 10, 1))
    new_rows = [
        make_raw_price_row(20, node="AAA0001", on=day(n), load=2) for n in range(-99, 1)
    ]
    metrics = work_of(store.upsert_valid, make_raw_prices_df(spark, *new_rows))
    assert (metrics.shuffled < 1200) == (limit > 0)
    assert metrics.written < 6000
    assert dict(store.clean.read().groupBy(PRICE).count().collect()) == {
        10: 4799,
        20: 100,
    }


def test_price_anomalies_are_scored_once_without_shuffle(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    nodes = [f"AAA{n:04}" for n in range(5)]
    curves_df = make_price_curves_df(
        spark, [(TRADING_DATE, n, node, 50 + n) for n in range(1, 49) for node in nodes]
    )
    grid_df = make_grid_points_df(spark, [(node, "NI", "Harbour") for node in nodes])
    plan = get_executed_plan(detect_price_anomalies(curves_df, grid_df))
    assert not re.search(r"Filter .*ASINH", plan.toString())
    assert not get_shuffle_record_counts(plan)


def test_release_quarantine_copies_unaffected_prices_once_without_shuffle(
    spark, warehouse, work_of
):
    raw_df = make_full_day_prices(spark, 10, 1).union(
        make_raw_prices_df(spark, make_raw_price_row(60000, node="AAA0001", load=2))
    )
    store = PriceStore(warehouse)
    store.add_deliveries("history", raw_df)
    metrics = work_of(release_quarantine, store, {"price_plausible": "true"})
    assert metrics.shuffled < 480 and 4800 <= metrics.written < 4900
    assert dict(store.clean.read().groupBy(PRICE).count().collect()) == {
        10: 4799,
        60000: 1,
    }


def test_node_codes_are_validated_only_after_aggregation(spark):
    layers_df = valid_layers(
        checkpointed(
            make_raw_prices_df(
                spark, make_raw_price_row(1), make_raw_price_row(2, node="nowhere")
            )
        )
    )
    plan = get_executed_plan(layers_df).toString()
    assert plan.rindex("RLIKE") < plan.index("HashAggregate")
    assert [layer.poc for layer in layers_df.collect()] == [NORTH]


def test_export_does_not_buffer_rows_for_sorting(spark, tmp_path, work_of):
    prices_df = make_prices_df(
        spark, [(day(31 * (n % 3)), n, NORTH, n) for n in range(1, 49)]
    )
    metrics = work_of(export_prices, prices_df.coalesce(1), str(tmp_path))
    assert (metrics.written, metrics.held_to_write, metrics.shuffled) == (48, 0, 0)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


@pytest.fixture
def first_write(spark, warehouse, monkeypatch):
    """Return the executed plan of the DataFrame that the initial load writes to the clean table."""
    written_dfs = []
    monkeypatch.setattr(
        DatePartitionedTable, "_overwrite", lambda _table, df: written_dfs.append(df)
    )
    PriceStore(warehouse).upsert_valid(
        make_full_day_prices(spark, 10, 1).repartition(2)
    )
    return get_executed_plan(*written_dfs).toString()


def test_new_prices_are_sorted_before_layers_are_exploded(first_write):
    assert first_write.index("Generate posexplode") < first_write.index("Sort [")


@pytest.mark.parametrize("limit", [2, 32])
def test_output_files_are_sorted_regardless_of_open_file_limit(
    spark, warehouse, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr("tailrace.sources.dated_table._OPEN_FILES", limit)
    rows = [
        make_raw_price_row(n, node=f"AAA{n % 3:04}", on=day(-5 * n)) for n in range(200)
    ]
    PriceStore(warehouse).upsert_valid(make_raw_prices_df(spark, *rows))
    arrow_tables = [
        pq.read_table(file)
        for file in tmp_path.glob("tables/silver_prices/*/*.parquet")
    ]
    sort_keys = [(name, "ascending") for name in tables.CLEAN_PRICES.key]
    assert sum(map(len, arrow_tables)) == 200 and all(
        table == table.sort_by(sort_keys) for table in arrow_tables
    )


def test_batch_receipt_is_computed_without_rereading_batch(spark, warehouse, work_of):
    raw_table = PriceStore(warehouse).raw
    null_rows = [(None,) * 6]
    raw_table.add(
        "mixed",
        make_raw_prices_df(
            spark,
            make_raw_price_row(1),
            make_raw_price_row(1),
            make_raw_price_row("", load=3),
            *null_rows,
        ),
    )
    raw_table.add("undated", make_raw_prices_df(spark, *null_rows))
    raw_table.add("empty", make_raw_prices_df(spark))
    raw_table.add("filtered", raw_table.read("mixed").where("false"))
    assert work_of(raw_table.add, "copy", raw_table.read("mixed")).read == 4
    load_times_micros = [
        load_time(load_number).timestamp() * 10**6 for load_number in (1, 3)
    ]
    assert values(raw_table.receipts()) == [
        ("copy", 4, *load_times_micros),
        ("empty", 0, None, None),
        ("filtered", 0, None, None),
        ("mixed", 4, *load_times_micros),
        ("undated", 1, None, None),
    ]


def test_withdraw_load_skips_raw_prices_from_unaffected_months(
    spark, warehouse, work_of, settings
):
    settings("spark.sql.parquet.outputTimestampType", "INT96")
    load_dfs = [
        make_raw_prices_df(spark, make_raw_price_row(n, on=day(40), load=n))
        for n in (2, 3)
    ]
    raw_df = make_full_day_prices(spark, 10, 1).union(load_dfs[0]).union(load_dfs[1])
    store = PriceStore(warehouse)
    store.raw.add("history", raw_df.repartitionByRange(3, "_ingested_at"))
    store.add_deliveries("history", raw_df)
    assert work_of(withdraw_load, store, load_time(3)).read < 480
    assert dict(store.clean.read().groupBy(PRICE).count().collect()) == {10: 4800, 2: 1}


def test_withdraw_load_scans_affected_months_only_for_lookup_and_copy(
    spark, warehouse, work_of
):
    faulty_df = make_raw_prices_df(
        spark, make_raw_price_row(99, 49, node="AAA0001", load=2)
    )
    store = PriceStore(warehouse)
    store.raw.add("faulty", faulty_df)
    store.upsert_valid(make_full_day_prices(spark, 10, 1).union(faulty_df))
    assert work_of(withdraw_load, store, load_time(2)).read < 2 * 4800
    assert store.clean.read().groupBy(PRICE).count().collect() == [(10, 4800)]
