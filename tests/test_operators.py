"""Tests that compare the generic operators with brute-force reference results."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, desc, floor

from tailrace.operators.components import connected_components
from tailrace.operators.joins import join_as_of
from tailrace.operators.pairwise import compare_series
from tailrace.operators.ranking import top_n_per_key, with_exclusive_prefix_sum
from tailrace.operators.rules import apply_rules
from tailrace.operators.runs import find_consecutive_runs
from tailrace.operators.slots import CURVE, SlotSpec, merge_curves
from tailrace.session import create_local_dataframe
from tests.builders import day, values


def test_apply_rules_splits_all_rows_into_passed_and_rejected(spark):
    df = create_local_dataframe(spark, [(4,), (4,), (3,), (-3,), (None,)], "n INT")
    result = apply_rules(df, {"positive": "n > 0", "even": col("n") % 2 == 0})
    assert values(result.passed, "n") == [4, 4]
    both_rules = ["positive", "even"]
    assert values(result.rejected) == [
        (None, both_rules),
        (-3, both_rules),
        (3, ["even"]),
    ]


def test_all_rows_pass_when_rules_are_empty(spark):
    result = apply_rules(spark.range(3), {})
    assert (result.passed.count(), result.rejected.count()) == (3, 0)


@pytest.mark.parametrize("count", [5, 70])
def test_overlay_keeps_latest_value_per_slot(spark, count):
    rng = random.Random(count)
    rows = [
        (rng.randrange(4), rng.randrange(9), rng.randint(1, count), rng.random())
        for _ in range(12 * count)
    ]
    latest_by_slot = {
        (key, slot): (version, value) for key, version, slot, value in sorted(rows)
    }

    slots = SlotSpec("slot", "value", count)
    df = create_local_dataframe(
        spark, rows, "key INT, version INT, slot INT, value DOUBLE"
    )
    overlay_df = slots.overlay(
        slots.pack(df, ["key", "version"]), ["key"], [desc("version")]
    )
    overlay_rows = values(slots.unpack(overlay_df), "key", "slot", "version", "value")
    assert overlay_rows == sorted(
        (*slot_key, *latest) for slot_key, latest in latest_by_slot.items()
    )

    merged_df = overlay_df.groupBy("key").agg(
        merge_curves(collect_list(CURVE)).alias(CURVE)
    )
    merged_rows = values(slots.unpack(merged_df), "key", "slot", "value")
    assert merged_rows == [(key, slot, value) for key, slot, _, value in overlay_rows]


def test_top_n_per_key_treats_null_as_a_key(spark):
    df = create_local_dataframe(
        spark, [("a", 1), ("a", 3), ("a", 2), (None, 9)], "key STRING, n INT"
    )
    top_df = top_n_per_key(df, ["key"], [desc("n")], 2, "rank")
    assert values(top_df) == [(None, 9, 1), ("a", 2, 2), ("a", 3, 1)]


def test_exclusive_prefix_sum_excludes_ties_and_spans_blocks(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(-20, 20), rng.randrange(9)) for _ in range(80)]
    df = create_local_dataframe(spark, rows, "at INT, amount INT")
    order_col = col("at")
    totals_df = with_exclusive_prefix_sum(
        df, "before", col("amount"), order_col, floor(order_col / 7)
    )
    expected = [
        (position, n, sum(m for other_position, m in rows if other_position < position))
        for position, n in rows
    ]
    assert values(totals_df) == sorted(expected)


@pytest.mark.parametrize("block_steps", [1, 4, 1000])
def test_consecutive_runs_are_independent_of_block_size(spark, block_steps):
    rng = random.Random(2)
    rows = [
        (key, 3 * n, n) for key in "ab" for n in range(-30, 30) if rng.random() < 0.8
    ]
    expected = []
    for _, run in itertools.groupby(
        enumerate(rows), lambda row: (row[1][0], row[1][2] - row[0])
    ):
        keys, positions, amounts = zip(*[row for _, row in run])
        expected.append((keys[0], positions[0], positions[-1], len(keys), sum(amounts)))

    df = create_local_dataframe(spark, rows, "key STRING, at INT, amount INT")
    runs_df = find_consecutive_runs(
        df, ["key"], col("at"), {"amount": F.sum}, 3, block_steps
    )
    assert values(runs_df) == expected


def test_as_of_join_never_matches_future_rows(spark):
    left_rows = [
        ("a", day(0)),
        ("a", day(1)),
        ("a", day(4)),
        ("a", day(900)),
        ("b", day(7)),
    ]
    left_df = create_local_dataframe(
        spark, [*left_rows, ("a", None), ("c", day(7))], "key STRING, asked DATE"
    )
    right_rows = [("a", day(1), 10), ("a", day(5), 50), ("b", day(2), 20)]
    right_df = create_local_dataframe(
        spark, right_rows, "key STRING, known DATE, n INT"
    )
    joined_df = join_as_of(left_df, right_df, "asked", "known", by=["key"])
    actual = [n for *_, n in values(joined_df, "key", "asked", "n")]
    assert actual == [None, None, 10, 10, 50, 20, None]


def test_connected_components_handles_chain_star_and_self_loop(spark):
    chain = random.Random(3).sample(range(100, 140), 40)
    edges = [
        *itertools.pairwise(chain),
        *[(50, n) for n in range(1, 20)],
        (7, 50),
        (99, 99),
    ]
    components_df = connected_components(
        create_local_dataframe(spark, edges, "a INT, b INT"), "a", "b"
    )
    expected = dict.fromkeys(chain, 100) | dict.fromkeys([50, *range(1, 20)], 1)
    assert values(components_df) == sorted(expected.items())


@pytest.mark.parametrize(("tile_members", "block_positions"), [(2, 3), (128, 64)])
def test_pairwise_statistics_are_independent_of_tile_size(
    spark, tile_members, block_positions
):
    rng = np.random.default_rng(4)
    series = {member: rng.normal(1e4, 5, (8, 4)) for member in "abcdefgh"}
    series["c"][:] = 0.1
    for matrix in series.values():
        matrix[rng.random(matrix.shape) < 0.3] = np.nan
    series["d"][:4], series["e"][4:] = np.nan, np.nan
    groups = dict.fromkeys("abcdef", "large") | {"g": "alone", "h": None}

    curves = [
        (member, position - 2, [None if np.isnan(value) else value for value in curve])
        for member, matrix in series.items()
        for position, curve in enumerate(matrix)
    ]
    metrics_df = compare_series(
        create_local_dataframe(
            spark, curves, "member STRING, position INT, curve ARRAY<DOUBLE>"
        ),
        create_local_dataframe(
            spark, list(groups.items()), "member STRING, group STRING"
        ),
        tile_members,
        block_positions,
    )
    metrics_by_pair = {(a, b): metrics for a, b, _, *metrics in metrics_df.collect()}
    assert metrics_by_pair.keys() == set(itertools.combinations("abcdef", 2)) - {
        ("d", "e")
    }
    for (a, b), metrics in metrics_by_pair.items():
        overlap_mask = ~np.isnan(series[a] + series[b])
        x = series[a][overlap_mask]
        y = series[b][overlap_mask]
        correlation = None if "c" in (a, b) else np.corrcoef(x, y)[0, 1]
        assert metrics == pytest.approx(
            [len(x), (x - y).mean(), abs(x - y).mean(), correlation]
        )
