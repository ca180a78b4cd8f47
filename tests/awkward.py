"""Edge-case extracts. All data is synthetic, including the deliberately corrupted text."""

import random
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from tailrace.session import create_local_dataframe
from tailrace.sources.extracts import FEED_SCHEMAS
from tests.builders import (
    PRICE_CSV_HEADER,
    LONG_DAY,
    NORTH,
    SHORT_DAY,
    SOUTH,
    day,
    make_raw_price_row,
    load_time,
)

NODES = [NORTH, SOUTH, "AAA0001", "BBB0002", "CCC0003"]
FLAT_NODE = "FLA0000"
MONTHS = [date(2024 + month // 12, month % 12 + 1, 5) for month in range(22)]
DAYS = [
    *MONTHS,
    *[day(offset, start) for start in (SHORT_DAY, LONG_DAY) for offset in (-1, 0, 1)],
]


def _generate_prices(rng: random.Random, count: int) -> list[tuple]:
    """Generate random price rows over few keys to force duplicates, revisions and conflicts."""
    dates = [*DAYS, *DAYS[-6:] * 6, "2026-4-5", " 2026-04-06 ", "2026-04-04T09"]
    dates += ["2026", "2024-02-30", "05/04/2026", "45839", "", None]
    periods = [
        *range(1, 51),
        *range(1, 51),
        " 7 ",
        "+8",
        "0",
        "51",
        "1.5",
        "9" * 11,
        "",
        None,
    ]
    nodes = [
        *NODES * 8,
        f" {NORTH} ",
        f"{NORTH}\n",
        f"{NORTH}\t",
        "ota2201",
        "ØTA2201",
        "",
        None,
    ]
    edge_prices = [
        "NaN",
        "-Infinity",
        "1e5",
        -100000,
        -10000,
        50000,
        50000.01,
        500,
        0,
        "$5",
        "",
        None,
    ]
    return [
        make_raw_price_row(
            (
                rng.choice(edge_prices)
                if rng.random() < 0.1
                else rng.randrange(-80, 3200) / 4
            ),
            rng.choice(periods),
            rng.choice(nodes),
            rng.choice(dates),
            load=rng.choice([-400, -181, 1, 2]),
            file=rng.choice(
                ["202604_FinalEnergyPrices.csv", "fix.csv", "Ω.csv", "𝒜.csv"]
            ),
        )
        for _ in range(count)
    ]


def _generate_readings(rng: random.Random) -> list[tuple]:
    def make_reading(site, reading_date, storage, level="300", quality_code="10"):
        return (
            str(reading_date),
            level,
            storage,
            quality_code,
            f"hydro/SI_{site}_Storage_L.csv",
            load_time(1),
        )

    rows = [
        make_reading(site, day(offset, month), str(rng.randrange(1, 4000) / 8))
        for site in ("AAA", "BBB")
        for month in MONTHS
        for offset in range(-3, 2)
        if rng.random() < 0.9
    ]
    for site in ("AAA", "BBB", "none"):
        rows += [
            make_reading(site, "2024-02-29", "0", None, None),
            make_reading(site, "2025-03-01", "0", "0"),
            make_reading(site, "2023-12-25", "NaN", "NaN"),
            make_reading(site, "never", "-1", "ice", "1.5"),
        ]
    return rows


def _generate_register(rng: random.Random) -> list[tuple]:
    def make_record(poc, current_flag, island, region, easting="1"):
        description = rng.choice(["Yard", "Ōtaki", None])
        return (
            poc,
            current_flag,
            island,
            "Z",
            region,
            description,
            easting,
            "2",
            "register.csv",
            load_time(1),
        )

    valid_records = [
        make_record(node, "1", "NI", "North") for node in (NORTH, "AAA0001", FLAT_NODE)
    ]
    field_choices = (
        [SOUTH, "BBB0002 ", "bbb0002", "", None],
        ["1", " 0", "Y", None],
        ["SI", "si", None],
        ["South", "", None],
        ["5", "tbc", None],
    )
    return valid_records + [
        make_record(*map(rng.choice, field_choices)) for _ in range(25)
    ]


def _files(directory: str, contents: list[str]) -> list[tuple]:
    return [
        (f"{directory}/{index}.csv", load_time(1), text)
        for index, text in enumerate(contents)
    ]


def generate_edge_case_feeds() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    constant_price_rows = [
        make_raw_price_row(20.25, period, FLAT_NODE, trading_date)
        for trading_date in DAYS
        for period in range(1, 9)
    ]
    headers = [
        "",
        "\r\n\n",
        f"\ufeff\r\n{PRICE_CSV_HEADER}\r\n1,2,3,4\r\n\r\n,,,",
        f"{PRICE_CSV_HEADER.upper()},Extra\n1\n",
        ",".join(reversed(PRICE_CSV_HEADER.split(","))),
        f"{PRICE_CSV_HEADER} \n",
        '"A, b",a_b,,%,_Row id,__x__,Mm³,K',
    ]
    return {
        "price_rows": _generate_prices(rng, 6000) + constant_price_rows,
        "price_updates": _generate_prices(rng, 600),
        "lake_readings": _generate_readings(rng),
        "lake_index": [
            ("AAA", "f", None, "s", "SI"),
            ("AAA", "f", "A", None, None),
            (None,) * 5,
        ],
        "supply_points": _generate_register(rng),
        "price_files": _files("prices", headers),
        "reference_files": _files("hydro", headers),
    }


def write_extracts(
    spark: SparkSession, output_dir: Path, feeds: dict[str, list[tuple]]
) -> Path:
    """Write every feed as Parquet. Feeds missing from `feeds` are written with no rows."""
    for feed, schema in FEED_SCHEMAS.items():
        df = create_local_dataframe(spark, feeds.get(feed, []), schema)
        df.coalesce(2).write.parquet(str(output_dir / f"{feed}.parquet"))
    return output_dir
