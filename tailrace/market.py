"""Configuration for interval-priced markets."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class Benchmark:
    """A node that provides the reference price for an island."""

    node: str
    label: str
    island: str

    @property
    def price_column(self) -> str:
        """Name of this node's price column in wide-format benchmark tables."""
        return f"{self.node.lower()}_price"

    @property
    def spikes_column(self) -> str:
        """Name of this node's spike count column in wide-format benchmark tables."""
        return f"{self.node.lower()}_spikes"


@dataclass(frozen=True)
class Market:
    """Calendar, benchmarks and thresholds of a market. Derive variants with `dataclasses.replace`.

    Attributes:
        time_zone: Time zone in which a trading day runs from midnight to midnight.
        period_seconds: Length of a trading period.
        north: Primary benchmark, against which premiums and completeness are measured.
        south: Secondary benchmark, used for the inter-island spread.
        node_pattern: Regular expression that a node code must match in full.
        price_range: Minimum and maximum plausible price, inclusive.
        placeholder: Absolute value of the sentinel delivered in place of a price.
        spike_threshold: Prices strictly above this are spikes.
        seasons: Season of each month, from January to December.
        audited_from: First trading date that is expected to be complete.
        low_storage_pct: Storage below this percentage of normal is low.
        high_storage_pct: Storage above this percentage of normal is high.
        strict_periods: Validate periods against their own day's length instead of the longest day.
        extra_price_rules: Additional named SQL conditions that a price must meet after casting.
    """

    time_zone: str
    period_seconds: int
    north: Benchmark
    south: Benchmark
    node_pattern: str
    price_range: tuple[float, float]
    placeholder: float
    spike_threshold: float
    seasons: tuple[str, ...]
    audited_from: date
    low_storage_pct: int
    high_storage_pct: int
    strict_periods: bool = False
    extra_price_rules: Mapping[str, str] = field(default_factory=dict)

    @property
    def benchmarks(self) -> tuple[Benchmark, Benchmark]:
        """The northern and southern benchmarks."""
        return self.north, self.south

    @property
    def benchmark_nodes(self) -> list[str]:
        """Node codes of both benchmarks."""
        return [benchmark.node for benchmark in self.benchmarks]

    @property
    def day_lengths(self) -> list[int]:
        """Number of periods in a DST start day, a regular day and a DST end day."""
        return [hours * 3600 // self.period_seconds for hours in (23, 24, 25)]

    @property
    def max_period(self) -> int:
        """Highest period number on the longest day."""
        return max(self.day_lengths)


# New Zealand's wholesale electricity market; prices are in NZD per MWh.
NZ = Market(
    time_zone="Pacific/Auckland",
    period_seconds=1800,
    north=Benchmark("OTA2201", "Otahuhu (Auckland)", "NI"),
    south=Benchmark("BEN2201", "Benmore (South Island)", "SI"),
    node_pattern="[A-Z]{3}[0-9]{4}",
    price_range=(-10000.0, 50000.0),
    placeholder=100000.0,
    spike_threshold=500.0,
    seasons=(
        *["Summer"] * 2,
        *["Autumn"] * 3,
        *["Winter"] * 3,
        *["Spring"] * 3,
        "Summer",
    ),
    audited_from=date(1996, 10, 8),
    low_storage_pct=70,
    high_storage_pct=115,
)

# Start of the "recent" window for profiles and premiums, and the training cutoff for models.
RECENT_SINCE = date(2025, 9, 1)
