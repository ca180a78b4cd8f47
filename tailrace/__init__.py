"""Spark jobs and analytics for half-hourly electricity prices and hydro storage."""

from tailrace.market import NZ, RECENT_SINCE, Benchmark, Market

__all__ = ["NZ", "RECENT_SINCE", "Benchmark", "Market"]
