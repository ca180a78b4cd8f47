"""Streaming jobs that process available data, stop, and resume from a checkpoint when rerun."""
