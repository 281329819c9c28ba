"""Structured Streaming versions of the arrival loads."""

from portolan.streaming.arrivals import (
    read_arrival_stream,
    run_to_end,
    read_daily_port_counts,
    start_daily_port_counts,
    start_distinct_arrivals,
    start_fact_stream,
)

__all__ = [
    "read_arrival_stream",
    "run_to_end",
    "read_daily_port_counts",
    "start_daily_port_counts",
    "start_distinct_arrivals",
    "start_fact_stream",
]
