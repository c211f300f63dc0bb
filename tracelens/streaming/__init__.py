"""Structured Streaming versions of the task and machine event analyses."""

from tracelens.streaming.queries import (
    failure_trend_stream, late_event_eviction_rate_stream, stamped_task_events,
    tasks_per_class_stream, windowed_eviction_rate_stream,
)
from tracelens.streaming.runner import read_event_stream, run_append, run_complete

__all__ = [
    "failure_trend_stream", "late_event_eviction_rate_stream", "stamped_task_events",
    "tasks_per_class_stream", "windowed_eviction_rate_stream",
    "read_event_stream", "run_append", "run_complete",
]
