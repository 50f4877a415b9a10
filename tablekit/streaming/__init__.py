"""Structured Streaming versions of the count jobs."""

from tablekit.streaming.counts import published_counts, start_running_counts
from tablekit.streaming.jobs import (
    cancellation_counts,
    course_counts,
    log_match_total,
    start_cancellation_counts,
    start_course_enrolment,
    start_log_match_count,
)

__all__ = [
    "cancellation_counts",
    "course_counts",
    "log_match_total",
    "published_counts",
    "start_cancellation_counts",
    "start_course_enrolment",
    "start_log_match_count",
    "start_running_counts",
]
