"""Column expressions shared by the telemetry jobs."""

from sparktally.functions.tags import (
    ELAPSED_KEY_PREFIX,
    TAG_LENGTH,
    elapsed_key,
    error_tag,
    failure_message,
    first_label,
    host_tag,
    metric_tag,
    task_outcome,
)

__all__ = [
    "ELAPSED_KEY_PREFIX",
    "TAG_LENGTH",
    "elapsed_key",
    "error_tag",
    "failure_message",
    "first_label",
    "host_tag",
    "metric_tag",
    "task_outcome",
]
