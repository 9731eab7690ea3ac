"""Tags and classifications that turn one task-end event into counter keys.

All helpers take and return :class:`~pyspark.sql.Column` objects, so they run
inside whole-stage code generation and work the same on batch and streaming
DataFrames. Spark's ``substring`` counts code points, so a 30-character cut
never splits a surrogate pair.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys keep at most this many characters of a host or message.
TAG_LENGTH = 30

# Outcome names, as the counter families spell them.
SUCCESS = "Success"
EXCEPTION_FAILURE = "ExceptionFailure"
TASK_FAILED_REASON = "TaskFailedReason"

# Text used when an exception failure carried no exception object, and when an
# application's driver host is unknown.
UNKNOWN = "UNKNOWN"

# The duration gauge is named "...InSecs" but holds milliseconds; the name is
# kept so that dashboards built on it keep working.
ELAPSED_KEY_PREFIX = "applicationElapsedTimeInSecs."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def metric_tag(text: Column | str) -> Column:
    """Null as ``''``, first 30 characters, every ``.`` replaced by ``_``.

    Nothing is trimmed and case is kept, so texts that share their first 30
    characters share a tag.
    """
    return F.translate(F.substring(F.coalesce(_col(text), F.lit("")), 1, TAG_LENGTH), ".", "_")


def first_label(host: Column | str) -> Column:
    """The part of a host name before its first dot (the whole name if none)."""
    return F.substring_index(_col(host), ".", 1)


def host_tag(host: Column | str) -> Column:
    """First label of the host, cut to 30 characters; a null host gives ``''``.

    IPv4 hosts keep only their first number, so ``10.0.0.5`` and ``10.0.0.6``
    share the tag ``10``.
    """
    return F.substring(F.coalesce(first_label(host), F.lit("")), 1, TAG_LENGTH)


def task_outcome(reason: Column | str = "reason") -> Column:
    """``Success``, ``ExceptionFailure`` or ``TaskFailedReason`` for any other reason.

    Comparison is exact. Killed, commit-denied, resubmitted and lost-executor
    attempts are all ``TaskFailedReason``.
    """
    r = _col(reason)
    return (
        F.when(r == SUCCESS, F.lit(SUCCESS))
        .when(r == EXCEPTION_FAILURE, F.lit(EXCEPTION_FAILURE))
        .otherwise(F.lit(TASK_FAILED_REASON))
    )


def failure_message(
    has_exception: Column | str = "has_exception",
    has_cause: Column | str = "has_cause",
    cause_message: Column | str = "cause_message",
    message: Column | str = "message",
) -> Column:
    """The text that names an exception failure.

    ``UNKNOWN`` when no exception object was attached; otherwise the direct
    cause's message when there is a cause (a null cause message stays null and
    does not fall back); otherwise the exception's own message. Only one
    cause level is unwrapped.
    """
    return (
        F.when(~_col(has_exception), F.lit(UNKNOWN))
        .when(_col(has_cause), _col(cause_message))
        .otherwise(_col(message))
    )


def error_tag(error_string: Column | str = "error_string") -> Column:
    """Tag of a non-exception failure: :func:`metric_tag` of its error text."""
    return metric_tag(error_string)


def elapsed_key(driver_host: Column | str = "driver_host") -> Column:
    """Key of the application-duration gauge.

    The driver host is cut at its first dot but not to 30 characters; a null
    host becomes ``UNKNOWN``.
    """
    return F.concat(
        F.lit(ELAPSED_KEY_PREFIX), F.coalesce(first_label(driver_host), F.lit(UNKNOWN))
    )
