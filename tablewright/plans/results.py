"""The result type returned by jobs, and helpers for building it."""

import logging
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobResult:
    """A job's output DataFrame, JSON-serialisable report (metrics, text and short lists) and any additional tables."""

    rows: DataFrame
    report: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)


def log_and_build_result(rows: DataFrame, **report: Any) -> JobResult:
    """Log each report entry and return the rows and report as a :class:`JobResult`."""
    for name, value in report.items():
        logger.info("%s: %s", name, value)
    return JobResult(rows, report)


def collect_records(summary_df: DataFrame) -> list[dict[str, Any]]:
    """Collect a DataFrame as dicts for a report. Intended for tables bounded by model size, such as weights."""
    return [row.asDict() for row in summary_df.collect()]
