"""Batch identifiers and metrics reporting for job runs."""

import logging
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from typing import Any, Self

NIGHTLY_START = time(2, 0, tzinfo=UTC)

Report = dict[str, Any]

log = logging.getLogger("tillhouse")


@dataclass(frozen=True)
class Batch:
    """A single job run. Retries reuse the same batch so they can detect their earlier writes."""

    id: str
    started_at: datetime

    @classmethod
    def nightly(cls, run_date: date, batch_id: str | None = None) -> Self:
        """Create the nightly batch for ``run_date``. The ID defaults to its start timestamp."""
        started_at = datetime.combine(run_date, NIGHTLY_START)
        return cls(batch_id or f"{started_at:%Y%m%d_%H%M%S}", started_at)

    @property
    def day(self) -> date:
        return self.started_at.date()


def report(job: str, **metrics: Any) -> Report:
    """Log and return a job's metrics."""
    log.info("%s: %s", job, metrics)
    return metrics
