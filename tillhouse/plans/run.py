"""Run context shared by the stages of the strict job."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Any

from tillhouse.sources.audit_log import AuditLog, AuditRecord

LOGGER = logging.getLogger(__name__)

StepListener = Callable[[str], None]


def new_batch_id(prefix: str) -> str:
    """Generate a batch ID from the prefix and ten random hex digits."""
    return f"{prefix}-{uuid.uuid4().hex[:10]}"


@dataclass(frozen=True)
class PipelineRun:
    """Context for a single load attempt.

    ``at`` is the logical timestamp of the load, written to rows and versions. Audit records use
    wall-clock time instead.
    """

    job_name: str
    batch_id: str
    at: datetime
    audit_log: AuditLog
    on_step: StepListener | None = None

    def finished(self, step: str) -> None:
        """Log a completed step and notify the listener, such as a scheduler's heartbeat."""
        LOGGER.info("batch %s finished %s", self.batch_id, step)
        if self.on_step:
            self.on_step(step)

    def audit(
        self,
        dataset: str,
        stage: str,
        status: str,
        started_at: datetime,
        *,
        output_rows: int = 0,
        rejected_rows: int = 0,
        **details: Any,
    ) -> None:
        """Write an audit record for a finished stage. Input rows are output plus rejected rows."""
        self.audit_log.write(
            AuditRecord(
                batch_id=self.batch_id,
                job_name=self.job_name,
                dataset=dataset,
                stage=stage,
                status=status,
                input_rows=output_rows + rejected_rows,
                output_rows=output_rows,
                rejected_rows=rejected_rows,
                started_at=started_at,
                completed_at=datetime.now(UTC),
                details=details,
            )
        )
