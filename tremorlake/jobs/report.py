"""Reports returned by load jobs."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from typing import Self

_log = logging.getLogger("tremorlake")


class RejectedDaysError(Exception):
    """Raised when some days failed validation and were not written. The remaining days were still written."""


@dataclass(frozen=True)
class LoadReport:
    """The outcome of one pipeline stage for each requested day."""

    stage: str
    rows_written: Mapping[str, int]
    """Row counts by table name."""
    loaded: Collection[date] = frozenset()
    skipped: Collection[date] = frozenset()
    """Days already present in the target."""
    not_ready: Collection[date] = frozenset()
    """Days with no rows in the upstream stage."""
    rejected: Mapping[date, str] = field(default_factory=dict)
    """Rejection reason by day. See the warehouse's ``audit`` layer for details."""

    def among(
        self, requested_days: Collection[date], skipped_days: Collection[date]
    ) -> Self:
        """Return a copy that records ``skipped_days`` and marks requested days with no outcome as not ready."""
        return replace(
            self,
            skipped=skipped_days,
            not_ready=set(requested_days).difference(
                skipped_days, self.loaded, self.rejected
            ),
        )

    def log(self) -> Self:
        _log.info(
            "%s: %d days loaded, %d skipped, %d not ready; rows written: %s",
            self.stage,
            len(self.loaded),
            len(self.skipped),
            len(self.not_ready),
            dict(self.rows_written),
        )
        if self.rejected:
            _log.warning("%s", self._rejections())
        return self

    def raise_if_rejected(self) -> None:
        if self.rejected:
            raise RejectedDaysError(self._rejections())

    def _rejections(self) -> str:
        details = ", ".join(
            f"{day} ({reason})" for day, reason in sorted(self.rejected.items())
        )
        return f"{self.stage} rejected {details}"
