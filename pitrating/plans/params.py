"""Fixed business constants and the parameters of one report run."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# The rating model whose scenarios carry financial statements.
FINANCIAL_MODEL = "FA_FIN"
DEFAULT_MODELS: tuple[str, ...] = (FINANCIAL_MODEL,)

# Approvals up to and including this instant read the legacy table
# generation; later approvals read the current one.
CUTOVER = dt.datetime(2023, 10, 10, 0, 0, 0)

# Route names.
LEGACY = "legacy"
CURRENT = "current"


@dataclass(frozen=True)
class ReportParams:
    """Inputs of one snapshot: report date D, today T, model list M, cut-over."""

    report_date: dt.date
    today: dt.date
    models: tuple[str, ...] = field(default=DEFAULT_MODELS)
    cutover: dt.datetime = CUTOVER
    # Width of the time buckets the as-of join of entity versions works in.
    version_bucket_days: int = 365

    def __post_init__(self) -> None:
        object.__setattr__(self, "models", tuple(self.models))
