"""Run parameters shared by the KPI jobs and the KPI codes they read and write."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# KPI codes as stored in the snapshot and history tables.
CURR_CYCLE = "CURR_CYCL_ID_NR"
PREV_CYCLE = "PRV_CYCL_ID_NR"
ACHIEVED_SALES = "ACHVD_SLS_AMT"
ACHIEVED_SEGMENT = "ACHVD_SGMT_LVL_CD"
NEXT_LEVEL_GAP = "NXT_LVL_SLS_AMT"
NEW_SEGMENT_DATE = "NEW_SGMT_LVL_DT"
QUALIFIED_SALES = "QLFD_SLS_AMT"
SEGMENT = "SEGMENT"
FIRST_TIME_SEGMENT = "FT_SGMT_LVL_CD"

ALL_KPI_CODES = (
    CURR_CYCLE, PREV_CYCLE, ACHIEVED_SALES, ACHIEVED_SEGMENT, NEXT_LEVEL_GAP, NEW_SEGMENT_DATE,
    QUALIFIED_SALES, SEGMENT, FIRST_TIME_SEGMENT,
)
REFRESH_KPI_CODES = (CURR_CYCLE, PREV_CYCLE, ACHIEVED_SALES, ACHIEVED_SEGMENT, NEXT_LEVEL_GAP, NEW_SEGMENT_DATE)

# Parameter row holding the inactivity period in days.
INACTIVITY_PARAMETER = "REPMR0030"
# First campaign of the tier model; earlier tier history never counts.
MODEL_START = "2021-03"


@dataclass(frozen=True)
class RunContext:
    """Parameters of one KPI run.

    ``as_of`` is the run date (the clock is never read inside a job, so runs
    repeat). ``mailplan`` selects a campaign close when set and the
    reappointment run when ``None``; ``campaign`` is the campaign being closed.
    ``dataset`` limits the run to one market; the others' stored rows stay as they are.
    """

    as_of: dt.date = dt.date(2021, 11, 15)
    mailplan: str | None = None
    campaign: str | None = None
    dataset: str | None = None
    model_start: str = MODEL_START
    inactivity_parameter: str = INACTIVITY_PARAMETER

    def with_(self, **changes) -> "RunContext":
        return replace(self, **changes)
