"""Default dates for the named queries. No query reads the system clock, so results are reproducible."""

from dataclasses import replace
from datetime import date, datetime

from siftgate.runs import MANUAL, Run

AS_OF = date(2026, 2, 5)

MONTHLY_RUN = Run(datetime(2026, 2, 5, 1))
REPROCESS_RUN = replace(MONTHLY_RUN, reprocess=True)
BACKFILL_RUN = Run(datetime(2026, 2, 5, 9, 30), "2025-03-01", "2025-05-31", MANUAL)
REPROCESS_BACKFILL_RUN = replace(BACKFILL_RUN, reprocess=True)
FIRST_LOAD_RUN = replace(BACKFILL_RUN, start_date="1980-01-01", end_date="2099-12-31")
REBUILD_RUN = Run(datetime(2026, 1, 5, 9, 30), "1980-01-01", "2025-12-31", MANUAL)
IDLE_MONTH_RUN = Run(datetime(2030, 2, 5, 1))

SCHEDULE_START = date(2024, 1, 1)
CATCH_UP_TIME = datetime(2026, 2, 5, 10)

# Models are trained on records created before this date and score the remaining records.
TRAINING_CUTOFF = date(2025, 10, 1)
