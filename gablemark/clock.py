"""Logical run times and the job schedule.

Jobs take ``now`` as a parameter instead of reading the wall clock, so reruns and backfills are reproducible.
"""

from datetime import datetime, timedelta

# Defaults for `now`: the time of the listings snapshot, and the time by which all later deliveries had landed.
REPORT_TIME = datetime(2024, 10, 1)
LOAD_TIME = datetime(2024, 11, 12)

RUN_HOURS = 6
RUN_INTERVAL = timedelta(hours=RUN_HOURS)


def run_id(now: datetime) -> str:
    """Return the id of the run at `now`. Retries reuse the same id, which lets tables detect them."""
    return now.strftime("%Y%m%dT%H%M%S")
