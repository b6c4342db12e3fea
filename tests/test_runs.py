"""Tests for run settings and their consistency with the headers Spark derives from run requests."""

from datetime import UTC, date, datetime

import pytest

from siftgate import Run
from siftgate.audits.schedule import resolve_run_headers
from siftgate.errors import InvalidRunError
from siftgate.functions.periods import Period
from tests.builders import write_warehouse

RUN_TIMESTAMP = datetime(2026, 1, 1, 0, 0, 0, 12_999)
WINDOWS = {
    (None, None): Period(date(2025, 12, 1), date(2025, 12, 31)),
    ("soon", ""): Period(date(2025, 12, 1), date(2025, 12, 31)),
    ("2024-02-01", "2024-02-29"): Period(date(2024, 2, 1), date(2024, 2, 29)),
}


def test_run_and_run_request_resolve_to_same_window_and_trigger_id(spark, tmp_path):
    request = {
        "triggered_utc": "2025-12-31 17:00:00.012999",
        "table_name": "project",
        "trigger_type": "manual",
    }
    requests = [
        {**request, "run_id": run_id, "start_date": start, "end_date": end}
        for run_id, (start, end) in enumerate(WINDOWS)
    ]
    headers = (
        resolve_run_headers(spark, write_warehouse(tmp_path, run_triggers=requests))
        .orderBy("run_id")
        .collect()
    )
    for header, (dates, window) in zip(headers, WINDOWS.items(), strict=True):
        assert (
            Run(RUN_TIMESTAMP, *dates).window
            == Period(header.ingest_start_date, header.ingest_end_date)
            == window
        )
        assert (
            Run(RUN_TIMESTAMP, *dates).trigger_id("project")
            == header.trigger_id
            == "project_20260101000000012"
        )


@pytest.mark.parametrize(
    "settings",
    [
        {"start_date": "2025-02-29", "end_date": "2025-03-01"},
        {"start_date": "20250301", "end_date": "2025-03-01"},
        {"start_date": "2025-03-02", "end_date": "2025-03-01"},
        {"trigger_type": "Manual"},
        {"retain_months": 0},
        {"at": RUN_TIMESTAMP.replace(tzinfo=UTC)},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(InvalidRunError):
        Run(**{"at": RUN_TIMESTAMP, **settings})
