"""Generates a synthetic warehouse from small value pools, so that ties, nulls and edge cases are frequent."""

import itertools
import math
import random
from pathlib import Path

import pyarrow.parquet as pq

from tests.builders import COLUMNS, source_hex, summary_row, write_warehouse

_TIMES = [
    None,
    None,
    "2024-08-15 12:00:00",
    "2025-03-01 00:00:00",
    "2025-03-09 02:30:00",
    "2025-04-10 08:00:00",
    "2025-05-31 23:59:59.999999",
    "2025-06-01 00:00:00",
    "2025-10-31 23:59:59",
    "2025-11-01 00:00:00",
    "2026-01-01 00:00:00",
    "2026-01-15 10:00:00.000001",
    "2026-01-31 23:59:59.999999",
    "2026-02-01 00:00:00",
]
_IDS = [None, -3, 0, 2**40, *range(1, 150), *[7] * 60]
_TEXTS = [
    None,
    "",
    " \t",
    "TBD",
    "tbd\xa0",
    "a-1",
    "A-1",
    "\x1fß",
    "b\N{ZERO WIDTH SPACE}",
    "ก" * 33,
]
_TEXTS += ["😀", chr(0xFFFF)]
_NUMBERS = [
    None,
    "",
    " 12 ",
    "1.0",
    "1e3",
    ".5",
    "7.",
    "-0.125",
    "1.005",
    "1e17",
    "3000000000",
]
_NUMBERS += ["NaN", "1d", "๑", "1,2"]
_DATES = [
    None,
    "2025-03-01",
    "2025/03/01 10:00:00",
    "2025-03-01T10:00:00.5",
    "2025-02-30",
    "2568-01-01",
    "2025-3-1",
]
_DAY_STRINGS = [
    None,
    "",
    "2025-03-01",
    "2025-05-31",
    "2026-01-15",
    "2025-02-30",
    " 2025-03-01",
]
_BOOLEANS = [None, "TRUE", " false", "1", "0", "yes", "t", "2"]
_POINTS = [
    *[
        None,
        " ",
        "0x",
        "0x12",
        "0101000000" + "00" * 16,
        source_hex(math.nan, 100),
        source_hex(0, 0),
    ],
    *[
        source_hex(100.5, 13.75),
        source_hex(5, 106),
        f"\t{source_hex(13.75, 100.5).lower()[2:]}\n",
    ],
    *[source_hex(13.75 + step * 0.0006, 100.5) for step in range(4)],
    *[
        source_hex(1, 179.9999),
        source_hex(1, -179.9999),
        source_hex(89.9999, 0),
        source_hex(89.9999, 180),
    ],
]

_RULE_TABLES = ("rule_catalog", "draft_catalog", "ref_rule")
_VALUES_BY_TYPE = {
    "bigint": _IDS,
    "int": [None, -2, 0, 1, 2, 2**31 - 1],
    "double": [None, -1.5, 0.0, 1.005, 2.675, 99.995, 250.0, 1e16, math.inf, math.nan],
    "string": _TEXTS,
    "boolean": [None, True, False],
    "timestamp_ntz": _TIMES,
}
_VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ["startyear", "endyear", "pipelength", "processingtimedays", "score"], _NUMBERS
    ),
    **dict.fromkeys(["approvedate", "approveddate"], _DATES),
    **dict.fromkeys(["isfinish", "hasexistland"], _BOOLEANS),
    **dict.fromkeys(
        ["sitelocation", "siteposition", "startlocation", "polygon"], _POINTS
    ),
    **dict.fromkeys(
        ["progressreportstatusid", "responsibleunitid", "requesterunit"],
        [None, 1, 2, 3, 4, 5],
    ),
    **dict.fromkeys(["start_date", "end_date"], _DAY_STRINGS),
    "gscodedetailid": [None, *range(20)],
    "table_name": ["project", "project", "request", "request", "payment", "Old Table"],
    "routed_to": ["good", "bad"],
    "trigger_type": ["scheduled", "manual"],
    "triggered_utc": [
        "2026-01-31 17:00:00",
        "2026-01-31 16:59:59.999999",
        "2025-03-08 19:30:00.01",
        "2025-04-05",
    ],
    "rule_id": ["P01", "P02", "P10", "P90", "R01", "R04", "R77", "M01", "p01"],
    "recordcount": [None, 0, 1, 1, 3, -1],
    "uid": _IDS[1:],
}


def write_edge_case_warehouse(output_dir: Path, rules_from: str, seed: int = 1) -> str:
    """Write the edge-case warehouse, copying the rule catalogs and rule reference table from `rules_from`."""
    rng = random.Random(seed)

    def generate_rows(
        table: str, count: int, unique_key: tuple[str, ...] = ()
    ) -> list[dict]:
        rows = [
            {
                name: rng.choice(_VALUES_BY_COLUMN.get(name) or _VALUES_BY_TYPE[dtype])
                for name, dtype in COLUMNS[table].items()
            }
            for _ in range(count)
        ]
        return (
            list(
                {tuple(row[name] for name in unique_key): row for row in rows}.values()
            )
            if unique_key
            else rows
        )

    def generate_with_duplicates(table: str, count: int) -> list[dict]:
        """Generate rows with exact duplicates and near duplicates that differ only in their trailing columns."""
        rows = generate_rows(table, count)
        for original, other in zip(
            rng.sample(rows, count // 3), generate_rows(table, count)
        ):
            changed_columns = list(other)[rng.randint(3, len(other)) :]
            rows.append({**original, **{name: other[name] for name in changed_columns}})
        return rng.sample(rows, len(rows))

    summaries = []
    for table_name, month in itertools.product(["project", "request"], range(24)):
        ingest_month = f"{2024 + month // 12}-{month % 12 + 1:02d}"
        next_month = f"{2024 + (month + 1) // 12}-{(month + 1) % 12 + 1:02d}"
        for attempt in range(0 if ingest_month == "2025-03" else rng.choice([1, 1, 2])):
            totals = {
                "goodcount": rng.choice([0, 4, 10]),
                "badcount": rng.choice([0, 2, 6]),
            }
            for dataset, rule in [("D1", "B1"), ("D1", "B2"), (None, None)]:
                overrides = {
                    "dataset_id": dataset,
                    "business_rule_id": rule,
                    "failcount": rng.randrange(4),
                    **totals,
                }
                triggered_at = f"{next_month}-05 0{attempt}:00"
                summaries.append(
                    summary_row(
                        table_name,
                        triggered_at,
                        f"{ingest_month}-01",
                        f"{ingest_month}-28",
                        **overrides,
                    )
                )
    summaries.append(
        summary_row("request", "2025-12-01 09:00", "2025-04-10", "2025-06-01", "manual")
    )
    summaries.append(
        summary_row("project", "2026-02-05 01:00", "2026-01-01", "2026-01-31")
    )

    reprocess_flags = itertools.cycle([None, "true", "TRUE", " true", "false"])
    return write_warehouse(
        output_dir,
        project_history=generate_with_duplicates("project_history", 240),
        request_history=generate_with_duplicates("request_history", 300),
        monthly_payments=generate_with_duplicates("monthly_payments", 240),
        payment_sources=generate_with_duplicates("payment_sources", 240),
        code_details=generate_rows("code_details", 24),
        progress_statuses=generate_rows("progress_statuses", 6),
        routed_records=generate_rows(
            "routed_records", 400, ("uid", "table_name", "routed_to")
        ),
        rule_ledger=generate_rows("rule_ledger", 500, ("uid", "rule_id")),
        run_summary=summaries,
        run_triggers=[
            {**row, "run_id": run_id, "reprocess": next(reprocess_flags)}
            for run_id, row in enumerate(generate_rows("run_triggers", 120))
        ],
        **{
            name: pq.read_table(f"{rules_from}/{name}.parquet").to_pylist()
            for name in _RULE_TABLES
        },
    )
