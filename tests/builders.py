"""Builds small Parquet warehouses. All rows are synthetic test data, including the corrupted text."""

import json
import struct
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from siftgate.sources.schemas import REQUIRED_COLUMNS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_GEOMETRY_COLUMNS = dict.fromkeys(["startlocation", "endlocation", "polygon"], "string")

COLUMNS = {
    **REQUIRED_COLUMNS,
    "project_history": {
        **REQUIRED_COLUMNS["project_history"],
        **{
            "istracking": "boolean",
            "realsuccess": "double",
            "projectname": "string",
            **_GEOMETRY_COLUMNS,
        },
        **dict.fromkeys(
            [
                "startyear",
                "endyear",
                "pipelength",
                "approvedate",
                "isfinish",
                "needreason",
            ],
            "string",
        ),
    },
    "request_history": {
        **REQUIRED_COLUMNS["request_history"],
        **{
            "siteposition": "string",
            "integrationposition": "string",
            **_GEOMETRY_COLUMNS,
        },
        **dict.fromkeys(
            ["processingtimedays", "score", "approveddate", "hasexistland", "remark"],
            "string",
        ),
        **{"projectname": "string", "coordinatorname": "string", "costcenterid": "int"},
    },
}


def arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build a source table from rows, with nulls for omitted columns. Dates and timestamps may be ISO strings."""
    parsers = {"timestamp_ntz": datetime.fromisoformat, "date": date.fromisoformat}
    columns = COLUMNS[name]
    parsed = [
        {
            column: (
                parsers[columns[column]](value)
                if isinstance(value, str) and columns[column] in parsers
                else value
            )
            for column, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(
        parsed,
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns.items()]),
    )


def write_warehouse(output_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write every source table as Parquet. Omitted tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in COLUMNS:
        pq.write_table(
            arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def source_hex(lat: float, lon: float) -> str:
    return "0xE6100000010C" + struct.pack("<dd", lat, lon).hex().upper()


def rule_sql(
    rule_id: str,
    failure_condition: str,
    entity: str = "project",
    key: str = "projectid",
) -> str:
    count_expr = f"CASE WHEN {failure_condition} THEN 1 ELSE 0 END"
    return f"SELECT {key} AS uid, '{rule_id}' AS rule_id, {count_expr} AS recordcount, recordstatus FROM staging_{entity}"


def catalog_page(
    queries: Iterable[str], entity: str = "project", page_id: int = 1
) -> dict:
    """Build a catalog page with one test case per query, wrapping each query in DQ core markers."""
    marked_queries = (
        f"/*__DQ_CORE_START__*/ {query} /*__DQ_CORE_END__*/" for query in queries
    )
    cases = [
        {
            "name": f"case_{number}",
            "parameterValues": [{"name": "sqlExpression", "value": sql}],
        }
        for number, sql in enumerate(marked_queries, 1)
    ]
    return {
        "page_id": page_id,
        "table_fqn": f"dq.main.staging.{entity}",
        "page_json": json.dumps({"data": cases}),
    }


def summary_row(
    table_name: str,
    at: str,
    start_date: str,
    end_date: str,
    trigger_type: str = "scheduled",
    **overrides,
) -> dict:
    count_columns = [
        "goodcount",
        "badcount",
        "reprocess_goodcount",
        "reprocess_badcount",
        "failcount",
        "reprocess_failcount",
    ]
    return {
        "trigger_id": f"{table_name}_{datetime.fromisoformat(at):%Y%m%d%H%M%S}000",
        "trigger_timestamp": at,
        "trigger_type": trigger_type,
        "reprocess": False,
        "ingest_start_date": start_date,
        "ingest_end_date": end_date,
        "table_name": table_name,
        **dict.fromkeys(count_columns, 0),
        **overrides,
    }
