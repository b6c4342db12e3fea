"""DuckDB SQL that computes the expected output of the loading and run queries from the source tables.

A single statement cannot execute SQL stored in a table, so the catalog's active rules are duplicated here.
"""

from siftgate.functions.duckdb_sql import (
    LATEST_REQUEST_PER_PROJECT,
    PAYMENT_CHAINS,
    PAYMENTS,
    PROJECTS,
    REQUESTS,
    boolean,
    timestamp_in_range_or_null,
    round_to_cents,
    clean,
    to_integer,
    latest_per_key,
    number,
    timestamp,
    changed_between,
    trim,
    with_coordinates,
)

# The recordcount expression for each rule, in catalog order.
_RULES = {
    "project": {
        "P02": "planday IS NULL",
        "P03": "(planday < 0) IS TRUE",
        "P01": "duplicatedcount",
        "P04": "projectcode IS NULL",
        "P06": "progressreportstatusid IS NOT NULL AND status_progressreportstatusid IS NULL",
        "P05": "projectname IS NULL",
        "P07": "(projectenddate < projectstartdate OR endyear < startyear) IS TRUE",
        "P08": "(projectenddate <> request_projectenddate) IS TRUE",
        "P10": "code_amount > investbudgetamount",
        "P09": "source_gscodedetailid IS NOT NULL AND code_gscodedetailid IS NULL",
        "P11": "(istracking AND NOT is_point) IS TRUE",
        "P12": "count(projectcode) OVER (PARTITION BY projectcode) > 1",
        "P13": "(isfinish AND realsuccess < 100) IS TRUE",
    },
    "request": {
        "R01": "duplicatedcount",
        "R04": "projectid IS NOT NULL AND project_projectid IS NULL",
        "R02": "budgetrequested IS NULL",
        "R03": "(budgetrequested < 0) IS TRUE",
        "R05": "(projectenddate < projectstartdate) IS TRUE",
        "R06": "approvedbudgetamount > budgetrequested",
        "R07": "(approvedbudgetamount > 0 AND approveddate IS NULL) IS TRUE",
    },
    "payment": {
        "M01": "duplicatedcount",
        "M02": "project_projectid IS NULL",
        "M03": "(updateddate < createddate) IS TRUE",
    },
}

# The recordcount expression for each approved draft rule, in catalog order.
_DRAFTS = {
    "project": {
        "P22": """((SELECT sum(budgetrequested) FROM staging_request
                    WHERE projectid = staged.uid AND isdeleted IS NOT TRUE) > investbudgetamount) IS TRUE""",
        "P21": "CAST(responsibleunitid IS NULL AS INT) + CAST(projectenddate IS NULL AS INT)",
    },
    "request": {
        "R21": "projectstartdate <> (SELECT projectstartdate FROM staging_project WHERE uid = staged.projectid)",
        "R23": "(budgetrequeststatusid >= 4 AND score < 40) IS TRUE",
        "R22": "(budgetrequeststatusid < 4 AND projectid IN (SELECT uid FROM staging_project WHERE isfinish)) IS TRUE",
    },
    "payment": {
        "M21": """EXISTS (FROM staging_project WHERE uid = staged.projectid
                          AND (staged.createddate < projectstartdate OR staged.createddate > projectenddate))""",
    },
}

_JANUARY = ("DATE '2026-01-01'", "DATE '2026-01-31'")
_SPRING = ("DATE '2025-03-01'", "DATE '2025-05-31'")
_PARENT = "IF(projectid IN (SELECT projectid FROM project_history), projectid, NULL) AS project_projectid"


def _timestamp_columns_sql(*columns: str) -> str:
    return ", ".join(
        f"{timestamp_in_range_or_null(f'own.{name}')} AS {name}"
        for name in ("createddate", "updateddate", *columns)
    )


# All current records for each entity, with the staging columns used by the rules and queries.
RECORDS = {
    "project": f"""
        SELECT own.projectid AS uid, {_timestamp_columns_sql("projectstartdate", "projectenddate")}, own.planday, istracking, is_point,
               {clean("projectcode")} AS projectcode, {clean("own.projectname")} AS projectname,
               {round_to_cents("investbudgetamount")} AS investbudgetamount, {round_to_cents("realsuccess")} AS realsuccess,
               {to_integer("startyear")} AS startyear, {to_integer("endyear")} AS endyear, {boolean("isfinish")} AS isfinish,
               own.progressreportstatusid, own.responsibleunitid, own.duplicatedcount,
               request.projectid AS request_projectid,
               {clean("request.integrationareatext")} AS request_integrationareatext,
               {timestamp_in_range_or_null("request.projectstartdate")} AS request_projectstartdate,
               {timestamp_in_range_or_null("request.projectenddate")} AS request_projectenddate,
               status.id AS status_progressreportstatusid, {clean("status.name")} AS status_statusname,
               chain.* EXCLUDE (amount), {round_to_cents("chain.amount")} AS code_amount
        FROM {with_coordinates(PROJECTS, "sitelocation")} own
        LEFT JOIN {LATEST_REQUEST_PER_PROJECT} request ON request.projectid = own.projectid
        LEFT JOIN {PAYMENT_CHAINS} chain ON chain.payment_projectid = own.projectid
        LEFT JOIN (SELECT progressreportstatusid, max(statusname) FROM progress_statuses GROUP BY ALL) status(id, name)
               ON status.id = own.progressreportstatusid""",
    "request": f"""
        SELECT budgetrequestid AS uid, {_timestamp_columns_sql("projectstartdate", "projectenddate")}, projectid, isdeleted,
               {round_to_cents("budgetrequested")} AS budgetrequested, {round_to_cents("approvedbudgetamount")} AS approvedbudgetamount,
               {clean("integrationareatext")} AS integrationareatext,
               {to_integer("processingtimedays")} AS processingtimedays, {round_to_cents(number("score"))} AS score,
               {timestamp("approveddate")} AS approveddate, {boolean("hasexistland")} AS hasexistland,
               budgetrequeststatusid, {_PARENT}, duplicatedcount
        FROM {REQUESTS} own""",
    "payment": f"SELECT paymentid AS uid, {_timestamp_columns_sql()}, projectid, {_PARENT}, duplicatedcount FROM {PAYMENTS} own",
}


def build_check_sql(entity: str, drafts: bool = False) -> str:
    """Build the `results` and `verdicts` CTEs from `staged`, which may hold multiple runs keyed by `trigger_id`."""
    rules = _RULES[entity] | (_DRAFTS[entity] if drafts else {})
    counts_sql = ", ".join(
        f"CAST({expr} AS BIGINT) AS {rule_id}" for rule_id, expr in rules.items()
    )
    counts_sql = counts_sql.replace("PARTITION BY", "PARTITION BY trigger_id,")
    return f"""
    results AS (
        SELECT *, list_position({list(rules)}, rule_id) AS place
        FROM (SELECT trigger_id, uid, recordstatus, {counts_sql} FROM staged)
        UNPIVOT INCLUDE NULLS (recordcount FOR rule_id IN ({", ".join(rules)}))
        WHERE recordstatus IN ('DM', 'RE')),
    messages AS (
        SELECT trigger_id, uid, coalesce(invalid_condition, rule_id) AS message, min(place) AS place
        FROM results LEFT JOIN ref_rule USING (rule_id) WHERE recordcount > 0 GROUP BY ALL),
    verdicts AS (
        SELECT * EXCLUDE (text), IF(flag, 'good', 'bad') AS routed_to, coalesce(text, '') AS errordescriptions
        FROM (SELECT trigger_id, uid, recordstatus, coalesce(sum(recordcount), 0) = 0 AS flag FROM results GROUP BY ALL)
        LEFT JOIN (SELECT trigger_id, uid, string_agg(message, ', ' ORDER BY place) AS text FROM messages GROUP BY ALL)
            USING (trigger_id, uid)
        WHERE EXISTS (FROM ref_rule))"""


def _retention_sql(routed: str, summary: str, current_month: str) -> str:
    """Build a query for the good and bad rows that remain after retention is applied."""
    in_retention_window = changed_between(
        f"{current_month} - INTERVAL 3 MONTH", f"{current_month} - 1"
    )
    in_manual_window = changed_between(
        "coalesce(ingest_start_date, '1980-01-01')",
        "coalesce(ingest_end_date, '1980-01-01')",
    )
    return f"""
        SELECT routed.* FROM {routed} routed
        LEFT JOIN (SELECT DISTINCT ON (table_name) table_name, ingest_start_date, ingest_end_date FROM {summary}
                   WHERE trigger_type = 'manual'
                   ORDER BY trigger_timestamp DESC, ingest_start_date DESC, ingest_end_date DESC) USING (table_name)
        WHERE IF(routed_to = 'good', (flag AND ({in_retention_window} OR {in_manual_window})) IS NOT FALSE, flag IS NOT TRUE)"""


def build_run_sql(
    entity: str,
    at: str = "2026-02-05 01:00:00",
    window: tuple[str, str] | None = None,
    *,
    reprocess: bool = False,
    drafts: bool = False,
) -> str:
    """Build a run's WITH clause: `staged`, `verdicts`, `summary`, `ledger`, `routed`. A `window` makes the run manual."""
    current_month = f"DATE '{at[:7]}-01'"
    last_month = (
        f"CAST({current_month} - INTERVAL 1 MONTH AS DATE)",
        f"{current_month} - 1",
    )
    start_date, end_date = window or last_month
    scheduled_month = "CAST(NULL AS DATE)" if window else start_date
    trigger_id = f"'{entity}_{''.join(filter(str.isdigit, at))}000'"
    return f"""
    WITH quarantined AS (SELECT uid FROM routed_records WHERE table_name = '{entity}' AND routed_to = 'bad'),
    records AS (
        SELECT *, {trigger_id} AS trigger_id,
               CASE WHEN {changed_between(start_date, end_date)} THEN 'DM' WHEN {reprocess} AND uid IN (FROM quarantined) THEN 'RE'
                    WHEN {changed_between(*last_month)} THEN 'NA' END AS recordstatus
        FROM ({RECORDS[entity]})),
    staged AS (FROM records WHERE recordstatus IS NOT NULL),
    {build_check_sql(entity, drafts)},
    failures AS (
        SELECT dataset_id, business_rule_id, uid, verdicts.recordstatus, sum(recordcount) > 0 AS failed
        FROM results JOIN verdicts USING (uid) LEFT JOIN ref_rule USING (rule_id) GROUP BY ALL),
    header AS (
        SELECT {trigger_id} AS trigger_id, TIMESTAMP '{at}' AS trigger_timestamp,
               '{"manual" if window else "scheduled"}' AS trigger_type, {reprocess} AS reprocess,
               {start_date} AS ingest_start_date, {end_date} AS ingest_end_date, CAST(year({scheduled_month}) AS INT) AS ingest_year,
               CAST(month({scheduled_month}) AS INT) AS ingest_month, '{entity}' AS table_name,
               count(*) FILTER (flag AND recordstatus = 'DM') AS goodcount,
               count(*) FILTER (NOT flag AND recordstatus = 'DM') AS badcount,
               count(*) FILTER (flag AND recordstatus = 'RE') AS reprocess_goodcount,
               count(*) FILTER (NOT flag AND recordstatus = 'RE') AS reprocess_badcount
        FROM verdicts),
    summary AS (
        SELECT header.*, dataset_id, business_rule_id, count(*) FILTER (failed AND recordstatus = 'DM') AS failcount,
               count(*) FILTER (failed AND recordstatus = 'RE') AS reprocess_failcount
        FROM header LEFT JOIN failures ON true GROUP BY ALL),
    whole_summary AS (FROM run_summary WHERE trigger_id <> {trigger_id} UNION ALL FROM summary),
    ledger AS (
        FROM (FROM rule_ledger ANTI JOIN results USING (uid, rule_id)
              UNION ALL SELECT uid, rule_id, recordcount FROM results)
        WHERE recordcount IS DISTINCT FROM 0),
    merged AS (
        FROM routed_records ANTI JOIN verdicts USING (uid) WHERE table_name = '{entity}'
        UNION ALL SELECT uid, '{entity}', routed_to, createddate, updateddate, flag, errordescriptions
        FROM staged JOIN verdicts USING (uid)),
    routed AS ({_retention_sql("merged", "whole_summary", current_month)})
    """


_MORNING = "2026-02-05 09:30:00"
_RESULTS = "SELECT uid, rule_id, recordcount, recordstatus FROM results"

PROJECT_MONTHLY_RUN = build_run_sql("project") + "FROM summary"

REQUEST_MONTHLY_RUN = (
    build_run_sql("request") + "SELECT * EXCLUDE (table_name) FROM routed"
)

PROJECT_BACKFILL_RUN = (
    build_run_sql("project", _MORNING, _SPRING)
    + "SELECT * EXCLUDE (table_name) FROM routed"
)

REQUEST_BACKFILL_RUN = (
    build_run_sql("request", _MORNING, _SPRING, reprocess=True) + "FROM summary"
)

REQUEST_REPROCESS_RUN = build_run_sql("request", reprocess=True) + "FROM ledger"

RESUME_INTERRUPTED_RUN = build_run_sql("project", reprocess=True) + "FROM whole_summary"

CATALOG_RULE_RESULTS = build_run_sql("project") + _RESULTS

REQUEST_RULE_RESULTS = build_run_sql("request") + _RESULTS

REPROCESS_RULE_RESULTS = build_run_sql("project", reprocess=True) + _RESULTS

PROJECT_REPROCESS_RUN = f"""{build_run_sql("project", reprocess=True)}
    SELECT uid, CASE flag WHEN true THEN 'passed' WHEN false THEN 'failed' ELSE 'unchecked' END AS outcome,
           recordstatus, errordescriptions, uid IN (SELECT uid FROM routed WHERE routed_to = 'good') AS in_good,
           uid IN (SELECT uid FROM routed WHERE routed_to = 'bad') AS in_bad
    FROM quarantined LEFT JOIN verdicts USING (uid)"""

CHECK_AND_ROUTE_PROJECTS = f"""{build_run_sql("project")}
    SELECT uid AS projectid, routed_to, flag, errordescriptions, staged.recordstatus, duplicatedcount
    FROM staged JOIN verdicts USING (uid)"""

STAGE_PROJECTS = f"""{build_run_sql("project")}
    SELECT uid AS projectid, createddate, updateddate, projectcode, planday, investbudgetamount, startyear, isfinish,
           duplicatedcount, recordstatus, COLUMNS('^(request|status|payment|source|code)_')
    FROM staged"""

STAGE_REQUESTS = f"""{build_run_sql("request", _MORNING, _SPRING, reprocess=True)}
    SELECT uid AS budgetrequestid, createddate, updateddate, projectid, budgetrequested, isdeleted, integrationareatext,
           processingtimedays, score, approveddate, hasexistland, project_projectid, duplicatedcount, recordstatus
    FROM staged"""

ONBOARD_PAYMENT_ENTITY = f"""{build_run_sql("payment")}
    SELECT uid AS paymentid, projectid, project_projectid, duplicatedcount, routed_to, flag, errordescriptions
    FROM staged JOIN verdicts USING (uid)"""

EMPTY_WINDOW_RUN = f"""{build_run_sql("request", "2030-02-05 01:00:00")}
    SELECT *, (SELECT count(*) FROM staged) AS staged_rows,
           (SELECT count(*) FROM routed WHERE routed_to = 'good') AS good_rows
    FROM summary"""

FULL_HISTORY_CHECK = f"""{build_run_sql("project", _MORNING, ("DATE '1980-01-01'", "DATE '2099-12-31'"))}
    SELECT rule_id, business_rule_id, count(*) AS checked, count(*) FILTER (recordcount > 0) AS failed,
           count(*) - count(recordcount) AS undecided, CAST(coalesce(sum(recordcount), 0) AS BIGINT) AS total_count,
           count(*) FILTER (recordcount IS DISTINCT FROM 0) AS ledger_rows
    FROM results LEFT JOIN ref_rule USING (rule_id) GROUP BY ALL"""


def _row_changes_sql(entity: str) -> str:
    """Build a query for one run's row counts: totals for the entity's tables and deltas for the shared tables."""
    return f"""({build_run_sql(entity)}
        SELECT 'staging', '{entity}', 1 FROM staged
        UNION ALL SELECT routed_to, table_name, 1 FROM routed
        UNION ALL SELECT 'summary', table_name, 1 FROM summary
        UNION ALL SELECT 'summary', table_name, -1 FROM run_summary SEMI JOIN header USING (trigger_id)
        UNION ALL SELECT 'ledger', rule_id, 1 FROM ledger
        UNION ALL SELECT 'ledger', rule_id, -1 FROM rule_ledger WHERE recordcount IS DISTINCT FROM 0)"""


ALL_ENTITIES_RUN = f"""
    SELECT store, scope, CAST(sum(change) AS BIGINT) AS row_count
    FROM (SELECT 'summary', table_name, 1 FROM run_summary
          UNION ALL SELECT 'ledger', rule_id, 1 FROM rule_ledger WHERE recordcount IS DISTINCT FROM 0
          UNION ALL SELECT routed_to, table_name, 1 FROM routed_records WHERE table_name NOT IN ('project', 'request')
          UNION ALL {_row_changes_sql("project")} UNION ALL {_row_changes_sql("request")}) changes(store, scope, change)
    GROUP BY ALL HAVING row_count > 0"""

CATCH_UP_MISSED_MONTHS = f"""
    WITH runs AS (
        SELECT CAST(month AS DATE) AS month_start,
               strftime(TIMESTAMP '2026-02-05 09:59:00' + to_minutes(row_number() OVER (ORDER BY month)),
                        'project_%Y%m%d%H%M%S000') AS trigger_id
        FROM generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) months(month)
        WHERE month NOT IN (SELECT date_trunc('month', ingest_start_date) FROM run_summary
                            WHERE table_name = 'project' AND trigger_type = 'scheduled')),
    staged AS (
        SELECT *, IF({changed_between("month_start", "last_day(month_start)")}, 'DM', 'NA') AS recordstatus
        FROM ({RECORDS["project"]}) JOIN runs
            ON {changed_between("month_start", "last_day(month_start)")} OR {changed_between(*_JANUARY)}),
    {build_check_sql("project")},
    entries AS (SELECT '' AS written_by, * FROM rule_ledger
                UNION ALL SELECT trigger_id, uid, rule_id, recordcount FROM results),
    ledgers AS (
        SELECT trigger_id, uid, rule_id, last(recordcount ORDER BY written_by) AS recordcount
        FROM runs JOIN entries ON written_by <= trigger_id GROUP BY ALL)
    SELECT *, (SELECT count(*) FROM verdicts WHERE trigger_id = runs.trigger_id AND flag) AS goodcount,
           (SELECT count(*) FROM verdicts WHERE trigger_id = runs.trigger_id AND NOT flag) AS badcount,
           (SELECT count(*) FROM ledgers WHERE trigger_id = runs.trigger_id AND recordcount IS DISTINCT FROM 0)
               AS ledger_rows
    FROM runs"""

RETENTION_RUN = f"""
    SELECT routed_to AS store, table_name AS scope, uid
    FROM ({_retention_sql("routed_records", "run_summary", "DATE '2026-02-01'")})
    UNION ALL SELECT 'ledger', rule_id, uid FROM rule_ledger WHERE recordcount IS DISTINCT FROM 0
    UNION ALL SELECT 'staging', 'project', projectid FROM {PROJECTS}
    WHERE ({changed_between(*_SPRING)} OR {changed_between(*_JANUARY)}) AND {changed_between(*_JANUARY)} IS NOT FALSE"""

PURGE_EXPIRED_STORAGE = f"""
    WITH summary AS (SELECT 'summary' AS store, table_name AS scope FROM run_summary),
    before AS (
        FROM summary UNION ALL SELECT routed_to, table_name FROM routed_records
        UNION ALL SELECT 'ledger', rule_id FROM rule_ledger
        UNION ALL SELECT 'staging', 'project' FROM {PROJECTS} WHERE {changed_between(*_SPRING)} OR {changed_between(*_JANUARY)}),
    kept AS (FROM summary UNION ALL SELECT store, scope FROM ({RETENTION_RUN}))
    SELECT store, scope, rows_before, coalesce(n, 0) AS rows_kept, coalesce(n, 0) AS rows_in_storage
    FROM (SELECT *, count(*) AS rows_before FROM before GROUP BY ALL)
    LEFT JOIN (SELECT *, count(*) AS n FROM kept GROUP BY ALL) USING (store, scope)"""

CROSS_ENTITY_RULES_RUN = f"""
    WITH staging_project AS MATERIALIZED ({build_run_sql("project")} FROM staged),
    staging_request AS MATERIALIZED ({build_run_sql("request")} FROM staged)
    """ + " UNION ALL ".join(
    f"""({build_run_sql(entity, drafts=True)}
    SELECT '{entity}' AS table_name, uid, routed_to, flag, errordescriptions,
           count(*) FILTER (recordcount > 0) AS failed_rules
    FROM verdicts JOIN results USING (uid) SEMI JOIN routed USING (uid) GROUP BY ALL)"""
    for entity in _DRAFTS
)

_REBUILD_TIME = "2026-01-05 09:30:00"
_REBUILD = build_run_sql(
    "request", _REBUILD_TIME, ("DATE '1980-01-01'", "DATE '2025-12-31'")
)
_AS_IT_STOOD = "WITH " + ", ".join(
    f"{name} AS (FROM main.{name} WHERE (coalesce(updateddate, createddate) < '{_REBUILD_TIME}') IS NOT FALSE)"
    for name in ("request_history", "project_history")
)
_JUDGED_PAYLOAD = f"""
    SELECT uid, staged.recordstatus, staged.duplicatedcount, staged.createddate, staged.updateddate, project_projectid,
           staged.budgetrequested, staged.approveddate, {clean("projectname")} AS projectname,
           {clean("coordinatorname")} AS coordinatorname, costcenterid
    FROM staged SEMI JOIN verdicts USING (uid) JOIN {REQUESTS} ON budgetrequestid = uid"""

REBUILD_AND_ROLL_FORWARD = f"""
    WITH routed_records AS (FROM main.routed_records LIMIT 0), run_summary AS (FROM main.run_summary LIMIT 0),
    first_routed AS ({_AS_IT_STOOD} FROM ({_REBUILD} FROM routed)),
    first_summary AS ({_AS_IT_STOOD} FROM ({_REBUILD} FROM summary)),
    first_payload AS ({_AS_IT_STOOD} FROM ({_REBUILD} {_JUDGED_PAYLOAD}))
    FROM (WITH routed_records AS (FROM first_routed), run_summary AS (FROM first_summary)
          FROM ({build_run_sql("request", reprocess=True)}, payload AS ({_JUDGED_PAYLOAD})
                SELECT uid AS budgetrequestid, routed_to, errordescriptions, latest.* EXCLUDE (uid)
                FROM routed JOIN (FROM payload UNION ALL FROM first_payload ANTI JOIN payload USING (uid)) latest
                    USING (uid)))"""

EXTRACT_CATALOG_RULES = rf"""
    WITH cases AS (
        SELECT page_id, table_fqn, unnest(list) AS test, CAST(generate_subscripts(list, 1) AS INT) AS case_no
        FROM (SELECT *, json_extract(TRY_CAST(page_json AS JSON), '$.data[*]') AS list FROM rule_catalog)),
    texts AS (
        SELECT *, [p ->> 'value' FOR p IN json_extract(test, '$.parameterValues[*]')
                   IF (p ->> 'name') = 'sqlExpression'][1] AS text,
               regexp_extract_all(text, '(?s)/\*__DQ_CORE_START__\*/(.*?)/\*__DQ_CORE_END__\*/', 1)[1] AS core
        FROM cases)
    SELECT page_id, case_no, table_fqn, test ->> 'name' AS case_name,
           CASE WHEN core IS NOT NULL THEN 'usable' WHEN text <> '' THEN 'no_markers' ELSE 'no_sql' END AS outcome,
           {trim("core")} AS core_sql
    FROM texts"""

CONFORM_DECLARED_TYPES = f"""
    SELECT projectid, {_timestamp_columns_sql()}, {clean("projectcode")} AS projectcode, {clean("projectname")} AS projectname, planday,
           {round_to_cents("investbudgetamount")} AS investbudgetamount, {to_integer("startyear")} AS startyear,
           {to_integer("endyear")} AS endyear, {round_to_cents(number("pipelength"))} AS pipelength,
           {timestamp("approvedate")} AS approvedate, {boolean("isfinish")} AS isfinish
    FROM project_history own WHERE projectid IS NOT NULL"""

CLEAN_FREE_TEXT = f"""
    SELECT column_name, count(raw) AS filled_before, count(tidy) AS filled_after,
           count(*) FILTER (tidy <> raw) AS trimmed_values,
           CAST(coalesce(sum(length(tidy)), 0) AS BIGINT) AS chars_after
    FROM (DESCRIBE request_history)
    LEFT JOIN (SELECT *, {clean("raw")} AS tidy
               FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM request_history)
                     ON COLUMNS(*) INTO NAME column_name VALUE raw)) USING (column_name)
    WHERE column_type = 'VARCHAR' GROUP BY ALL"""


def _geometry_values_sql(table: str, key: str, site_columns: str) -> str:
    columns = f"{site_columns}, startlocation, endlocation, polygon"
    subquery = (
        f"(SELECT {key}, updateddate, {columns} FROM {table} WHERE {key} IS NOT NULL)"
    )
    return f"(UNPIVOT {subquery} ON {columns} INTO NAME column_name VALUE raw)"


_PROJECT_GEOMETRY = _geometry_values_sql("project_history", "projectid", "sitelocation")
_REQUEST_GEOMETRY = _geometry_values_sql(
    "request_history", "budgetrequestid", "siteposition, integrationposition"
)

DECODE_GEOMETRY_POINTS = f"""
    SELECT projectid, updateddate, column_name, IF(is_point, lat, NULL) AS lat, IF(is_point, lon, NULL) AS lon,
           IF(is_point, ewkb, NULL) AS ewkb
    FROM {with_coordinates(_PROJECT_GEOMETRY, "raw")}"""

NORMALIZE_GEOMETRY_HEX = f"""
    SELECT budgetrequestid, updateddate, column_name, IF(bare ^@ 'e6100000', bare[9:], bare) AS normalized_hex
    FROM (SELECT *, replace(lower(raw), '0x', '') AS bare FROM {_REQUEST_GEOMETRY})"""

UPSERT_CURRENT_REQUESTS = f"""
    WITH stored AS (FROM request_history WHERE (coalesce(updateddate, createddate) >= '2026-01-01') IS NOT TRUE),
    batch AS (FROM request_history WHERE coalesce(updateddate, createddate) >= '2026-01-01')
    SELECT budgetrequestid, merge_action, createddate, updateddate, projectid, budgetrequested, approvedbudgetamount,
           isdeleted
    FROM (SELECT *, 'kept' AS merge_action FROM {latest_per_key("stored", "budgetrequestid")} ANTI JOIN batch
        USING (budgetrequestid)
          UNION ALL
          SELECT *, IF(budgetrequestid IN (SELECT budgetrequestid FROM stored), 'updated', 'inserted')
          FROM {latest_per_key("batch", "budgetrequestid")})"""
