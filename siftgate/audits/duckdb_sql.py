"""DuckDB reference queries that reproduce the audit reports from the source tables."""

from siftgate.functions.duckdb_sql import (
    LATEST_REQUEST_PER_PROJECT,
    PAYMENT_CHAINS,
    PAYMENTS,
    PROJECTS,
    REQUESTS,
    boolean,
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
from siftgate.plans.duckdb_sql import (
    CHECK_AND_ROUTE_PROJECTS,
    EXTRACT_CATALOG_RULES,
    REPROCESS_RULE_RESULTS,
    REQUEST_RULE_RESULTS,
)

_LOWER = "'abcdefghijklmnopqrstuvwxyz'"
_UPPER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ'"
_CODE = f"translate({clean('projectcode')}, {_LOWER}, {_UPPER})"
_PROJECT_VERSIONS = latest_per_key("project_history", "projectid", "version_time")
_SITED_PROJECTS = with_coordinates(PROJECTS, "sitelocation")
_BAD_PROJECTS = "(SELECT uid FROM routed_records WHERE table_name = 'project' AND routed_to = 'bad')"
_RECORDS = f"""(
    SELECT 'project' AS table_name, projectid AS uid, createddate, updateddate, version_time FROM {PROJECTS}
    UNION ALL SELECT 'request', budgetrequestid, createddate, updateddate, version_time FROM {REQUESTS})"""
_OPEN_FAILURES = """(
    SELECT IF(rule_id ^@ 'P', 'project', 'request') AS table_name, uid, rule_id
    FROM rule_ledger WHERE recordcount > 0 AND rule_id[1] IN ('P', 'R'))"""


def _unpivot_sql(rows: str, id_columns: str = "") -> str:
    """Build SQL that unpivots all columns except `id_columns` into `column_name` and `text`, including nulls."""
    value_columns = f"COLUMNS(* EXCLUDE ({id_columns}))" if id_columns else "COLUMNS(*)"
    cast_query = f"SELECT {id_columns and f'{id_columns},'} CAST({value_columns} AS VARCHAR) FROM {rows}"
    return f"(FROM ({cast_query}) UNPIVOT INCLUDE NULLS (text FOR column_name IN ({value_columns})))"


LOOKUP_FANOUT_AUDIT = " UNION ALL ".join(
    f"""
    SELECT *, using_rows * (lookup_rows - 1) AS extra_rows
    FROM (SELECT '{lookup}' AS lookup_table, {key} AS lookup_key, count(*) AS lookup_rows,
                 count(DISTINCT [{value_col}]) AS distinct_values,
                 (SELECT count(*) FROM {referencing_table} WHERE {key} = {lookup}.{key}) AS using_rows
          FROM {lookup} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"""
    for lookup, key, value_col, referencing_table in (
        (
            "progress_statuses",
            "progressreportstatusid",
            "statusname",
            "project_history",
        ),
        ("code_details", "gscodedetailid", "amount", "payment_sources"),
    )
)

DUPLICATE_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, {key} AS uid, CAST(sum(copies) AS BIGINT) AS row_count, count(*) AS distinct_rows,
           count(DISTINCT time) AS version_times, count(*) FILTER (time IS NOT DISTINCT FROM newest) AS tied_latest,
           CASE WHEN distinct_rows = 1 THEN 'copies' WHEN tied_latest > 1 THEN 'conflict' ELSE 'versions' END AS finding
    FROM (SELECT {key}, copies, coalesce(updateddate, createddate) AS time,
                 max(time) OVER (PARTITION BY {key}) AS newest
          FROM (SELECT *, count(*) AS copies FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL))
    GROUP BY {key} HAVING row_count > 1"""
    for name, table, key in (
        ("project", "project_history", "projectid"),
        ("request", "request_history", "budgetrequestid"),
        ("payment", "monthly_payments", "paymentid"),
    )
)

DUPLICATE_PROJECT_CODES = f"""
    SELECT projectid, code, count(*) OVER (PARTITION BY code) AS group_size,
           first_value(projectid) OVER (PARTITION BY code ORDER BY createddate NULLS LAST, projectid) AS first_projectid
    FROM (SELECT *, {_CODE} AS code FROM {PROJECTS}) WHERE code IS NOT NULL QUALIFY group_size > 1"""

DUPLICATE_PROJECT_CLUSTERS = f"""
    WITH RECURSIVE traits AS (
        SELECT projectid, unnest(['code ' || nullif({_CODE}, 'TBD'),
                                  IF(is_point AND (lat <> 0 OR lon <> 0), concat(lat + 0, ' ', lon + 0), NULL)])
                                      AS trait
        FROM {_SITED_PROJECTS}),
    reachable(projectid, other) AS (
        SELECT projectid, projectid FROM traits
        UNION SELECT reachable.projectid, there.projectid
        FROM reachable JOIN traits here ON here.projectid = other JOIN traits there USING (trait))
    SELECT projectid, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable
    GROUP BY ALL HAVING count(*) > 1"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, column_name, count(seen) AS row_count,
           row_count - count(text) AS null_count,
           IF(column_type = 'VARCHAR', count(*) FILTER ({trim("text")} = ''), NULL) AS blank_count,
           IF(column_type = 'VARCHAR', CAST(max(length(text)) AS INT), NULL) AS max_length,
           min(number) FILTER (isfinite(number)) AS min_number, max(number) FILTER (isfinite(number)) AS max_number,
           min(time) AS min_time, max(time) AS max_time,
           IF(column_type = 'BOOLEAN', count(*) FILTER (text = 'true'), NULL) AS true_count
    FROM (SELECT *, cell.column_name AS seen,
                 CAST(IF(column_type IN ('INTEGER', 'BIGINT', 'DOUBLE'), text, NULL) AS DOUBLE) AS number,
                 CAST(IF(column_type = 'TIMESTAMP', text, NULL) AS TIMESTAMP) AS time
          FROM {_unpivot_sql(f"{name}_history")} cell RIGHT JOIN (DESCRIBE {name}_history) USING (column_name))
    GROUP BY column_name, column_type""" for name in ("project", "request"))

COERCION_LOSS_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS table_name, '{column}' AS column_name, count(*) - count(text) AS missing,
           count(typed) AS converted, count(text) - count(typed) AS lost,
           first(text ORDER BY copies DESC, text) FILTER (text IS NOT NULL AND typed IS NULL) AS top_lost_value,
           coalesce(max(copies) FILTER (text IS NOT NULL AND typed IS NULL), 0) AS top_lost_count
    FROM (SELECT {clean(column)} AS text, {cast_expr} AS typed, count(*) OVER (PARTITION BY text) AS copies
          FROM {name}_history)"""
    for name, column, cast_expr in (
        ("project", "startyear", to_integer("startyear")),
        ("project", "endyear", to_integer("endyear")),
        ("project", "pipelength", round_to_cents(number("pipelength"))),
        ("project", "approvedate", timestamp("approvedate")),
        ("project", "isfinish", boolean("isfinish")),
        ("request", "processingtimedays", to_integer("processingtimedays")),
        ("request", "score", round_to_cents(number("score"))),
        ("request", "approveddate", timestamp("approveddate")),
        ("request", "hasexistland", boolean("hasexistland")),
    )
)

COMPLETENESS_DRIFT = f"""
    WITH months AS (
        SELECT CAST(date_trunc('month', createddate) AS DATE) AS month_start, column_name, count(*) AS projects,
               count(*) - count(text) AS gaps
        FROM {_unpivot_sql(PROJECTS, "projectid, createddate, version_time, duplicatedcount")}
        WHERE createddate IS NOT NULL GROUP BY ALL)
    SELECT now.month_start, now.column_name, now.projects, now.gaps / now.projects AS null_share,
           sum(was.gaps) / sum(was.projects) AS baseline_share,
           (now.projects >= 30 AND sum(was.projects) >= 30 AND now.projects * sum(was.projects)
                < 5 * abs(now.gaps * sum(was.projects) - sum(was.gaps) * now.projects)) IS TRUE AS drifted
    FROM months now LEFT JOIN months was
      ON was.column_name = now.column_name AND datediff('month', was.month_start, now.month_start) BETWEEN 1 AND 3
    GROUP BY now.month_start, now.column_name, now.projects, now.gaps"""

VERSION_VALIDITY_INTERVALS = f"""
    SELECT projectid, version_time AS valid_from, lead(version_time) OVER in_time AS valid_to,
           row_number() OVER in_time AS version_no, valid_to IS NULL AS is_current,
           planday, progressreportstatusid, investbudgetamount
    FROM {_PROJECT_VERSIONS} WINDOW in_time AS (PARTITION BY projectid ORDER BY version_time)"""

COLUMN_CHANGE_LOG = f"""
    SELECT budgetrequestid, version_time AS changed_at, column_name,
           CASE WHEN lag(text) OVER in_time IS NULL THEN 'filled' WHEN text IS NULL THEN 'cleared' ELSE 'changed' END
               AS change_kind, updatedby
    FROM {_unpivot_sql(latest_per_key("request_history", "budgetrequestid", "version_time"),
                 "budgetrequestid, updateddate, updatedby, version_time, duplicatedcount")}
    WINDOW in_time AS (PARTITION BY budgetrequestid, column_name ORDER BY version_time)
    QUALIFY row_number() OVER in_time > 1 AND text IS DISTINCT FROM lag(text) OVER in_time"""

DEFECT_REPAIR_TIMES = f"""
    WITH versions AS (
        SELECT projectid, version_time, planday, lead(version_time) OVER in_time AS next_time,
               count(*) FILTER (planday >= 0) OVER in_time AS sound_so_far
        FROM {_PROJECT_VERSIONS} WINDOW in_time AS (PARTITION BY projectid ORDER BY version_time))
    SELECT projectid, row_number() OVER (PARTITION BY projectid ORDER BY sound_so_far) AS episode_no,
           min(version_time) AS opened_at, last(next_time ORDER BY version_time) AS repaired_at,
           IF(first(planday ORDER BY version_time) IS NULL, 'missing', 'negative') AS first_defect,
           count(*) AS defective_versions,
           CAST(greatest(0, datediff('day', opened_at, coalesce(repaired_at, '2026-02-05'))) AS INT) AS days_open
    FROM versions WHERE (planday >= 0) IS NOT TRUE GROUP BY projectid, sound_so_far"""

PAYMENT_PERIOD_CHECK = f"""
    SELECT paymentid, payment.projectid, payment.createddate, project.version_time, projectstartdate, projectenddate,
           CASE WHEN project.version_time IS NULL THEN 'no_version'
                WHEN datediff('day', projectstartdate, payment.createddate) < 0 THEN 'before_start'
                WHEN datediff('day', projectenddate, payment.createddate) > 0 THEN 'after_end' ELSE 'ok' END AS finding
    FROM {PAYMENTS} payment ASOF LEFT JOIN {_PROJECT_VERSIONS} project
      ON payment.projectid = project.projectid AND payment.createddate >= project.version_time"""

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{table}.{column}' AS source_column, {column} AS missing_id, count(*) AS referring_rows,
           max(coalesce(updateddate, createddate)) AS last_seen
    FROM {table} WHERE {column} IS NOT NULL AND NOT EXISTS (FROM {target} WHERE {key} = {table}.{column})
    GROUP BY ALL"""
    for table, column, target, key in (
        ("request_history", "projectid", "project_history", "projectid"),
        ("request_history", "pastprojectid", "project_history", "projectid"),
        ("monthly_payments", "projectid", "project_history", "projectid"),
        ("payment_sources", "paymentid", "monthly_payments", "paymentid"),
        ("payment_sources", "gscodedetailid", "code_details", "gscodedetailid"),
        (
            "project_history",
            "progressreportstatusid",
            "progress_statuses",
            "progressreportstatusid",
        ),
    )
)

PROJECT_REQUEST_DATE_MISMATCH = f"""
    SELECT *, CAST(datediff('day', project_value, request_value) AS INT) AS days_apart
    FROM (SELECT projectid, unnest(['projectstartdate', 'projectenddate']) AS column_name, budgetrequestid,
                 unnest([project.projectstartdate, project.projectenddate]) AS project_value,
                 unnest([request.projectstartdate, request.projectenddate]) AS request_value
          FROM {PROJECTS} project JOIN {LATEST_REQUEST_PER_PROJECT} request USING (projectid))
    WHERE project_value IS DISTINCT FROM request_value"""

PAYMENT_CHAIN_BREAKS = f"""
    SELECT projectid, payment_paymentid AS paymentid, source_gscodedetailid AS gscodedetailid, amount,
           CASE WHEN amount IS NOT NULL THEN 'complete' WHEN code_gscodedetailid IS NOT NULL THEN 'no_amount'
                WHEN source_gscodedetailid IS NOT NULL THEN 'unknown_code'
                WHEN source_paymentid IS NOT NULL THEN 'no_code'
                WHEN payment_projectid IS NOT NULL THEN 'no_source' ELSE 'no_payment' END AS chain_state
    FROM (SELECT DISTINCT projectid FROM project_history WHERE projectid IS NOT NULL)
    LEFT JOIN {PAYMENT_CHAINS} ON payment_projectid = projectid"""

BUDGET_RECONCILIATION = f"""
    SELECT projectid, {round_to_cents("investbudgetamount")} AS budget, count(budgetrequestid) AS live_requests,
           coalesce(sum({round_to_cents("budgetrequested")}), 0) AS requested,
           CASE WHEN live_requests = 0 THEN 'no_requests' WHEN budget IS NULL THEN 'no_budget'
                WHEN requested > budget THEN 'over' ELSE 'within' END AS finding
    FROM {PROJECTS} LEFT JOIN (FROM {REQUESTS} WHERE isdeleted IS NOT TRUE) USING (projectid)
    GROUP BY projectid, investbudgetamount"""

_WALKS = f"""
    WITH RECURSIVE links AS (SELECT projectid AS here, pastprojectid AS past FROM {LATEST_REQUEST_PER_PROJECT}),
    walks(projectid, here, trail) AS (
        SELECT projectid, projectid, [projectid]
        FROM (SELECT projectid FROM project_history UNION SELECT projectid FROM request_history)
        WHERE projectid IS NOT NULL
        UNION ALL SELECT projectid, past, list_append(trail, past)
        FROM walks JOIN links USING (here) WHERE NOT list_contains(trail, past))"""

PROJECT_LINEAGE_ROOTS = f"""{_WALKS},
    ends AS (FROM walks LEFT JOIN links USING (here) WHERE past IS NULL),
    known AS (SELECT DISTINCT projectid FROM project_history WHERE projectid IS NOT NULL)
    SELECT projectid, here AS root_projectid, len(trail) - 1 AS hops, here IN (FROM known) AS root_known,
           here IS NULL AS cyclic
    FROM known LEFT JOIN ends USING (projectid)"""

INHERITED_QUARANTINE = f"""{_WALKS}
    SELECT budgetrequestid, projectid, arg_min(here, len(trail)) AS quarantined_projectid, min(len(trail)) - 1 AS hops
    FROM {REQUESTS} JOIN walks USING (projectid) WHERE here IN {_BAD_PROJECTS} GROUP BY ALL"""

SITE_LOCATION_AUDIT = f"""
    SELECT projectid, finding, CASE finding WHEN 'malformed' THEN NULL WHEN 'swapped' THEN lon ELSE lat END AS lat,
           CASE finding WHEN 'malformed' THEN NULL WHEN 'swapped' THEN sites.lat ELSE lon END AS lon
    FROM (SELECT *, CASE WHEN {clean("sitelocation")} IS NULL THEN 'missing'
                         WHEN lat IS NULL OR lon IS NULL THEN 'malformed'
                         WHEN lat BETWEEN 5 AND 21 AND lon BETWEEN 97 AND 106 THEN 'ok'
                         WHEN lon BETWEEN 5 AND 21 AND lat BETWEEN 97 AND 106 THEN 'swapped'
                         ELSE 'outside' END AS finding
          FROM {_SITED_PROJECTS}) sites"""

NEARBY_PROJECT_SITES = f"""
    WITH sites AS (SELECT projectid, lat, lon FROM {_SITED_PROJECTS} WHERE is_point AND (lat <> 0 OR lon <> 0))
    SELECT projectid, count(*) AS neighbours, min(other) AS first_neighbour, min(metres) AS nearest_metres
    FROM (SELECT a.projectid, b.projectid AS other,
                 2 * 6371000 * asin(least(1, sqrt(sin(radians(b.lat - a.lat) / 2) ^ 2
                     + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ^ 2))) AS metres
          FROM sites a JOIN sites b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001)
    WHERE projectid <> other AND metres <= 100 GROUP BY ALL"""

_RUN_HEADERS = r"""(
    SELECT run_id, table_name, local_time AS trigger_timestamp,
           table_name || strftime(local_time, '_%Y%m%d%H%M%S%g') AS trigger_id,
           undated OR (first_day IS NOT NULL AND last_day IS NOT NULL) AS is_valid,
           lower(reprocess) IS NOT DISTINCT FROM 'true' AS reprocess, last_month,
           CASE WHEN undated THEN last_month WHEN is_valid THEN first_day END AS ingest_start_date,
           CASE WHEN undated THEN last_day(last_month) WHEN is_valid THEN last_day END AS ingest_end_date,
           IF(trigger_type = 'manual', NULL, ingest_start_date) AS calendar_day
    FROM (SELECT *, triggered_utc + INTERVAL 7 HOUR AS local_time,
                 CAST(date_trunc('month', local_time) - INTERVAL 1 MONTH AS DATE) AS last_month,
                 (start_date <> '' AND end_date <> '') IS NOT TRUE AS undated,
                 TRY_CAST(regexp_extract(start_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS first_day,
                 TRY_CAST(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS last_day
          FROM run_triggers))"""

RESOLVE_RUN_HEADERS = f"""
    SELECT run_id, trigger_id, trigger_timestamp, is_valid, reprocess, ingest_start_date, ingest_end_date,
           ingest_end_date + INTERVAL 1 DAY AS window_end, CAST(year(calendar_day) AS INT) AS ingest_year,
           CAST(month(calendar_day) AS INT) AS ingest_month
    FROM {_RUN_HEADERS}"""

BACKFILL_PREVIEW = f"""
    SELECT run_id, table_name, count(*) FILTER (status = 'DM') AS dm_records,
           count(*) FILTER (status = 'RE') AS re_records, count(*) FILTER (status = 'NA') AS na_records
    FROM (SELECT run_id, table_name,
                 CASE WHEN {changed_between("ingest_start_date", "ingest_end_date")} THEN 'DM'
                      WHEN reprocess AND routed_to = 'bad' THEN 'RE'
                      WHEN {changed_between("last_month", "last_day(last_month)")} THEN 'NA' END AS status
          FROM {_RUN_HEADERS} LEFT JOIN {_RECORDS} USING (table_name)
          LEFT JOIN (SELECT table_name, uid, routed_to FROM routed_records WHERE routed_to = 'bad')
              USING (table_name, uid)
          WHERE is_valid AND table_name IN ('project', 'request'))
    GROUP BY ALL"""

LATEST_MANUAL_WINDOWS = f"""
    WITH windows AS (
        SELECT DISTINCT ON (table_name) table_name, coalesce(ingest_start_date, '1980-01-01') AS window_start,
               coalesce(ingest_end_date, '1980-01-01') AS window_last
        FROM (SELECT table_name FROM routed_records UNION SELECT unnest(['project', 'request', 'payment']))
        LEFT JOIN (FROM run_summary WHERE trigger_type = 'manual') USING (table_name)
        ORDER BY trigger_timestamp DESC, ingest_start_date DESC, ingest_end_date DESC)
    SELECT windows.*, count(*) FILTER (routed_to = 'good' AND {changed_between("window_start", "window_last")})
               AS good_rows_inside
    FROM windows LEFT JOIN routed_records USING (table_name) GROUP BY ALL"""

RETENTION_PREVIEW = f"""
    SELECT table_name, CAST(months AS INT) AS retain_months, count(*) FILTER (stays) AS kept,
           count(*) FILTER (NOT stays) AS expired, count(*) - count(stays) AS kept_by_null
    FROM (SELECT *, flag AND ({changed_between("DATE '2026-02-01' - to_months(months)", "DATE '2026-01-31'")}
                              OR {changed_between("window_start", "window_last")}) AS stays
          FROM (SELECT *, unnest(range(1, 13)) AS months FROM routed_records WHERE routed_to = 'good')
          JOIN ({LATEST_MANUAL_WINDOWS}) USING (table_name))
    GROUP BY ALL"""

CHANGES_NEVER_CHECKED = f"""
    SELECT table_name, uid, version_time, IF(version_time IS NULL, 'no_time', 'no_run') AS finding
    FROM {_RECORDS} record
    WHERE (version_time IS NULL OR version_time < '2026-01-01') AND NOT EXISTS (
        FROM run_summary WHERE table_name = record.table_name AND trigger_timestamp >= version_time
                           AND {changed_between("ingest_start_date", "ingest_end_date")})"""

QUALITY_TREND = """
    WITH attempts AS (
        SELECT table_name, CAST(date_trunc('month', ingest_start_date) AS DATE) AS month_start, trigger_id,
               max(trigger_timestamp) AS time, max(goodcount) AS goodcount, max(badcount) AS badcount
        FROM run_summary WHERE trigger_type = 'scheduled' GROUP BY ALL),
    counted AS (
        SELECT table_name, month_start, trigger_id, count(*) OVER same_month AS attempts, goodcount, badcount,
               goodcount / nullif(goodcount + badcount, 0) AS pass_rate
        FROM attempts WINDOW same_month AS (PARTITION BY table_name, month_start)
        QUALIFY row_number() OVER (same_month ORDER BY time DESC, trigger_id DESC) = 1)
    SELECT now.*, was.pass_rate AS previous_pass_rate
    FROM counted now LEFT JOIN counted was
      ON was.table_name = now.table_name AND was.month_start = now.month_start - INTERVAL 1 MONTH"""

BUSINESS_RULE_REGRESSIONS = f"""
    WITH rates AS (
        SELECT table_name, month_start, dataset_id, business_rule_id, failcount, run.goodcount + run.badcount AS checked
        FROM ({QUALITY_TREND}) run JOIN run_summary USING (table_name, trigger_id)
        WHERE checked > 0 AND dataset_id IS NOT NULL AND business_rule_id IS NOT NULL)
    SELECT now.*, now.failcount / now.checked AS fail_rate, sum(was.failcount) / sum(was.checked) AS baseline_rate,
           (2 * max(now.failcount) * sum(was.checked) > 3 * sum(was.failcount) * max(now.checked)) IS TRUE AS regressed
    FROM rates now LEFT JOIN rates was
      ON (was.table_name, was.dataset_id, was.business_rule_id) = (now.table_name, now.dataset_id, now.business_rule_id)
     AND datediff('month', was.month_start, now.month_start) BETWEEN 1 AND 6
    GROUP BY ALL"""

QUARANTINE_AGING = f"""
    SELECT table_name, CAST(datediff('month', held_time, DATE '2026-02-05') AS INT) AS age_months,
           CASE WHEN source.uid IS NULL THEN 'gone'
                WHEN version_time > coalesce(held_time, '-infinity') THEN 'edited' ELSE 'unchanged' END AS source_state,
           count(*) AS records
    FROM (SELECT table_name, uid, coalesce(updateddate, createddate) AS held_time FROM routed_records
          WHERE routed_to = 'bad' AND flag IS NOT TRUE AND table_name IN ('project', 'request'))
    LEFT JOIN {_RECORDS} source USING (table_name, uid) GROUP BY ALL"""

STATE_RECONCILIATION = f"""
    WITH failing AS (SELECT table_name, uid, count(*) AS failures FROM {_OPEN_FAILURES} GROUP BY ALL),
    routed AS (FROM routed_records WHERE table_name IN ('project', 'request')),
    good AS (SELECT table_name, uid FROM routed WHERE routed_to = 'good'),
    bad AS (SELECT table_name, uid FROM routed WHERE routed_to = 'bad')
    SELECT table_name, uid, problem, coalesce(failures, 0) AS open_failures
    FROM (SELECT *, 'in_both' AS problem FROM good SEMI JOIN bad USING (table_name, uid)
          UNION SELECT *, 'good_with_failure' FROM good SEMI JOIN failing USING (table_name, uid)
          UNION SELECT *, 'bad_without_failure' FROM bad ANTI JOIN failing USING (table_name, uid)
          UNION SELECT table_name, uid, 'failure_not_routed' FROM failing ANTI JOIN routed USING (table_name, uid)
          UNION SELECT table_name, uid, 'wrong_flag' FROM routed
                WHERE IF(routed_to = 'good', flag IS NOT TRUE, flag IS NOT FALSE))
    LEFT JOIN failing USING (table_name, uid)"""

UNIT_QUALITY_SCORECARD = f"""
    SELECT CASE grouping(responsibleprovinceid, responsibleunitid) WHEN 0 THEN 'unit' WHEN 1 THEN 'province'
               ELSE 'total' END
               AS grain, responsibleprovinceid, responsibleunitid, count(*) AS projects,
           count(*) FILTER (held) AS quarantined, quarantined / nullif(projects, 0) AS quarantined_share,
           coalesce(sum(amount), 0) AS budget, coalesce(sum(amount) FILTER (held), 0) AS quarantined_budget
    FROM (SELECT *, projectid IN {_BAD_PROJECTS} AS held,
                 IF(isfinite(investbudgetamount), investbudgetamount, NULL) AS amount FROM {PROJECTS})
    GROUP BY ROLLUP (responsibleprovinceid, responsibleunitid)"""

TOP_FAILING_EDITORS = f"""
    SELECT rule_id, CAST(row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, editor) AS INT) AS place,
           editor, count(*) AS open_failures, count(*) / sum(count(*)) OVER (PARTITION BY rule_id) AS rule_share
    FROM rule_ledger
    JOIN (SELECT budgetrequestid AS uid,
                 translate(coalesce({clean("updatedby")}, {clean("createdby")}), {_UPPER}, {_LOWER}) AS editor
          FROM {REQUESTS}) USING (uid)
    WHERE recordcount > 0 AND rule_id ^@ 'R' AND editor IS NOT NULL GROUP BY rule_id, editor QUALIFY place <= 5"""

HISTORY_RULE_REPORT = " UNION ALL ".join(
    f"""
    SELECT 'C1' AS businessrule, 'D_C01_001' AS datasetcode, 'project' AS table_name, $${name}$$ AS businessrulename,
           projectid AS uid, '{field}' AS errorfield, '{message}' AS errordescription,
           count(*) FILTER ({fail_condition}) AS recordcount, min(updateddate) AS createddate, max(updateddate) AS updateddate
    FROM (SELECT projectid, planday, updateddate, count(*) OVER (PARTITION BY projectid) AS copies FROM project_history)
    GROUP BY projectid"""
    for name, field, message, fail_condition in (
        (
            "Duplicate ProjectId",
            "ProjectId",
            "the project id is on more than one row",
            "copies > 1",
        ),
        (
            "Project Must contain relevant information",
            "PlanDays",
            "no planned duration",
            "planday IS NULL",
        ),
        (
            "Project PlanDays shouldn't be negative number",
            "PlanDays",
            "planned duration below zero",
            "planday < 0",
        ),
    )
)

STANDARD_RULE_RESULTS = f"""
    UNPIVOT (
        SELECT project.projectid AS uid, project.duplicatedcount AS key_unique,
               IF(project.planday IS NULL, 1, 0) AS planday_filled,
               IF(project.planday < 0, 1, 0) AS planday_not_negative,
               IF(progressreportstatusid IS NULL OR progressreportstatusid IN (
                   SELECT progressreportstatusid FROM progress_statuses), 0, 1) AS status_known,
               IF(source_gscodedetailid IS DISTINCT FROM code_gscodedetailid, 1, 0) AS funding_code_known,
               IF(request.projectid IS NOT NULL
                  AND project.projectstartdate IS DISTINCT FROM request.projectstartdate, 1, 0) AS start_as_requested,
               IF(request.projectid IS NOT NULL
                  AND project.projectenddate IS DISTINCT FROM request.projectenddate, 1, 0) AS end_as_requested
        FROM {PROJECTS} project LEFT JOIN {LATEST_REQUEST_PER_PROJECT} request ON request.projectid = project.projectid
        LEFT JOIN {PAYMENT_CHAINS} ON payment_projectid = project.projectid)
    ON COLUMNS(* EXCLUDE (uid)) INTO NAME rule_id VALUE recordcount"""

BUSINESS_RULE_VERDICTS = f"""
    SELECT dataset_id, business_rule_id, uid, coalesce(sum(recordcount), 0) > 0 AS failed, recordstatus
    FROM ({REQUEST_RULE_RESULTS}) LEFT JOIN ref_rule USING (rule_id) GROUP BY ALL"""

# The sandbox's only project rule, X99, fails every record.
SANDBOX_RULE_TRIAL = f"""
    SELECT 'X99' AS rule_id, count(*) AS checked, count(*) AS failed, count(*) FILTER (flag) AS newly_quarantined
    FROM ({CHECK_AND_ROUTE_PROJECTS}) HAVING count(*) > 0"""

LEDGER_TRANSITIONS = f"""
    SELECT rule_id, count(*) FILTER (result.recordcount > 0 AND entry.uid IS NULL) AS opened,
           count(entry.uid) FILTER (result.recordcount > 0) AS persisting,
           count(entry.uid) FILTER (result.uid IS NOT NULL AND coalesce(result.recordcount, 0) <= 0) AS cleared,
           count(*) FILTER (result.uid IS NULL) AS unchecked
    FROM ({REPROCESS_RULE_RESULTS}) result
    FULL JOIN (FROM rule_ledger WHERE recordcount > 0) entry USING (uid, rule_id)
    GROUP BY rule_id HAVING count(result.uid) > 0 OR rule_id ^@ 'P'"""

RULE_COVERAGE_AUDIT = f"""
    WITH live AS (
        SELECT regexp_extract(core_sql, $$'([^']*)' AS rule_id$$, 1) AS rule_id FROM ({EXTRACT_CATALOG_RULES})
        WHERE table_fqn ^@ 'dq.main.staging.' AND contains(core_sql, $$' AS rule_id$$))
    SELECT *, CASE WHEN is_live AND is_listed THEN 'ok' WHEN is_live THEN 'unlisted'
                   WHEN is_listed THEN 'retired' ELSE 'unknown' END AS finding
    FROM (SELECT rule_id, rule_id IN (FROM live) AS is_live, rule_id IN (SELECT rule_id FROM ref_rule) AS is_listed,
                 count(uid) AS ledger_rows, count(*) FILTER (recordcount > 0) AS open_failures
          FROM (FROM live UNION SELECT rule_id FROM ref_rule UNION SELECT rule_id FROM rule_ledger)
          LEFT JOIN rule_ledger USING (rule_id) GROUP BY rule_id)"""

RULE_COFAILURE = """
    WITH failures AS (SELECT *, count(*) OVER (PARTITION BY rule_id) AS failed FROM rule_ledger WHERE recordcount > 0)
    SELECT a.rule_id AS rule_a, b.rule_id AS rule_b, count(*) AS both_failed, a.failed AS a_failed,
           b.failed AS b_failed, count(*) / (a.failed + b.failed - count(*)) AS overlap_share
    FROM failures a JOIN failures b ON a.uid = b.uid AND a.rule_id[1] = b.rule_id[1] AND a.rule_id < b.rule_id
    GROUP BY a.rule_id, b.rule_id, a.failed, b.failed"""

RULE_RETIREMENT_IMPACT = f"""
    WITH held AS (FROM {_OPEN_FAILURES} SEMI JOIN (FROM routed_records WHERE routed_to = 'bad')
        USING (table_name, uid)),
    sole AS (SELECT table_name, uid FROM held GROUP BY ALL HAVING count(*) = 1)
    SELECT table_name, rule_id, invalid_condition, count(*) AS held_records, count(sole.uid) AS sole_cause,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY sole_cause DESC, rule_id) AS INT) AS impact_rank
    FROM held LEFT JOIN sole USING (table_name, uid) LEFT JOIN ref_rule USING (rule_id)
    GROUP BY table_name, rule_id, invalid_condition"""
