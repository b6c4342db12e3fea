"""DuckDB reference queries that compute each streaming query's final result from the full source tables."""

from siftgate.functions.duckdb_sql import PAYMENT_CHAINS, PROJECTS, REQUESTS
from siftgate.plans.duckdb_sql import RECORDS, build_check_sql

STREAM_REQUEST_QUALITY = f"""
    WITH staged AS (SELECT *, 'stream' AS trigger_id, 'DM' AS recordstatus FROM ({RECORDS["request"]})),
    {build_check_sql("request")}
    SELECT uid AS budgetrequestid, routed_to, flag, errordescriptions, duplicatedcount, updateddate
    FROM staged JOIN verdicts USING (uid)"""

STREAM_CURRENT_PROJECTS = f"""
    SELECT projectid, createddate, updateddate, planday, progressreportstatusid, investbudgetamount, projectcode,
           duplicatedcount
    FROM {PROJECTS}"""

STREAM_RULE_LEDGER = f"""
    FROM (SELECT projectid AS uid, unnest(['P01', 'P02', 'P03']) AS rule_id,
                 unnest([duplicatedcount, IF(planday IS NULL, 1, 0), IF(planday < 0, 1, 0)]) AS recordcount
          FROM {PROJECTS})
    WHERE recordcount <> 0"""

STREAM_MONTHLY_DEFECT_COUNTS = """
    SELECT CAST(date_trunc('month', coalesce(updateddate, createddate)) AS DATE) AS month_start, requesterunit,
           count(*) AS versions, count(*) - count(budgetrequestid) AS missing_key,
           count(*) - count(budgetrequested) AS missing_amount,
           count(*) FILTER (budgetrequested < 0) AS negative_amount,
           count(*) FILTER (projectenddate < projectstartdate) AS reversed_dates
    FROM request_history GROUP BY ALL"""

STREAM_ORPHAN_REQUESTS = f"""
    SELECT budgetrequestid, projectid, version_time
    FROM {REQUESTS} ANTI JOIN project_history USING (projectid) WHERE projectid IS NOT NULL"""

STREAM_PAYMENT_CHAIN = f"""
    SELECT payment_projectid AS projectid, payment_paymentid AS paymentid, source_gscodedetailid AS gscodedetailid,
           amount
    FROM {PAYMENT_CHAINS}"""
