"""Required columns and data types for each source table.

The two wide tables have about two hundred additional columns. These pass through as stored, so a new payload
column reaches staging without a change here.
"""


def _parse_columns(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in ddl.split(","))


REQUIRED_COLUMNS = {
    "project_history": _parse_columns("""
        projectid bigint, createddate timestamp_ntz, updateddate timestamp_ntz, planday int,
        progressreportstatusid bigint, projectstartdate timestamp_ntz, projectenddate timestamp_ntz,
        investbudgetamount double, responsibleunitid bigint, responsibleprovinceid int, activitytypeid int,
        createdby string, updatedby string, projectcode string, sitelocation string"""),
    "request_history": _parse_columns("""
        budgetrequestid bigint, createddate timestamp_ntz, updateddate timestamp_ntz, projectid bigint,
        pastprojectid bigint, budgetrequested double, approvedbudgetamount double, isdeleted boolean,
        budgetrequeststatusid int, projectstartdate timestamp_ntz, projectenddate timestamp_ntz,
        requesterunit bigint, activitytypeid int, createdby string, updatedby string,
        integrationareatext string"""),
    "monthly_payments": _parse_columns(
        """
        paymentid bigint, projectid bigint, createddate timestamp_ntz, updateddate timestamp_ntz"""
    ),
    "payment_sources": _parse_columns(
        """
        paymentid bigint, gscodedetailid bigint, createddate timestamp_ntz, updateddate timestamp_ntz"""
    ),
    "code_details": _parse_columns("gscodedetailid bigint, amount double"),
    "progress_statuses": _parse_columns(
        "progressreportstatusid bigint, statusname string"
    ),
    "rule_catalog": _parse_columns(
        "page_id bigint, table_fqn string, page_json string"
    ),
    "draft_catalog": _parse_columns(
        "page_id bigint, table_fqn string, page_json string, approved boolean"
    ),
    "ref_rule": _parse_columns(
        "rule_id string, dataset_id string, business_rule_id string, invalid_condition string"
    ),
    "routed_records": _parse_columns("""
        uid bigint, table_name string, routed_to string, createddate timestamp_ntz, updateddate timestamp_ntz,
        flag boolean, errordescriptions string"""),
    "rule_ledger": _parse_columns("uid bigint, rule_id string, recordcount bigint"),
    "run_summary": _parse_columns(
        """
        trigger_id string, trigger_timestamp timestamp_ntz, trigger_type string, reprocess boolean,
        ingest_start_date date, ingest_end_date date, ingest_year int, ingest_month int, table_name string,
        goodcount bigint, badcount bigint, reprocess_goodcount bigint, reprocess_badcount bigint,
        dataset_id string, business_rule_id string, failcount bigint, reprocess_failcount bigint"""
    ),
    "run_triggers": _parse_columns("""
        run_id bigint, triggered_utc timestamp_ntz, table_name string, trigger_type string,
        start_date string, end_date string, reprocess string"""),
}

# Tables with one row per record version, timestamped by `updateddate` with `createddate` as the fallback.
VERSIONED_TABLES = (
    "project_history",
    "request_history",
    "monthly_payments",
    "payment_sources",
)

# For each required type, the source types that are cast to it when a table is loaded.
CONVERTED_TYPES = {
    "int": ("tinyint", "smallint", "decimal"),
    "bigint": ("tinyint", "smallint", "int", "decimal"),
    "double": ("tinyint", "smallint", "int", "bigint", "float"),
    "boolean": ("tinyint", "smallint", "int", "bigint"),
    "timestamp_ntz": ("date", "timestamp"),
}

# Source types wider than the required type. They are left unchanged until staging, which reports overflows.
WIDER_TYPES = {"int": "bigint", "double": "decimal"}
