"""Warehouse table definitions."""

from daybook.functions.money import (
    BASE_MEASURES,
    MEASURES,
    REPORT_DECIMAL_TYPE,
    exact_columns_ddl,
)
from daybook.model import Ledger
from daybook.operators.changes import current_users
from daybook.operators.pricing import merge_user_sums
from daybook.schemas import schema_ddl
from daybook.sources.layout import TableSpec
from daybook.sources.warehouse import Warehouse
from daybook.upkeep.per_user import PerUserSpec, read_per_user

_CHANGE_COLUMNS = "update_id BIGINT, changed_at TIMESTAMP_NTZ"
_REJECTED_RECORD_COLUMNS = "table_name STRING, reasons STRING, record STRING"
_COUNTRY_TYPE_SUM_COLUMNS = (
    f"id_country BIGINT, id_type_oper BIGINT, {exact_columns_ddl(MEASURES)}"
)

COUNTRIES = TableSpec("countries", schema_ddl("countries"))
CURRENCIES = TableSpec("currencies", f"{schema_ddl('currencies')}, {_CHANGE_COLUMNS}")
OPERATION_TYPES = TableSpec("type_opers", schema_ddl("type_opers"))
USERS = PerUserSpec(
    "users", f"{schema_ddl('users')}, {_CHANGE_COLUMNS}", combine=current_users
)
OPERATIONS = TableSpec(
    "operations",
    f"{schema_ddl('operations')}, request_id BIGINT, op_date DATE",
    "op_date",
    sort_by=("id_user", "id_operation"),
)
LOG = TableSpec(
    "log_check_user",
    f"{schema_ddl('log_check_user')}, log_date DATE",
    "log_date",
    sort_by=("dt",),
)
SOURCE_TABLES = {
    spec.name: spec
    for spec in (COUNTRIES, CURRENCIES, OPERATION_TYPES, USERS, OPERATIONS, LOG)
}

REJECTED_LEDGER_ROWS = TableSpec("rejected_ledger_rows", _REJECTED_RECORD_COLUMNS)
REJECTED_CHANGES = TableSpec("rejected_changes", _REJECTED_RECORD_COLUMNS)
REJECTED_SUMMARY_ROWS = TableSpec(
    "rejected_summary_rows", f"{schema_ddl('stored_summary')}, reasons STRING"
)
REJECTED_REQUESTS = TableSpec(
    "rejected_requests",
    f"{schema_ddl('operation_feed')}, reasons STRING, n_copies BIGINT, received_on DATE",
    "received_on",
    sort_by=("request_id",),
)
REJECTED_USER_UPDATES = TableSpec(
    "rejected_user_updates", f"{schema_ddl('user_updates')}, reasons STRING"
)
REJECTED_LOG_ROWS = TableSpec(
    "rejected_log_rows",
    f"{schema_ddl('log_check_user')}, reasons STRING, log_date DATE",
)

SUMMARY = TableSpec(
    "daily_summary",
    f"report_date DATE, {_COUNTRY_TYPE_SUM_COLUMNS}, stored_on DATE",
    "report_date",
    small=True,
)
LOG_DIGEST = TableSpec(
    "log_digest",
    "log_date DATE, id_action BIGINT, message SMALLINT, n_rows BIGINT, n_users BIGINT",
)
COUNTRY_USER_DIGESTS = TableSpec(
    "country_user_digests",
    "report_date DATE, id_country BIGINT, n_rows BIGINT, users BINARY",
    "report_date",
    small=True,
)
ACTION_USER_DIGESTS = TableSpec(
    "action_user_digests",
    "log_date DATE, id_action BIGINT, n_rows BIGINT, users BINARY",
    "log_date",
    small=True,
)

OPEN_DAYS = TableSpec("open_day_sums", f"report_date DATE, {_COUNTRY_TYPE_SUM_COLUMNS}")
LIVE_SUMMARY = TableSpec(
    "live_summary",
    f"report_date DATE, {_COUNTRY_TYPE_SUM_COLUMNS}",
    "report_date",
    small=True,
)
STREAMED_SUMS = TableSpec("streamed_sums", _COUNTRY_TYPE_SUM_COLUMNS)
LIVE_REPORT = TableSpec(
    "live_report",
    "name_country STRING, name_oper STRING, level INT, "
    + ", ".join(f"{name} {REPORT_DECIMAL_TYPE}" for name in MEASURES),
)
HOURLY_POPULARITY = TableSpec(
    "hourly_popularity",
    "hour_start TIMESTAMP_NTZ, id_type_oper BIGINT, name_oper STRING, n_operations BIGINT,"
    " popularity INT, op_date DATE",
    "op_date",
    small=True,
)
USER_TOTALS = PerUserSpec(
    "user_totals",
    "id_user BIGINT, n_operations BIGINT, last_dt TIMESTAMP_NTZ,"
    f" {exact_columns_ddl(MEASURES + BASE_MEASURES)}",
    combine=merge_user_sums,
)

# Tables where every write appends a new batch directory.
APPENDED_TABLES = (
    OPERATIONS,
    LOG,
    USERS,
    USER_TOTALS,
    LOG_DIGEST,
    REJECTED_REQUESTS,
    REJECTED_USER_UPDATES,
    REJECTED_CHANGES,
    REJECTED_LOG_ROWS,
)


def open_ledger(warehouse: Warehouse) -> Ledger:
    """Build a ledger from the current contents of the warehouse tables."""
    regular_specs = (OPERATIONS, CURRENCIES, COUNTRIES, OPERATION_TYPES)
    users_df = read_per_user(warehouse.table(USERS))
    return Ledger(
        users=users_df,
        **{spec.name: warehouse.table(spec).read() for spec in regular_specs},
    )
