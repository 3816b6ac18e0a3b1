"""Export the three reports with display headers, using only warehouse tables."""

from typing import Literal

from pyspark.sql import DataFrame

from daybook.model import Period
from daybook.reports import export
from daybook.reports.popularity import popular_operations
from daybook.reports.statements import user_report
from daybook.sources.warehouse import Warehouse
from daybook.upkeep.summary import report_from_summary
from daybook.upkeep.tables import open_ledger

ReportType = Literal["turnover", "user", "popular"]


def export_stored_report(
    warehouse: Warehouse,
    report_type: ReportType,
    period: Period,
    id_user: int | None,
    output_dir: str,
) -> DataFrame:
    """Write a report as a single CSV file in a new directory and return it as read back.

    Only the ``user`` report requires ``id_user``. No warehouse table is modified.
    """
    ledger = open_ledger(warehouse)
    match report_type:
        case "turnover":
            df = report_from_summary(warehouse, ledger, period)
            headers = export.TURNOVER_HEADERS
        case "user" if id_user is not None:
            df = user_report(ledger, id_user, period)
            headers = export.STATEMENT_HEADERS
        case "popular":
            df = popular_operations(ledger.operations, ledger.type_opers, period)
            headers = export.POPULARITY_HEADERS
        case _:
            raise ValueError(
                "the report must be turnover, popular, or user with an id_user"
            )
    export.export_report(df, headers, output_dir)
    return export.read_export(warehouse.spark, headers, output_dir)
