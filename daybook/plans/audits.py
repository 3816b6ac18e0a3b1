"""Integrity audits of the ledger, its feeds and the log."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from daybook.reports import audits
from daybook.schemas import PRIMARY_KEYS, REFERENCED_TABLES
from daybook.sources.files import read_log, read_table


def audit_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count foreign key violations in the ledger and its pending changes."""
    return audits.count_dangling_references(
        _read_tables(spark, data_dir, PRIMARY_KEYS | REFERENCED_TABLES)
    )


def audit_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, and duplicate names that the country and type report would merge."""
    return audits.count_duplicate_keys(_read_tables(spark, data_dir, PRIMARY_KEYS))


def audit_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of the not-null, sign, name length and direction constraints."""
    return audits.count_domain_violations(_read_tables(spark, data_dir, PRIMARY_KEYS))


def audit_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid JSON log payloads per action."""
    return audits.audit_payloads(read_log(spark, data_dir))


def _read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}
