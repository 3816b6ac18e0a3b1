"""Tests for schema enforcement, CSV exports and scratch storage."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from daybook.schemas import SCHEMAS
from daybook.session import setting
from daybook.sources import scratch
from daybook.sources.csv_files import read_csv, write_csv
from daybook.sources.files import SchemaError, apply_defaults, enforce_schema
from tests.support import collect_multiset, collect_rows, table


def test_enforce_schema_rejects_missing_column_or_wrong_type(ledger):
    with pytest.raises(SchemaError, match="id_country must be bigint but is missing"):
        enforce_schema(ledger.users.drop("id_country"), "users")
    with pytest.raises(SchemaError, match="id_user must be bigint but is string"):
        enforce_schema(
            ledger.users.selectExpr("'1' AS id_user", "id_currency", "id_country"),
            "users",
        )


def test_defaults_fill_missing_columns_and_timestamps(spark):
    now = datetime(2019, 6, 5, 12)
    earlier = datetime(2019, 6, 1)
    partial_df = scratch.create_small_df(
        spark, [(earlier, 1), (None, 2)], "dt TIMESTAMP_NTZ, id_user LONG"
    )
    filled_df = apply_defaults(partial_df, "log_check_user", now)
    assert collect_rows(filled_df) == [(earlier, 1, *[None] * 4), (now, 2, *[None] * 4)]
    assert (
        collect_rows(apply_defaults(partial_df.drop("dt"), "log_check_user", now), "dt")
        == [(now,)] * 2
    )
    with pytest.raises(SchemaError, match="id_operation"):
        apply_defaults(partial_df, "operations", now)


def test_csv_round_trip_preserves_strings_across_file_splits(spark, tmp_path):
    # Synthetic strings covering every character that is special in CSV or its escape sequences.
    rng = random.Random(0)
    alphabet = ['"', '"', "\\", "\\", *",'# \t\n\r\0Nnr0é🎁﻿ \x85\x1a￿"]
    values = [None, "", '""', '"', r"\N", "name_country", " ", "x" * 100_000]
    values += ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(8000)]
    original_df = table(spark, "countries", enumerate(values))
    write_csv(original_df, str(tmp_path / "export"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "8k"):
        assert collect_multiset(
            read_csv(spark, str(tmp_path / "export"), "countries")
        ) == collect_multiset(original_df)


def test_csv_round_trip_preserves_numeric_and_timestamp_precision(spark, tmp_path):
    operations = [
        (2**63 - 1, "0001-01-01 00:00:00", -1, 1, -128, "99999999999999.99999"),
        (1, "2019-03-10 02:30:00.000001", 1, 1, 127, "-0.00001"),
        (2, "9999-12-31 23:59:59.999999", 1, 1, 0, "0"),
    ]
    original_df = table(spark, "operations", operations).drop("op_date")
    write_csv(original_df, str(tmp_path / "export"))
    assert collect_multiset(
        read_csv(spark, str(tmp_path / "export"), "operations")
    ) == collect_multiset(original_df)


def read_operation(spark, csv_dir, record, columns=SCHEMAS["operations"].names):
    (csv_dir / "part.csv").write_text(f"{','.join(columns)}\n{record}\n")
    return collect_rows(read_csv(spark, str(csv_dir), "operations"))


def test_read_csv_accepts_values_without_fractional_digits(spark, tmp_path):
    expected = [(1, datetime(2019, 6, 1, 10), 2, 3, -1, 5)]
    assert read_operation(spark, tmp_path, "1,2019-06-01 10:00:00,2,3,-1,5") == expected


# Synthetic records, intentionally malformed for this test.
@pytest.mark.parametrize(
    "record",
    [
        "1,2019-06-01 10:00:00,2,3,-1",
        "1,2019-06-01 10:00:00,2,3,-1,5,6",
        "1,yesterday,2,3,-1,5",
        "1,2019-06-01 10:00:00,2,3,300,5",
        "1,2019-06-01 10:00:00,2,3,-1,5.123456",
        '1,2019-06-01 10:00:00,2,3,-1,"5,5"',
        "1,2019-06-01 10:00:00,\\N,3,-1,5",
    ],
)
def test_read_csv_rejects_malformed_record(spark, tmp_path, record):
    with pytest.raises(Exception, match="(?i)malformed|id_user is null"):
        read_operation(spark, tmp_path, record)


def test_read_csv_rejects_mismatched_header(spark, tmp_path):
    with pytest.raises(Exception, match="header does not conform"):
        read_operation(
            spark, tmp_path, "1,2019-06-01 10:00:00,2,3,-1,5", list("abcdef")
        )


def test_stage_writes_to_configured_directory(spark):
    staged_df = scratch.stage(spark.range(3))
    assert staged_df.count() == 3
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(
        checkpoint_dir.removeprefix("file:") in file for file in staged_df.inputFiles()
    )


def test_staging_scope_removes_only_files_staged_inside_it(spark):
    outer_df = scratch.stage(spark.range(3))
    with scratch.staging_scope(spark):
        scoped_files = scratch.stage(outer_df).inputFiles()
    assert scoped_files and not any(
        Path(urlparse(file).path).exists() for file in scoped_files
    )
    assert scratch.stage(outer_df).count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(sparkContext=context, conf={}))
