"""Test the CLI in-process, using the test Spark session."""

import tempfile
from datetime import date
from decimal import Decimal

import pytest

from daybook import cli
from daybook.sources.scratch import create_small_df
from tests.datasets import PERIOD, SMALL_LEDGER
from tests.support import june, collect_rows, write_tables


@pytest.fixture
def data_dir(tmp_path):
    feeds = {
        "log_check_user": [
            (f"2019-05-{day} 10:00:00", 1, 1, "{}", None, 0) for day in (20, 21)
        ],
        "operation_feed": [
            (1, "2019-06-05 09:00:00", "2019-06-02 09:00:00", 1, 1, 1, "1000")
        ],
        "user_updates": [(1, "2019-06-05", 3, 2, 3)],
        "rate_updates": [(1, "2019-06-05", 2, "70")],
        # Synthetic totals that intentionally do not reconcile.
        "stored_summary": [(1, date(2019, 5, 1), 1, 1, *["5"] * 7)],
    }
    return write_tables(tmp_path, SMALL_LEDGER | feeds)


def test_every_plan_requires_only_data_dir():
    parser = cli.build_parser()
    for name, plan in cli.PLANS.items():
        assert parser.parse_args(["run", name, "--data-dir", "tables"]).command is plan


def test_plan_accepts_parameters_as_cli_options(spark, data_dir, tmp_path):
    output = str(tmp_path / "result")
    options = [
        "--id-user",
        "2",
        "--period",
        "2019-06-02/2019-06-03",
        "--output",
        output,
    ]
    cli.main(["run", "user_report", "--data-dir", data_dir, *options])
    assert set(collect_rows(spark.read.parquet(output), "turnover")) == {
        (Decimal("30.12345"),)
    }


def test_warehouse_commands_end_to_end(spark, warehouse, data_dir, capsys):
    for command in (
        ["install", "--data-dir", data_dir],
        ["pull", "--data-dir", data_dir],
        ["load_log", "--data-dir", data_dir, "--delivery", "1"],
        ["load_log", "--data-dir", data_dir, "--delivery", "1"],
        ["upkeep", "--as-of", str(june(5))],
        ["compact"],
        ["insert", "--data-dir", data_dir],
        ["rebuild", "--first-day", str(june(2)), "--as-of", str(june(5))],
        ["report", "--period", str(PERIOD)],
    ):
        cli.main(["warehouse", warehouse.database, *command])
    assert "3769.60777" in capsys.readouterr().out
    assert spark.table(f"{warehouse.database}.log_check_user").count() == 1


def test_imported_summary_is_audited_and_reports_use_updated_names(
    spark, warehouse, data_dir, tmp_path
):
    def run_command(*command):
        output = tempfile.mkdtemp(dir=tmp_path) + "/result"
        cli.main(["warehouse", warehouse.database, *command, "--output", output])
        return spark.read.parquet(output)

    run_command("install", "--data-dir", data_dir)
    run_command("take_over", "--data-dir", data_dir, "--as-of", str(june(5)))
    assert collect_rows(
        run_command("audit").where("n_unbalanced > 0"), "report_date"
    ) == [(date(2019, 5, 1),)]

    changes_dir = f"{data_dir}/changes"
    export_dir = tmp_path / "export"
    period_args = ["--period", str(PERIOD)]
    schema = (
        "change_id LONG, id_type_oper LONG, name_oper STRING, comission DECIMAL(5,2)"
    )
    create_small_df(spark, [(1, 1, "cash, paid in", None)], schema).write.parquet(
        changes_dir
    )
    run_command(
        "change", "--table", "type_opers", "--changes", changes_dir, "--delivery", "1"
    )
    assert min(collect_rows(run_command("ranking", *period_args))) == (
        1,
        "cash, paid in",
        3,
    )
    run_command(
        "export", "--report", "popular", "--folder", str(export_dir), *period_args
    )
    assert next(export_dir.glob("*.csv")).read_text().splitlines()[:2] == [
        "Popularity,Operation type,Number of operations",
        '1,"cash, paid in",3',
    ]


def test_load_log_requires_mapping_for_unknown_columns(spark, warehouse, tmp_path):
    spark.range(1).toDF("who").write.parquet(str(tmp_path / "log_check_user.parquet"))
    load_args = [
        "warehouse",
        warehouse.database,
        "load_log",
        f"--data-dir={tmp_path}",
        "--delivery=1",
    ]
    with pytest.raises(ValueError, match="who is not one of its columns"):
        cli.main(load_args)
    cli.main([*load_args, "--columns", "who=id_user"])
    assert collect_rows(
        spark.table(f"{warehouse.database}.log_check_user"), "id_user"
    ) == [(0,)]


def test_stream_prices_operations_with_stored_rates_and_users(
    spark, warehouse, data_dir, capsys
):
    input_dir = f"{data_dir}/inbox"
    checkpoint_dir = f"{data_dir}/progress"
    spark.read.parquet(f"{data_dir}/operations.parquet").write.parquet(input_dir)
    for command in (
        ["install", "--data-dir", data_dir],
        ["update_users", "--data-dir", data_dir],
        ["update_rates", "--data-dir", data_dir],
        [
            "stream",
            "--table",
            "user_totals",
            "--inbox",
            input_dir,
            "--checkpoint",
            checkpoint_dir,
        ],
    ):
        cli.main(["warehouse", warehouse.database, *command])
    totals_df = spark.table(f"{warehouse.database}.user_totals").where("id_user = 3")
    assert collect_rows(totals_df, "base_turnover") == [(35000,)]

    capsys.readouterr()
    options = ["--id-user", "3", "--period", str(PERIOD)]
    cli.main(["warehouse", warehouse.database, "statement", *options])
    assert "35000.00000" in capsys.readouterr().out
