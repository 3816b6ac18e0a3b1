"""Test column expressions against plain Python reference results."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_DOWN, Decimal, localcontext

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from daybook.functions import calendar, json_text, money, rules
from daybook.sources.scratch import create_small_df
from tests.support import collect_rows


def evaluate_expressions(spark, values, data_type, *expressions):
    df = create_small_df(spark, [(value,) for value in values], f"x {data_type}")
    return collect_rows(df.select(*expressions))


def generate_decimal(rng, precision, scale):
    bound = 10 ** rng.randint(1, precision) - 1
    return Decimal(rng.choice([bound, -bound, rng.randint(-bound, bound)])).scaleb(
        -scale
    )


def test_money_arithmetic_is_exact_across_supported_range(spark):
    rng = random.Random(0)
    cases = [
        (
            generate_decimal(rng, 28, 5),
            generate_decimal(rng, 15, 5),
            generate_decimal(rng, 5, 2),
        )
        for _ in range(3000)
    ]
    cases = [case for case in cases if abs(case[0] * case[1]) < 9 * 10**21]
    priced_df = (
        create_small_df(
            spark, cases, "amount DECIMAL(38,5), rate DECIMAL(15,5), pct DECIMAL(5,2)"
        )
        .withColumns(
            {
                "fee": money.commission("amount", "pct"),
                "rest": money.net_amount("amount", "pct"),
            }
        )
        .withColumns(
            {name: money.to_base(name, "rate") for name in ("amount", "fee", "rest")}
        )
        .select(
            "amount",
            "fee",
            "rest",
            money.subtract_exact("amount", "fee"),
            money.truncate_amount("rest"),
        )
    )
    assert [data_type for _, data_type in priced_df.dtypes] == [
        "decimal(38,14)"
    ] * 4 + ["decimal(30,5)"]
    with localcontext(prec=60):
        for (amount, rate, percent), result in zip(
            cases, collect_rows(priced_df), strict=True
        ):
            base_amount = amount * rate
            net_amount = base_amount * (1 - percent / 100)
            truncated = net_amount.quantize(Decimal("0.00001"), ROUND_DOWN)
            assert result == (
                base_amount,
                base_amount * percent / 100,
                net_amount,
                net_amount,
                truncated,
            )


def test_money_overflow_raises_instead_of_losing_precision(spark):
    with pytest.raises(PySparkException, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        evaluate_expressions(
            spark, [Decimal(10**20)], "DECIMAL(38,5)", money.to_base("x", "5000")
        )


def test_calendar_ignores_the_session_time_zone(spark):
    dst_gap_time = datetime(2019, 3, 10, 2, 30, 0, 1)
    results = evaluate_expressions(
        spark,
        [dst_gap_time, datetime(1969, 12, 31)],
        "TIMESTAMP_NTZ",
        calendar.hour_start("x"),
        calendar.ceil_day("x"),
        calendar.time_slot("x", timedelta(minutes=30)) % 48,
        F.expr(f"x = {calendar.to_sql_literal(dst_gap_time)}"),
    )
    assert results == [
        (datetime(2019, 3, 10, 2), date(2019, 3, 11), 5, True),
        (datetime(1969, 12, 31), date(1969, 12, 31), 0, False),
    ]


def test_is_in_days_matches_only_listed_days(spark):
    listed_days = [
        date.min,
        date(2019, 6, 1),
        date(2019, 6, 2),
        date(2019, 6, 4),
        date.max,
    ]
    days = [*listed_days, date(2019, 5, 31), date(2019, 6, 3), date(2019, 6, 5)]
    results = evaluate_expressions(
        spark,
        days,
        "DATE",
        calendar.is_in_days("x", listed_days),
        calendar.is_in_days("x", []),
    )
    assert results == [(day in listed_days, False) for day in days]


def test_rejects_timezone_aware_datetimes():
    with pytest.raises(ValueError, match="no time zone"):
        calendar.to_sql_literal(datetime(2019, 6, 1, tzinfo=UTC))


def test_partition_label_uses_end_of_day_epoch_seconds(spark):
    days = [date(2019, 6, 5), date(1969, 12, 30), date(2100, 1, 1)]
    labels = evaluate_expressions(spark, days, "DATE", calendar.partition_label("x"))
    assert labels == [("P1559779200",), ("P-86400",), ("P4102531200",)]


def test_request_fields_are_parsed_strictly(spark):
    amounts = {"-0.5": Decimal("-0.5"), "9" * 14: Decimal("9" * 14), "007": Decimal(7)}
    amounts |= dict.fromkeys(
        ["1\n", " 1", "1.", "1.123456", "9" * 15, "1e3", "１", "", None]
    )
    times = {"2020-02-29 23:59:59": datetime(2020, 2, 29, 23, 59, 59)}
    times |= dict.fromkeys(
        ["2019-02-29 00:00:00", "2019-06-01 24:00:00", "1970-01-01 00:00:00"]
    )
    for parse, expected in ((rules.parse_amount, amounts), (rules.parse_time, times)):
        parsed = evaluate_expressions(spark, expected, "STRING", parse("x"))
        assert parsed == [(value,) for value in expected.values()]


def generate_json(rng, depth=0):
    strings = [
        '""',
        '"a"',
        '"\\u0061"',
        '"A"',
        '"17"',
        '"$"',
        '"q\\"\\\\"',
        '"{,]"',
        '"é🎁"',
    ]
    node_type = rng.choice("oos" if depth == 0 else "oasss" if depth < 3 else "s")
    if node_type == "s":
        return rng.choice([*strings, "0", "-1.5e+3", "1e999", "true", "false", "null"])
    items = [generate_json(rng, depth + 1) for _ in range(rng.randint(0, 4))]
    if node_type == "a":
        return f"[{','.join(items)}]"
    return "{" + " ,\n".join(f"{rng.choice(strings)}: {item}" for item in items) + "}"


def describe_json_in_python(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return False, None, None
    if not isinstance(value, dict):
        return True, None, None
    type_names = {
        str: "string",
        bool: "boolean",
        list: "array",
        dict: "object",
        type(None): "null",
    }
    types = sorted(
        (key, type_names.get(type(item), "number")) for key, item in value.items()
    )
    return True, types, value["a"] if isinstance(value.get("a"), str) else None


def test_json_validity_and_members_match_strict_parser(spark):
    # Synthetic documents, half of them intentionally corrupted.
    rng = random.Random(0)
    documents = [
        "",
        " ",
        "NaN",
        "1] x",
        "1} x",
        '1,"a":2',
        '1],"end":true}',
        '1},"end":true}',
        "01",
    ]
    documents += [
        json.dumps({"long": 'x"\\' * 50_000}),
        json.dumps(dict.fromkeys(range(20_000))),
    ]
    for _ in range(3000):
        text = generate_json(rng)
        position = rng.randint(0, len(text))
        replacement = rng.choice(["", *"{}[],:\"'\\ \tx0.\0"])
        documents += [
            text,
            text[:position] + replacement + text[position + rng.randint(0, 1) :],
        ]

    result_df = (
        create_small_df(spark, [(text,) for text in documents], "x STRING")
        .withColumn("members", json_text.get_member_types("x"))
        .select(
            json_text.is_json("x"),
            json_text.deduplicate_members("members"),
            json_text.get_string_member("x", "a"),
        )
    )
    for text, (is_valid, members, member_a) in zip(
        documents, collect_rows(result_df), strict=True
    ):
        types = members and [(member.key, member.type) for member in members]
        assert (is_valid, types, member_a) == describe_json_in_python(text), text


def test_json_has_no_limit_on_nesting_depth_or_token_length(spark):
    # Synthetic oversized documents, plus intentionally truncated copies.
    members = [
        f'"n":{"7" * 1200}',
        f'"n":[[{"7" * 1200}]]',
        f'"n":{"[" * 5000}{"]" * 5000}',
        f'"n":{'{"device":' * 1100}"deep"{"}" * 1100}',
        f'"{"k" * 60_000}":[[[true]]]',
        f'"n":"{"s" * 20_000_001}"',
    ]
    documents = [f'{{"device":"d",{member}}}' for member in members]
    expressions = json_text.is_json("x"), json_text.get_string_member("x", "device")
    results = evaluate_expressions(
        spark,
        documents,
        "STRING",
        *expressions,
        json_text.get_member_types("x")[1].type,
    )
    expected_types = ["number", "array", "array", "object", "array", "string"]
    assert results == [(True, "d", json_type) for json_type in expected_types]
    truncated = [f"{text[:-2]}}}" for text in documents[1:-1]]
    assert set(evaluate_expressions(spark, truncated, "STRING", *expressions)) == {
        (False, None)
    }
