"""Synthetic ledgers: one small enough to verify by hand, and one covering edge cases."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from daybook import Period

PERIOD = Period.parse("2019-06-01T14:00/2019-06-05T14:00")

SMALL_LEDGER = {
    "currencies": [(1, "RUB", "1"), (2, "USD", "63.12345"), (3, "XXX", None)],
    "countries": [(1, "Russia"), (2, "Germany"), (3, "Japan"), (4, "Chile")],
    "type_opers": [
        (1, "deposit", None),
        (2, "withdrawal", "2.50"),
        (3, "transfer", "1.33"),
        (4, "refund", "0"),
    ],
    "users": [(1, 1, 1), (2, 2, 2), (3, 3, 3), (4, 2, 1)],
    "operations": [
        (1, "2019-06-01 13:59:59", 1, 1, 1, "1000"),
        (2, "2019-06-01 14:00:00", 1, 1, 1, "100"),
        (3, "2019-06-02 00:00:00", 1, 2, -1, "200"),
        (4, "2019-06-02 10:00:00", 2, 3, -1, "10.12345"),
        (5, "2019-06-02 18:00:00", 2, 3, 1, "20"),
        (6, "2019-06-04 12:00:00", 3, 1, 1, "500"),
        (7, "2019-06-04 23:59:59", 4, 2, -1, "1.00001"),
        (8, "2019-06-05 00:00:00", 2, 1, 1, "5"),
        (9, "2019-06-05 14:00:00", 2, 2, -1, "3"),
        (10, "2019-06-05 14:00:01", 1, 3, -1, "7000"),
    ],
}

# Synthetic names, payloads and request fields that are intentionally unusual or malformed.
_NAMES = [
    None,
    "",
    "Avalon",
    "avalon ",
    "Ávalon",
    "Avalon",
    'Isles, "Twin"',
    "line\r\nbreak \\N",
    "Total for all countries:",
    "￮",
    "🎁" * 50,
    "x" * 256,
]
_PAYLOADS = [
    None,
    "",
    "null",
    '"text"',
    '[{"device":"terminal"}]',
    '{"device":"terminal"}',
    '{"d\\u0065vice":"t\\u0065rminal","Device":1.5e3}',
    '{"device":"terminal","device":7,"nested":{"a":1,"a":[2]}}',
    ' {"device": "",\n "ok": true, "": null, "n": "17", "é.$": []} ',
    '{"device":"terminal"} trailing',
    '{"device":"terminal",}',
    "{'device':'terminal'}",
    '{"score":NaN}',
    '{"device":"cut',
]
_REQUEST_TIMES = [
    "",
    "2019-02-30 10:00:00",
    "2019-06-03 24:00:00",
    "2019-06-03 10:00:60",
    "2019-06-03T10:00:00",
    "2019-06-03 10:00:00\n",
    "2019-03-10 02:30:00",
    "1970-01-01 00:00:00",
    "1970-01-01 00:00:01",
    "2038-01-19 03:14:07",
    "2038-01-19 03:14:08",
]
_REQUEST_AMOUNTS = [
    None,
    "",
    " 1",
    "1\n",
    "1e3",
    "+1",
    ".5",
    "1.",
    "1.123456",
    "１２",
    "9" * 15,
]

_BOUNDARY_TIMESTAMPS = [
    *(datetime(2019, 5, day) for day in (6, 8, 20, 21, 24, 28)),
    *(datetime(2019, 6, day) for day in (1, 2, 3, 5)),
    PERIOD.start,
    PERIOD.end,
    # Falls in the DST gap of the test session's time zone.
    datetime(2019, 3, 10, 2, 30),
]
_OFFSETS = [0, 0, 1e-6, -1e-6, 60, 60.000001, -600, -600.000001, 1800, 3600.000001]
_MAX_AMOUNT = Decimal("99999999999999.99999")


def generate_edge_case_tables(
    seed: int = 1, n_operations: int = 9000
) -> dict[str, list[tuple]]:
    """Generate all input tables with unknown ids, ties, fractional seconds and extreme amounts.

    Rows are shuffled and skewed: a third of the operations differ only by id, a third of the log
    is one duplicated row, and most user updates are for a single user.
    """
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        if rng.random() < 0.3:
            return choice(_BOUNDARY_TIMESTAMPS) + timedelta(seconds=choice(_OFFSETS))
        return choice(_BOUNDARY_TIMESTAMPS) + timedelta(
            seconds=rng.uniform(-40_000, 40_000)
        )

    def random_user_id() -> int:
        return choice([1, rng.randint(-1, 70), rng.randint(-1, 70)])

    def random_amount() -> Decimal:
        if rng.random() < 0.03:
            return choice([_MAX_AMOUNT, _MAX_AMOUNT, -_MAX_AMOUNT, Decimal(0)])
        return choice([Decimal(10), Decimal(rng.randint(-(10**7), 10**9)).scaleb(-5)])

    def maybe_replace(value, *edge_cases):
        return choice(edge_cases) if rng.random() < 0.1 else value

    def random_dimension_id() -> int:
        return rng.randint(-1, len(_NAMES) - 1)

    def random_payload() -> str | None:
        return choice(
            [choice(_PAYLOADS), f'{{"device":"d{rng.randint(0, 40_000)}"}}', None]
        )

    def random_bounds() -> tuple[datetime | None, datetime | None]:
        start, end = sorted(
            [random_timestamp(), random_timestamp()], reverse=rng.random() < 0.1
        )
        return maybe_replace(start, None, datetime.min), maybe_replace(
            end, None, datetime.max
        )

    operations = [
        (
            random_timestamp(),
            random_user_id(),
            random_dimension_id(),
            maybe_replace(choice([-1, 1]), 0, 2),
            random_amount(),
        )
        for _ in range(n_operations * 2 // 3)
    ]
    operations += [(datetime(2019, 6, 2, 12), 1, 2, -1, Decimal("0.33333"))] * (
        n_operations // 3
    )
    operations.sort(
        key=lambda row: row[0] + timedelta(days=maybe_replace(0, 0.5, 3, 20))
    )
    actions, results = [None, 1, 2], [None, 0]
    log = [
        (
            random_timestamp(),
            maybe_replace(random_user_id(), None),
            choice(actions),
            random_payload(),
            random_payload(),
            choice(results),
        )
        for _ in range(n_operations // 6)
    ]
    log += [(datetime(2019, 6, 2, 11, 50), 1, 1, "{}", None, 0)] * (n_operations // 12)
    log += [
        (datetime(year, 12, 31, 23, 50), 2, 1, None, None, 0)
        for year in (1, 1969, 9999)
    ]
    feed = [
        (
            request_id,
            choice(_BOUNDARY_TIMESTAMPS[-5:-1]),
            maybe_replace(
                choice([None, f"{random_timestamp():%Y-%m-%d %H:%M:%S}"]),
                *_REQUEST_TIMES,
            ),
            maybe_replace(random_user_id(), None),
            maybe_replace(random_dimension_id(), None),
            maybe_replace(choice([-1, 1]), None, 0, 257),
            maybe_replace(str(random_amount()), *_REQUEST_AMOUNTS),
        )
        for request_id in range(-5, 600)
    ]
    user_updates = [
        (
            update_id,
            random_timestamp(),
            random_user_id(),
            maybe_replace(choice([2, 3, 11]), None),
            choice([1, 2, 2, 11]),
        )
        for update_id in range(150)
    ]
    user_updates += [
        (150 + i, random_timestamp(), 2, choice([2, 3]), 1)
        for i in range(n_operations // 3)
    ]
    rates = ["1", None, "0", "44327.50177", "0.00007", "-2.5", *["63.12345"] * 6]
    fees = [None, "0", "1.33", "-999.99", "999.99", "100", *["0.07"] * 6]
    tables = {
        "countries": list(enumerate(_NAMES, start=-1)),
        "currencies": [(i, *row) for i, row in enumerate(zip(_NAMES, rates), start=-1)],
        "type_opers": [(i, *row) for i, row in enumerate(zip(_NAMES, fees), start=-1)],
        "users": [
            (
                (id_user, 2, 3)
                if id_user == 1
                else (id_user, random_dimension_id(), random_dimension_id())
            )
            for id_user in [*range(-1, 60), 100, 101]
        ],
        "operations": [
            (3 * i - 7, *operation) for i, operation in enumerate(operations)
        ],
        "log_check_user": log,
        "operation_feed": feed + rng.choices(feed, k=100),
        "user_updates": user_updates + rng.choices(user_updates, k=30),
        "rate_updates": [
            (i, random_timestamp(), random_dimension_id(), choice(rates))
            for i in range(80)
        ],
        "report_periods": [(i, *random_bounds()) for i in range(25)],
        "statement_requests": [
            (i, maybe_replace(random_user_id(), None), *random_bounds())
            for i in range(120)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables | {"stored_summary": _generate_corrupt_summary(rng)}


def _generate_corrupt_summary(rng: random.Random) -> list[tuple]:
    """Generate a legacy summary with intentional duplicate keys, unknown ids and wrong totals."""
    max_decimal = f"{'9' * 24}.{'9' * 14}"
    sums = [
        ("10", "10", None, "0.25", "9.75", "9.75", None),
        ("-0.5", None, "-0.5", "0.75", "-1.25", None, "-1.25"),
        ("10", "10", None, "0.25000000000001", "9.75", None, None),
        (max_decimal, max_decimal, None, "0", max_decimal, max_decimal, None),
        (f"-{max_decimal}", None, None, max_decimal, max_decimal, None, "1"),
        (None,) * 7,
    ]
    days = [
        date(2019, 1, 1),
        date(2019, 5, 6),
        date(2019, 5, 20),
        date(2019, 6, 5),
        date.max,
    ]
    return [
        (row_id, rng.choice(days), *rng.choices([-1, 1, 2, 99], k=2), *rng.choice(sums))
        for row_id in rng.sample(range(-10, 1000), 200)
    ]
