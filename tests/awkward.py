"""Edge-case extracts sampled from small domains to produce duplicate keys, overlapping versions and boundary values.

All data, including the names, document numbers, phone numbers and malformed text, is synthetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from random import Random

MAX_AMOUNT = "9999999999999999.99"
AMOUNTS = [
    "0",
    "0.01",
    "-0.05",
    "10.50",
    "777.77",
    "10000",
    "25000.25",
    "1000000",
    "-2500000",
    MAX_AMOUNT,
]
TEXTS = [
    "",
    " ",
    "NA",
    "ёж",
    "Яма",
    "арка",
    ' a"b,c;d ',
    "x\\",
    "two\nlines",
    "cr\rlf\r\n",
    "«№» É 😀",
    '"',
    "#",
    "￠",
]
BAD_DATES = [
    "",
    "31-02-2018",
    "9.1.2018",
    "15-01-2018\n",
    " 5-01-2018",
    "2018-01-1T",
    "15.01-2018",
    "٠١-01-2018",
    "NA",
]
DELIVERY_DATES = [date(2018, month, 1) for month in (1, 2, 3, 4)]
MAX_DATE = date(9999, 12, 31)

ACCOUNTS = [*range(1, 25), 0, -7, 24656, 2**63 - 1]
CURRENCIES = [0, 1, 2, 3, 4]
CURRENCY_CODES = ["643", "810", "840", "036", "978", "840", "", " 36", "8400"]


def _date_range(start: date, count: int, step: int = 1) -> list[date]:
    return [start + timedelta(days=step * i) for i in range(count)]


def _format_date_variants(days: Sequence[date]) -> list[str]:
    return [
        text
        for d in days
        for text in (d.isoformat(), f"{d:%d.%m}.{d.year:04}", f"{d:%d-%m}-{d.year:04}")
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)

    def generate_rows(
        count: int, *domains: Sequence, last_domain: Sequence = ()
    ) -> list[tuple]:
        """Generate rows with occasional nulls (except in the ``last_domain`` column), plus exact and near duplicates."""

        def generate_row() -> tuple:
            values = [
                None if rng.random() < 0.05 else rng.choice(domain)
                for domain in domains
            ]
            return (*values, rng.choice(last_domain)) if last_domain else tuple(values)

        def mutate_row(row: tuple) -> tuple:
            return tuple(
                new if rng.random() < 0.25 else old
                for old, new in zip(row, generate_row())
            )

        base_rows = [generate_row() for _ in range(count)]
        return (
            base_rows
            + rng.sample(base_rows, count // 8)
            + [mutate_row(rng.choice(base_rows)) for _ in range(count)]
        )

    ledger_dates = _date_range(date(2017, 11, 29), 95)
    start_dates = [date(2010, 1, 1)] * 6 + [
        date(2017, 12, 31),
        date(2018, 1, 1),
        date(2018, 1, 31),
        *ledger_dates[::11],
    ]
    end_dates = [date(2050, 12, 31)] * 6 + [
        MAX_DATE,
        date(2017, 12, 31),
        date(2018, 1, 31),
        *ledger_dates[2::8],
    ]
    midnight = datetime(2018, 1, 21, tzinfo=timezone.utc)
    timestamps = [
        midnight + timedelta(days=d, microseconds=m)
        for d in (-30, -9, 0, 11, 20)
        for m in (-1, 0, 7 * 10**7)
    ]
    account_numbers = [
        ledger + "810000000000001"
        for ledger in ("30101", "30102", "40701", "40702", "00301")
    ]
    effective_from_dates = [
        date(2022, 12, 1),
        date(2023, 3, 1),
        date(2023, 6, 1),
        date(2023, 9, 1),
        date(2023, 12, 31),
    ]
    effective_to_dates = [
        date(2999, 12, 31),
        date(2999, 12, 31),
        MAX_DATE,
        date(2023, 5, 31),
        date(2023, 7, 15),
        None,
    ]
    holiday_dates = _date_range(date(2022, 12, 20), 40, 10)
    ids = list(range(12))

    return {
        "ft_posting_f": generate_rows(
            350,
            _format_date_variants([*ledger_dates, date(1, 1, 1), MAX_DATE])
            + BAD_DATES * 3,
            [*ACCOUNTS[3:], 99],
            [*ACCOUNTS[3:], 98],
            AMOUNTS,
            AMOUNTS,
            last_domain=timestamps,
        ),
        "ft_balance_f": generate_rows(
            160,
            _format_date_variants([date(2017, 11, 30), date(2017, 12, 31)]) * 8
            + BAD_DATES,
            [*ACCOUNTS, 97],
            [0, 0, None, 1],
            ["0", None, "0", "-5.25", "1234.56", MAX_AMOUNT],
            last_domain=DELIVERY_DATES,
        ),
        "md_account_d": generate_rows(
            130,
            start_dates,
            end_dates,
            ACCOUNTS,
            account_numbers * 4 + ["301", "", "3" * 21, 'a",\n1'],
            ["А", "П"] * 6 + ["A", "п", "", "АП", "😀"],
            [*CURRENCIES, 96],
            CURRENCY_CODES[:6] * 3 + CURRENCY_CODES,
            last_domain=DELIVERY_DATES,
        ),
        "md_currency_d": generate_rows(
            40,
            CURRENCIES,
            ledger_dates[:2],
            [None, *end_dates[5:8]],
            CURRENCY_CODES,
            ["RUB", "USD", "É\x85", "РУБ", "", "-1", "LONG"],
            last_domain=DELIVERY_DATES,
        ),
        "md_exchange_rate_d": generate_rows(
            90,
            ledger_dates[::12],
            [None, None, *ledger_dates[5::9]],
            CURRENCIES[1:],
            ["0", None, "0.499999", "0.5", "57.600249", "-1", "999999.999999"],
            ["840", "840", "840", "", "8400"],
            last_domain=DELIVERY_DATES,
        ),
        "md_ledger_account_s": generate_rows(
            40,
            ["А", "Б", "А", "", "В", "ВГ"],
            TEXTS + ["я" * 16, "я" * 17],
            [0, None, 1, 2],
            ["я" * 22] * 9 + ["я" * 23],
            ["", "я" * 21] * 5 + ["я" * 22],
            [0, 301, 407],
            ["я" * 47] * 9 + ["я" * 48],
            [30101, 30102, 40701, 301],
            ["😀" * 153] * 9 + ["я" * 154],
            ["А", "П", ""],
            start_dates[5:9],
            [None, *end_dates[4:10]],
            last_domain=DELIVERY_DATES,
        ),
        "rd_deal_info": generate_rows(
            90,
            ids,
            TEXTS[:4],
            TEXTS,
            AMOUNTS,
            ids,
            [*ids, 95],
            [0, 1],
            effective_from_dates[:2],
            [0, 1],
            [0, 1, 2, 94],
            ["", "AUTO", "CARD", "card"],
            effective_from_dates,
            effective_to_dates,
            last_domain=[True, False],
        ),
        "rd_product": generate_rows(
            20,
            [0, 1, 2],
            TEXTS,
            effective_from_dates,
            effective_to_dates,
            last_domain=[True, False],
        ),
        "rd_loan_holiday": generate_rows(
            35,
            [*ids, 93],
            ["", "ILLNESS", "FAMILY"],
            holiday_dates,
            holiday_dates,
            [None] * 40 + holiday_dates,
            [True, False],
            holiday_dates,
            effective_from_dates,
            effective_to_dates,
        ),
        "rd_account": generate_rows(10, ids, CURRENCY_CODES, [1, 2, 3]),
        "rd_account_balance": generate_rows(
            90, ids[:8], _date_range(date(2023, 9, 20), 24), AMOUNTS[-5:], AMOUNTS[-5:]
        ),
        "dm_client": generate_rows(
            60,
            range(40),
            effective_from_dates,
            effective_to_dates,
            TEXTS,
            [date(1, 1, 1), date(1582, 10, 10), date(1980, 2, 29)],
            [
                template.format(n)
                for n in range(1, 150)
                for template in ("zz-{}", "ZZ {}ß", "{}")
            ]
            + ["", "00-00"] * 30,
            [
                template.format(n)
                for n in range(1, 150)
                for template in ("+0 {}", "(0){}")
            ]
            + ["", "000"] * 30,
            ["MASS", "mass", "VIP", ""],
            TEXTS + ["long " * 2000],
        ),
    }
