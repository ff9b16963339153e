"""Small synthetic test tables, including a dataset of schema-valid edge cases."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lakeload.sources.tables import SCHEMAS, table_path

# Synthetic strings that break naive readers and writers of delimited files.
EDGE_CASE_STRINGS = [
    *[None, "", " ", "null", "NA", "NOT-AVAILABLE", "-1", "\\N", "\\", "\\n", "\\054"],
    *["a,b", "a|b", "a*b", "a^b", "a\tb", "a\nb", "a\r\nb", "\r"],
    *['"', '54" hoop', "it's", " padded ", "#first"],
    *[
        "caf\u00e9",
        "cafe\u0301",
        "\U0001f6d2",
        "\uff21",
        "\ufeffmarked",
        "\x00",
        "\x01",
        "{x}",
    ],
]
TIMESTAMPS = [
    None,
    datetime(1, 1, 1),
    datetime(1582, 10, 10, 12),
    datetime(1969, 12, 31, 23, 59, 59, 999_500),
    datetime(1970, 1, 1),
    datetime(2013, 3, 10, 2, 30),
    datetime(2013, 7, 24, 23, 59, 59, 999_999),
    datetime(2013, 7, 25),
    datetime(2013, 7, 31, 23, 59, 59, 999_000),
    datetime(2013, 11, 3, 1, 30),
    datetime(2041, 9, 3),
    datetime(9999, 12, 31, 0, 0, 0, 1),
]
AMOUNTS = [
    None,
    *map(Decimal, "-1000.00 -1.00 -0.05 0.00 0.05 0.50 99.99 100.00 100.01".split()),
]
STATUSES = [
    *[
        None,
        "",
        " ",
        "null",
        "PENDING",
        "PENDING ",
        " PENDING",
        "pending",
        "REFUND_PENDING",
    ],
    *["HELD, CALL", "a\tb", "two\nlines", 'say "when"', "back\\slash", "\\N"],
]
AIRPORTS = [None, "", "AAA", "AAA ", "aaa", "BBB", "C,C", "\uff21", "\U0001f6eb"]
FARES = [
    None,
    float("nan"),
    float("inf"),
    -float("inf"),
    -5.0,
    0.0,
    0.01,
    0.1,
    0.2,
    0.3,
    99.99,
]


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path; omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def make_null_tables() -> dict[str, list[tuple]]:
    """Generate three rows per table, with every nullable column set to null."""
    tables = {
        name: [(key, *[None] * (len(schema) - 1)) for key in (1, 2, 3)]
        for name, schema in SCHEMAS.items()
    }
    tables["order_changes"] = [
        (key, None, None, None, datetime(2014, 1, 1), 1) for key in (3, 4, 4)
    ]
    tables["landed_lines"] = [
        ("empty.txt", line_no, "orders", "") for line_no in (1, 2, 3)
    ]
    tables["flight_legs"] = [(None,) * 5] * 3
    return tables


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all tables with extreme ids, ties, orphans, duplicates and special characters."""
    rng = random.Random(seed)
    pick = rng.choice
    product_ids = [
        -1000,
        -1,
        0,
        *range(1, 40),
        1000,
        1001,
        1111,
        1112,
        2**53 + 1,
        2**62,
    ]
    customer_ids = [-7, 0, *range(1, 40), 3_000_000_001, 2**62]
    order_ids = [-(2**62), -3, 0, *range(1, 150), 2**33, 2**53 + 1, 2**62]

    def make_product(key: int) -> tuple:
        category = pick([None, -1000, -1, 1, 2, 3, 4, 99])
        description = "long, " * 7000 if key == 7 else pick(EDGE_CASE_STRINGS)
        return (
            key,
            category,
            pick(EDGE_CASE_STRINGS),
            description,
            pick(AMOUNTS),
            pick(EDGE_CASE_STRINGS),
        )

    def make_reviewed_product(key: int) -> tuple:
        sentiment = pick(
            [None, "NA", "null", "Positive", "negative", "neutral", "positive"]
        )
        return *make_product(key), pick([None, -1000, -1, 1, 5]), sentiment

    def make_customer(key: int) -> tuple:
        name = pick([pick(EDGE_CASE_STRINGS), "Mary", "Mary ", "MARY", "Ann|Mary\n"])
        city = pick([None, "", "null", "\\N", "Brownsville"])
        state = pick([None, "", "CA", "CA", "CA ", " CA", "ca"])
        return (
            key,
            name,
            pick(EDGE_CASE_STRINGS),
            pick(EDGE_CASE_STRINGS),
            city,
            state,
            pick(["007", None]),
        )

    def make_order(key: int) -> tuple:
        return key, pick(TIMESTAMPS), pick([None, 404, *customer_ids]), pick(STATUSES)

    def make_order_item(key: int) -> tuple:
        order_id = pick([None, 404, 5, 5, *order_ids])
        product_id = pick([None, 404, 7, 7, *product_ids])
        return (
            key,
            order_id,
            product_id,
            pick([None, -2, 0, 1, 2, 3, 10]),
            pick(AMOUNTS),
            pick(AMOUNTS),
        )

    def make_flight_leg() -> tuple:
        flight_number = pick(
            [
                None,
                "",
                "A",
                "AA1",
                "AA2",
                "aa1",
                " AA",
                "\U0001f6eb\uff211",
                "BB1",
                "BB2",
            ]
        )
        return (
            flight_number,
            pick(AIRPORTS),
            pick(AIRPORTS),
            pick([None, -5, 0, 750, 1500]),
            pick(FARES),
        )

    replica = [make_reviewed_product(key) for key in product_ids]
    changes = [
        (*make_order(key), pick(TIMESTAMPS[1:]), batch_no)
        for batch_no in (-1, 1, 2, 7)
        for key in rng.sample([*order_ids[:60], *range(500, 510)], 25)
    ]
    legs = [make_flight_leg() for _ in range(400)]
    legs += [
        ("CC1", "X", "Y", 1500, 1.0),
        ("DD1", "Z", None, None, 2.0),
        (None, "W", "W", 1, 3.0),
    ]
    return {
        "departments": [(1, "Golf"), (2, None), (3, "null")],
        "categories": [
            (1, 1, "a"),
            (2, 2, None),
            (3, None, ""),
            (4, 404, "a"),
            (-1, 1, "x\ny"),
        ],
        "products": [make_product(key) for key in product_ids],
        "products_replica": replica,
        "products_external": [
            *replica[:8],
            *map(make_reviewed_product, [*product_ids[12:30], 5000, 5001]),
        ],
        "retail_customers": [make_customer(key) for key in customer_ids],
        "retail_orders": [make_order(key) for key in order_ids],
        "order_items": [
            make_order_item(key) for key in [-(2**63), *range(600), 2**63 - 1]
        ],
        "order_changes": rng.sample(
            changes + changes[::3], len(changes) + len(changes[::3])
        ),
        "landed_lines": _make_malformed_lines(rng),
        "flight_legs": legs + legs[:40],
    }


def _make_malformed_lines(rng: random.Random) -> list[tuple]:
    """Generate synthetic lines for every landing folder, some deliberately malformed."""

    def oversample_valid(valid: list[str], invalid: list[str]) -> list[str]:
        return valid * (4 * len(invalid) // len(valid) + 1) + invalid

    ids = oversample_valid(
        ["1", "2", "02", "3", "9" * 18],
        [
            "",
            "null",
            "-1",
            "-5",
            "+1",
            " 1",
            "1 ",
            "1.0",
            "1\u2028",
            "\u0661",
            "9" * 19,
            "id",
        ],
    )
    texts = oversample_valid(
        ["", "null", "NOT-AVAILABLE", "Brownsville", "PENDING", '"', "\\", " x "],
        [",|^\t"],
    )
    dates = oversample_valid(
        [
            "null",
            "2013-07-25 00:00:00.000",
            "0001-01-01 23:59:59.999",
            "2013-03-10 02:30:00.000",
        ],
        [
            "",
            "0000-01-01 00:00:00.000",
            "2013-02-30 00:00:00.000",
            "2013-07-25 24:00:00.000",
            "2013-07-25 00:00:60.000",
            "2013-07-25 00:00:00",
            "2013-7-25 00:00:00.000",
        ],
    )
    prices = oversample_valid(
        ["-1", "-1.00", "0.50", "007.10"],
        ["", "1", ".50", "1.5", "1e2", "9" * 17 + ".00"],
    )
    grades = oversample_valid(["-1", "-01", "5", "9" * 9], ["", "9" * 10, "five"])
    layouts = {
        "orders": (",", [ids, dates, ids, texts]),
        "customers": (",", [ids, *[texts] * 6]),
        "customer_extract": ("\t", [ids, texts, texts]),
        "customer_new": ("^", [ids, *[texts] * 6]),
        "products": ("|", [ids, ids, texts, texts, prices, texts, grades, texts]),
        "quarantine": (",", [ids]),
        "": (",", [ids]),
    }
    rows = []
    for folder, (delimiter, choices) in layouts.items():
        lines = [
            delimiter.join(rng.choice(values) for values in choices) for _ in range(150)
        ]
        lines += [
            "",
            "",
            delimiter,
            *lines[:30],
            *[line[: len(line) // 2] for line in lines[:15]],
        ]
        rng.shuffle(lines)
        rows += [
            (f"{folder}-{n % 3}.txt", n // 3 + 1, folder, line)
            for n, line in enumerate(lines)
        ]
    return rows
