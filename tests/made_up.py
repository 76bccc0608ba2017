"""Test tables. All codes, names and numbers are synthetic, and many are intentionally invalid."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from pricebook.sources.schemas import ERP_COLUMNS, ERP_TABLES
from pricebook.sources.tables import get_file_schema

_SNAPSHOT_FILES = (
    "product",
    "ship_to",
    "list_price",
    "quote_price",
    "product_action",
    "research_group_link",
)
FILES = (*ERP_TABLES, *_SNAPSHOT_FILES, "negotiation")

NOW = datetime(2021, 6, 15, 20)
WATERMARK = datetime(2021, 6, 9, 12)
LONG_AGO = datetime(2020, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
MAX_LONG = 2**63 - 1

# Column values used unless a test overrides them. ERP columns are keyed by their normalised names.
_DEFAULT_VALUES = {
    "sku": "A",
    "quote_type": "E",
    "quote_number": 1,
    "quote_status": "A",
    "country": "CN",
    "branch": "CN1",
    "stocking_type": "S",
    "price_group": 20316,
    "raw_price": 10000,
    "raw_quantity": 100,
    "raw_discount": 500000,
    "raw_fixed_price": 0,
    "raw_effective": 121001,
    "raw_expiry": 122001,
    "raw_update_day": 121001,
    "raw_update_clock": 90000,
    "account": 10,
    "st": 10,
    "status": "S",
    "product": "A",
    "product_type": "S",
    "business_unit": "BID",
    "discontinued": False,
    "archived": False,
    "is_dummy": False,
    "min_order_quantity": 1,
    "action": "U",
    "updated_by": "clerk",
    "updated_date": LONG_AGO,
}


def write_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write the rows of an input table to one Parquet file, using defaults for unspecified columns."""
    schema = get_file_schema(table)
    normalised_names = {column: name for column, _, name in ERP_COLUMNS.get(table, [])}
    records = [
        {
            column: {**_DEFAULT_VALUES, **row}.get(normalised_names.get(column, column))
            for column in schema.names
        }
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_input_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a folder. Omitted tables are written empty."""
    for table in FILES:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def make_single_quote_tables() -> dict[str, list[dict]]:
    """Return tables for one active quote with one line, one active ship-to and one tracked SKU."""
    return {table: [{}] for table in (*ERP_TABLES, "product", "ship_to")}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality tables in which ties, duplicates, nulls, extremes and boundary values often coincide."""
    rng = random.Random(seed)

    def sample_value(typical_values, edge_cases=(), edge_case_rate=0.06):
        return (
            rng.choice([None, *edge_cases])
            if rng.random() < edge_case_rate
            else rng.choice(typical_values)
        )

    def generate_rows_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 12)

    skus = [
        "A",
        "a",
        "B",
        "007",
        'C,"1"',
        "µ\u3000",
        "😀",
        "\uffee",
        "G",
        "H",
        "I",
        "J",
        "K",
        "L1",
        "NULL",
    ]
    product_lines = ["L1", "L2", "007", "7", "l1"]
    accounts = [90714, *range(1, 25)]
    quote_keys = list(product("FEDP", range(1, 7)))
    timestamps = [
        WATERMARK,
        WATERMARK - ONE_MICROSECOND,
        NOW,
        NOW - ONE_MICROSECOND,
        LONG_AGO,
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 15, 20),
    ]
    timestamps += [
        datetime(2021, 6, 12, 8, 0, 0, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    noon = datetime(2021, 7, 1, 12)
    mid_july = datetime(2021, 7, 16)
    effective_dates = [
        LONG_AGO,
        NOW,
        NOW + ONE_MICROSECOND,
        datetime(2021, 6, 16),
        noon,
        noon + ONE_MICROSECOND,
        noon + timedelta(seconds=1),
        WATERMARK,
    ]
    expiration_dates = [
        NOW,
        NOW - ONE_MICROSECOND,
        noon,
        noon - ONE_MICROSECOND,
        mid_july,
        mid_july - ONE_MICROSECOND,
        datetime(2021, 12, 31, 12),
        datetime(2040, 1, 1),
    ]

    def sample_sku():
        return sample_value(
            [f"{code}  " for code in skus] + skus,
            ["", "   ", "x" * 26, "unknown", "two\nlines"],
        )

    def sample_product_line():
        return sample_value(product_lines, ["", "   ", " L1", "LONGER"])

    def sample_quote_key(quote_type, quote_number):
        return {
            "quote_type": sample_value(
                [quote_type, f"{quote_type} "], ["f", "T", " "], 0.03
            ),
            "quote_number": sample_value([quote_number], [], 0.02),
        }

    def sample_julian_date(*typical_values):
        return sample_value(
            typical_values, [0, -5, 99365, 121366, 121000, 999999, 1000000]
        )

    def sample_amount(*typical_values):
        return sample_value(typical_values, [-1, 1, MAX_LONG, -MAX_LONG - 1])

    def sample_country():
        return sample_value(["CN", "CN "], ["cn", "US"])

    def sample_audit_fields():
        return {
            "updated_by": sample_value(["System", "clerk"]),
            "updated_date": sample_value(timestamps),
        }

    def sample_date_fields():
        return {
            "effective_date": sample_value(effective_dates),
            "expiration_date": sample_value(expiration_dates),
            "e1_updated_date": sample_value(timestamps),
        }

    def sample_text():
        return rng.choice(
            [
                "",
                "NULL",
                " padded ",
                'a "b", c',
                "two\r\nlines",
                "back\\",
                "#1",
                "线下",
                "007",
            ]
        )

    def sample_quote_line():
        level = rng.random()
        return {
            **sample_quote_key(*rng.choice(quote_keys)),
            "sku": sample_sku() if level < 0.7 else " ",
            "ppl": sample_product_line() if level > 0.6 else "",
            "raw_quantity": sample_value([100, 100, 500], [0, 150, -100]),
            "raw_discount": sample_amount(0, 500000, 500000),
            "raw_fixed_price": sample_amount(0, 0, 1234500),
            "raw_effective": sample_julian_date(121001, 121001, 121032),
            "raw_expiry": sample_julian_date(121165, 121166, 122365, 123001),
            "raw_update_day": sample_julian_date(
                121073, 121160, 121160, 121163, 121166, 121166, 121167
            ),
            "raw_update_clock": sample_value(
                [120000, 200000, 200000, 23000],
                [0, 115959, 123000, 126100, 120060, 240000],
                0.2,
            ),
            "country": sample_country(),
        }

    def sample_archived_flag():
        return {"archived": rng.random() < 0.3}

    erp_period = {
        "effective_date": datetime(2021, 1, 1),
        "expiration_date": datetime(2022, 1, 1, 23, 59, 59),
    }
    all_keys = product(
        [False, True],
        quote_keys[::3],
        [*skus[:6], "A "],
        accounts[:4],
        [1, 5, 70000, -1],
    )
    stored_keys = [key for key in all_keys if rng.random() < (0.05 if key[0] else 0.5)]
    return {
        "item_branch": generate_rows_with_duplicates(
            45,
            lambda: {
                "sku": sample_sku(),
                "branch": sample_value(["  CN1", "CN2", "US1"], ["cn1", ""]),
                "ppl": sample_product_line(),
                "stocking_type": sample_value(["S", "S", "D "], ["d", " "]),
            },
        ),
        "base_price": generate_rows_with_duplicates(
            400,
            lambda: {
                "sku": sample_sku(),
                "price_group": sample_value([20316], [1]),
                "raw_price": sample_amount(0, 10000, 10000, 25000, 99999),
                "raw_effective": sample_julian_date(
                    120100, 120153, 120300, 121001, 121073, 121160, 121167
                ),
                "raw_expiry": sample_julian_date(
                    120153, 120200, 120366, 121072, 121100, 121166, 121170, 122001
                ),
                "raw_update_day": sample_julian_date(
                    120001, 121160, 121161, 121166, 121167
                ),
            },
        ),
        "quote_header": [
            {
                **sample_quote_key(*key),
                "quote_status": sample_value(["A", "A "], ["a", " ", "C", "H"], 0.2),
                "country": sample_country(),
            }
            for key in quote_keys + rng.choices(quote_keys, k=10)
        ],
        "quote_customer": generate_rows_with_duplicates(
            90,
            lambda: {
                **sample_quote_key(*rng.choice(quote_keys)),
                "account": sample_value(accounts + [90714] * 3, [99]),
            },
        ),
        "quote_line": generate_rows_with_duplicates(2500, sample_quote_line),
        "address_book": [
            {
                "st": st,
                "parent": sample_value([st, *accounts[:9]], [0, 99], 0.15),
                "status": sample_value(["S", "S "], ["s", " ", "X"]),
            }
            for st in accounts[1:] + rng.choices([None, *accounts[1:]], k=5)
        ]
        + [{"st": 90714, "parent": 90714}],
        "product": [
            {
                "product": code,
                "product_type": product_type,
                "archived": is_archived,
                "business_unit": rng.choice(["BID", "", "(none)", "Parts, Training"]),
                "discontinued": rng.random() < 0.2,
                **sample_audit_fields(),
            }
            for code, product_type, is_archived in product(
                dict.fromkeys([*skus, *product_lines, "A ", "gone"]),
                "SP",
                [False, True],
            )
            if rng.random() < (0.2 if is_archived else 0.65)
        ],
        "ship_to": [
            {"st": st, "status": rng.choice("SSSSSSXs"), **sample_audit_fields()}
            for st in [*accounts[:22], 77]
        ],
        "list_price": [
            {
                "list_price_id": price_id,
                "sku": rng.choice(skus[1:]),
                "list_price": Decimal(
                    rng.choice(
                        ["0", "0.0005", "10", "33.3333", "-1", "999999999999999.9999"]
                    )
                ),
                **sample_date_fields(),
                **rng.choice([{}, {}, erp_period]),
                **sample_audit_fields(),
            }
            for price_id in range(90)
        ],
        "quote_price": [
            {
                "quote_price_id": price_id,
                "is_dummy": is_dummy,
                "quote_type": quote_type,
                "quote_number": quote_number,
                "quote_status": rng.choice("AAAAAaC"),
                "sku": code,
                "ppl": sample_value(product_lines, [], 0.6),
                "st": st,
                "min_order_quantity": quantity,
                "discount": sample_value(
                    [
                        Decimal(percent)
                        for percent in ("5", "10", "10.00001", "100.001", "250")
                    ],
                    [],
                    0.3,
                ),
                "fixed_price": sample_value(
                    [Decimal("123.45"), Decimal("9"), Decimal("-2")], [], 0.7
                ),
                **sample_date_fields(),
                **sample_audit_fields(),
            }
            for price_id, (
                is_dummy,
                (quote_type, quote_number),
                code,
                st,
                quantity,
            ) in enumerate(stored_keys)
        ],
        "product_action": generate_rows_with_duplicates(
            200,
            lambda: {
                "sku": rng.choice([*skus, "", " A"]),
                "action": rng.choice("ADUu"),
                **sample_archived_flag(),
                **sample_audit_fields(),
            },
        ),
        "research_group_link": generate_rows_with_duplicates(
            36,
            lambda: {
                "research_group_id": rng.randrange(-3, 30),
                "research_group_name": sample_text(),
                "research_group_contact_name": sample_text(),
                "research_group_contact_phone": sample_text(),
                "sourcing": sample_text(),
                "st": sample_value(accounts, [99]),
                "link_updated_date": NOW,
                **sample_audit_fields(),
            },
        ),
    }
