"""Test data builders. All orders, names and malformed files are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from orderloom.operators.enrich import enrich
from orderloom.schemas import (
    CLEAN_ORDERS,
    ORDER_COLUMNS,
    ORDER_FEED,
    ORDER_RETURNS,
    PARTNER_ORDERS,
    WALK_IN_ACCOUNT,
)
from orderloom.sources.datasets import INPUT_TABLES, input_path

NAN = float("nan")
HEADER = ",".join(ORDER_COLUMNS)


def at(text):
    """Parse an ISO 8601 string as a UTC timestamp."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def order(order_id, **values):
    """Return a valid feed row with revenue 10.0, with ``values`` overriding the defaults."""
    defaults = {
        "order_id": order_id,
        "order_date": "2024-03-05",
        "customer_id": "ann",
        "product_id": "kettle",
        "product_name": "Kettle",
        "category": "Kitchen",
        "quantity": 1,
        "unit_price": 10.0,
        "discount": 0.0,
        "region": "Coast",
        "received_at": at("2024-03-05T12:00"),
    }
    return defaults | values


def _to_arrow_table(rows, schema):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def _with_typed_date(row):
    order_date = row["order_date"]
    return row | {
        "order_date": (
            date.fromisoformat(order_date)
            if isinstance(order_date, str)
            else order_date
        )
    }


def feed(spark, *rows):
    """Build a raw feed DataFrame from :func:`order` rows."""
    return spark.createDataFrame(_to_arrow_table(rows, ORDER_FEED))


def sales(spark, *rows):
    """Build an enriched sales DataFrame from :func:`order` rows."""
    return enrich(
        spark.createDataFrame(
            _to_arrow_table(map(_with_typed_date, rows), CLEAN_ORDERS)
        )
    )


def make_return_row(
    return_id, order_id, kind="cancel", units=None, received_at="2024-03-09T12:00"
):
    """Build an ``order_returns`` row."""
    return dict(
        zip(ORDER_RETURNS.names, (return_id, order_id, kind, units, at(received_at)))
    )


def notices(spark, *rows):
    """Build an ``order_returns`` DataFrame from :func:`make_return_row` rows."""
    return spark.createDataFrame(_to_arrow_table(rows, ORDER_RETURNS))


def count_rows_per_file(directory):
    """Return the number of rows in each Parquet file under ``directory``."""
    return {
        file: pq.read_metadata(file).num_rows
        for file in Path(directory).rglob("*.parquet")
    }


def write_input_tables(data_dir, **tables):
    """Write lists of rows to ``data_dir`` as Parquet input tables; omitted tables are written empty."""
    tables["booked_orders"] = map(_with_typed_date, tables.get("booked_orders", ()))
    for name, schema in INPUT_TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, ()), schema), input_path(data_dir, name)
        )
    return str(data_dir)


def write_file(path, *lines):
    """Write lines to a text file, creating parent directories as needed."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


# Low cardinality makes ties and collisions frequent. The last two IDs sort in opposite orders by
# code point and by UTF-16 code unit.
_IDS = ["", " ", "a", "A", "b", "c", "d", "e", "é", "\uff5e", "\U0001f600"]
_NAMES = [
    None,
    "",
    "Tin Mug",
    "tin mug",
    'Oak "Plus", 12',
    "Tin Lamp",
    "ミロカ 7",
    "x" * 3000,
]
_LABELS = [
    None,
    "",
    " ",
    "Café Gear",
    "Cafe\u0301 Gear",
    "CAFÉ\u00a0GEAR",
    " café \t gear",
    "Cafe Gear",
    "Toys",
]
_INVALID_DATES = [
    None,
    "",
    "2024-02-30",
    "2024-6-1",
    "2024-06-01 00:00:00",
    " 2024-06-01",
    "2024-06-01\n",
    "31.02.2024",
]
_INVALID_DATES += ["06/07/2024", "20240601", "2024-12-1"]
_PRICES = [0.1, 0.2, 0.3, 2.5, 10.0, 10.0, 10.0, 40.0, 40.01, 100.0]
_DISCOUNTS = [0.0, 0.0, 0.1, 0.25, 0.3, 1.0, 1.7, -0.05]


def _generate_edge_case_order(rng, order_id, order_date, faulty):
    def sample_value(common_values, edge_values, edge_rate):
        return rng.choice(edge_values if rng.random() < edge_rate else common_values)

    missing_rate = 0.03 if faulty else 0
    return {
        "order_id": sample_value([order_id], [None], missing_rate),
        "order_date": order_date,
        "customer_id": sample_value(
            [WALK_IN_ACCOUNT] * 5 + _IDS + [f"c{rng.randrange(60)}"] * 4,
            [None],
            missing_rate,
        ),
        "product_id": sample_value(["a"] * 4 + _IDS, [None], missing_rate),
        "product_name": rng.choice(_NAMES),
        "category": rng.choice(_LABELS),
        "quantity": sample_value(
            [1, 1, 2, 3], [0, -2, None] if faulty else [0, -2], 0.06
        ),
        "unit_price": sample_value(
            _PRICES, [NAN, 0.0, -1.0, None] if faulty else [0.0, -1.0], 0.05
        ),
        "discount": sample_value(_DISCOUNTS, [None, None, NAN], missing_rate),
        "region": rng.choice(_LABELS),
    }


def _generate_edge_case_feed(rng, num_orders, date_format):
    timestamps = [
        at(text)
        for text in (
            "2024-05-31T23:30",
            "2024-06-23T23:30",
            "2024-06-29T00:00",
            "2024-06-30T23:30",
        )
    ]
    delays = [
        timedelta(minutes=30),
        timedelta(minutes=30, microseconds=1),
        timedelta(hours=24),
        timedelta(days=20),
    ]
    dates = [
        date(2024, 5, 31),
        date(2024, 6, 1),
        date(2024, 6, 30),
        date(2024, 7, 1),
        date(2023, 12, 31),
    ]
    for _ in range(num_orders):
        order_date = (
            rng.choice(dates)
            if rng.random() < 0.95
            else date(rng.choice([1970, 2099]), 1, 1)
        )
        date_str = (
            order_date.strftime(date_format)
            if rng.random() < 0.85
            else rng.choice(_INVALID_DATES)
        )
        order_id = "stuck" if rng.random() < 0.25 else f"o{rng.randrange(350, 450)}"
        row = _generate_edge_case_order(rng, order_id, date_str, faulty=True)
        for _ in range(rng.choice([1, 1, 1, 2, 3])):
            yield row | {
                "received_at": rng.choice(timestamps)
                + rng.choice(delays) * rng.randrange(3)
            }


def _generate_edge_case_booked_orders(rng):
    dates = [
        None,
        date(1970, 1, 1),
        date(2020, 12, 20),
        date(2021, 1, 1),
        date(2023, 12, 4),
        date(2023, 12, 31),
    ]
    dates += [
        date(2022, 11, 30) + timedelta(days=offset)
        for offset in (0, 1, 7, 8, 31, 62, 200, 365)
    ]
    rows = [
        _generate_edge_case_order(rng, f"o{i}", rng.choice(dates), faulty=False)
        for i in range(400)
    ]
    rows[-1]["unit_price"] = rows[0]["discount"] = NAN
    return rows


def _to_csv_line(row):
    def format_field(value):
        if isinstance(value, str):
            return '"' + value.replace('"', '\\"').replace("\n", "") + '"'
        return "" if value is None else "NaN" if value != value else str(value)

    return ",".join(format_field(row[name]) for name in ORDER_COLUMNS)


def _generate_edge_case_csv(rng):
    lines = [_to_csv_line(row) for row in _generate_edge_case_feed(rng, 60, "%Y-%m-%d")]
    malformed_lines = [
        "",
        "  ",
        HEADER,
        "# not a comment",
        "short,2024-06-01,a,a,Mug,Toys,1",
        "long,2024-06-01,a,a, Mug ,Toys,+1,2.345,0.125,Coast,extra",
        "huge,2024-06-01,a,a,Mug,Toys,3000000000,99999999999.5,1000,Coast",
        "words,2024-06-01,a,a,Mug,Toys,1.5,n/a,10%,Coast",
        ",,,,,,,,,",
    ]
    reversed_header = ",".join(ORDER_COLUMNS[::-1])
    nonstandard_header = (
        "memo, Unit_Price ,product_id,quantity,customer_id,order_date,order_id"
    )
    files = [
        enumerate([HEADER, *lines[10:], *malformed_lines], start=1),
        enumerate([" " + HEADER.upper(), *lines[:3]], start=1),
        enumerate([reversed_header, *lines[:3]], start=1),
        enumerate([reversed_header, *lines[2::-1]], start=1),
        zip([1, 3, 4, 9], [reversed_header, *lines[:3]]),
        enumerate([reversed_header, *lines[:3]], start=2),
        enumerate([reversed_header, *lines[:3], ""], start=1),
        enumerate(["", *lines[3:10]], start=1),
        enumerate([HEADER + ",order_id"], start=1),
        enumerate(
            [
                nonstandard_header,
                'x,2.5,"p,1",2,c,2024-06-01,"s\\"1"',
                "",
                "x,2.5,p,2,c,2024-06-01",
            ],
            start=1,
        ),
        *([(1, HEADER)] for _ in range(6)),
    ]
    for file_id, numbered_lines in enumerate(files):
        file_metadata = {
            "file_id": file_id,
            "file_name": "f",
            "received_at": at("2024-06-28") + timedelta(days=file_id),
        }
        for line_no, text in numbered_lines:
            yield file_metadata | {"line_no": line_no, "line_text": text}


def _generate_edge_case_json(rng):
    rows = (
        {name: row[name] for name in ORDER_COLUMNS}
        for row in _generate_edge_case_feed(rng, 30, "%Y-%m-%d")
    )
    records = [
        {key: value for key, value in row.items() if value == value} for row in rows
    ]
    valid_record = {name: order("j")[name] for name in ORDER_COLUMNS}
    overrides = [
        {"quantity": "2"},
        {"quantity": 2.5},
        {"quantity": 2**31},
        {
            "unit_price": 7,
            "discount": "none",
            "tags": [],
            "gift": True,
            "points": 1,
            "code": 1,
            "remark": None,
        },
        {
            "Region": "other case",
            "tags": ["a"],
            "ship": {"days": 2},
            "points": 1.5,
            "code": "x",
            "a.b": 1,
        },
    ]
    bodies = [
        json.dumps(records, indent=1),
        json.dumps(valid_record, indent=2),
        json.dumps(valid_record, indent=2),
        json.dumps(
            [valid_record | override for override in overrides], ensure_ascii=False
        ),
        json.dumps([valid_record, valid_record])[:-20],
        json.dumps(valid_record) + " trailing",
        json.dumps([valid_record, 3]),
        json.dumps(valid_record) + "\x1e" + json.dumps(valid_record),
        *("", "[]", "[{}]", "null", "upstream down"),
    ]
    for file_id, body in enumerate(bodies):
        received_at = at("2024-01-31T23:30") + timedelta(days=10 * file_id)
        yield {
            "file_id": file_id,
            "file_name": "f",
            "received_at": received_at,
            "body": body,
        }


def _generate_edge_case_returns(rng):
    kinds = ["return"] * 8 + ["cancel", "CANCEL", "", None]
    timestamps = [
        "2023-12-31T23:59",
        "2024-01-01T00:00",
        "2024-06-30T23:30",
        "2024-07-01T00:00",
    ]
    for return_id in range(300):
        order_id = rng.choice(
            [None, "no receipt", "o0", "o399", *[f"o{rng.randrange(340, 420)}"] * 8]
        )
        row = make_return_row(
            return_id,
            order_id,
            rng.choice(kinds),
            rng.choice([None, -1, 0, 1, 1, 1, 2]),
            rng.choice(timestamps),
        )
        yield from [row] * rng.choice([1, 1, 1, 2, 9])


def generate_edge_case_tables(seed):
    """Generate small input tables with many ties, nulls, NaNs, boundary values and skewed keys."""
    rng = random.Random(seed)
    partner_rows = (
        dict(zip(PARTNER_ORDERS.names, row.values()))
        for row in _generate_edge_case_feed(rng, 100, "%d.%m.%Y")
    )
    return {
        "order_feed": list(_generate_edge_case_feed(rng, 250, "%Y-%m-%d")),
        "booked_orders": _generate_edge_case_booked_orders(rng),
        "partner_orders": list(partner_rows),
        "order_csv_lines": list(_generate_edge_case_csv(rng)),
        "order_json_files": list(_generate_edge_case_json(rng)),
        "order_returns": list(_generate_edge_case_returns(rng)),
    }
