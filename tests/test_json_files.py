"""Test that multi-line JSON files are read in a single scan with their values preserved."""

import json

import pytest

from orderloom.sources.json_files import read_json
from tests.comparing import assert_same_rows
from tests.measuring import measured


def test_numbers_in_string_column_do_not_trigger_rescan(spark, tmp_path):
    prices = ["NaN", *(i + 0.5 for i in range(2000))]
    file_size = (tmp_path / "orders.json").write_text(
        json.dumps([{"price": price} for price in prices], indent=2)
    )
    orders_df = read_json(spark, str(tmp_path))
    with measured(spark) as metrics:
        assert [row.price for row in orders_df.collect()] == [
            str(price) for price in prices
        ]
    assert file_size <= metrics["inputBytes"] < 2 * file_size


def test_string_column_preserves_raw_json_text(spark, tmp_path):
    raw_values = ["1.10", "1e5", "0.12345678901234567890123", '{ "a":\n 1 }']
    (tmp_path / "orders.json").write_text(
        "[" + "".join(f'{{"v": {value}}},\n' for value in raw_values) + '{"v": "x"}]'
    )
    assert_same_rows(
        read_json(spark, str(tmp_path)), [(value,) for value in [*raw_values, "x"]]
    )


@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-16", "utf-32"])
def test_detects_file_encoding(spark, tmp_path, encoding):
    (tmp_path / "orders.json").write_text(
        '[\n{"name": "„Größe“"},\r\n{"name": "b"}\n]', encoding
    )
    assert_same_rows(read_json(spark, str(tmp_path)), [("„Größe“",), ("b",)])
