"""Test that the comparison helpers used by most other tests detect mismatches."""

import pytest

from orderloom.queries.medallion import TOP_PRODUCTS_SQL, top_products
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.samples import NAN


def test_ignores_row_order_and_floating_point_error():
    assert_same_rows([("a", 0.1 + 0.2), (None, NAN)], [(None, NAN), ("a", 0.3)])


@pytest.mark.parametrize(
    "other",
    [[], [("a", 1.0)] * 2, [("a", 1.0001)], [("a", NAN)], [("a", None)], [("A", 1.0)]],
)
def test_detects_row_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)


def test_detects_column_type_mismatch(spark, small_dir):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            top_products(spark, small_dir),
            TOP_PRODUCTS_SQL.replace("::INT", ""),
            small_dir,
        )
