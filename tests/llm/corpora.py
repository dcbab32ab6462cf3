"""Small synthetic test corpora and helpers for validating queries against their reference SQL."""

import random

import duckdb
import pyarrow as pa

from orderloom.sources.datasets import input_path
from tests.comparing import assert_same_rows

# Names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "count",
    "document",
    "rank",
    "start",
    "score",
    "rate",
    "spans",
    "tokens",
    "place",
    "ids",
)


def generate_text(seed, num_words, vocabulary=5000):
    """Generate a string of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_random_words(text, seed, num_replacements):
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def nulls_first(doc_id):
    """Return a sort key that orders null IDs first."""
    return doc_id is not None, doc_id


LONG_TEXT = generate_text("long", 400_000)
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, "Ünï  cödé\u00a0 語 😀\x00 end."),
    (9005, generate_text("repeated", 40)),
    (9005, generate_text("repeated", 40)),
    (9005, generate_text("same id", 40)),
    (None, generate_text("no id", 40)),
    (None, generate_text("repeated", 40)),
    (-7, "one"),
    (2**62, LONG_TEXT),
]


def documents(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` rows, adding ``CONFLICTING_COLUMNS`` to test for name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = (f"'own {name}' AS {name}" for name in CONFLICTING_COLUMNS)
    return spark.createDataFrame(table).repartition(3).selectExpr("*", *extra_columns)


def assert_rows_unchanged(result_df, expected):
    """Assert that ``result_df`` contains exactly the ``expected`` rows, with all :func:`documents` columns intact."""
    assert result_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert_same_rows(
        result_df,
        [(*row, *(f"own {name}" for name in CONFLICTING_COLUMNS)) for row in expected],
    )


def assert_agrees_with_sql(result_df, sql, data_dir, table_name="documents"):
    """Assert that ``result_df`` has the same columns and rows as the DuckDB result of ``sql``."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{input_path(data_dir, table_name)}'"
        )
        expected = pa.table(connection.sql(sql))
    assert result_df.columns == expected.column_names
    assert_same_rows(result_df, expected)
