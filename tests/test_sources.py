"""Tests for readers and writers. The malformed input files are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from orderloom import read_csv, read_json, read_table, write_table
from orderloom.schemas import ACCOUNTING_ORDERS, MONTH_COLUMNS, RAW_ORDERS
from orderloom.sources.archive import is_data_line, read_csv_lines, restore_csv_files
from orderloom.sources.csv_files import parse_csv_line, stream_csv
from orderloom.sources.datasets import load
from orderloom.sources.json_files import parse_with_schema, describe_fields
from orderloom.sources.json_inference import (
    as_flag,
    as_number,
    as_text,
    as_texts,
    load_with_inferred_schema,
    value_at,
)
from orderloom.sources.tables import SchemaMismatchError
from orderloom.streaming.runner import catch_up
from tests.comparing import assert_same_rows
from tests.samples import HEADER, NAN, order, sales, write_file

SWAPPED_HEADER = HEADER.replace("order_id,order_date", "order_date,order_id")


def test_malformed_csv_field_does_not_affect_other_fields(spark, tmp_path):
    path = write_file(
        tmp_path / "orders.csv",
        HEADER,
        r'a,d,c,p,"12\", grey", k ,two,NaN,,r,extra',
        "",
        '"",d,c,p,n,k,3000000000,1.5',
    )
    expected = [
        ("a", "d", "c", "p", '12", grey', " k ", None, NAN, None, "r"),
        (None, "d", "c", "p", "n", "k", None, 1.5, None, None),
    ]
    assert read_csv(spark, path).schema == RAW_ORDERS
    assert_same_rows(read_csv(spark, path), expected)


def test_reordered_csv_is_read_by_position_unless_header_is_strict(spark, tmp_path):
    path = write_file(
        tmp_path / "orders.csv", SWAPPED_HEADER, "2024-01-02,a,c,p,n,k,1,1,0,r"
    )
    assert read_csv(spark, path).first()[:2] == ("2024-01-02", "a")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, path, strict_header=True).collect()


def test_read_csv_with_date_and_decimal_schema(spark, tmp_path):
    lines = [
        "a,2024-02-29,c,p,n,k,3000000000,2.345,0.125,r",
        "b,2024-2-9,c,p,n,k,1,NaN,1000,r",
    ]
    typed_df = read_csv(
        spark, write_file(tmp_path / "orders.csv", HEADER, *lines), ACCOUNTING_ORDERS
    )
    expected = [
        (date(2024, 2, 29), 3_000_000_000, Decimal("2.35"), Decimal("0.13")),
        (None, 1, None, None),
    ]
    assert_same_rows(
        typed_df.select("order_date", "quantity", "unit_price", "discount"), expected
    )


def read_with_each_csv_reader(spark, base_dir, lines, schema):
    """Yield ``lines`` as parsed by the batch reader, the streaming reader and ``parse_csv_line``."""
    write_file(base_dir / "in" / "orders.csv", HEADER, *lines)
    yield read_csv(spark, f"{base_dir}/in", schema)
    writer = stream_csv(spark, f"{base_dir}/in", schema).writeStream.option(
        "path", f"{base_dir}/out"
    )
    catch_up(spark, writer, f"{base_dir}/log")
    yield spark.read.parquet(f"{base_dir}/out")
    lines_df = spark.createDataFrame([(line,) for line in lines], "line string")
    yield lines_df.select(parse_csv_line(col("line"), schema).alias("row")).select(
        "row.*"
    )


@pytest.mark.parametrize(
    "schema", [RAW_ORDERS, ACCOUNTING_ORDERS], ids=["doubles", "decimals"]
)
def test_nonstandard_csv_number_formats_become_null(spark, tmp_path, schema):
    lines = [
        'a,d,c,p,n,k,1,"12,50","0,1",r',
        "b,d,c,p,n,k,1,12d,0x1p3,r",
        "c,d,c,p,n,k,1,1.25e1,.5,r",
    ]
    for df in read_with_each_csv_reader(spark, tmp_path, lines, schema):
        amounts_df = df.select(
            "order_id", col("unit_price").cast("double"), col("discount").cast("double")
        )
        assert_same_rows(
            amounts_df, [("a", None, None), ("b", None, None), ("c", 12.5, 0.5)]
        )


def test_csv_dates_require_valid_four_digit_year(spark, tmp_path):
    lines = [
        f"a,{day}"
        for day in ("+12024-01-01", "-2024-01-05", "0000-01-01", "2024-01-05")
    ]
    for df in read_with_each_csv_reader(spark, tmp_path, lines, ACCOUNTING_ORDERS):
        assert_same_rows(
            df.select("order_date"), [(None,), (None,), (None,), (date(2024, 1, 5),)]
        )


def test_csv_readers_handle_many_fields_and_quoted_commas(spark, tmp_path):
    name = "a," * 21_000
    lines = [
        'a,d,c,p,"x,y",k,1,2,0,r' + ",more" * 21_000,
        f'b,d,c,p,"{name}",k,1,2,0,r',
    ]
    for df in read_with_each_csv_reader(spark, tmp_path, lines, RAW_ORDERS):
        assert_same_rows(
            df.select("order_id", "product_name", "region"),
            [("a", "x,y", "r"), ("b", name, "r")],
        )


@pytest.mark.parametrize("partitions", [1, 5])
def test_restored_csv_files_match_parsed_archive_lines(
    spark, configure, awkward_dir, tmp_path, partitions
):
    configure({"spark.sql.files.maxRecordsPerFile": "7"})
    lines_df = load(spark, awkward_dir, "order_csv_lines")
    restore_csv_files(lines_df.repartition(partitions, "line_no"), str(tmp_path))
    parsed_df = (
        lines_df.filter(is_data_line())
        .select(parse_csv_line(col("line_text")).alias("row"))
        .select("row.*")
    )
    assert_same_rows(read_csv(spark, str(tmp_path)), parsed_df)


@pytest.mark.parametrize("block_bytes", ["100", "1000000"])
def test_line_numbers_are_independent_of_input_split_size(
    spark, configure, tmp_path, block_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    files = {
        "a.csv": [HEADER, *(f"line {n}" if n % 7 else "" for n in range(60))],
        "b.csv": [HEADER, "x" * 350, "end"],
    }
    for name, lines in files.items():
        write_file(tmp_path / name, *lines)
    expected = [
        (file_id, line_no, name, text)
        for file_id, (name, lines) in enumerate(files.items(), start=1)
        for line_no, text in enumerate(lines, start=1)
    ]
    assert_same_rows(read_csv_lines(spark, str(tmp_path)).drop("received_at"), expected)


def test_json_inference_widens_types_and_keeps_nesting(spark, tmp_path):
    inferred_df = read_json(
        spark,
        write_file(
            tmp_path / "a.json", '[{"n": 1, "s": "x"},', '{"n": 2.5, "t": [1]}]'
        ),
    )
    assert inferred_df.dtypes == [
        ("n", "double"),
        ("s", "string"),
        ("t", "array<bigint>"),
    ]
    assert_same_rows(inferred_df, [(1.0, "x", None), (2.5, None, [1])])


def test_json_lines(spark, tmp_path):
    path = write_file(tmp_path / "a.json", '{"quantity": 1}', '{"quantity": 2}')
    assert_same_rows(
        read_json(spark, path, RAW_ORDERS, multi_line=False).select("quantity"),
        [(1,), (2,)],
    )


def make_json_files_df(spark, *bodies):
    return spark.createDataFrame([(body,) for body in bodies], "body string")


def test_malformed_json_file_yields_no_rows(spark):
    bad_endings = ['[{"a": 1}, {"a"', '{"a": 1} x', '{"a": 1}, {"a": 2}', '[{"a": 1}]]']
    non_objects = [
        '[{"a": 1}, 2]',
        '[{"a": 1}, null]',
        '[{"a": 1}, [{"a": 2}]]',
        "{'a': 1}",
        "7",
        " ",
    ]
    trailing_content = [
        '[{"a": 1}], "note": 1',
        '[{"a": 1}], [{"a": 2}]',
        '{"a": 1}], "note": [1',
    ]
    files_df = make_json_files_df(spark, *bad_endings, *non_objects, *trailing_content)
    assert parse_with_schema(files_df).count() == describe_fields(files_df).count() == 0


def test_json_type_mismatches_become_null(spark):
    files_df = make_json_files_df(
        spark,
        '\ufeff {"order_id": 7, "quantity": "2", "unit_price": 3, "discount": "0.1"}',
        '[{"order_id": "\\u00e9", "quantity": 2.5, "unit_price": 1e2, "discount": true}]',
        '{"order_id": "first", "order_id": "", "Quantity": 1, "unit_price": null}',
        '{"order_id": "nested", "quantity": [1], "unit_price": {"eur": 1}, "discount": "NaN"}',
    )
    expected = [
        ("7", None, 3.0, None),
        ("é", None, 100.0, None),
        ("", None, None, None),
        ("nested", None, None, None),
    ]
    assert_same_rows(
        parse_with_schema(files_df).select(
            "order_id", "quantity", "unit_price", "discount"
        ),
        expected,
    )


def test_json_field_types_are_inferred_from_literal_syntax(spark):
    files_df = make_json_files_df(
        spark,
        '[{"big": 99999999999999999999, "whole": 1.0, "twice": "x", "twice": []}, {}]',
    )
    expected = [
        ("big", "bigint", 1, 2),
        ("whole", "double", 1, 2),
        ("twice", "array", 1, 2),
    ]
    assert_same_rows(describe_fields(files_df), expected)


def test_json_parsing_handles_oversized_integers_and_duplicate_nested_keys(spark):
    files_df = make_json_files_df(
        spark, '{"long": ' + "9" * 40 + ', "inner": {"a": 1, "a": 2}}'
    )
    assert_same_rows(
        describe_fields(files_df), [("long", "bigint", 1, 1), ("inner", "struct", 1, 1)]
    )
    assert parse_with_schema(files_df).count() == 1


def test_inferred_schema_includes_all_keys_and_uses_variant_for_mixed_types(
    spark, tmp_path
):
    files_df = make_json_files_df(
        spark,
        '{"id": 7, "n": "1.5", "gift": true, "ship": {"days": 1, "days": 2}, "tags": ["a", 3, "b"], "void": null}',
        '[{"id": 2.5, "n": true, "gift": "true", "tags": [], "N": 4, "a.b `c`": {}}, {"n": 3}]',
        '[{"cut": 1}, {',
    )
    stored_df = load_with_inferred_schema(files_df, str(tmp_path)).read()
    assert dict(stored_df.dtypes) == {
        "id": "double",
        "n": "variant",
        "N_": "bigint",
        "gift": "variant",
        "ship": "struct<days:bigint>",
        "tags": "array<variant>",
        "void": "string",
        "a.b `c`": "variant",
        "ingestion_timestamp": "timestamp",
    }
    fields = [
        (as_text, "id"),
        (as_number, "n"),
        (as_flag, "gift"),
        (as_number, "ship", "days"),
        (as_texts, "tags"),
    ]
    values_df = stored_df.select(
        *(
            cast(value_at(stored_df, *keys))
            for cast, *keys in [*fields, (as_text, "cut")]
        )
    )
    expected = [
        ("7", 1.5, True, 2.0, ["a", "b"], None),
        ("2.5", None, None, None, [], None),
        (None, 3.0, *[None] * 4),
    ]
    assert_same_rows(values_df, expected)


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_partitioned_table_supports_append_and_read_by_path(spark, tmp_path, fmt):
    path = str(tmp_path)
    df = spark.createDataFrame([("007", 1), (None, 2)], "store string, n int")
    write_table(df.limit(0), path, partition_by=["store"], fmt=fmt)
    assert read_table(spark, path, fmt).dtypes == df.dtypes
    write_table(df, path, "append", fmt=fmt)
    write_table(df.select("n", "store"), path, "append", fmt=fmt)
    assert_same_rows(read_table(spark, path, fmt), [("007", 1), (None, 2)] * 2)


@pytest.mark.parametrize("partition_by", [[], ["store"]])
def test_append_rejects_schema_or_partition_mismatch_without_writing_files(
    spark, tmp_path, partition_by
):
    df = spark.createDataFrame([("007", 1)], "store string, n int")
    write_table(df, str(tmp_path), partition_by=partition_by)
    files_before = set(tmp_path.rglob("*"))
    for append_df, partition_cols in (
        (df.toDF("store", "m"), []),
        (df.withColumn("n", lit("1")), []),
        (df, ["n"]),
    ):
        with pytest.raises(SchemaMismatchError):
            write_table(append_df, str(tmp_path), "append", partition_cols)
    assert set(tmp_path.rglob("*")) == files_before


def test_rejects_empty_string_partition_value(spark, tmp_path):
    with pytest.raises(Exception, match="would read back as null"):
        write_table(
            spark.createDataFrame([("", 1)], "store string, n int"),
            str(tmp_path),
            partition_by=["store"],
        )


@pytest.mark.parametrize("fmt", ["parquet", "orc"])
def test_overwrite_replaces_and_append_adds(spark, tmp_path, fmt):
    for start_id, mode in ((0, "overwrite"), (10, "overwrite"), (11, "append")):
        write_table(spark.range(start_id, start_id + 2), str(tmp_path), mode, fmt=fmt)
    assert_same_rows(
        read_table(spark, str(tmp_path), fmt), [(10,), (11,), (11,), (12,)]
    )


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, tmp_path):
    table = write_table(spark.range(1), str(tmp_path))
    orphaned_task_dir = (
        tmp_path / "_temporary" / "0" / "task_202403050000_0001_m_000000"
    )
    spark.range(1, 2).write.parquet(str(orphaned_task_dir))
    assert_same_rows(table.append(spark.range(1, 2)).read(), [(0,), (1,)])


def test_partitioned_table_keeps_column_order_and_undated_rows(spark, tmp_path):
    df = sales(spark, order("a"), order("b", order_date=None))
    stored_df = write_table(df, str(tmp_path), partition_by=MONTH_COLUMNS).read()
    assert stored_df.dtypes == df.dtypes
    assert_same_rows(stored_df, df)
    assert (tmp_path / "year=2024" / "month=3").is_dir()


@pytest.mark.parametrize("session_mode", ["static", "dynamic"])
def test_overwrite_ignores_session_partition_overwrite_mode(
    spark, configure, tmp_path, session_mode
):
    configure({"spark.sql.sources.partitionOverwriteMode": session_mode})
    initial_df = sales(spark, order("march"), order("may", order_date="2024-05-01"))
    table = write_table(initial_df, str(tmp_path), partition_by=MONTH_COLUMNS)
    table.overwrite_partitions(sales(spark, order("new march")))
    assert_same_rows(table.read().select("order_id"), [("new march",), ("may",)])
    table.overwrite(sales(spark, order("only")))
    assert_same_rows(table.read().select("order_id"), [("only",)])
