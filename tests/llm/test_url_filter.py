import pytest
from pyspark.sql.functions import array, col

from orderloom.llm import queries, recipe
from orderloom.llm.bloom_cascade import BloomCascade, key_digest
from orderloom.llm.url_filter import classify_urls
from tests.comparing import assert_same_rows
from tests.llm.corpora import assert_agrees_with_sql

LONG_PATH = "/en/" + "a/" * 100_000
# Synthetic URLs with their expected host, path, rule and verdict.
URL_CASES = [
    (
        "http://A.Example.NET/en/1?x=/de/",
        "a.example.net",
        "/en/1",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://example.net?to=http://x.net/", "example.net", "", None, "allow"),
    ("https://example.com/de/#top", "example.com", "/de/", "example.com/de/", "block"),
    ("https://example.com/de", "example.com", "/de", None, "allow"),
    ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("https://m.bad.org/fr/\n", "m.bad.org", "/fr/\n", "org/fr/", "allow"),
    ("https://m.bad.org/es/", "m.bad.org", "/es/", None, "block"),
    ("x://ÉA.internet/", "Éa.internet", "/", None, "allow"),
    (
        f"http://example.net{LONG_PATH}",
        "example.net",
        LONG_PATH,
        "example.net/en/",
        "allow",
    ),
    ("example.net/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def make_pages_df(spark, urls):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return pages_df.selectExpr(
        "url",
        "'own' AS row",
        "'own' AS questions",
        "'stale' AS host",
        "'stale' AS verdict",
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    blocklist_df = spark.createDataFrame(
        [("BAD.org",), ("bad.org",), (None,), ("",)], "host string"
    )
    classified_df = classify_urls(
        make_pages_df(spark, [row[0] for row in URL_CASES]),
        recipe.create_url_rules_df(spark),
        blocklist_df,
    )
    assert_same_rows(
        classified_df, [(url, "own", "own", *rest) for url, *rest in URL_CASES]
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_block_wins_ties_between_equal_length_rules(spark):
    rules = [("allow", "a.io", None), ("block", "io", "/x"), ("allow", "io", "/x")]
    rules = spark.createDataFrame(rules, ["action", "host", "path"])
    classified_df = classify_urls(
        make_pages_df(spark, ["h://a.io/xy", "h://a.io/z"]), rules
    )
    assert_same_rows(
        classified_df.select("rule", "verdict"), [("io/x", "block"), ("a.io", "allow")]
    )


def test_empty_input_returns_no_rows_and_empty_rules_allow_all(spark):
    assert (
        classify_urls(
            make_pages_df(spark, []), recipe.create_url_rules_df(spark)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            make_pages_df(spark, ["h://a.net/"]),
            recipe.create_url_rules_df(spark).limit(0),
        )
        .first()
        .verdict
        == "allow"
    )


def test_bloom_cascade_is_compact_and_exact_over_its_universe(spark):
    universe_df = spark.range(100_000).withColumn(
        "key", key_digest(col("id").cast("string"))
    )
    is_listed = col("id") % 20 == 0
    cascade = BloomCascade.build(universe_df.filter(is_listed), universe_df, 100_000)
    membership_df = universe_df.withColumn(
        "answer", cascade.contains(spark, array("key"))[0]
    )
    assert membership_df.filter(col("answer") != is_listed).count() == 0
    assert len(cascade.levels) > 2 and cascade.nbytes < 2 * 5000
    with pytest.raises(ValueError, match="in parts"):
        BloomCascade.build(
            universe_df.filter(is_listed), universe_df, 100_000, max_bytes=100
        )


def test_oversized_blocklist_is_split_across_cascades(spark, monkeypatch):
    cascade_sizes = []
    original_contains = BloomCascade.contains

    def contains_spy(cascade, *args):
        cascade_sizes.append(cascade.nbytes)
        return original_contains(cascade, *args)

    monkeypatch.setattr(BloomCascade, "contains", contains_spy)
    hosts_df = spark.range(4500, numPartitions=2).selectExpr(
        "id", "concat('site', id, '.io') AS host"
    )
    pages_df = hosts_df.selectExpr(
        "id", "if(id = 3, NULL, concat('http://www.', host, '/')) AS url"
    )
    classified_df = classify_urls(
        pages_df,
        recipe.create_url_rules_df(spark),
        hosts_df.filter("id % 3 = 0"),
        max_bytes=1024,
    )
    expected = [
        (page_id, "block" if page_id % 3 == 0 and page_id != 3 else "allow")
        for page_id in range(4500)
    ]
    assert_same_rows(classified_df.select("id", "verdict"), expected)
    assert len(cascade_sizes) > 1 and max(cascade_sizes) <= 1024


def test_rejects_max_bytes_below_minimum(spark):
    with pytest.raises(ValueError, match="at least"):
        classify_urls(
            make_pages_df(spark, ["h://a.net/"]),
            recipe.create_url_rules_df(spark),
            max_bytes=8,
        )


def test_query_matches_reference_sql(spark, large_dir):
    assert_agrees_with_sql(
        queries.url_filter(spark, large_dir), queries.URL_FILTER_SQL, large_dir, "pages"
    )
