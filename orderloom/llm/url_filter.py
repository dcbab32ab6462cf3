"""Allows or blocks pages by URL. The lists are compiled into a Bloom cascade to avoid joining or shuffling pages.

A rule matches its host and all subdomains when its path is a prefix of the URL's. Each URL is looked up once per
distinct rule shape: the action, the number of labels in the host suffix, and the length of the path prefix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    when,
)

from orderloom.llm.bloom_cascade import MAX_BYTES, key_digest, with_membership_flags
from orderloom.llm.expressions import typed_literal, let, lower_ascii

ALLOW, BLOCK = "allow", "block"
_BLOCKED_HOST = "host"
# Keywords common in the hostnames of gambling, adult, pharmacy and advertising sites.
UNWANTED_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def extract_host(url: Column) -> Column:
    """Return the text after the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased; empty if there is none."""
    return lower_ascii(regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Return the URL path without query or fragment; an empty string if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), r"://[^/?#]*+([^?#]*)", 1)


def find_hosts_with_keywords(
    pages: DataFrame, keywords: tuple[str, ...] = UNWANTED_HOST_WORDS
) -> DataFrame:
    """Return a seed blocklist of each distinct ``host`` with a dot- or hyphen-delimited token in ``keywords``."""
    hosts = pages.select(extract_host(col("url")).alias("host"))
    return hosts.filter(
        arrays_overlap(split("host", r"[.-]"), lit(list(keywords)))
    ).distinct()


def _count_host_labels(host: Column) -> Column:
    return size(split(host, r"\."))


def _hash_entry(entry: Column) -> Column:
    return key_digest(concat_ws("?", entry["action"], entry["host"], entry["path"]))


def _build_rule_entries(rules: DataFrame, blocked_hosts: DataFrame | None) -> DataFrame:
    action = when(col("action").isin(ALLOW, BLOCK), col("action"))
    action = action.otherwise(
        raise_error(f"a rule's action must be {ALLOW} or {BLOCK}")
    )
    entries = rules.select(
        action.alias("action"), "host", coalesce("path", lit("")).alias("path")
    )
    if blocked_hosts is not None:
        entries = entries.union(
            blocked_hosts.select(lit(_BLOCKED_HOST), "host", lit(""))
        )
    return entries.filter(col("host") != "").withColumn(
        "host", lower_ascii(col("host"))
    )


def _build_lookup_candidates(shapes: list[dict]) -> Column:
    """Return the candidate entries that would match a page, one per applicable rule shape."""
    host, path = col("host"), col("path")
    applicable_shapes = F.filter(
        typed_literal(
            shapes, "array<struct<action: string, labels: int, characters: int>>"
        ),
        lambda shape: (shape["labels"] <= _count_host_labels(host))
        & (shape["characters"] <= length(path)),
    )
    return transform(
        applicable_shapes,
        lambda shape: struct(
            shape["action"].alias("action"),
            call_function("substring_index", host, lit("."), -shape["labels"]).alias(
                "host"
            ),
            left(path, shape["characters"]).alias("path"),
        ),
    )


def _resolve_verdict(fitting: Column) -> Column:
    def build_sort_key(entry: Column) -> Column:
        rule = concat(entry["host"], entry["path"])
        return struct(
            length(rule),
            entry["action"].alias("action"),
            length(entry["host"]),
            rule.alias("rule"),
        )

    best_match = array_max(
        transform(
            F.filter(fitting, lambda entry: entry["action"] != _BLOCKED_HOST),
            build_sort_key,
        )
    )
    host_verdict = when(
        array_contains(fitting["action"], _BLOCKED_HOST), BLOCK
    ).otherwise(ALLOW)
    return struct(
        best_match["rule"].alias("rule"),
        coalesce(best_match["action"], host_verdict).alias("verdict"),
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_hosts: DataFrame | None = None,
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns to ``pages``, based on ``url``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. The longest matching rule applies; ties prefer
    block, then the longer host. If no rule matches, ``rule`` is null, and the page is blocked if its host or a parent
    domain is a ``host`` in ``blocked_hosts`` and allowed otherwise. This also applies to null and malformed URLs.

    Entries without a host are ignored, a null rule path is treated as empty, and duplicate entries count once.
    Duplicate pages are preserved, URLs may have any length, and empty input gives empty output. Input columns with
    the four new names are replaced, and all others are preserved.

    Lists whose cascade would exceed ``max_bytes`` are applied in parts, with the same result.
    """
    spark = pages.sparkSession
    entries = _build_rule_entries(rules, blocked_hosts)
    shapes = entries.select(
        "action",
        _count_host_labels(col("host")).alias("labels"),
        length("path").alias("characters"),
    )
    shapes = [shape.asDict() for shape in shapes.distinct().collect()]

    url = col("url")
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        struct("*").alias("row"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    with_candidates = parsed.withColumn("questions", _build_lookup_candidates(shapes))
    entry_keys = entries.select(_hash_entry(struct("*")).alias("key"))
    with_flags = with_membership_flags(
        with_candidates,
        transform("questions", _hash_entry),
        entry_keys,
        pages.count() * len(shapes),
        max_bytes,
    )
    matches = F.filter("questions", lambda _, index: col("answers")[index])
    return with_flags.withColumn("decision", let(matches, _resolve_verdict)).select(
        "row.*", "host", "path", "decision.*"
    )
