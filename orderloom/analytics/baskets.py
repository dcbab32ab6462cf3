"""Market-basket analysis. A basket is the set of products that one known customer ordered on one day.

Baskets are stored as one row per product, never collected into an array. A typical basket has few
products, so generating its pairs is cheap. A bulk buyer's basket can contain much of the catalogue, and
its pairs would dominate the job even if none of them is frequent. The widest baskets are therefore only
probed for candidate pairs found elsewhere. This is prefix filtering (Chaudhuri et al.,
"A Primitive Operator for Similarity Joins in Data Cleaning", 2006), and the results are exact.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_remove,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    transform,
    xxhash64,
)

from orderloom.operators.cleaning import (
    filter_known_customer_orders,
    filter_dated_orders,
)
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.inspection import RowCountObserver
from orderloom.operators.skew import (
    HotKeys,
    shuffle_partitions,
    join_with_hot_keys,
    with_group_aggregates,
)
from orderloom.workspace import checkpoint

BASKET_KEYS = ["customer_id", "order_date"]
# Baskets with more products than this get skew handling. The threshold affects performance, not results.
WIDE_BASKET_THRESHOLD = 64


@dataclass(frozen=True)
class Baskets:
    """All baskets in an order table.

    ``lines`` is checkpointed and has one row per basket and ``item`` (a product id). Its ``width``
    column is the number of products in the basket.
    """

    lines: DataFrame
    line_count: int
    basket_count: int
    wide_above: int
    has_wide: bool

    @classmethod
    def of(
        cls, orders: DataFrame, wide_above: int = WIDE_BASKET_THRESHOLD
    ) -> "Baskets":
        """Build baskets from the ``orders`` that have a date and a known customer."""
        purchases = filter_known_customer_orders(filter_dated_orders(orders)).select(
            *BASKET_KEYS, col("product_id").alias("item")
        )
        lines = with_group_aggregates(
            purchases.distinct(),
            HotKeys.find(purchases, BASKET_KEYS),
            width=count(lit(1)),
            first_item=F.min("item"),
        )
        is_first_item = col("item") == col("first_item")
        observer = RowCountObserver(
            lines,
            baskets=count_if(is_first_item),
            wide=count_if(col("width") > wide_above),
        )
        checkpointed = checkpoint(observer.rows.drop("first_item"))
        return cls(
            checkpointed,
            observer.count(),
            observer.measured["baskets"],
            wide_above,
            observer.measured["wide"] > 0,
        )

    def is_wide(self) -> Column:
        """Return whether a line belongs to a wide basket."""
        return col("width") > self.wide_above

    def ordinary_pairs(self) -> DataFrame:
        """Pair each line of a non-wide basket with every other product in that basket, added as ``partner``."""
        lines = self.lines.filter(col("width").between(2, self.wide_above))
        partners = lines.select(*BASKET_KEYS, col("item").alias("partner"))
        return lines.join(partners, BASKET_KEYS).filter(col("item") != col("partner"))

    def widest(self, lines: DataFrame, keys: list[str], n: int) -> DataFrame:
        """Return the top ``n`` wide-basket lines per key, ordered by descending basket width."""
        return top_n_per_key(
            lines.filter(self.is_wide()), keys, [desc("width"), *BASKET_KEYS], n
        )

    def meet(self, lines: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
        """Self-join ``lines`` on basket and ``extra_keys``, adding each match as ``partner``. Includes self-pairs.

        Wide baskets are salted into buckets of about ``wide_above`` lines, so no single task processes a whole
        basket. Lines are repartitioned before they are replicated to every bucket.
        """
        join_keys = [*BASKET_KEYS, "width", *extra_keys]
        partner = col("item").alias("partner")
        if not self.has_wide:
            return lines.join(lines.select(*join_keys, partner), join_keys)
        with_counts = with_group_aggregates(
            lines, HotKeys.find(lines, join_keys, self.line_count), lines=count(lit(1))
        )
        repartitioned = with_counts.repartition(
            shuffle_partitions(lines.sparkSession), *BASKET_KEYS, "item"
        )
        num_buckets = ceil(col("lines") / self.wide_above)
        salted = repartitioned.withColumn("lane", pmod(xxhash64("item"), num_buckets))
        replicated = repartitioned.select(
            *join_keys,
            partner,
            explode(sequence(lit(0), num_buckets - 1)).alias("lane"),
        )
        return salted.join(replicated, [*join_keys, "lane"]).drop("lane", "lines")


def _enumerate_pairs(baskets: Baskets, lines: DataFrame) -> DataFrame:
    """Pair ``lines`` that share a basket and prefix (``stem``), with the smaller product id as ``item``."""
    return baskets.meet(lines, ("stem",)).filter(col("item") < col("partner"))


def _probe_wide_baskets(
    candidates: DataFrame, deferred_lines: DataFrame, wide_lines: DataFrame
) -> DataFrame:
    """Return a row per candidate pair and wide basket containing both items, at least one in ``deferred_lines``."""
    item, partner = col("item"), col("partner")
    symmetric_pairs = candidates.union(candidates.select("stem", "partner", "item"))
    partner_lines = wide_lines.withColumnRenamed("item", "partner")
    matches = symmetric_pairs.join(deferred_lines, ["stem", "item"]).join(
        partner_lines, [*BASKET_KEYS, "stem", "partner"], "left_semi"
    )
    return matches.withColumns(
        {"item": least(item, partner), "partner": greatest(item, partner)}
    ).distinct()


def _generate_skew_aware_pairs(
    baskets: Baskets, lines: DataFrame, min_baskets: int
) -> DataFrame:
    """Generate pairs outside each itemset's widest baskets, then probe those baskets for the same pairs.

    For a frequent pair, the narrowest shared basket ranks behind at least ``min_baskets - 1`` others, so neither
    itemset defers it. Every frequent pair therefore appears at least once in the remaining lines.
    """
    deferred_lines = checkpoint(
        baskets.widest(lines, ["stem", "item"], min_baskets - 1)
    )
    pairs = checkpoint(
        _enumerate_pairs(
            baskets,
            lines.join(deferred_lines, [*BASKET_KEYS, "stem", "item"], "left_anti"),
        )
    )
    candidates = pairs.select("stem", "item", "partner").distinct()
    return pairs.unionByName(
        _probe_wide_baskets(candidates, deferred_lines, lines.filter(baskets.is_wide()))
    )


def _extend_itemsets(baskets: Baskets, lines: DataFrame, min_baskets: int) -> DataFrame:
    """Join k-itemsets that differ only in their last item into candidate (k+1)-itemsets.

    Each line records that a basket contains the prefix ``stem`` plus ``item``. The result is complete for
    candidates in at least ``min_baskets`` baskets, and may also include lines of infrequent candidates.
    """
    if baskets.has_wide:
        pairs = _generate_skew_aware_pairs(baskets, lines, min_baskets)
    else:
        pairs = _enumerate_pairs(baskets, lines)
    extended_prefix = array_append("stem", col("item")).alias("stem")
    return pairs.select(
        *BASKET_KEYS, "width", extended_prefix, col("partner").alias("item")
    )


def _build_singleton_itemsets(baskets: Baskets, min_baskets: int) -> DataFrame:
    """Return the 1-itemset lines. Infrequent products are pruned only when wide baskets make it worth the cost."""
    lines = baskets.lines.filter(col("width") > 1)
    if baskets.has_wide:
        with_support = with_group_aggregates(
            lines,
            HotKeys.find(lines, ["item"], baskets.line_count),
            baskets=count(lit(1)),
        )
        lines = checkpoint(
            with_support.filter(col("baskets") >= min_baskets).drop("baskets")
        )
    return lines.withColumn("stem", array().cast("array<string>"))


def find_frequent_pairs(baskets: Baskets, min_baskets: int = 2) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` baskets, with confidence and lift."""
    pair_lines = _extend_itemsets(
        baskets, _build_singleton_itemsets(baskets, min_baskets), min_baskets
    )
    pair_support = col("pair_baskets")
    pairs = (
        pair_lines.groupBy(
            col("stem")[0].alias("product_a"), col("item").alias("product_b")
        )
        .agg(count(lit(1)).alias("pair_baskets"))
        .filter(pair_support >= min_baskets)
    )
    item_support = baskets.lines.groupBy("item").count()
    hot_items = HotKeys.find(baskets.lines, ["item"], baskets.line_count)
    for side in "ab":
        product_column = f"product_{side}"
        pairs = join_with_hot_keys(
            pairs,
            item_support.toDF(product_column, f"baskets_{side}"),
            hot_items.called(product_column),
        )
    confidence = pair_support / col("baskets_a")
    return pairs.withColumns(
        {
            "confidence": confidence,
            "lift": confidence * baskets.basket_count / col("baskets_b"),
        }
    )


def _mine_next_level(
    baskets: Baskets, lines: DataFrame, min_baskets: int
) -> tuple[DataFrame, int]:
    """Return the frequent (k+1)-itemset lines, with their support count in ``baskets``, and the row count."""
    candidate_observer = RowCountObserver(_extend_itemsets(baskets, lines, min_baskets))
    candidates = checkpoint(candidate_observer.rows)
    hot_itemsets = HotKeys.find(
        candidates, ["stem", "item"], candidate_observer.count()
    )
    with_support = with_group_aggregates(
        candidates, hot_itemsets, baskets=count(lit(1))
    )
    frequent_observer = RowCountObserver(
        with_support.filter(col("baskets") >= min_baskets)
    )
    return checkpoint(frequent_observer.rows), frequent_observer.count()


def _with_maximal_flag(itemsets: DataFrame) -> DataFrame:
    """Flag itemsets with no frequent superset as ``maximal``. Checking supersets with one extra item is enough."""
    members = col("members")
    immediate_subsets = explode(
        transform(members, lambda product: array_remove(members, product))
    )
    non_maximal = itemsets.select(
        immediate_subsets.alias("members"), lit(True).alias("contained")
    ).distinct()
    return itemsets.join(non_maximal, "members", "left").withColumn(
        "maximal", col("contained").isNull()
    )


def find_frequent_itemsets(baskets: Baskets, min_baskets: int = 3) -> DataFrame:
    """Return all itemsets of two or more products that occur in at least ``min_baskets`` baskets.

    As in Apriori, each pass extends the previous pass's frequent itemsets by one product, until none
    remain. An itemset is ``maximal`` if it has no frequent superset.
    """
    lines = _build_singleton_itemsets(baskets, min_baskets)
    levels = []
    while True:
        level, line_count = _mine_next_level(baskets, lines, min_baskets)
        levels.append(
            level.select(array_append("stem", col("item")).alias("members"), "baskets")
        )
        if line_count == 0:
            break
        lines = level.drop("baskets")
    return _with_maximal_flag(reduce(DataFrame.union, levels).distinct()).select(
        array_join("members", ",").alias("products"),
        size("members").alias("set_size"),
        "baskets",
        "maximal",
    )
