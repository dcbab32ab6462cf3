"""Document similarity self-join on the Jaccard similarity of word shingles, using the Chosen Path algorithm.

Follows Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018):

1. Documents are deduplicated by shingle set, and each distinct set gets a signature of MinHash tokens.
2. Each run starts with all sets in one bucket. A bucket is split by sampling token positions and creating a child
   per token value, so sets stay together while they share the sampled tokens. Large children are split recursively.
3. Small buckets are compared by brute force: filtered by sketch, then verified on the texts. So is the dense core
   of a large bucket, which further splits would not separate. This work is partitioned into tiles of bounded size.
4. Runs are added until the depths they reached imply the target recall.

A pair may appear in many buckets, but is compared only in the first. Links can therefore be counted locally,
without materialising every pair in a group of near duplicates. Large, dense groups also skip pairwise comparison:
sets within half the threshold distance of one centre form a clique, whose link count follows from its size.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    lit,
    min_by,
    pmod,
    substring,
    transform,
    when,
    xxhash64,
)

from orderloom.llm import set_sketches
from orderloom.llm.corpus import (
    DOCUMENT_KEY_TYPE,
    document_key,
    filter_documents_by_key,
    text_or_empty,
)
from orderloom.llm.expressions import indices, deterministic_uniform
from orderloom.llm.scratch import Scratch, store
from orderloom.llm.set_sketches import (
    TOKEN_BYTES,
    TOKENS,
    binomial_pmf,
    mismatch_rate,
    sketch_distance,
)
from orderloom.llm.tasks import make_text_udf
from orderloom.llm.tiles import TileComparator, map_tiles, assign_tiles
from orderloom.operators.components import find_connected_components
from orderloom.operators.dedup import top_n_per_key
from orderloom.operators.inspection import RowCountObserver
from orderloom.operators.skew import (
    HotKeys,
    lookup_join,
    salted_join,
    join_with_hot_keys,
)

# Number of sets sampled from a dense core to estimate its centre.
_NUM_WITNESSES = 15
# Minimum similarity to a bucket's pivot, as a fraction of the threshold, for a set to be in the core.
_CORE_SIMILARITY = 0.9
# Path depth assumed when choosing the initial number of runs. Deeper paths require more runs.
_EXPECTED_DEPTH = 4
_MAX_RUNS = 1000
# Deep levels hold few sets, so they are coalesced to avoid a task and a file per shuffle partition.
_MEMBERS_PER_FILE = 20_000


def _select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def _count_intra_clique_links(cliques: DataFrame) -> DataFrame:
    totals = cliques.groupBy("clique").agg(
        F.min("document").alias("anchor"), F.sum("copies").alias("size")
    )
    link_count = (col("size") - col("copies")).alias("links")
    return salted_join(cliques, totals, ["clique"]).select(
        "document", "anchor", link_count
    )


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a similarity of at least ``threshold``.

    Every link is verified. A pair exactly at the threshold is found with probability at least ``recall``, more
    similar pairs with higher probability, and identical sets always. Buckets of up to ``bucket_sets`` are not split.

    Texts are tokenised on ASCII whitespace, with A-Z lower-cased, and are not truncated. A text shorter than one
    shingle is linked only to texts with the same words, and null is treated as empty. Repeated rows count as
    duplicates, null ids sort first, other columns are ignored, and empty input produces empty output.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    bucket_sets: int = 512
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and self.shingle_words > 0
            and self.bucket_sets > 0
        ):
            raise ValueError(
                "need a threshold in (0, 1], a recall in (0, 1), and positive sizes"
            )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the links between distinct shingle sets, and the document-to-set membership.

        A set is identified by its smallest document id. Links have ``doc_id``, ``other_id`` and ``similarity``, and
        grow quadratically with the size of a near-duplicate group. Membership has ``doc_id`` and ``set_id``.
        """
        with Scratch(docs.sparkSession, "chosen-path") as scratch:
            digests, sets = self._sets(docs, scratch)
            tiles = self._candidates(docs, self._buckets(sets, scratch), scratch)
            links = map_tiles(
                tiles,
                self._judge.link_list,
                "doc_id long, other_id long, similarity double",
            )
            set_ids = sets.select("digest", col("document.doc_id").alias("set_id"))
            membership = salted_join(digests, set_ids, ["digest"])
            return store(links, "links"), store(
                membership.select("document.doc_id", "set_id"), "membership"
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``class_id`` and ``n_links`` for each row.

        ``class_id`` is the smallest id in the connected component. ``n_links`` counts the other directly linked rows.
        """
        return self._classes(docs).select(
            "document.doc_id", col("root.doc_id").alias("class_id"), "n_links"
        )

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Drop near duplicates, keeping the row with the smallest id in each class. All columns are preserved."""
        return filter_documents_by_key(
            docs, self._classes(docs).filter(col("document") == col("root"))
        )

    def miss_chance(self, depths: list[int]) -> float:
        """Return the probability that every run misses a pair at the threshold, given the depth of each run."""
        shared_fraction = np.arange(TOKENS + 1) / TOKENS
        num_samples, extra_prob = divmod(1 / self.threshold, 1)
        collision_probs = [np.ones(TOKENS + 1)]
        for _ in range(max(depths, default=0)):
            miss_prob = 1 - shared_fraction * collision_probs[-1]
            collision_probs.append(
                1 - miss_prob**num_samples * (1 - extra_prob + extra_prob * miss_prob)
            )
        return float(
            np.sum(
                binomial_pmf(self.threshold)
                * math.prod(1 - collision_probs[depth] for depth in depths)
            )
        )

    @property
    def _judge(self) -> TileComparator:
        # Allocate 10% of the false-negative budget to the sketch filter and the rest to path sampling.
        cdf = np.cumsum(binomial_pmf(mismatch_rate(self.threshold)))
        return TileComparator(
            self.shingle_words,
            self.threshold,
            int(np.searchsorted(cdf, 1 - (1 - self.recall) / 10)),
        )

    def _runs_lacking(self, depths: list[int]) -> int:
        for runs in range(_MAX_RUNS):
            if self.miss_chance(
                depths + [max(depths, default=_EXPECTED_DEPTH)] * runs
            ) <= 0.9 * (1 - self.recall):
                return runs
        raise ValueError(
            f"signatures of {TOKENS} tokens cannot reach this recall at so low a threshold"
        )

    def _sets(self, docs: DataFrame, scratch: Scratch) -> tuple[DataFrame, DataFrame]:
        """Return each document with its shingle set digest, and each distinct set with its smallest document key."""
        summarise = partial(
            set_sketches.summarise, shingle_words=self.shingle_words, seed=self.seed
        )
        summary = make_text_udf(
            docs.sparkSession, summarise, set_sketches.SET_SUMMARY_TYPE
        )(text_or_empty())
        summaries = docs.select(
            document_key().alias("document"), summary.alias("set")
        ).select("document", "set.*")
        summaries = scratch.store(summaries)
        set_aggs = (
            any_value(name).alias(name) for name in ("shingles", "signature", "sketch")
        )
        document_aggs = (
            F.min("document").alias("document"),
            count("*").alias("copies"),
        )
        sets = summaries.groupBy("digest").agg(*document_aggs, *set_aggs)
        return summaries.select("document", "digest"), scratch.store(sets)

    def _children(self, members: DataFrame) -> DataFrame:
        """Branch each ``path`` on sampled tokens, so that a pair at the threshold shares one child on average."""
        path = col("path")
        num_samples = floor(1 / self.threshold + deterministic_uniform(path)).cast(
            "int"
        )

        def hash_child_path(sample: Column) -> Column:
            position = pmod(xxhash64(path, sample), TOKENS).cast("int")
            return xxhash64(
                path,
                sample,
                substring("signature", position * TOKEN_BYTES + 1, TOKEN_BYTES),
            )

        return members.withColumn(
            "path", explode(transform(indices(num_samples), hash_child_path))
        )

    def _settled_buckets(
        self, sets: DataFrame, runs: range, scratch: Scratch
    ) -> tuple[list[DataFrame], list[int]]:
        """Split buckets level by level. Return the members of the buckets to compare, and the depth of each run."""
        roots = sets.withColumn("run", explode(lit(list(runs))))
        first_level = self._children(
            roots.withColumn("path", xxhash64(lit(self.seed), "run"))
        )
        # Most buckets hold a single set, so join the signatures back only for shared paths.
        shared_paths = first_level.groupBy("path").count().filter(col("count") > 1)
        is_small = col("count") <= self.bucket_sets
        members = salted_join(
            first_level.select("run", "path", "document"), shared_paths, ["path"]
        )
        members = members.join(sets.drop("digest"), "document")
        members = members.withColumn("signature", when(~is_small, col("signature")))
        observer = RowCountObserver(members, unsettled=count_if(~is_small))
        members = scratch.store(observer.rows)
        final_buckets = [members.filter(is_small).withColumn("is_core", lit(True))]
        members = members.filter(~is_small).drop("count")

        core_radius = int(TOKENS * mismatch_rate(_CORE_SIMILARITY * self.threshold))
        distance = when(is_small, 0).otherwise(
            sketch_distance(col("sketch"), col("pivot"))
        )
        pivot = min_by("sketch", xxhash64("path", "document")).alias("pivot")
        is_core = col("distance") <= core_radius
        metrics = {
            "unsettled": count_if(~is_core),
            "open_runs": collect_set(when(~is_core, col("run"))),
        }
        depths = dict.fromkeys(runs, 1)
        while num_pending := observer.measured["unsettled"]:
            buckets = (
                members.groupBy("path")
                .agg(count("*").alias("count"), pivot)
                .filter(col("count") > 1)
            )
            max_members = num_pending * math.ceil(1 / self.threshold)
            level_members = join_with_hot_keys(
                members, buckets, HotKeys.find(members, ["path"], max_members)
            )
            level_members = level_members.withColumn("distance", distance).drop(
                "count", "pivot"
            )
            observer = RowCountObserver(
                level_members.coalesce(math.ceil(max_members / _MEMBERS_PER_FILE)),
                **metrics,
            )
            level_members = scratch.store(observer.rows)
            # Stop splitting the core. Its candidates are all in the core or its boundary, which is still split further.
            near_core = level_members.filter(
                col("distance") <= core_radius + self._judge.max_distance
            )
            final_buckets.append(near_core.withColumn("is_core", is_core))
            depths |= {run: depths[run] + 1 for run in observer.measured["open_runs"]}
            members = self._children(level_members.filter(~is_core).drop("distance"))
        columns = ("path", "document", "copies", "shingles", "sketch", "is_core")
        return [df.select(*columns) for df in final_buckets], list(depths.values())

    def _buckets(self, sets: DataFrame, scratch: Scratch) -> DataFrame:
        """Return the bucket members from enough runs to reach the target recall, with ``clique`` set to null.

        They are materialised as one table. Otherwise each downstream plan would repeat every level's scan several
        times, and each of its tasks would report metrics for all of those scans.
        """
        all_buckets, depths = [], []
        while extra_runs := self._runs_lacking(depths):
            buckets, new_depths = self._settled_buckets(
                sets, range(len(depths), len(depths) + extra_runs), scratch
            )
            all_buckets = all_buckets + buckets
            depths = depths + new_depths
        return scratch.store(reduce(DataFrame.unionByName, all_buckets)).withColumn(
            "clique", lit(None).cast("long")
        )

    def _cliques(
        self, docs: DataFrame, members: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the ``clique`` of each set that lies close to the centre of a core too large for one tile."""
        core = members.filter("is_core")
        dense_paths = (
            core.groupBy("path").count().filter(col("count") > self.bucket_sets)
        )
        dense_sets = scratch.store(
            top_n_per_key(
                lookup_join(core, dense_paths, ["path"], "left_semi"),
                ["document"],
                ["path"],
            )
        )
        if dense_sets.isEmpty():
            return dense_sets.select("document", "copies", "clique").limit(0)
        sample = top_n_per_key(
            dense_sets, ["path"], [xxhash64("document")], _NUM_WITNESSES
        )
        tiles = assign_tiles(
            scratch.store(sample.union(dense_sets.withColumn("is_core", lit(False)))),
            self.bucket_sets,
        )
        texts = lookup_join(
            _select_keyed_texts(docs),
            dense_sets.select("document"),
            ["document"],
            "left_semi",
        )
        tiles = tiles.join(texts.dropDuplicates(["document"]), "document")
        clique_members = map_tiles(
            tiles,
            self._judge.clique,
            f"document {DOCUMENT_KEY_TYPE}, copies long, clique long",
        )
        return scratch.store(
            clique_members.groupBy("document", "copies").agg(
                F.min("clique").alias("clique")
            )
        )

    def _candidates(
        self, docs: DataFrame, members: DataFrame, scratch: Scratch
    ) -> DataFrame:
        """Return the tiles of all buckets, limited to sets that pass the sketch filter and joined to their texts."""
        tiles = assign_tiles(members, self.bucket_sets)
        candidates = scratch.store(
            map_tiles(tiles, self._judge.with_candidates, tiles.schema.simpleString())
        )
        return candidates.join(
            _select_keyed_texts(docs).dropDuplicates(["document"]), "document"
        )

    def _classes(self, docs: DataFrame) -> DataFrame:
        with Scratch(docs.sparkSession, "chosen-path") as scratch:
            digests, sets = self._sets(docs, scratch)
            members = self._buckets(sets, scratch)
            cliques = self._cliques(docs, members, scratch)
            if not cliques.isEmpty():
                # Materialise the join because tiling reads the members three times.
                members = scratch.store(
                    members.drop("clique").join(
                        cliques.drop("copies"), "document", "left"
                    )
                )
            schema = (
                f"document {DOCUMENT_KEY_TYPE}, anchor {DOCUMENT_KEY_TYPE}, links long"
            )
            edges = map_tiles(
                self._candidates(docs, members, scratch),
                self._judge.link_counts,
                schema,
            )
            edges = scratch.store(edges.unionByName(_count_intra_clique_links(cliques)))
            roots = find_connected_components(edges.select("document", "anchor")).toDF(
                "document", "root"
            )
            link_counts = edges.groupBy("document").agg(F.sum("links").alias("links"))
            set_classes = sets.join(link_counts, "document", "left").join(
                roots, "document", "left"
            )
            set_classes = set_classes.select(
                "digest",
                coalesce("root", "document").alias("root"),
                (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            )
            return store(salted_join(digests, set_classes, ["digest"]), "near-copies")
