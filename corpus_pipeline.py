"""Prepare a directory's ``documents`` for training, from raw text to segments of packed token sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last only
filter ``docs``, preserving any extra columns. Every stage treats null text as empty, reads long text without
truncation, passes other nulls through, and returns an empty result for empty input.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import recipe
from orderloom.llm.chosen_path import ChosenPathJoin
from orderloom.llm.corpus import load
from orderloom.llm.exact_dedup import drop_exact_duplicates
from orderloom.llm.packing import pack_documents
from orderloom.llm.scratch import Scratch, store
from orderloom.llm.tokens import get_tokenizer_path
from orderloom.session import build_session

# Mixture size as a fraction of the deduplicated tokens. Documents are never upsampled, as that would add duplicates.
MIX_SIZE_RATIO = 2 / 3


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5. Duplicate rows are kept or dropped together."""
    return recipe.fit_toxicity(docs, load(spark, sf_dir, "labels")).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each connected component of near-duplicates (similarity >= 0.8)."""
    return ChosenPathJoin().drop_near_copies(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target domain weights. Duplicate rows are kept or dropped together."""
    return recipe.fit_mixture(
        docs, load(spark, sf_dir, "labels"), MIX_SIZE_RATIO, max_rate=1
    ).sample(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row's token ids into segments that ``assemble_sequences`` can combine into full sequences."""
    return pack_documents(
        docs, get_tokenizer_path(recipe.PACKING_VOCABULARY), recipe.PACKING_END_ID
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("mixing", mix_domains),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each result is written as Parquet and read back by the next stage."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (final_name, final_stage) = STAGES
    with Scratch(spark, "corpus-stages") as scratch:
        for _, stage in filter_stages:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(final_stage(spark, docs, sf_dir), final_name)


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
