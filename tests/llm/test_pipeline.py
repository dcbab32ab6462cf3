import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
)

CLEAN_ROWS = [(i, generate_text(i, 120)) for i in range(120)]
# The insults are synthetic test data.
TOXIC_ROWS = [
    (200 + i, f"{generate_text(-i, 50)} you pathetic idiot scum") for i in range(1, 21)
]
EXACT_DUPLICATES = [(300 + doc_id, text.upper()) for doc_id, text in CLEAN_ROWS[:10]]
NEAR_DUPLICATES = [
    (400 + doc_id, replace_random_words(text, doc_id, 1))
    for doc_id, text in CLEAN_ROWS[10:20]
]


def data_dir(spark, base_dir, rows):
    docs_df = documents(spark, rows).selectExpr(
        "*", "if(doc_id % 7 > 0, 'en', NULL) AS lang"
    )
    docs_df.write.parquet(f"{base_dir}/documents.parquet")
    labels_df = docs_df.filter("doc_id < 300").selectExpr(
        "doc_id", "1 AS quality", "int(doc_id >= 200) AS toxic"
    )
    labels_df.write.parquet(f"{base_dir}/labels.parquet")
    return str(base_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    base_dir = data_dir(
        spark,
        tmp_path,
        CLEAN_ROWS + TOXIC_ROWS + EXACT_DUPLICATES + NEAR_DUPLICATES + EDGE_CASE_ROWS,
    )
    docs_df, ids_by_stage = spark.read.parquet(f"{base_dir}/documents.parquet"), {}
    input_schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == input_schema
        stage(spark, docs_df, base_dir).write.parquet(f"{base_dir}/{name}")
        docs_df = spark.read.parquet(f"{base_dir}/{name}")
        ids_by_stage[name] = {row.doc_id for row in docs_df.select("doc_id").collect()}

    edge_case_ids = {doc_id for doc_id, _ in EDGE_CASE_ROWS}
    assert ids_by_stage["toxicity"] == {
        *range(120),
        *range(300, 310),
        *range(410, 420),
        *edge_case_ids,
    }
    assert ids_by_stage["exact_dedup"] == ids_by_stage["toxicity"] - {*range(10), 9001}
    assert ids_by_stage["jaccard_join"] == ids_by_stage["exact_dedup"] - {
        *range(410, 420),
        9003,
    }
    assert (
        ids_by_stage["packing"] == ids_by_stage["mixing"] < ids_by_stage["jaccard_join"]
    )
    assert len(ids_by_stage["mixing"]) / len(
        ids_by_stage["jaccard_join"]
    ) == pytest.approx(corpus_pipeline.MIX_SIZE_RATIO, abs=0.12)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, data_dir(spark, tmp_path, []))
    assert pieces_df.count() == 0 and {"doc_id", "sequence_id", "ids"} <= set(
        pieces_df.columns
    )
