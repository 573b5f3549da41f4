import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import make_documents_df, apply_random_edits, prose
from tests.rows import values

BENCHMARK_TEXT = prose("item", 20)
CLEAN_DOCS = [(doc_id, prose(doc_id, 80)) for doc_id in range(100)]
BAD_DOCS = [
    *((200 + i, f"idiot {prose(200 + i, 60)} stupid loser") for i in range(12)),
    (300, CLEAN_DOCS[0][1]),
    (301, apply_random_edits(CLEAN_DOCS[1][1], 1, 1)),
    (302, f"{prose(302, 40)} {BENCHMARK_TEXT}"),
    CLEAN_DOCS[2],
]
# The password is a fake test value.
EDGE_CASE_DOCS = [
    (400, "my password = made-up-1234 here"),
    (401, None),
    (402, ""),
    (None, "no id"),
    (403, prose(403, 30_000)),
]


@pytest.fixture
def tables(spark, tmp_path):
    def write_input_tables(rows: list[tuple]) -> str:
        labels = [
            (doc_id, int(doc_id >= 200)) for doc_id in [*range(50), *range(200, 206)]
        ]
        for name, df in {
            "documents": make_documents_df(spark, rows).withColumn(
                "n_chars", F.length("text").cast("long")
            ),
            "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
            "benchmark": spark.createDataFrame(
                [(1, BENCHMARK_TEXT)], "item_id long, text string"
            ),
        }.items():
            df.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write_input_tables


def test_each_stage_affects_only_its_target_documents(spark, scratch, tables):
    input_dir = tables(CLEAN_DOCS + BAD_DOCS + EDGE_CASE_DOCS)
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.STAGES
    affected_ids = {}
    for name, stage in cleaning_stages:
        cleaned_df = scratch.keep(stage(spark, docs_df, input_dir))
        assert cleaned_df.dtypes == docs_df.dtypes
        affected_ids[name], docs_df = (
            values(docs_df.exceptAll(cleaned_df), "doc_id"),
            cleaned_df,
        )
    assert affected_ids == {
        "toxicity": list(range(200, 212)),
        "near_duplicates": [2, 300, 301],
        "decontamination": [302],
        "secrets": [400],
    }
    assert values(docs_df.filter("doc_id = 400"), "text", "n_chars") == [
        ("my password = [REDACTED] here", 29)
    ]
    first_pieces_df = packing_stage(spark, docs_df, input_dir).filter(
        "token_offset = 0"
    )
    assert values(first_pieces_df, "doc_id") == [None, *range(100), *range(400, 404)]


def test_empty_corpus_returns_no_sequences(spark, tables):
    assert corpus_pipeline.run(spark, tables([])).collect() == []
