"""End-to-end tests for the corpus pipeline. All documents are synthetic."""

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from presslake.llm.queries import encode_with_digests
from presslake.sources.scratch import scratch_table
from tests.llm.support import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    with_clashing_columns,
    write_table,
)
from tests.support import assert_same_rows, collect_sorted_rows

ITEM = random_sentence(100, 20)
SHARED = random_sentence(101, 8)
CORPUS = [
    (1, f"{random_sentence(1, 200)}\n{SHARED}"),
    (2, f"{SHARED}\n{random_sentence(2, 80)}\nHome | World | Sport"),
    (3, f"Near {random_sentence(1, 200)}"),
    (4, f"{random_sentence(4, 80)} {ITEM}"),
    (5, "Too short."),
    (6, random_sentence(6, 80)),
    (6, random_sentence(6, 80)),
    (None, random_sentence(7, 50_000)),
    *enumerate(EDGE_CASE_TEXTS, 10),
]
EXPECTED_DOCUMENTS = [
    CORPUS[0],
    (2, random_sentence(2, 80)),
    (6, random_sentence(6, 80)),
    (None, random_sentence(7, 50_000)),
]


@pytest.fixture
def folder(tmp_path):
    return write_table(tmp_path, "benchmark", [(1, ITEM)], BENCHMARK_ITEM_SCHEMA)


def test_stages_produce_expected_rows_and_filters_preserve_schema(spark, folder):
    docs_df = with_clashing_columns(documents(spark, CORPUS))
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("long"))
    input_dtypes, ids_per_stage = docs_df.dtypes, []
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = scratch_table(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == input_dtypes
        ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )

    assert ids_per_stage == [
        [1, 2, 3, 4, 6, 6, None],
        [1, 2, 3, 4, 6, 6, None],
        [1, 2, 4, 6, None],
        [1, 2, 6, None],
    ]
    expected = [(doc_id, text, len(text)) for doc_id, text in EXPECTED_DOCUMENTS]
    assert collect_sorted_rows(docs_df.select("doc_id", "text", "n_chars")) == expected
    assert_same_rows(
        encode(spark, docs_df, folder),
        encode_with_digests(documents(spark, EXPECTED_DOCUMENTS)),
    )


@pytest.mark.parametrize(
    "rows, survivors", [(CORPUS[:5], EXPECTED_DOCUMENTS[:2]), ([], [])]
)
def test_run_encodes_documents_that_pass_all_filters(
    spark, tmp_path, folder, rows, survivors
):
    write_table(tmp_path, "documents", rows)
    expected_df = encode_with_digests(documents(spark, survivors))
    assert_same_rows(corpus_pipeline.run(spark, folder), expected_df)
