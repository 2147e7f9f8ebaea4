"""Tests for line deduplication across documents. All texts are synthetic."""

import pytest

from presslake.llm import queries, sql
from presslake.llm.line_dedup import dedup_lines, drop_shared_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    random_sentence,
    run_sql,
    with_clashing_columns,
    write_table,
)
from tests.support import assert_same_rows, collect_sorted_rows


def test_keeps_duplicate_line_only_in_lowest_doc_id(spark):
    docs_df = documents(
        spark,
        [
            (7, "own line of seven\n  SHARED line\t\r\n123456789\nÉclair au café"),
            (2, "shared line\n123456789\nshared line\néclair au café"),
            (9, "shared line"),
        ],
    )
    assert collect_sorted_rows(dedup_lines(docs_df).drop("text")) == [
        (2, 4, 0, "shared line\n123456789\nshared line\néclair au café"),
        (7, 4, 1, "own line of seven\n123456789\nÉclair au café"),
        (9, 1, 1, ""),
    ]


def test_threshold_counts_documents_not_lines(spark):
    rows = [
        (1, "twice in two\ntwice in two\nonce in three"),
        (2, "twice in two\nonce in three"),
    ]
    docs_df = documents(spark, [*rows, rows[1], (3, "once in three")])
    assert collect_sorted_rows(drop_shared_lines(docs_df, min_documents=3)) == [
        rows[0],
        (2, "twice in two"),
        (2, "twice in two"),
        (3, ""),
    ]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    frequent_line = "a line that a third of all documents have"
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        *(
            (
                100 + n,
                f"{random_sentence(n, 5)}\n{random_sentence(n // 2, 5) if n % 3 else frequent_line}",
            )
            for n in range(600)
        ),
        (None, f"{frequent_line}\nonly in rows without an id"),
        (None, "only in rows without an id"),
        (50, f"{frequent_line}\nin both versions of fifty"),
        (50, "in both versions of fifty\nin one version"),
        (60, f"{frequent_line}\nrepeated row"),
        (60, f"{frequent_line}\nrepeated row"),
        (70, "\n".join(random_sentence(1000 + n, 3) for n in range(30_000))),
        (71, "\n".join(random_sentence(1000 + 2 * n, 3) for n in range(30_000))),
    ]
    return write_table(tmp_path_factory.mktemp("odd"), "documents", rows)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
def test_matches_reference_sql(spark, request, corpus, nothing_is_small):
    data_dir = request.getfixturevalue(corpus)
    expected = run_sql(data_dir, "documents", sql.DEDUPLICATED_LINES)
    assert_same_rows(queries.deduplicated_lines(spark, data_dir), expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_lines(documents(spark, []))) == []


def test_preserves_columns_with_clashing_names(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, "a shared line"), (2, "a shared line")])
    )
    assert_preserves_columns(drop_shared_lines(docs_df))
