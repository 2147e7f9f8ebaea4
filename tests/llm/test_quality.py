"""Test line-level quality rules and document filtering. All texts are synthetic."""

from collections import Counter

import pytest

from presslake.llm import queries, sql
from presslake.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    assert_jvm_only,
    index_by_id,
    documents,
    get_physical_plan,
    random_sentence,
    read_rows,
    run_sql,
    with_clashing_columns,
    write_table,
)
from tests.support import assert_same_rows, collect_sorted_rows

LINES = {
    "Home | World | Sport | Weather": "navigation",
    "News > Europe > Politics": "navigation",
    "  « Back to top »": "navigation",
    "This site uses cookies to improve your visit.": "boilerplate",
    "© 2020 Example Press.": "boilerplate",
    "BUY!! NOW!! CHEAP!! PILLS!!": "punctuation",
    "win### money$$$ fast%%% today.": "punctuation",
    "a heading without an end": "punctuation",
    "Short. Then a long tail of words that never comes to an end": "punctuation",
    'She said: "It is over."': None,
    "Yes!": None,
    "これは文です。": None,
    "A whole sentence, with a number such as 3.5 in it. Tail": None,
    "The cost rose by 5% to $20, as A&B had said it would in its last report.\r": None,
    f"The privacy policy was the subject of the trial, {random_sentence(1, 40)}": None,
    " \t ": None,
}


def test_lines_are_flagged_only_by_expected_rule(spark):
    body = random_sentence(0, 200)
    docs_df = documents(spark, enumerate(f"{body}\n{line}" for line in LINES))
    results_by_id = index_by_id(evaluate_quality(docs_df))
    for doc_id, (line, rule) in enumerate(LINES.items()):
        row = results_by_id[doc_id]
        failed_rules = [
            name for name in set(LINES.values()) - {None} if row[f"n_{name}_lines"]
        ]
        assert failed_rules == ([rule] if rule else []), line
        assert row.clean_text == (body if rule else f"{body}\n{line}")
        assert (row.lost_chars, row.kept) == (len(line) if rule else 0, True)


def test_rejects_document_exceeding_max_lost_percent(spark):
    body = random_sentence(0, 100)
    menu = " | ".join(random_sentence(1, 50).split())
    docs_df = documents(spark, [(1, f"{menu}\n{body}")])
    assert collect_sorted_rows(
        evaluate_quality(docs_df).select("base_failed", "kept")
    ) == [(False, False)]
    assert collect_sorted_rows(filter_by_quality(docs_df)) == []
    assert collect_sorted_rows(
        filter_by_quality(docs_df, QualityRules(max_lost_percent=60))
    ) == [(1, body)]


def test_word_count_and_repetition_threshold_boundaries(spark):
    repeated = " ".join(["la"] * 50)
    texts = [
        random_sentence(0, 49),
        random_sentence(0, 50),
        f"{repeated} {random_sentence(0, 50)}",
        f"{repeated} {random_sentence(0, 49)}",
    ]
    quality_df = evaluate_quality(documents(spark, enumerate(texts))).select(
        "doc_id", "base_failed"
    )
    assert collect_sorted_rows(quality_df) == [
        (0, True),
        (1, False),
        (2, False),
        (3, True),
    ]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c x a b c a b",
        "x\nx\n \n \nx y\nx",
        "#<é>|",
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "same id"), (3, "same id")]
    rows.append(
        (99, "\n".join(random_sentence(seed % 900, 60) for seed in range(1000)))
    )
    return write_table(tmp_path_factory.mktemp("odd"), "documents", rows)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
def test_quality_metrics_match_reference_sql(spark, request, corpus):
    folder = request.getfixturevalue(corpus)
    expected = run_sql(folder, "documents", sql.QUALITY_MEASURES)
    assert_same_rows(
        queries.quality_verdicts(spark, folder).select(expected.column_names), expected
    )


def test_quality_verdicts_agree_with_labels(spark, sample):
    results_by_id = index_by_id(queries.quality_verdicts(spark, sample))
    confusion_matrix = Counter(
        (label, results_by_id[doc_id].kept)
        for doc_id, label in read_rows(sample, "labels", "doc_id", "quality")
        if not results_by_id[doc_id].base_failed
    )
    assert confusion_matrix[1, False] == 0
    assert confusion_matrix[0, False] >= 19 * confusion_matrix[0, True]


def test_handles_null_text_and_empty_input(spark):
    quality_df = evaluate_quality(documents(spark, [(None, None)]))
    assert collect_sorted_rows(quality_df.select("n_words", "clean_text", "kept")) == [
        (0, "", False)
    ]
    assert collect_sorted_rows(evaluate_quality(documents(spark, []))) == []


def test_preserves_extra_columns_with_conflicting_names(spark):
    docs_df = with_clashing_columns(
        documents(spark, [(1, random_sentence(0, 60)), (2, "short")])
    )
    assert_preserves_columns(filter_by_quality(docs_df))
    assert collect_sorted_rows(
        evaluate_quality(docs_df).select("n_words", "kept", "line")
    ) == [
        (1, False, "line"),
        (60, True, "line"),
    ]


def test_rules_run_in_jvm_without_shuffle(spark, sample):
    quality_df = evaluate_quality(spark.read.parquet(f"{sample}/documents.parquet"))
    assert_jvm_only(quality_df)
    assert "Exchange" not in get_physical_plan(quality_df)
