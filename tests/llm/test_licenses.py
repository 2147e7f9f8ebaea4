"""Tests for the license scan, checked against brute-force search. All documents are synthetic."""

import random
import re

import pytest

from presslake.llm import queries
from presslake.llm.license_templates import TEMPLATES, LicenseTemplate
from presslake.llm.licenses import scan_licenses, compute_word_idf
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_jvm_only,
    index_by_id,
    documents,
    get_physical_plan,
    random_sentence,
    read_rows,
    with_clashing_columns,
    write_table,
)
from tests.support import collect_sorted_rows

BASE_LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[0-9a-z\x80-\U0010ffff]+", lowercased)


def find_template_positions(template, words):
    first_offset = template.key_offsets[0]
    required_words = [
        (offset - first_offset, template.words[offset])
        for offset in template.key_offsets
    ]
    return [
        start
        for start in range(len(words) - required_words[-1][0])
        if all(words[start + offset] == word for offset, word in required_words)
    ]


def test_finds_every_occurrence_of_every_template(spark):
    rng = random.Random(1)
    notices = [template.words for template in TEMPLATES]

    def generate_fragment():
        notice = rng.choice(notices)
        return " ".join(notice[rng.randrange(4) : len(notice) - rng.randrange(2)])

    texts = [
        rng.choice([" ", ", ", "\n"]).join(generate_fragment() for _ in range(8))
        for _ in range(60)
    ]
    results = index_by_id(scan_licenses(documents(spark, enumerate(texts))))
    for doc_id, text in enumerate(texts):
        expected = [
            (position, template.label, template.key_phrase)
            for template in TEMPLATES
            for position in find_template_positions(template, split_words(text))
        ]
        assert [match[:3] for match in results[doc_id].matches] == sorted(expected)
        assert results[doc_id].labels == sorted({label for _, label, _ in expected})


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    texts = [
        *EDGE_CASE_TEXTS,
        "CC-BY",
        "cc cc by by cc_by cc",
        "mit licensed, émit license, mİt license, MIT\n\nLICENSE",
        "GNU General Public; gnu lesser general public license",
        f"{random_sentence(0, 60_000)} Apache License {'cc by ' * 5000}",
    ]
    rows = [*enumerate(texts), (None, "mit license"), (1, "cc by"), (1, "cc by")]
    return write_table(tmp_path_factory.mktemp("odd"), "documents", rows)


@pytest.mark.parametrize("corpus", ["sample", "odd_corpus"])
def test_base_license_positions_match_brute_force(spark, request, corpus):
    data_dir = request.getfixturevalue(corpus)
    expected = []
    for doc_id, text in read_rows(data_dir, "documents", "doc_id", "text"):
        words = split_words(text)
        matches = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label) for phrase, label in BASE_LICENSES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        positions = [start for start, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        bounds = min(positions, default=None), max(positions, default=None)
        expected.append((doc_id, len(words), len(matches), *bounds, labels))

    actual = queries.license_findings(spark, data_dir).collect()
    assert sorted((row[:6] for row in actual), key=repr) == sorted(expected, key=repr)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def test_full_notice_scores_higher_than_mention(spark):
    texts = [
        "Released under the MIT License.",
        "They argued about the MIT license.",
        "Nothing.",
    ]
    results = index_by_id(scan_licenses(documents(spark, enumerate(texts))))
    assert 1 == results[0].score > results[1].score > results[2].score == 0


def test_match_requires_all_key_phrases_at_template_offsets(spark):
    templates = [LicenseTemplate("own", "{free for all} to use {without pay}")]
    texts = [
        "free for all to read without pay",
        "free for all to use",
        "free for all without pay",
    ]
    findings_df = scan_licenses(documents(spark, enumerate(texts)), templates)
    assert collect_sorted_rows(findings_df.select("doc_id", "labels")) == [
        (0, ["own"]),
        (1, []),
        (2, []),
    ]
    with pytest.raises(ValueError, match="key phrase"):
        LicenseTemplate("own", "no braces")


def test_idf_counts_documents_not_occurrences(spark):
    docs_df = documents(spark, enumerate(["cc cc cc by", "by", None]))
    idf = compute_word_idf(docs_df, [LicenseTemplate("own", "under {cc by}")])
    assert idf["under"] > idf["cc"] > idf["by"] > 1


def test_handles_empty_input_and_column_name_collisions(spark):
    assert collect_sorted_rows(scan_licenses(documents(spark, []))) == []
    findings_df = scan_licenses(
        with_clashing_columns(documents(spark, [(1, "CC0 1.0")]))
    )
    assert collect_sorted_rows(findings_df.select("n_words", "labels", "start")) == [
        (3, ["cc0"], "start")
    ]


def test_scan_runs_in_jvm_without_shuffle(spark, sample):
    findings_df = scan_licenses(spark.read.parquet(f"{sample}/documents.parquet"))
    assert_jvm_only(findings_df)
    assert "Exchange" not in get_physical_plan(findings_df)
