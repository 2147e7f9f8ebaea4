"""Test substring deduplication against brute-force window counts. All texts are synthetic."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from presslake.llm import queries
from presslake.llm.substring_dedup import dedup_substrings
from presslake.llm.suffix_sort import sort_suffixes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_sentence,
    read_rows,
    with_clashing_columns,
    write_table,
)
from tests.support import collect_sorted_rows


def brute_force_dedup(rows, min_bytes):
    """Return a Counter of the expected (doc_id, n_bytes, n_removed, spans, kept_bytes) rows."""
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(text[i : i + min_bytes]) for i in range(len(text) - min_bytes + 1)]
        for text in texts
    ]
    counts = Counter(window for windows in window_hashes for window in windows)
    results = []
    for (doc_id, _), text, windows in zip(rows, texts, window_hashes):
        removal_mask = bytearray(len(text))
        for i, window in enumerate(windows):
            if counts[window] > 1:
                removal_mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = tuple(run.span() for run in re.finditer(b"\1+", removal_mask))
        kept_bytes = b"".join(
            text[slice(*run.span())] for run in re.finditer(b"\0+", removal_mask)
        )
        results.append(
            (doc_id, len(text), len(text) - len(kept_bytes), spans, kept_bytes)
        )
    return Counter(results)


def brute_force_dedup_with_flags(rows, min_bytes, min_words):
    """Return ``brute_force_dedup`` rows with has_repeats appended. Requires unique doc IDs."""
    has_repeats_by_id = dict(flag_repeated_word_windows(rows, min_words))
    return [
        (*row, row[2] > 0 or has_repeats_by_id[row[0]])
        for row in brute_force_dedup(rows, min_bytes)
    ]


def flag_repeated_word_windows(rows, min_words):
    """Return (doc_id, has_repeats) per row, flagging word n-grams repeated anywhere in the corpus."""
    word_lists = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    window_hashes = [
        [
            hash(tuple(words[i : i + min_words]))
            for i in range(len(words) - min_words + 1)
        ]
        for words in word_lists
    ]
    counts = Counter(window for windows in window_hashes for window in windows)
    return [
        (doc_id, any(counts[window] > 1 for window in windows))
        for (doc_id, _), windows in zip(rows, window_hashes)
    ]


def deduplicated(docs_df, **options):
    return Counter(
        (
            row.doc_id,
            row.n_bytes,
            row.n_removed,
            tuple(map(tuple, row.spans)),
            row.kept_bytes,
        )
        for row in dedup_substrings(docs_df, **options).collect()
    )


@pytest.mark.parametrize("seed", range(5))
def test_deep_shallow_sort_returns_suffix_and_lcp_arrays(seed):
    rng = random.Random(seed)
    parts = [bytes(rng.choices(b"ab\0\xff", k=rng.randrange(90))) for _ in range(4)]
    text = b"".join(rng.choices(parts, k=12)) + b"a" * 100
    suffixes = [text[i : i + rng.choice([60, 1000])] for i in range(len(text) + 1)]
    order, lcp = sort_suffixes(suffixes)
    sorted_suffixes = [suffixes[i] for i in order]
    assert sorted(order) == list(range(len(suffixes))) and sorted_suffixes == sorted(
        suffixes
    )
    assert lcp == [
        0,
        *(
            len(commonprefix(pair))
            for pair in zip(sorted_suffixes, sorted_suffixes[1:])
        ),
    ]


@pytest.mark.parametrize("length, lane_size", [(16, 1024), (40, 2)])
def test_dense_repeats_match_brute_force_across_lanes(spark, length, lane_size):
    rng = random.Random(length)
    parts = ["".join(rng.choices("abé", k=rng.randrange(1, length))) for _ in range(40)]
    parts += ["a" * length, "ab" * (length // 2)]
    rows = [(n, "".join(rng.choices(parts, k=rng.randrange(12)))) for n in range(150)]
    expected = brute_force_dedup(rows, length)
    assert 0.2 < sum(row[2] for row in expected) / sum(row[1] for row in expected) < 0.9
    assert (
        deduplicated(documents(spark, rows), min_bytes=length, lane_size=lane_size)
        == expected
    )


def test_edge_cases_and_skewed_repeats_match_brute_force(spark, nothing_is_small):
    passage = random_sentence(1, 90)
    ascii_text = re.sub("[éß]", "e", random_sentence(2, 200))
    long_text = random_sentence(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_sentence(10 + n, n % 9)}{passage[n % 70 :]}{random_sentence(500 + n, 30)}"
            for n in range(200)
        ),
        f"1{ascii_text[:400]}2{ascii_text[500:899]}3",
        f"4{ascii_text[:400]}5{ascii_text[500:899]}6",
        f"ä{ascii_text[900:1400]}é",
        f"Ĥ{ascii_text[900:1400]}è",
        "x" * 400,
        "y" * 401,
        "z" * 150_000,
        f"{long_text} {long_text[60_000:70_000]}",
    ]
    rows = [
        *enumerate(texts),
        (None, passage),
        (None, random_sentence(4, 80)),
        *[(5, random_sentence(5, 80))] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert deduplicated(docs_df, lane_size=16) == brute_force_dedup(rows, 400)


def test_sample_matches_brute_force(spark, sample):
    expected = brute_force_dedup_with_flags(
        read_rows(sample, "documents", "doc_id", "text"), 400, 50
    )
    assert Counter(
        collect_sorted_rows(queries.deduplicated_substrings(spark, sample))
    ) == Counter(
        (
            *id_and_counts,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            has_repeats,
        )
        for *id_and_counts, spans, kept_bytes, has_repeats in expected
    )


def test_fifty_word_repeat_below_min_bytes_is_flagged_but_not_removed(spark, tmp_path):
    at_threshold = [f"a{n}" for n in range(50)]
    below_threshold = [f"b{n}" for n in range(49)]
    texts = [
        " ".join(["one", *at_threshold, "two"]),
        "\t\n".join(["three", *at_threshold]),
        " ".join(["four", *below_threshold, "five"]),
        " ".join(["six", *below_threshold, "seven"]),
        "\u00a0".join(at_threshold),
        "y" * 401,
        None,
    ]
    folder = write_table(tmp_path, "documents", list(enumerate(texts)))
    actual = sorted(queries.deduplicated_substrings(spark, folder).collect())
    assert [row.n_removed for row in actual] == [0, 0, 0, 0, 0, 401, 0]
    assert [row.has_repeats for row in actual] == [
        True,
        True,
        False,
        False,
        False,
        True,
        False,
    ]


def test_repeated_words_match_brute_force_across_lanes(spark, nothing_is_small):
    rng = random.Random(0)
    parts = [" ".join(rng.choices("abcé", k=rng.randrange(1, 9))) for _ in range(40)]
    rows = [(n, " ".join(rng.choices(parts, k=rng.randrange(9)))) for n in range(200)]
    expected = brute_force_dedup_with_flags(rows, 34, 12)
    assert len({(row[2] > 0, row[-1]) for row in expected}) == 3
    deduped_df = dedup_substrings(
        documents(spark, rows), min_bytes=34, lane_size=2, min_words=12
    )
    assert Counter(
        (*id_and_counts, tuple(map(tuple, spans)), kept_bytes, has_repeats)
        for *id_and_counts, spans, kept_bytes, has_repeats in deduped_df.drop(
            "text"
        ).collect()
    ) == Counter(expected)


def test_detects_repeated_words_in_edge_cases_and_removed_text(spark):
    cross_doc_repeat, within_doc_repeat, duplicate_text = (
        " ".join(f"{letter}{n}" for n in range(50)) for letter in "qet"
    )
    long_duplicate_text = (
        f"{random_sentence(1, 90)} {cross_doc_repeat} {random_sentence(2, 90)}"
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(20, long_duplicate_text), (21, duplicate_text)] * 2,
        (20, random_sentence(3, 90)),
        (22, f"{within_doc_repeat} and {within_doc_repeat}"),
        (None, cross_doc_repeat),
        (None, random_sentence(4, 90)),
    ]
    deduped_df = dedup_substrings(
        with_clashing_columns(documents(spark, rows)), min_words=50
    )
    assert Counter(
        collect_sorted_rows(deduped_df.select("doc_id", "has_repeats"))
    ) == Counter(flag_repeated_word_windows(rows, 50))


def test_empty_input_with_min_words_returns_no_rows(spark):
    assert (
        collect_sorted_rows(dedup_substrings(documents(spark, []), min_words=50)) == []
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(dedup_substrings(documents(spark, []))) == []
