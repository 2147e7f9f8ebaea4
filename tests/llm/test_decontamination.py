"""Tests for benchmark overlaps, checked against brute-force alignment. All texts are synthetic."""

import random
import re
from collections import defaultdict
from itertools import combinations

from presslake.llm import queries
from presslake.llm.decontamination import (
    benchmark_overlaps,
    drop_contaminated,
    find_contamination,
)
from presslake.llm.spaced_seeds import OverlapRule
from tests.llm.support import (
    BENCHMARK_ITEM_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    random_sentence,
    read_rows,
    with_clashing_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows

RULE = OverlapRule()


def brute_force_alignments(docs, items):
    """Find overlaps by checking every alignment, without spaced seeds.

    Return sorted (doc_id, item_id, first_word, last_word, n_matched, item_words) tuples.
    """
    items = {item_id: re.findall(r"[^\W_]+", text.lower()) for item_id, text in items}
    inverted_index = defaultdict(list)
    for item_id, item in items.items():
        for item_pos, word in enumerate(item):
            inverted_index[word].append((item_id, item_pos))
    overlaps = []
    for doc_id, text in docs:
        alignments = defaultdict(list)
        matched_pairs = defaultdict(set)
        for i, word in enumerate(re.findall(r"[^\W_]+", text.lower())):
            for item_id, item_pos in inverted_index[word]:
                alignments[item_id, i - item_pos].append(item_pos)
        for (item_id, shift), positions in alignments.items():
            min_matches = min(
                RULE.min_matches, max(len(items[item_id]), RULE.min_item_words)
            )
            for i in range(len(positions) - min_matches + 1):
                if positions[i + min_matches - 1] - positions[i] < RULE.window:
                    matched_pairs[item_id] |= {
                        (item_pos, item_pos + shift)
                        for item_pos in positions[i : i + min_matches]
                    }
        for item_id, pairs in matched_pairs.items():
            item_positions, doc_positions = map(set, zip(*pairs))
            word_counts = len(item_positions), len(items[item_id])
            overlaps.append(
                (doc_id, item_id, min(doc_positions), max(doc_positions), *word_counts)
            )
    return sorted(overlaps)


def test_seed_masks_tolerate_all_allowed_substitutions():
    seeds = [
        {start + offset for offset, bit in enumerate(mask) if bit == "1"}
        for mask in RULE.masks
        for start in range(RULE.window - len(mask) + 1)
    ]
    for substituted in combinations(range(RULE.window), RULE.window - RULE.min_matches):
        assert any(seed.isdisjoint(substituted) for seed in seeds)
    assert min(map(len, RULE.masks)) <= RULE.min_item_words


def test_overlaps_with_substitutions_match_brute_force(spark, nothing_is_small):
    rng = random.Random(2)
    items = [
        words(n, size) for n, size in enumerate([5, 8, 12, 13, 14, 17, 30, 70, 200])
    ]
    texts = []
    for n in range(300):
        item, substitution_rate = rng.choice(items), rng.choice([0, 0.1, 0.25, 0.4])
        leaked_words = [
            f"other{n}" if rng.random() < substitution_rate else word for word in item
        ]
        filler = words(100 + n, 150)
        prefix = filler[: rng.randrange(150)]
        texts.append(prefix + leaked_words[rng.choice([0, 0, 3]) :] + filler[:n])
    items.append(["la"] * 20)
    texts.append(["la"] * 500)
    docs, items = (
        [(n, " ".join(text)) for n, text in enumerate(corpus)]
        for corpus in (texts, items)
    )

    overlaps_df = benchmark_overlaps(
        documents(spark, docs), make_df(spark, items, BENCHMARK_ITEM_SCHEMA)
    )
    expected = brute_force_alignments(docs, items)
    assert 100 < len(expected) < 250
    assert sorted(collect_sorted_rows(overlaps_df)) == expected


def test_sample_contamination_matches_brute_force(spark, sample):
    docs = read_rows(sample, "documents", "doc_id", "text")
    expected = brute_force_alignments(
        docs, read_rows(sample, "benchmark", "item_id", "text")
    )
    actual = queries.benchmark_contamination(spark, sample).collect()
    assert len(actual) == len(docs)
    assert (
        {row.doc_id for row in actual if row.contaminated}
        == {row[0] for row in expected}
        != set()
    )


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    item = random_sentence(1, 20)
    reformatted = "“" + item.replace(" ", "” —\n").replace("a", "A").replace("é", "É")
    clean = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(" ".join(words(1, 20)[start : start + 10]) for start in (0, 10)),
            ]
        )
    )
    contaminated = [
        (None, item),
        (1, reformatted),
        (1, reformatted),
        (50, f"{random_sentence(2, 100_000)} {item}"),
    ]
    items = [(7, item), (7, item), (None, item), (8, None), (9, "")]
    benchmark_df = make_df(spark, items, BENCHMARK_ITEM_SCHEMA)
    docs_df = with_clashing_columns(documents(spark, clean + contaminated))

    contamination_df = find_contamination(docs_df, with_clashing_columns(benchmark_df))
    assert sorted(
        collect_sorted_rows(contamination_df.select("doc_id", "n_items", "n_matched")),
        key=repr,
    ) == sorted(
        [(doc_id, 0, 0) for doc_id, _ in clean]
        + [(doc_id, 2, 20) for doc_id, _ in contaminated],
        key=repr,
    )
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert sorted(row[:2] for row in clean_df.collect()) == clean
    assert_preserves_columns(clean_df)


def test_drops_only_contaminated_rows_without_broadcast(spark, nothing_is_small):
    item = random_sentence(1, 20)
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(n, random_sentence(n, 30)) for n in (*range(10, 60), 10)],
    ]
    contaminated = [
        (n, f"{random_sentence(2, 30)} {item}")
        for n in (None, 10, 10, *range(100, 130))
    ]
    docs_df = with_clashing_columns(documents(spark, clean + contaminated))
    clean_df = drop_contaminated(
        docs_df, make_df(spark, [(1, item)], BENCHMARK_ITEM_SCHEMA)
    )
    assert sorted(row[:2] for row in clean_df.collect()) == sorted(clean)
    assert_preserves_columns(clean_df)


def test_empty_tables(spark):
    one_row = [(1, random_sentence(1, 20))]
    no_rows = []
    for docs, items in ((one_row, no_rows), (no_rows, one_row)):
        clean_df = drop_contaminated(
            documents(spark, docs), make_df(spark, items, BENCHMARK_ITEM_SCHEMA)
        )
        assert collect_sorted_rows(clean_df) == docs
