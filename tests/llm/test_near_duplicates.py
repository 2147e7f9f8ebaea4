"""Test near-duplicate groups against a brute-force pairwise comparison. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from presslake.llm import queries
from presslake.llm.lsh_forest import DIGIT, LshForest
from presslake.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from presslake.llm.shingles import build_shingle_sets
from presslake.llm.stray_links import find_cross_component_links
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_preserves_columns,
    documents,
    get_physical_plan,
    random_sentence,
    read_rows,
    with_clashing_columns,
    words,
)
from tests.support import make_df, collect_sorted_rows


def get_shingles(text):
    tokens = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_groups(rows, threshold_percent):
    shingle_sets = [get_shingles(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    inverted_index = defaultdict(list)
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(j for shingle in shingles for j in inverted_index[shingle])
        for j, overlap in overlaps.items():
            if 100 * overlap >= threshold_percent * (
                len(shingles) + len(shingle_sets[j]) - overlap
            ):
                merged = groups[i] | groups[j]
                for member in merged:
                    groups[member] = merged
        for shingle in shingles:
            inverted_index[shingle].append(i)

    def get_min_doc_id(group):
        return min({rows[member][0] for member in group} - {None}, default=None)

    return Counter(
        (doc_id, len(shingles), get_min_doc_id(group), doc_id == get_min_doc_id(group))
        for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups)
    )


def apply_random_edits(original, n_edits, rng):
    edited = list(original)
    for _ in range(n_edits):
        edited[rng.randrange(len(edited))] = f"edit{rng.getrandbits(40)}"
    return edited


def generate_near_threshold_corpus():
    """Generate varied document clusters with many pairs just above and below the threshold."""
    rng = random.Random(5)
    template = words(1, 130)
    passage = words(2, 100)
    variants = [
        apply_random_edits(template, rng.randint(1, 4), rng) for _ in range(150)
    ]
    variants += [apply_random_edits(variant, 1, rng) for variant in variants[:60]]
    variants += [
        apply_random_edits(template[:112] + words(8, 18), 1, rng) for _ in range(60)
    ]
    sliding_windows = [words(3, 400)[i : i + 150] for i in range(0, 240, 8)]
    shared_prefix_docs = [
        passage + words(1000 + n, rng.randint(5, 25)) for n in range(80)
    ]
    long_docs = [
        apply_random_edits(words(4, 40_000), n_edits, rng) for n_edits in (0, 50)
    ]
    texts = [
        " ".join(tokens)
        for tokens in (*variants, *sliding_windows, *shared_prefix_docs, *long_docs)
    ]
    texts += [random_sentence(5, 30)] * 100 + [
        random_sentence(5, 30).replace("a", "A").replace(" ", " \n")
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b",
        "A  B",
        "a b c",
        "a " * 5,
        "a " * 500,
    ]
    rng.shuffle(texts)
    edge_case_rows = [
        (None, random_sentence(5, 30)),
        (None, random_sentence(6, 30)),
        (7, random_sentence(7, 30)),
        (7, random_sentence(7, 30)),
    ]
    return [*enumerate(texts), *edge_case_rows]


def test_clusters_spanning_multiple_blocks_match_brute_force(spark):
    rows = generate_near_threshold_corpus()
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), SimilarityConfig(0.85, block_weight=4000)
    )
    assert Counter(collect_sorted_rows(groups_df)) == brute_force_groups(rows, 85)


@pytest.mark.parametrize("percent", [70, 85])
def test_cross_component_links_are_valid_and_connect_all_similar_pairs(spark, percent):
    rng = random.Random(percent)
    shingle_sets = [
        {*rng.sample(range(40), rng.randint(28, 39)), *rng.sample(range(40, 60), n % 6)}
        for n in range(120)
    ]
    shingle_sets += [
        set(rng.sample(range(100, 112), rng.randint(6, 10))) for _ in range(40)
    ]
    hubs = [b"alike"] * 130 + [b"apart"] * 30
    members_df = make_df(
        spark,
        [(hub, *[bytes([n])] * 2, [*shingle_sets[n]]) for n, hub in enumerate(hubs)],
        "hub binary, node binary, component binary, shingles array<long>",
    )
    links_df = find_cross_component_links(members_df, Fraction(percent, 100))
    # Only the table of each cluster's lowest-cost member may be broadcast, as its size was measured.
    assert get_physical_plan(links_df).count("BroadcastExchange") == 1
    links = {(left[0], right[0]) for left, right in collect_sorted_rows(links_df)}
    similar_pairs = {
        (i, j)
        for i, j in product(range(len(shingle_sets)), repeat=2)
        if hubs[i] == hubs[j]
        and 100 * len(shingle_sets[i] & shingle_sets[j])
        >= percent * len(shingle_sets[i] | shingle_sets[j])
    }
    assert links <= similar_pairs
    for i, j in similar_pairs - links:
        assert i == j or any(
            {(i, via), (j, via)} <= links for via in range(len(shingle_sets))
        )


def test_sample_groups_match_brute_force(spark, sample, nothing_is_small):
    expected = brute_force_groups(read_rows(sample, "documents", "doc_id", "text"), 85)
    assert (
        Counter(collect_sorted_rows(queries.near_duplicates(spark, sample))) == expected
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    tokens = words(1, 104)
    at_threshold = " ".join(tokens[:84])
    below_threshold = " ".join(tokens[-83:])
    rows = [
        (5, " ".join(tokens)),
        (3, at_threshold),
        (3, at_threshold),
        (9, below_threshold),
        (None, below_threshold),
    ]
    rows += [(20, None), (21, ""), (21, "")]
    deduped_df = drop_near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert sorted(row.doc_id for row in deduped_df.collect()) == [3, 9, 20, 21, 21]
    assert_preserves_columns(deduped_df)


def test_dedup_reduces_hot_key_before_shuffle_and_ignores_input_order(
    spark, nothing_is_small
):
    schema = "doc_id long, text string, source string"
    rows = [(1, random_sentence(1, 30), f"site {n}") for n in range(300)] + [
        (None, None, "blank")
    ] * 300
    deduped_df = drop_near_duplicates(make_df(spark, rows, schema))
    plan = get_physical_plan(deduped_df)
    assert re.search(
        r"Exchange hashpartitioning\(row_key.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange hashpartitioning") == 2
    assert Counter(row.doc_id for row in deduped_df.collect()) == {1: 1, None: 300}
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        drop_near_duplicates(make_df(spark, rows[::-1], schema))
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(spark, []))) == []


def test_lsh_label_collision_rate_matches_jaccard_similarity():
    forest = LshForest(0.8)
    word_lists = [words(seed, 104) for seed in range(300)]
    texts = [
        " ".join(part) for tokens in word_lists for part in (tokens[:94], tokens[10:])
    ]
    labels = (
        forest.labels(*build_shingle_sets(pa.array(texts), 5)).flatten().to_pylist()
    )
    digits = np.frombuffer(b"".join(labels), DIGIT).reshape(
        len(word_lists), 2, forest.n_trees, -1
    )
    collisions = (digits[:, 0] == digits[:, 1])[:, :, 1:]
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions.all(axis=2).mean() == pytest.approx(0.8**forest.depth, abs=0.02)
    assert (1 - 0.8**forest.depth) ** forest.n_trees <= forest.miss_chance
