import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from starkiln.llm.arrays import sizes_to_offsets
from starkiln.llm.components import connected_components
from starkiln.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
    find_similar_pairs,
)
from starkiln.llm.jaccard_join_sql import NEAR_DUPLICATES
from starkiln.llm.tables import DOCUMENTS
from starkiln.llm.voronoi import LinkRule, RaggedSets, join_region
from starkiln.sources.scratch import create_small_df
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, run_sql


def shingles(text, width=5):
    words = [word.encode().lower() for word in split_words(text)]
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    )


def brute_force_pairs(sets, percent=80):
    return {
        (left, right)
        for (left, a), (right, b) in combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    }


def find_component_roots(num_nodes, edges):
    labels = list(range(num_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_groups(rows, width=5, percent=80):
    sets = [shingles(row[1], width) for row in rows]
    labels = find_component_roots(len(rows), brute_force_pairs(sets, percent))
    ids_by_root = {
        root: [
            row[0]
            for row, label in zip(rows, labels)
            if label == root and row[0] is not None
        ]
        for root in set(labels)
    }
    return Counter(
        (row[0], len(shingle_set), min(ids_by_root[root], default=None))
        for row, shingle_set, root in zip(rows, sets, labels)
    )


def collect_groups(groups_df):
    return Counter(
        map(tuple, groups_df.select("doc_id", "n_shingles", "component_id").collect())
    )


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[], [f"new{rng.random()}"], [words[pos], "extra"]]
        )
    return " ".join(words)


def make_near_duplicates():
    """Build tight and loose near-duplicate clusters, a sliding-window chain, and texts sharing only a long passage."""
    texts = [
        apply_random_edits(generate_text("tight", 200), seed, 1) for seed in range(60)
    ]
    texts += [
        apply_random_edits(generate_text("loose", 150), seed, 1 + seed % 4)
        for seed in range(90)
    ]
    texts += [
        " ".join(generate_text("chain", 900).split()[start : start + 100])
        for start in range(0, 720, 9)
    ]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(seed, 8 + seed)}"
        for seed in range(40)
    ]
    texts += [generate_text(seed, 3 + seed) for seed in range(30)] + [
        generate_text("tight", 200).upper()
    ] * 5
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_join_region_emits_each_pair_once(percent):
    shingle_ids = {}
    sets = [
        frozenset(
            shingle_ids.setdefault(shingle, len(shingle_ids))
            for shingle in shingles(text)
        )
        for _, text in make_near_duplicates()
    ]
    packed = RaggedSets.of(
        np.concatenate([list(ids) for ids in sets]),
        sizes_to_offsets([len(ids) for ids in sets]),
    )
    expected = brute_force_pairs(sets, percent)
    all_resident = np.ones(len(sets), bool)
    for resident_mask in (all_resident, np.arange(len(sets)) % 3 == 0):
        actual = sorted(
            map(
                tuple,
                np.sort(
                    join_region(packed, resident_mask, LinkRule(percent, False)).T
                ).tolist(),
            )
        )
        assert actual == sorted(
            pair for pair in expected if resident_mask[list(pair)].any()
        )
    spanning_edges = join_region(
        packed, all_resident, LinkRule(percent, True)
    ).T.tolist()
    assert find_component_roots(len(sets), spanning_edges) == find_component_roots(
        len(sets), expected
    )


def test_near_duplicate_cluster_avoids_all_pairs_comparison(monkeypatch):
    sets = [[*range(100), 100 + i] for i in range(3000)]
    comparison_counts = []
    original_overlaps = RaggedSets.overlaps
    monkeypatch.setattr(
        RaggedSets,
        "overlaps",
        lambda self, a, b: comparison_counts.append(len(a) * len(b))
        or original_overlaps(self, a, b),
    )
    packed = RaggedSets.of(np.concatenate(sets), sizes_to_offsets([101] * 3000))
    assert join_region(packed, np.ones(3000, bool), LinkRule(80, True)).shape == (
        2,
        2999,
    )
    assert sum(comparison_counts) < 20 * 3000


@pytest.mark.parametrize("by_rare_shingles", [True, False])
def test_groups_match_brute_force_when_regions_exceed_task_limit(
    spark, like_a_cluster, by_rare_shingles
):
    settings = JoinSettings(by_rare_shingles=by_rare_shingles, task_sets=12)
    assert collect_groups(
        near_duplicate_groups(documents(spark, make_near_duplicates()), settings)
    ) == brute_force_groups(make_near_duplicates())


def test_finds_all_similar_pairs_between_distinct_texts(spark):
    rows = make_near_duplicates()
    sets = [shingles(text, width=3) for _, text in rows]
    representatives = [sets.index(shingle_set) for shingle_set in sets]
    members_df, edges_df = find_similar_pairs(
        documents(spark, rows), JoinSettings(width=3, min_percent=85, task_sets=20)
    )
    assert {(row.doc_id, row.representative) for row in members_df.collect()} == set(
        enumerate(representatives)
    )
    expected = [
        (a, b)
        for a, b in brute_force_pairs(sets, 85)
        if (representatives[a], representatives[b]) == (a, b)
    ]
    assert sorted(map(tuple, edges_df.collect())) == sorted(expected)


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_text("edge", 104).split()
    rows = make_edge_case_rows() + [
        (20, " ".join(words)),
        (21, " ".join(words[:84])),
        (22, " ".join(words[21:])),
    ]
    rows += [
        (30, "One two"),
        (31, "one\tTWO "),
        (32, "two one"),
        (33, "Écho"),
        (34, "écho"),
        (35, generate_text(5, 39_000)),
    ]
    actual = collect_groups(near_duplicate_groups(documents(spark, rows)))
    assert actual == brute_force_groups(rows)
    assert {
        (21, 80, 20),
        (22, 79, 22),
        (31, 1, 30),
        (34, 1, 34),
        (4, 0, 4),
        (35, 38_996, 6),
    } <= set(actual)


def test_drop_near_duplicates_keeps_one_document_per_group(spark):
    docs = documents(
        spark,
        [*make_edge_case_rows(), (0, apply_random_edits(generate_text(4, 90), 1, 1))],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, 2, 2, 0, None, 3, 4, 5, 6, 7, -8]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0


def test_corpus_groups_match_brute_force_and_sql(spark, data_dir):
    groups_df = near_duplicates(spark, data_dir)
    assert collect_groups(groups_df) == brute_force_groups(
        DOCUMENTS.read(spark, data_dir).collect()
    )
    assert_same_rows(groups_df, run_sql(data_dir, NEAR_DUPLICATES))


def test_connected_components_on_path_and_star_with_high_id_hub(spark):
    path = random.Random(1).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(100, 300)), (7, 7)]
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(map(tuple, actual)) == [(n, 0) for n in range(40)] + [
        (n, 100) for n in (*range(100, 300), 500)
    ]
