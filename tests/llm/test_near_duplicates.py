import random
from itertools import combinations

import numpy as np
import pytest

from staywatch.llm import joins, near_duplicates
from staywatch.llm.components import connected_components, find_edges_within_groups
from staywatch.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    choose_signature_layout,
)
from staywatch.operators.skew import hot_key_test
from staywatch.session import create_small_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return {node: min(component) for node, component in components.items()}


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(-50, 50), 100)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (7000, 7000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)
    ]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(
        create_small_df(spark, [*edges, *edges, (None, 1)], "a bigint, b bigint")
    )
    assert_same_rows(
        actual_df, [pair for pair in expected.items() if pair[0] != pair[1]]
    )


def test_split_groups_preserve_connectivity_without_emitting_all_pairs(spark):
    rng = random.Random(1)
    positions = {n: rng.choice([rng.randrange(400), 200]) for n in range(300)}
    members = [
        (group, n, 1 / 16, 0)
        for n in positions
        for group in ([0] if n % 5 else [1, n // 50 + 2])
    ]

    def make_matcher(payloads):
        values = payloads.flatten().to_numpy()
        return lambda index, candidates: abs(values[candidates] - values[index]) <= 3

    edges = find_edges_within_groups(
        create_small_df(
            spark, members, "group bigint, id bigint, load double, centrality int"
        ),
        create_small_df(
            spark,
            [(n, [position]) for n, position in positions.items()],
            "id bigint, payload array<bigint>",
        ),
        make_matcher,
    ).collect()
    pairs = [(a[1], b[1]) for a, b in combinations(members, 2) if a[0] == b[0]]
    pairs = [(a, b) for a, b in pairs if abs(positions[a] - positions[b]) <= 3]
    assert reference_connected_components(
        positions, edges
    ) == reference_connected_components(positions, pairs)
    assert len(edges) < len(pairs) / 2


def test_near_duplicate_groups_match_brute_force(spark, monkeypatch):
    """Use small blocks, salted keys and no broadcast joins to exercise every large-data code path."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        near_duplicates,
        "hot_key_test",
        lambda df, keys: hot_key_test(df, keys, hot_rows=40),
    )
    frequent_text = random_text(0, 200)
    shared_prefix = random_text(1, 120)
    edit_chain = [random_text(2, 150)]
    for seed in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], seed, 3))
    threshold_words = random_text(3, 14).split()
    texts = [
        *[frequent_text] * 40,
        *(apply_random_edits(frequent_text, seed, seed % 8) for seed in range(90)),
        *edit_chain,
    ]
    texts += [
        f"{shared_prefix} {random_text(seed, seed % 50)}" for seed in range(100, 160)
    ]
    texts += [" ".join(threshold_words[:length]) for length in (14, 12, 10)] + [
        "a b",
        "A\tB",
        "a",
        "",
        None,
        " ",
    ]
    random.Random(0).shuffle(texts)

    tokenized_texts = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in tokenized_texts
    ]
    pairs = combinations(range(len(shingle_sets)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if shingle_sets[a]
        and 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]
    expected = [
        (n, len(shingle_sets[n]), root, n == root)
        for n, root in reference_connected_components(
            range(len(shingle_sets)), edges
        ).items()
    ]
    assert_same_rows(
        near_duplicate_groups(make_documents_df(spark, texts), block_rows=16), expected
    )


def test_drop_near_duplicates_handles_null_and_duplicate_ids_and_preserves_columns(
    spark,
):
    text_a = random_text(0, 60)
    text_b = random_text(1, 60)
    rows = [
        (None, text_a),
        (None, text_a),
        (1, text_a),
        (1, text_a),
        (2, text_a),
        (2, text_b),
        (3, text_b),
        (4, None),
        (5, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows), "kept", "component_id")
    ).collect()
    assert_same_rows(
        [(row.doc_id, row.kept) for row in deduplicated_rows],
        [(n, "mine") for n in (None, None, 1, 1, 4, 5)],
    )
    assert_conflicting_columns_preserved(deduplicated_rows)


def test_skewed_id_is_not_self_paired_or_processed_by_a_single_task(spark, monkeypatch):
    original_similar = near_duplicates._similar

    def similar_with_block_limit(threshold):
        make_matcher = original_similar(threshold)

        def make_checked_matcher(payloads):
            is_match = make_matcher(payloads)

            def match_with_size_check(index, candidates):
                if len(candidates) > 256:
                    raise ValueError(f"a block of {len(candidates)} rows")
                return is_match(index, candidates)

            return match_with_size_check

        return make_checked_matcher

    monkeypatch.setattr(near_duplicates, "_similar", similar_with_block_limit)
    repeated_text = random_text(0, 60)
    versions = [random_text(seed, 60) for seed in range(1, 601)]
    rows = [
        *[(1, repeated_text)] * 600,
        (2, f"{repeated_text} more"),
        (3, random_text(-1000, 60)),
    ]
    rows += [
        *((7, text) for text in versions),
        (5, f"{versions[17]} more"),
        (9, f"{versions[400]} more"),
    ]
    expected_components = {1: 1, 2: 1, 3: 3, 5: 5, 7: 5, 9: 5}
    actual_df = near_duplicate_groups(
        make_documents_df(spark, rows), block_rows=64
    ).select("doc_id", "component_id")
    assert_same_rows(
        actual_df, [(doc_id, expected_components[doc_id]) for doc_id, _ in rows]
    )


def test_signatures_within_max_hamming_distance_share_an_index_key(spark):
    num_chunks, chunk_width = choose_signature_layout(0.8)
    rng, rows = np.random.default_rng(0), []
    for pair_id in range(60):
        signatures = np.zeros((2, num_chunks, 8), np.uint8)
        signatures[:, :, :chunk_width] = rng.integers(0, 256, (num_chunks, chunk_width))
        # The worst case has two mismatches in every chunk but one. Odd-numbered pairs get one extra mismatch.
        for chunk in range(num_chunks):
            signatures[
                1,
                chunk,
                rng.choice(
                    chunk_width,
                    2 - (chunk == pair_id // 2 and pair_id % 2 == 0),
                    replace=False,
                ),
            ] ^= 0x81
        rows += [
            (2 * pair_id + offset, signatures[offset].view("<i8").ravel().tolist())
            for offset in (0, 1)
        ]
    candidates_df = near_duplicates.candidate_groups(
        create_small_df(spark, rows, "id bigint, payload array<bigint>"), chunk_width
    )
    assert_same_rows(
        candidates_df,
        [
            (first_id, first_id + offset, 1)
            for first_id in range(0, 120, 4)
            for offset in (0, 1)
        ],
    )


def test_chunk_width_decreases_with_threshold():
    assert [choose_signature_layout(threshold) for threshold in (1, 0.8, 0.7)] == [
        (24, 8),
        (32, 6),
        (48, 4),
    ]
    with pytest.raises(ValueError, match="too low"):
        choose_signature_layout(0.3)
