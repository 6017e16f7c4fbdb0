import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest
from gablemark.llm.hamming_trie import build_hamming_edges, find_near_pairs
from gablemark.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import documents, table, with_clashing_columns, write_table
from tests.support import setting, values


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_pairs(
    fingerprints: list[int], max_distance: int
) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    }


def reference_component_ids(node_count: int, edges) -> list[int]:
    component_ids = list(range(node_count))
    for src, dst in edges:
        min_id, max_id = sorted((component_ids[src], component_ids[dst]))
        component_ids = (
            [min_id if value == max_id else value for value in component_ids]
            if min_id < max_id
            else component_ids
        )
    return component_ids


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate distinct fingerprints, most within a small Hamming distance of a previously generated one."""
    rng = random.Random(seed)
    fingerprints = {0, 2**63, 2**64 - 1}
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit
            for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 3, 4, 30]))
        )
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    return sorted(fingerprints)


@pytest.mark.parametrize("distance", [0, 1, 2, 5])
def test_trie_returns_each_near_pair_exactly_once(distance):
    fingerprints = generate_clustered_fingerprints(distance, 400)
    batches = find_near_pairs(
        np.array(fingerprints, np.uint64), np.array([0, len(fingerprints)]), distance
    )
    actual = [
        tuple(sorted(pair))
        for left, right in batches
        for pair in zip(left.tolist(), right.tolist())
    ]
    assert sorted(actual) == sorted(brute_force_pairs(fingerprints, distance))


@pytest.mark.parametrize("max_leaves", [16, 1000])
def test_connected_components_are_independent_of_subtrie_splitting(spark, max_leaves):
    fingerprints = generate_clustered_fingerprints(1, 300) + [
        0xABC0 << 32 | low_bits for low_bits in range(64)
    ]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"):
        edges = values(
            build_hamming_edges(
                table(
                    spark, enumerate(signed_fingerprints), "node long, fingerprint long"
                ),
                2,
                max_leaves,
            )
        )
    assert reference_component_ids(len(fingerprints), edges) == reference_component_ids(
        len(fingerprints), brute_force_pairs(fingerprints, 2)
    )


def test_handles_null_ids_duplicate_rows_and_large_group(spark):
    texts = ["a", "a", "a", None, "", *["b c d"] * 500]
    doc_ids = [None, 2, 2, 4, 3, *range(10, 510)]
    input_df = with_clashing_columns(documents(spark, texts, doc_ids))
    assert values(near_duplicate_groups(input_df), "component_id") == [
        None,
        2,
        2,
        3,
        3,
        *[10] * 500,
    ]
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert values(deduplicated_df, "doc_id", "text") == [
        (None, "a"),
        (2, "a"),
        (3, ""),
        (10, "b c d"),
    ]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
