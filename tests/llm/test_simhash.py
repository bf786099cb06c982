import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from meterwise.llm.components import connected_components
from meterwise.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    find_near_duplicate_edges,
)
from meterwise.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    preserves_input_columns,
    generate_text,
    make_vocabulary,
)


def reference_simhash(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = Counter(
        b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))
    )
    hashes = [
        (xxhash.xxh64_intdigest(shingle, 42), n)
        for shingle, n in shingles.items()
        if shingle
    ]
    return sum(
        1 << b for b in range(64) if sum(n if h >> b & 1 else -n for h, n in hashes) > 0
    )


def find_hamming_pairs(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def test_near_duplicate_components_match_brute_force(spark):
    rng = random.Random(5)
    vocabulary, texts = make_vocabulary(rng, 500), [
        "one",
        "One\x0btwo",
        "a b c d " * 30_000,
    ]
    for _ in range(5):
        texts.append(generate_text(rng, vocabulary, 300))
        texts += [
            apply_random_edits(rng, texts[-1], vocabulary, n % 4) for n in range(14)
        ]
    rows = [*zip(rng.sample(range(999), len(texts)), texts), *EDGE_CASE_ROWS]
    doc_fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = reference_connected_components(
        distinct_fingerprints, find_hamming_pairs(distinct_fingerprints, 2)
    )

    def get_component_id(fingerprint: int) -> int | None:
        doc_ids = [
            n
            for n, other in doc_fingerprints
            if other in components[fingerprint] and n is not None
        ]
        return min(doc_ids, default=None)

    actual = find_near_duplicates(documents(spark, rows)).collect()
    assert Counter(
        (r.doc_id, r.fingerprint % 2**64, r.component_id) for r in actual
    ) == Counter(
        (doc_id, fingerprint, get_component_id(fingerprint))
        for doc_id, fingerprint in doc_fingerprints
    )
    assert max(map(len, components.values())) > 3


@pytest.mark.parametrize("distance, tile_rows", [(2, 4096), (2, 16), (3, 2)])
def test_edges_preserve_connectivity_for_any_tile_size(spark, distance, tile_rows):
    rng = random.Random(6)
    fingerprints = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, 4))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = {value - 2**64 * (value >> 63) for value in fingerprints}
    fingerprints_df = create_small_dataframe(
        spark, [[value] for value in signed], "fingerprint long"
    )
    edges = find_near_duplicate_edges(fingerprints_df, distance, tile_rows).collect()
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, find_hamming_pairs(signed, distance))


def test_chain_and_star_components_resolve_to_min_node(spark):
    chain = random.Random(7).sample(range(40), 40)
    edges = [*pairwise(chain), *((999, leaf) for leaf in range(100, 200))]
    edges_df = create_small_dataframe(
        spark, [(max(edge), min(edge)) for edge in edges], "node long, root long"
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in (*range(101, 200), 999)
    ]
    assert sorted(map(tuple, connected_components(edges_df).collect())) == expected


@pytest.mark.parametrize(
    "rows, kept",
    [
        ([(4, "a b c"), (2, "A  B c"), (3, "x y"), (7, None), (8, " ")], [2, 3, 7]),
        ([], []),
    ],
)
def test_deduplication_keeps_min_doc_id_per_component(spark, rows, kept):
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in deduplicated) == kept
    assert preserves_input_columns(deduplicated)
