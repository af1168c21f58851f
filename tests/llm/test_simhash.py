import random

import pytest
import xxhash

from sirena.llm import queries, simhash
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    brute_force_components,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, get_data_dir, fetch_sql_rows


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 4] for start in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64(b' '.join(shingle), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(hashes)) << 63 - position
        for position, bits in enumerate(zip(*hashes))
    )


def test_sample_clusters_match_brute_force(spark):
    sample_dir = get_data_dir("sf0.01")
    ids, texts = zip(
        *fetch_sql_rows(
            "SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    roots = brute_force_components(fingerprints, lambda a, b: (a ^ b).bit_count() <= 4)
    expected = [
        (doc_id, f"{bits:016x}", ids[root])
        for doc_id, bits, root in zip(ids, fingerprints, roots)
    ]
    assert len(set(roots)) < len(set(fingerprints))
    assert_rows_equal(
        queries.near_duplicates(spark, sample_dir).drop("component_size"), expected
    )


@pytest.mark.parametrize("max_distance, block_size", [(4, 5), (1, 2048), (7, 30)])
def test_clustering_matches_brute_force_across_distances_and_block_sizes(
    spark, max_distance, block_size
):
    rng = random.Random(max_distance)
    fingerprints = {0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(30))}
    fingerprints |= {rng.getrandbits(20) << 30 for _ in range(120)}
    for _ in range(400):
        flipped_bits = rng.sample(
            range(64), rng.choice([max_distance, max_distance, max_distance + 1, 1])
        )
        fingerprints.add(
            rng.choice(sorted(fingerprints)) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed = sorted(bits - (bits >> 63 << 64) for bits in fingerprints)
    roots = brute_force_components(
        signed, lambda a, b: ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in signed], "fingerprint long"
    )
    expected = [
        (bits, signed[root])
        for bits, root in zip(signed, roots)
        if bits != signed[root]
    ]
    assert_rows_equal(
        simhash.cluster_fingerprints(fingerprints_df, max_distance, block_size),
        expected,
    )


LONG_TEXT = random_text(70_000, "long")
EDGE_CASE_ROWS = [
    (9, None),
    (4, ""),
    (7, " \t\n"),
    (3, "One  TWO"),
    (3, "One  TWO"),
    (5, "one\ntwo"),
    (None, "one two"),
    (6, "ONE TWÖ"),
    (None, "all on its own"),
    (11, LONG_TEXT),
    (10, f"{LONG_TEXT} and a few more words"),
]


def test_edge_case_rows_get_expected_fingerprints_and_components(spark):
    actual = simhash.near_duplicate_groups(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    ).collect()
    component_ids = [4, 4, 4, 3, 3, 3, 3, 6, None, 10, 10]
    assert_rows_equal(
        [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual],
        [
            (doc_id, plain_fingerprint(text), component_id)
            for (doc_id, text), component_id in zip(EDGE_CASE_ROWS, component_ids)
        ],
    )


def test_drop_near_duplicates_keeps_one_doc_id_per_cluster(spark):
    deduplicated = simhash.drop_near_duplicates(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    ).drop("text")
    assert_rows_equal(
        deduplicated,
        [(doc_id, *COLLIDING_COLUMNS) for doc_id in (4, 3, 3, 6, None, 10)],
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
