import random

import numpy as np
import pyarrow as pa
import pytest

from sirena import storage
from sirena.llm import line_bands, line_links, line_segments
from sirena.llm.edit_distance import within_distance
from sirena.llm.line_dedup import deduplicate_lines, drop_repeated_lines
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    distance,
    documents,
    apply_random_edits,
    brute_force_components,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal


@pytest.mark.parametrize("max_edits, block_lines", [(2, 4), (3, 1024)])
def test_duplicate_clusters_match_brute_force(spark, max_edits, block_lines):
    rng = random.Random(max_edits)
    lines = [random_text(rng.randint(2, 5), n, "abé😀") for n in range(30)]
    lines += [f"Posted on page {random_text(1, n, 'abc')}" for n in range(50)]
    for _ in range(160):
        lines.append(
            apply_random_edits(
                rng.choice(lines).ljust(6, "a"), rng.randint(0, max_edits + 1), rng
            ).strip()
        )
    rng.shuffle(lines)

    def is_duplicate(a, b):
        comparable = min(len(a), len(b)) >= 10 and abs(len(a) - len(b)) <= max_edits
        return a == b or comparable and distance(a, b) <= max_edits

    labels = brute_force_components(lines, is_duplicate)
    expected = []
    for doc_id, start in enumerate(range(0, len(lines), 6)):
        line_indices = range(start, start + 6)
        removed = [
            (n % 6, *divmod(labels[n], 6), lines[n] == lines[labels[n]])
            for n in line_indices
            if labels[n] != n
        ]
        expected.append(
            (
                doc_id,
                "\n".join(lines[n] for n in line_indices if labels[n] == n),
                removed,
            )
        )
    docs_df = documents(
        spark,
        enumerate(
            "\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)
        ),
    )
    assert_rows_equal(deduplicate_lines(docs_df, max_edits, 10, block_lines), expected)


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_splitting_oversized_tile_preserves_connectivity(monkeypatch, max_edits):
    monkeypatch.setattr(line_links, "_FEW_LINES", 3)
    rng = random.Random(max_edits)
    lines = [
        f"By {rng.randrange(10**5):05} on {rng.randrange(10**4):04}." for _ in range(60)
    ]
    lines += [
        apply_random_edits(rng.choice(lines), rng.randint(1, max_edits + 1), rng, "01")
        for _ in range(140)
    ]
    lines = sorted({line for line in lines if 17 <= len(line) <= 17 + max_edits})
    tile = [
        {"place": n, "line": line, "counts": b"\0", "indexed": len(line) == 17}
        for n, line in enumerate(lines)
    ]
    [edge_batch] = line_links.link_tiles(
        max_edits, iter([pa.record_batch({"lines": [tile]})])
    )
    edges = {frozenset(edge.values()) for edge in edge_batch.to_pylist()}
    labels = brute_force_components(range(len(lines)), lambda a, b: {a, b} in edges)
    reference_labels = brute_force_components(
        lines, lambda a, b: min(len(a), len(b)) == 17 and distance(a, b) <= max_edits
    )
    assert [labels[label] for label in reference_labels] == labels and len(
        edges
    ) == len(lines) - len(set(labels))
    assert all(distance(lines[a], lines[b]) <= max_edits for a, b in edges)


def test_deduplicates_thousands_of_templated_lines_to_one(spark):
    pages_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "printf('You are visitor number %06d today', id) AS text"
    )
    assert drop_repeated_lines(pages_df).collect() == [
        (0, "You are visitor number 000000 today")
    ]


def test_all_copies_of_frequent_line_map_to_earlier_near_duplicate(spark):
    banner = "Subscribe to our newsletter today"
    rows = [
        (0, f"{banner}!"),
        *((doc_id, f"page {doc_id}\n{banner}") for doc_id in range(1, 2000)),
    ]
    expected = [
        (0, f"{banner}!", []),
        *((doc_id, f"page {doc_id}", [(1, 0, 0, False)]) for doc_id in range(1, 2000)),
    ]
    assert_rows_equal(deduplicate_lines(documents(spark, rows)), expected)


def test_deduplication_handles_edge_case_rows(spark):
    banner = "Subscribe to our newsletter today"
    long_line = random_text(60_000, "long")
    multiline_text = "\n".join(random_text(6, n) for n in range(3000))
    cases = [
        (None, f"{banner}\nAs.", f"{banner}\nAs."),
        (1, f"Is.\r\n  {banner}!\r\n\nAs.\n \nIs.\n", "Is.\r\n\n \n"),
        (2, None, None),
        (3, "", ""),
        (4, "twice the same row", "twice the same row"),
        (4, "twice the same row", "twice the same row"),
        (5, long_line, long_line),
        (6, f"x{long_line[:-1]}\nown", "own"),
        (7, f"{multiline_text}\n{multiline_text}", multiline_text),
    ]
    rows = [(doc_id, before) for doc_id, before, _ in cases] + [
        (8, f"{banner}\n\n{banner}")
    ]
    deduped_df = drop_repeated_lines(with_colliding_columns(documents(spark, rows)))
    assert_rows_equal(
        deduped_df, [(doc_id, after, *COLLIDING_COLUMNS) for doc_id, _, after in cases]
    )


def test_keeps_shared_line_once_across_distinct_rows_with_same_id(spark):
    result = deduplicate_lines(
        documents(spark, [(1, "shared\na"), (1, "shared\nb")]), max_edits=0
    ).collect()
    assert sorted(line for row in result for line in row.text.split("\n")) == [
        "a",
        "b",
        "shared",
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="max_edits"):
        deduplicate_lines(documents(spark, []), max_edits=20)


def test_edit_threshold_scales_with_line_length(spark):
    # The lines and their corrupted copies are synthetic.
    rng, lines = random.Random(5), []
    for length in (*range(56, 90), 100, 119, 120, 200, 305, 629, 1500):
        for n_edits in (length // 20, length // 20 + 1):
            a, b, c, d = (
                random_text(length, (length, n_edits, n), "abcé😀").replace(" ", "_")[
                    :length
                ]
                for n in range(4)
            )
            evenly_edited = "".join(
                "#" if pos % 19 == 9 and pos < 19 * n_edits else char
                for pos, char in enumerate(d)
            )
            lines += [
                a,
                apply_random_edits(a, n_edits, rng),
                b,
                b[n_edits:],
                c,
                "#" * n_edits + c,
                d,
                evenly_edited,
            ]
    lines += [
        f"{random_text(20, 'common passage')} {random_text(2, n, 'abc')}"
        for n in range(80)
    ]
    rng.shuffle(lines)
    labels = brute_force_components(
        lines, lambda a, b: within_distance(a, b, max(2, max(len(a), len(b)) // 20))
    )
    result_df = deduplicate_lines(documents(spark, enumerate(lines))).select(
        "doc_id", "removed_lines.kept_doc_id"
    )
    assert_rows_equal(
        result_df,
        [(n, [label] if label != n else []) for n, label in enumerate(labels)],
    )


def band_component_labels(texts, edit_rate=0.05):
    lines = line_segments.LineBatch(pa.array(texts))
    join = line_segments.BandJoin(
        lines, limits := (edit_rate * lines.lengths).astype(np.int64)
    )
    return join.connect(lines, np.full(len(texts), limits.max()))[1].tolist()


@pytest.mark.parametrize("edit_rate", [0.05, 0.12, 0.45])
def test_rarest_segment_filter_matches_brute_force(edit_rate):
    # The lines and their corrupted copies are synthetic.
    rng = random.Random(7)
    lines = [
        f"{random_text(22, 'common passage')} {random_text(2, n, 'abé')}"
        for n in range(70)
    ]
    lines += [
        apply_random_edits("spam " * rng.randint(24, 34), rng.randint(0, 7), rng)
        for _ in range(50)
    ]
    lines += [
        apply_random_edits(rng.choice(lines), rng.randint(3, 10), rng)
        for _ in range(60)
    ]
    lines += ["é" * 130, "©" * 130]

    def is_duplicate(a, b):
        return within_distance(a, b, int(edit_rate * max(len(a), len(b))))

    assert band_component_labels(lines, edit_rate) == brute_force_components(
        lines, is_duplicate
    )


@pytest.mark.parametrize("own_words, classes", [(8, 6000), (0, 1)])
def test_shared_prefix_does_not_cause_quadratic_comparisons(
    monkeypatch, own_words, classes
):
    comparison_counts = []
    original_compare = line_segments.pairs_within_distance

    def spy_compare(a, b, limits):
        comparison_counts.append(len(limits))
        return original_compare(a, b, limits)

    monkeypatch.setattr(line_segments, "pairs_within_distance", spy_compare)
    lines = [
        f"{random_text(12, 'common passage')} {random_text(own_words, n)} {n:04}"
        for n in range(6000)
    ]
    assert len(set(band_component_labels(lines))) == classes
    assert sum(comparison_counts) < 10 * len(lines)


def test_finds_near_duplicates_across_multiple_bands_and_passes(spark, monkeypatch):
    # The lines and their corrupted copies are synthetic.
    monkeypatch.setattr(line_bands, "BAND_CHARS", 1200)
    rng = random.Random(11)
    lines = [
        random_text(30, n).replace(" ", "_")[: rng.choice([58, 100, 100, 101])]
        for n in range(70)
    ]
    lines += [
        apply_random_edits(rng.choice(lines), rng.randint(0, 7), rng) for _ in range(90)
    ]
    rng.shuffle(lines)
    labels = brute_force_components(
        lines, lambda a, b: within_distance(a, b, max(2, max(len(a), len(b)) // 20))
    )
    result_df = deduplicate_lines(documents(spark, enumerate(lines))).select(
        "doc_id", "removed_lines.kept_doc_id"
    )
    assert_rows_equal(
        result_df,
        [(n, [label] if label != n else []) for n, label in enumerate(labels)],
    )


def test_scratch_tables_do_not_store_long_line_text(spark, monkeypatch):
    sizes, original_discard = [], storage.discard

    def spy_discard(spark, folder):
        sizes.append(storage.size_in_bytes(spark, folder))
        original_discard(spark, folder)

    monkeypatch.setattr(storage, "discard", spy_discard)
    rows = [(n, random_text(1000, n // 2) + "!" * (n % 2)) for n in range(400)]
    assert_rows_equal(drop_repeated_lines(documents(spark, rows)), rows[::2])
    assert sum(sizes) < sum(len(text) for _, text in rows) / 10
