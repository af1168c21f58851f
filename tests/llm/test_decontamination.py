"""Tests for benchmark leak detection. The benchmark items and their corrupted copies are synthetic."""

import random

import numpy as np

from sirena.llm import queries
from sirena.llm.decontamination import (
    LeakFinder,
    LeakSearchConfig,
    drop_contaminated,
    normalize_text,
    with_leaks,
)
from sirena.llm.edit_distance import find_closest_substring
from sirena.llm.line_dedup import drop_repeated_lines
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    apply_random_edits,
    random_text,
    with_colliding_columns,
)
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    fetch_sql_rows,
    get_query_plan,
)

QUESTION = (
    "Which river flows through the made-up city of Altamar, and where does it rise?"
)
CHINESE = "".join(map(chr, random.Random(0).sample(range(0x4E00, 0x9000), 30)))


def benchmark(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def substitute_chars(item, positions):
    return "".join("0" if pos in positions else char for pos, char in enumerate(item))


def contains_fuzzy_window(text, item):
    return any(
        find_closest_substring(item[start : start + 40], normalize_text(text), 4)
        for start in range(len(item) - 39)
    )


def test_recall_against_brute_force_alignment():
    rng, config = random.Random(3), LeakSearchConfig()
    items = [(n, normalize_text(random_text(rng.randint(6, 70), n))) for n in range(12)]
    texts = []
    for n in range(240):
        item = rng.choice(items)[1]
        max_edits = config.allowed_edits(len(item))
        texts.append(
            random_text(8, -n)
            + apply_random_edits(
                item,
                rng.choice([max_edits // 2, max_edits, max_edits, 2 * max_edits]),
                rng,
            )
            + "end"
        )
    expected = {
        (n, item_id, match[0])
        for n, text in enumerate(texts)
        for item_id, item in items
        if (
            match := find_closest_substring(
                item, normalize_text(text), config.allowed_edits(len(item))
            )
        )
    }
    leaks = LeakFinder.calibrated(items, config)(texts)
    actual = {
        (n, item_id, distance)
        for n, text_leaks in enumerate(leaks)
        for item_id, distance, _, _ in text_leaks
    }
    partial_leaks = {
        leak
        for leak in actual
        if leak[2] > config.allowed_edits(len(items[leak[1]][1]))
    }
    assert all(
        contains_fuzzy_window(texts[n], items[item_id][1])
        for n, item_id, _ in partial_leaks
    )
    actual -= partial_leaks
    assert (
        actual <= expected
        and len(expected) > 150
        and len(actual) >= 0.95 * len(expected)
    )


def test_detects_edited_copies_of_very_long_item():
    item = normalize_text(random_text(1500, "long item"))
    finder = LeakFinder.calibrated([(1, item)], LeakSearchConfig())
    texts = [
        apply_random_edits(item, 30, random.Random(1)),
        item[:-100] + normalize_text(random_text(30, "other end")),
    ]
    assert list(map(len, finder(texts))) == [1, 1]


def test_hash_index_rejects_most_prefix_only_matches():
    item = normalize_text(random_text(60, "item"))
    finder = LeakFinder([(1, item)], LeakSearchConfig(), walks=4)
    has_candidates = [
        any(
            finder.index.candidates(
                np.array([*map(ord, item[:10] + normalize_text(random_text(60, n)))])
            )
        )
        for n in range(50)
    ]
    assert sum(has_candidates) < 10


def test_sample_leaks_equal_verbatim_matches(spark):
    data_dir = get_data_dir("sf0.01")
    items = [
        (item_id, normalize_text(text))
        for item_id, text in fetch_sql_rows("FROM benchmark", data_dir)
    ]
    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in fetch_sql_rows(
            "SELECT doc_id, text FROM documents", data_dir
        )
    ]
    result_df = queries.benchmark_leaks(spark, data_dir).select(
        "doc_id", "leaks.item_id"
    )
    assert_rows_equal(
        result_df,
        [
            (doc_id, [item_id for item_id, item in items if item in text])
            for doc_id, text in texts
        ],
    )


def test_handles_edge_case_rows_and_items_regardless_of_block_size(spark):
    long_text = random_text(400_000, "long")
    reformatted_question = QUESTION.upper().replace(" ", " | ")
    items_df = benchmark(
        spark,
        [
            (7, QUESTION),
            (7, QUESTION),
            (None, CHINESE),
            (8, None),
            (9, "Yes."),
            (10, ""),
        ],
    )
    cases = [
        (1, f"😀 {QUESTION} Yes. {QUESTION}", [(7, 0, 2, 1 + len(QUESTION))]),
        (
            None,
            f"glued{reformatted_question}",
            [(7, 0, 5, 4 + len(reformatted_question))],
        ),
        (2, QUESTION.replace("river", "canal"), [(7, 5, 0, len(QUESTION) - 1)]),
        (3, QUESTION[:40], []),
        (3, QUESTION[40:], []),
        (4, None, []),
        (5, "", []),
        (6, long_text + CHINESE, [(None, 0, len(long_text), len(long_text) + 30)]),
    ]
    docs_df = documents(spark, [row[:2] for row in cases]).coalesce(1)
    for config in (LeakSearchConfig(), LeakSearchConfig(block_items=1)):
        result_df = with_leaks(docs_df, items_df, config).drop("text")
        assert_rows_equal(result_df, [(doc_id, leaks) for doc_id, _, leaks in cases])


def test_filter_preserves_all_columns_without_shuffle(spark):
    rows = [(1, "clean"), (1, "clean"), (None, None), (1, QUESTION)]
    clean_df = drop_contaminated(
        with_colliding_columns(documents(spark, rows)),
        benchmark(spark, [(1, QUESTION)]),
    )
    assert_rows_equal(clean_df, [(*row, *COLLIDING_COLUMNS) for row in rows[:3]])
    assert "Exchange" not in get_query_plan(clean_df)


def test_empty_tables(spark):
    assert (
        with_leaks(documents(spark, []), benchmark(spark, [(1, QUESTION)])).collect()
        == []
    )
    assert with_leaks(
        documents(spark, [(1, QUESTION)]), benchmark(spark, [])
    ).collect() == [(1, QUESTION, [])]


def test_detects_partial_leak_left_by_line_deduplication(spark):
    lines = [random_text(12, "first"), random_text(20, "inner"), random_text(4, "last")]
    item = "\n".join(lines)
    rows = [
        (n, f"{random_text(40, n)} {item} {random_text(40, -n)}") for n in (1, 2)
    ] + [(3, "clean")]
    deduped_df = drop_repeated_lines(documents(spark, rows))
    assert lines[1] not in deduped_df.filter("doc_id = 2").first().text
    assert_rows_equal(
        drop_contaminated(deduped_df, benchmark(spark, [(1, item)])), [(3, "clean")]
    )


def test_detects_verbatim_substring_at_any_item_offset():
    item = normalize_text(random_text(60, "item"))
    texts = [f"12345{item[start : start + 40]}67890" for start in range(len(item) - 39)]
    assert LeakFinder.calibrated([(1, item)], LeakSearchConfig())(texts) == [
        [(1, len(item) - 40, 5, 45)]
    ] * len(texts)


def test_partial_leak_recall_against_brute_force_alignment():
    rng = random.Random(4)
    item = normalize_text(random_text(30, "item"))
    substrings = [
        item[start : start + rng.randint(34, 50)]
        for start in rng.choices(range(len(item) - 34), k=400)
    ]
    texts = [
        apply_random_edits(substring, rng.randint(0, 7), rng)
        for substring in substrings
    ]
    expected = {n for n, text in enumerate(texts) if contains_fuzzy_window(text, item)}
    actual = {
        n
        for n, leaks in enumerate(
            LeakFinder.calibrated([(1, item)], LeakSearchConfig())(texts)
        )
        if leaks
    }
    assert (
        actual <= expected
        and 100 < len(expected) < 350
        and len(actual) >= 0.95 * len(expected)
    )


def test_long_item_matches_up_to_full_edit_budget():
    item = normalize_text(random_text(600, "long item"))[:2000]
    texts = [
        substitute_chars(item, random.Random(n_edits).sample(range(1, 1999), n_edits))
        for n_edits in (41, 200, 201)
    ]
    full_matches = [[(1, 41, 0, 2000)], [(1, 200, 0, 2000)]]
    assert (
        LeakFinder([(1, item)], LeakSearchConfig(), walks=4)(texts[:2]) == full_matches
    )
    assert LeakFinder([(1, item)], LeakSearchConfig(part_letters=2000), walks=4)(
        texts[2:]
    ) == [[]]


def test_detects_item_with_edits_clustered_at_start():
    for length, n_edits in ((39, 2), (300, 8), (300, 27), (1000, 90)):
        item = normalize_text(random_text(300, length))[:length]
        text = substitute_chars(item, range(9, 10 * n_edits, 10))
        finder = LeakFinder([(1, item)], LeakSearchConfig(), walks=4)
        assert finder([text]) == [[(1, n_edits, 0, length)]]
        assert any(finder.index.candidates(np.array([*map(ord, text)])))
