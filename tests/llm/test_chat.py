"""Tests for quote-based message threading. All messages and authors are synthetic."""

import random

from sirena.llm.chat import format_conversations, thread_messages
from sirena.llm.reply_order import with_depth_first_order
from tests.llm.corpus import random_text, with_colliding_columns
from tests.support import assert_rows_equal

THREAD = [
    ("ana", "The build fails on Mondays. Does anyone know why that happens?"),
    (
        "ben",
        "On Monday, Ana wrote:\n\n> does ANYONE know\n> why that happens\n\nThe cache expires on Sunday.",
    ),
    ("cam", "Lunch is at noon."),
    ("dee", "It works for me.\r\n\r\n>The build fails on Mondays.\r\n"),
    (
        "ana",
        "> > Does anyone know why that happens?\n> The cache expires on Sunday.\nThanks!",
    ),
    (
        "eli",
        "> A message that never arrived.\n>> It works for me.\nSame here: 2 > 1.\n    indented",
    ),
    ("fay", "> Lunch is at noon."),
]


def messages(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    ).coalesce(2)


def test_threads_replies_under_quoted_messages_and_strips_quotes(spark):
    rows = [(1, turn, *message) for turn, message in enumerate(THREAD)]
    threaded_df = thread_messages(
        messages(spark, [*rows, (2, 9, "gus", "> Lunch is at noon.\nElsewhere.")])
    )
    assert threaded_df.filter("conv_id = 1").orderBy("position").drop(
        "conv_id", "role"
    ).collect() == [
        (0, 0, None, 0, THREAD[0][1], 0),
        (1, 1, 0, 1, "The cache expires on Sunday.", 2),
        (2, 4, 1, 2, "Thanks!", 2),
        (3, 3, 0, 1, "It works for me.", 1),
        (4, 5, 3, 2, "Same here: 2 > 1.\n    indented", 2),
        (5, 2, None, 0, "Lunch is at noon.", 0),
        (6, 6, 2, 1, "", 1),
    ]
    parts_df = format_conversations(threaded_df, "%s: %.5s|", messages_per_part=4)
    assert_rows_equal(
        parts_df.select("conv_id", "part", "n_replies", "messages.turn", "transcript"),
        [
            (1, 0, 3, [0, 1, 4, 3], "ana: The b|ben: The c|ana: Thank|dee: It wo|"),
            (1, 1, 2, [5, 2, 6], "eli: Same |cam: Lunch|"),
            (2, 0, 0, [9], "gus: Elsew|"),
        ],
    )


def test_threading_handles_edge_case_rows(spark):
    long_text = random_text(50_000, 1)
    rows = [
        (None, None, None, "> first words\nundated"),
        (None, 3, "a", "first words"),
        (None, 3, "a", "first words"),
        (None, 1, "b", "> first words\ntoo early to quote them"),
        (1, 0, "a", None),
        (1, 0, "b", ""),
        (1, 1, "a", "abc"),
        (1, 2, "b", "xyz"),
        (1, 3, "a", "> abc\n\n> xyz\nboth alike"),
        (1, 4, "b", long_text),
        (1, 5, "a", f"{'>' * 5000} {long_text}\ndeep"),
    ]
    threaded_df = thread_messages(with_colliding_columns(messages(spark, rows)))
    assert_rows_equal(
        threaded_df.select("conv_id", "position", "turn", "reply_to", "text"),
        [
            (None, 0, 1, None, "too early to quote them"),
            (None, 1, 3, None, "first words"),
            (None, 2, None, 3, "undated"),
            (1, 0, 0, None, ""),
            (1, 1, 0, None, ""),
            (1, 2, 1, None, "abc"),
            (1, 3, 2, None, "xyz"),
            (1, 4, 3, 2, "both alike"),
            (1, 5, 4, None, long_text),
            (1, 6, 5, 4, "deep"),
        ],
    )
    assert (
        format_conversations(threaded_df)
        .filter("conv_id IS NULL")
        .first()
        .transcript.endswith("<|unknown|>\nundated\n")
    )


def test_depth_first_order_matches_recursive_traversal(spark):
    rng = random.Random(7)
    trees = {
        "chain": {node: node - 1 if node else None for node in range(33)},
        "star": {node: 0 if node else None for node in range(32)},
        "random": {node: rng.choice([None, *range(node)]) for node in range(60)},
        "single": {0: None},
    }

    def traverse(parents, parent=None, depth=0):
        for node in (node for node in parents if parents[node] == parent):
            yield node, parent, depth
            yield from traverse(parents, node, depth + 1)

    rows = [
        (tree, *edge) for tree, parents in trees.items() for edge in parents.items()
    ]
    expected = [
        (tree, node, parent, position, depth)
        for tree, parents in trees.items()
        for position, (node, parent, depth) in enumerate(traverse(parents))
    ]
    assert_rows_equal(
        with_depth_first_order(
            spark.createDataFrame(rows, "tree string, node int, parent int")
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(thread_messages(messages(spark, []))).collect() == []
