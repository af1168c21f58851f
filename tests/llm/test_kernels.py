"""Tests that check the executor-side kernels against reference implementations."""

import random
from bisect import bisect_left
from functools import partial

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sirena.llm import arrays
from sirena.llm.cgk import embed_windows
from sirena.llm.edit_distance import (
    TextSpans,
    find_closest_substring,
    pairs_within_distance,
    within_distance,
)
from sirena.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    distance,
    apply_random_edits,
    brute_force_components,
    random_text,
)

many_examples = settings(
    max_examples=400, deadline=None, database=None, derandomize=True
)
short_texts = st.text("abñ", max_size=12)


@many_examples
@given(short_texts, short_texts, st.integers(0, 5))
def test_banded_edit_distance_matches_full_matrix(a, b, limit):
    assert within_distance(a, b, limit) == (distance(a, b) <= limit)


def test_vectorized_edit_distance_matches_scalar():
    # The texts and their corrupted copies are synthetic.
    rng, cases = random.Random(3), []
    for n, n_edits in enumerate([*range(70), 130, 260, 400, 500]):
        text = random_text(n_edits + 1, n, "ab😀")
        for variant in (
            apply_random_edits(text, n_edits, rng),
            text[n_edits:],
            text[n_edits // 2 :] + "#" * (n_edits // 2),
            text + "!",
        ):
            pair = sorted((text, variant), key=len, reverse=True)
            min_limit = bisect_left(
                range(n_edits + 2), True, key=partial(within_distance, *pair)
            )
            cases += [
                (*pair, limit, limit >= min_limit)
                for limit in (min_limit - 1, min_limit, n_edits + 1)
                if limit >= 0
            ]
    a, b, limits, expected = map(list, zip(*cases))
    spans = [
        TextSpans(points, offsets[:-1], np.diff(offsets))
        for points, offsets in map(arrays.code_points, (a, b))
    ]
    assert pairs_within_distance(*spans, np.array(limits)).tolist() == expected


@many_examples
@given(
    st.text("abñ", min_size=3, max_size=9),
    st.text("abñ", max_size=25),
    st.integers(0, 2),
)
def test_closest_substring_has_minimum_edit_distance(pattern, text, limit):
    match = find_closest_substring(pattern, text, limit)
    min_distance = distance(pattern, text, within_b=True)
    assert (match is None) == (min_distance > limit)
    if match:
        assert match[0] == min_distance == distance(pattern, text[match[1] : match[2]])


@many_examples
@given(
    st.lists(st.text("abc", min_size=1, max_size=8), min_size=1, max_size=4),
    st.text("abcd", max_size=15),
)
def test_matching_statistics_return_longest_match_and_all_occurrences(templates, text):
    automaton = SuffixAutomaton(templates)
    matches = {
        position: (state, length)
        for position, state, length in automaton.matching_statistics(text)
    }
    assert len(automaton.moves) <= 2 * sum(map(len, templates))
    for end in range(1, len(text) + 1):
        longest_match = next(
            text[start:end]
            for start in range(end + 1)
            if any(text[start:end] in t for t in templates)
        )
        state, length = matches.get(end - 1, (0, 0))
        occurrences = [
            (n, pos)
            for n, t in enumerate(templates)
            for pos in range(len(t) + 1)
            if longest_match and t[:pos].endswith(longest_match)
        ]
        assert (length, automaton.ends[state]) == (len(longest_match), occurrences)


@many_examples
@given(st.lists(st.tuples(st.integers(-8, 8), st.integers(-8, 8)), max_size=15))
def test_star_edges_preserve_connected_components(edges):
    nodes = sorted({node for edge in edges for node in edge})
    labels = brute_force_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    star_edges = arrays.to_star_edges(np.array(edges, np.int64).reshape(-1, 2).T)
    assert star_edges.T.tolist() == [
        [node, nodes[label]]
        for node, label in zip(nodes, labels)
        if node != nodes[label]
    ]


def test_range_pairs_yields_all_pairs_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(arrays, "_PAIRS_AT_ONCE", 4)
    starts = np.array([0, 5, 2, 9, 1])
    stops = np.array([3, 5, 8, 10, 3])
    batches = [list(zip(*pair)) for pair in arrays.iter_range_pairs(starts, stops)]
    assert list(map(len, batches)) == [3, 6, 3]
    assert sum(batches, []) == [
        (i, j) for i in range(5) for j in range(starts[i], stops[i])
    ]


def test_text_batches_preserve_order_without_splitting_texts():
    batches = [
        pa.array(["skipped", "ab", None, "ñ" * 9, "c", "d"])[1:],
        pa.array([], pa.string()),
    ]
    slices = [texts.to_pylist() for texts in arrays.iter_text_batches(iter(batches), 4)]
    assert slices == [["ab", ""], ["ñ" * 9], ["c", "d"]]


def test_cgk_embedding_matches_random_walk_over_zero_padded_window():
    random_bits = np.random.default_rng(1).integers(0, 2, (16, 3, 256), np.uint8)
    text = np.frombuffer(b"the quick brown fox jumps over the lazy dog", np.uint8)
    embeddings = embed_windows(text, np.array([0, 4]), 10, random_bits)
    for window, start in enumerate((0, 4)):
        for walk in range(3):
            padded = [*text[start : start + 10], *[0] * 20]
            pos = 0
            for step in range(20):
                assert embeddings[step, walk, window] == padded[pos]
                pos += int(random_bits[step % 16, walk, padded[pos]])
