"""Tests for license scanning. The text surrounding the notices, and any names in it, are synthetic."""

import random

import pytest

from sirena.llm.license_templates import LICENSE_NOTICES
from sirena.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.corpus import documents, random_text, with_colliding_columns
from tests.support import assert_rows_equal, get_query_plan

SCANNER = LicenseScanner()
TERMS = random_text(40, "terms").split()


@pytest.mark.parametrize("label, wording", LICENSE_NOTICES)
def test_distinguishes_each_notice_from_similar_licenses(label, wording):
    comment_block = (
        "three words before\n * " + wording.upper().replace(" ", "\n * ") + " and after"
    )
    n_words, _, spans = SCANNER(comment_block.encode())
    assert spans == [(label, 3, n_words - 2, 1.0)]


@pytest.mark.parametrize(
    "words, spans",
    [
        ([*TERMS[:10], "Jo", "Example", "Ltd", *TERMS[11:]], [(0, 42, 39 / 40)]),
        ([*TERMS[:12], *TERMS[20:]], [(0, 32, 32 / 40)]),
        ([*TERMS, "and", *TERMS], [(0, 40, 1.0), (41, 81, 1.0)]),
        (
            [*TERMS[:15], *random_text(13, "gap").split(), *TERMS[15:]],
            [(28, 53, 25 / 40)],
        ),
        ([*TERMS[28:], *TERMS[14:28], *TERMS[:14]], []),
        ([word if n % 4 else "other" for n, word in enumerate(TERMS)], []),
        (TERMS[:19], []),
    ],
    ids=[
        "name filled in",
        "clause left out",
        "twice",
        "gap too long",
        "out of order",
        "runs too short",
        "too little",
    ],
)
def test_chains_in_order_matches_across_small_gaps(words, spans):
    result = LicenseScanner([], [("own", " ".join(TERMS))])(" ".join(words).encode())
    assert result[2] == [("own", *span) for span in spans]


def test_finds_all_phrase_occurrences_including_inside_longer_matches():
    rng = random.Random(6)
    for _ in range(200):
        phrases = [rng.choices("ab", k=rng.randint(1, 4)) for _ in range(3)]
        notice, words = rng.choices("ab", k=9), rng.choices("aabbc", k=30)
        scanner = LicenseScanner(
            [(str(n), " ".join(phrase)) for n, phrase in enumerate(phrases)],
            [("long", " ".join(notice))],
        )
        expected = [
            (str(n), pos)
            for n, phrase in enumerate(phrases)
            for pos in range(30)
            if words[pos:][: len(phrase)] == phrase
        ]
        assert sorted(scanner(" ".join(words).encode())[1]) == expected


def test_labels_edge_case_rows_without_shuffle(spark):
    cases = [
        (1, None, 0, [], 0.0),
        (2, "", 0, [], 0.0),
        (None, "ALL_rights\nReserved", 3, ["reserved"], 0.25),
        (3, "all rights\xa0reserved, cc byé", 4, [], 0.0),
        (4, "Licensed under CC BY-NC 4.0.", 7, ["cc-by", "cc-by-nc-4.0"], 1.0),
        (4, "Licensed under CC BY-NC 4.0.", 7, ["cc-by", "cc-by-nc-4.0"], 1.0),
        (5, "the GNU General Public License, version 9", 7, ["gpl"], 0.25),
        (
            6,
            random_text(400_000, 1) + " Released under the MIT License.",
            400_005,
            ["mit"],
            1.0,
        ),
    ]
    result_df = scan_licenses(
        with_colliding_columns(documents(spark, [row[:2] for row in cases]))
    )
    assert_rows_equal(
        result_df.select("doc_id", "n_words", "labels", "score"),
        [(row[0], *row[2:]) for row in cases],
    )
    assert (
        "Exchange" not in get_query_plan(result_df)
        and get_query_plan(result_df).count("scan(") == 1
    )
    assert scan_licenses(documents(spark, [])).collect() == []
