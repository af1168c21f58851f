from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from sirena.llm import token_counts
from sirena.llm.token_counts import (
    TokenRollup,
    build_upserts,
    tokenizer_version,
    build_deletes,
)
from sirena.llm.tokenization import resolve_tokenizer_path
from sirena.sources.stores import VersionedTable
from tests.llm.corpus import random_text, with_colliding_columns
from tests.support import assert_rows_equal

SCHEMA = "doc_id long, text string, source string, lang string"


@pytest.fixture
def paths():
    return resolve_tokenizer_path("word_bpe_49k.json"), resolve_tokenizer_path(
        "byte_bpe_50k.json"
    )


def expected_token_counts(rows, tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    totals = defaultdict(lambda: np.zeros(3, int))
    for _, text, source, lang in rows:
        text = text or ""
        totals[source, lang] += (
            1,
            len(tokenizer.encode(text, add_special_tokens=False)),
            len(text.encode()),
        )
    return [
        (*group_key, tokenizer_version(tokenizer_path), *sums.tolist())
        for group_key, sums in totals.items()
    ]


def test_incremental_totals_match_full_recount(spark, output, paths, monkeypatch):
    monkeypatch.setattr(token_counts, "_BATCHES_PER_FULL_LEDGER", 2)
    (path, other_path), rollup = paths, TokenRollup(output)

    def create_df(rows):
        return with_colliding_columns(spark.createDataFrame(rows, SCHEMA).coalesce(2))

    assert rollup.totals().collect() == []
    unchanged_rows = [
        (1, random_text(50_000, 1), "web", "en"),
        (2, None, "web", "en"),
        (3, "", None, None),
    ]
    initial_rows = [
        *unchanged_rows,
        (4, "to be revised", "books", "fr"),
        (5, "to go", "news", "en"),
        (None, "no id", "web", None),
    ]
    rollup.commit(
        build_upserts(
            create_df([*initial_rows, initial_rows[3], (4, "short", "web", "de")]), path
        ),
        0,
    )
    assert_rows_equal(rollup.totals(), expected_token_counts(initial_rows, path))

    updated_rows = [
        (4, "revised, and moved to another source", "web", "en"),
        (None, "still no id", "web", None),
    ]
    deleted_df = create_df(
        [(5, None, None, None), (6, None, None, None), (99, None, None, None)]
    )
    rollup.commit(
        build_upserts(
            create_df([*updated_rows, (6, "came and went", "web", "en")]), path
        ).union(build_deletes(deleted_df, path)),
        1,
    )
    assert_rows_equal(
        rollup.totals(), expected_token_counts(unchanged_rows + updated_rows, path)
    )

    rollup.commit(build_upserts(create_df([]), path), 2)
    rollup.commit(
        build_upserts(create_df(unchanged_rows), other_path).union(
            build_deletes(create_df(updated_rows), path)
        ),
        3,
    )
    assert_rows_equal(
        rollup.totals(),
        expected_token_counts(unchanged_rows, path)
        + expected_token_counts(unchanged_rows, other_path),
    )
    assert_rows_equal(
        rollup.totals(after_batch=0), expected_token_counts(initial_rows, path)
    )
    assert rollup.document_counts().count() == 6


def test_commit_is_idempotent_across_replays_and_failures(
    spark, output, paths, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError("made-up failure")

    old_rows = [(1, "one", "web", "en")]
    new_rows = [(1, "one two three", "web", "en"), (2, "four", "web", "en")]
    first_batch, second_batch = (
        build_upserts(spark.createDataFrame(rows, SCHEMA).coalesce(1), paths[0])
        for rows in (old_rows, new_rows)
    )
    assert TokenRollup(output).commit(first_batch, 0)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "replace", raise_interrupted)
        TokenRollup(output).commit(second_batch, 1)
    rollup = TokenRollup(output)
    assert_rows_equal(rollup.totals(), expected_token_counts(old_rows, paths[0]))
    assert rollup.document_counts().count() == 1

    assert [
        rollup.commit(second_batch, 1),
        rollup.commit(second_batch, 1),
        rollup.commit(first_batch, 0),
    ] == [True, False, False]
    assert_rows_equal(rollup.totals(), expected_token_counts(new_rows, paths[0]))
    with pytest.raises(ValueError, match="Batch 2"):
        rollup.commit(first_batch, 3)
