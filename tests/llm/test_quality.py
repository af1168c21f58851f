"""Tests for quality rule evaluation and filtering. The low-quality texts are synthetic."""

import random
from collections import Counter

from pyspark.sql.functions import avg, col

from sirena.llm import quality, queries
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, get_data_dir, get_query_plan

CLEAN_TEXT = random_text(60, "clean")
LOW_QUALITY_TEXTS = {
    "too_short": "nine words are one too few for a document",
    "repeated_windows": f"{CLEAN_TEXT} {CLEAN_TEXT}",
    "symbols": CLEAN_TEXT.replace(" ", "# ", 12),
    "repeated_lines": "\n".join(f"{random_text(6, n)}\nread more" for n in range(8)),
    "word_length": " ".join(random_text(5, n).replace(" ", "") * 2 for n in range(20)),
    "few_letters": random_text(60, "digits", "0123456789ab"),
    "shouting": CLEAN_TEXT.upper(),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
}


def test_each_rule_sets_distinct_failure_bit(spark):
    evaluated_df = quality.evaluate_rules(
        documents(spark, enumerate([*LOW_QUALITY_TEXTS.values(), CLEAN_TEXT]))
    )
    result_df = quality.apply_policy(evaluated_df).select(
        "doc_id", "failure_bits", "failed_rules", "kept"
    )
    assert_rows_equal(
        result_df,
        [
            *(
                (bit, 1 << bit, [rule], False)
                for bit, rule in enumerate(LOW_QUALITY_TEXTS)
            ),
            (len(LOW_QUALITY_TEXTS), 0, [], True),
        ],
    )
    base_policy_df = quality.apply_policy(
        quality.apply_policy(evaluated_df), quality.BASE_POLICY
    )
    assert_rows_equal(
        base_policy_df.filter("NOT kept").select("doc_id", "policy_version"),
        [(0, 1), (1, 1)],
    )


def measured(text):
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "\n", "\r", "\x0b", "\xa0", "😀", "<&>"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(2, 10)], k=rng.randint(0, 50)))
        for _ in range(200)
    ]
    texts += [None, "", " \n \n ", "a " * 5, "a " * 6, random_text(40_000, 1) * 2]
    rows = [*enumerate(texts), (None, "x y"), (None, "x y")]
    evaluated_df = quality.evaluate_rules(
        with_colliding_columns(documents(spark, rows))
    )
    assert_rows_equal(
        [row[:6] for row in evaluated_df.collect()],
        [(doc_id, *measured(text or "")) for doc_id, text in rows],
    )


def test_ablations_match_applying_each_policy_without_the_rule(spark):
    rng = random.Random(2)
    entries = [
        (rng.getrandbits(8) & rng.getrandbits(8) & rng.getrandbits(8), n)
        for n in range(300)
    ]
    entries = [(bits | 4 if bits & 64 else bits, n_words) for bits, n_words in entries]
    ablations = quality.compute_rule_ablations(
        spark.createDataFrame(entries, "failure_bits long, n_words long")
    ).collect()
    assert len(ablations) == sum(len(policy.rules) for policy in quality.POLICIES)
    for row in ablations:
        policy = quality.POLICIES[row.policy_version - 1]
        ablated_policy = quality.QualityPolicy(
            0, [rule for rule in policy.rules if rule != row.rule]
        )
        regained_word_counts = [
            n_words
            for bits, n_words in entries
            if bits & policy.mask and not bits & ablated_policy.mask
        ]
        assert (row.regained_documents, row.regained_words) == (
            len(regained_word_counts),
            sum(regained_word_counts),
        )
        assert row.kept_documents == sum(not bits & policy.mask for bits, _ in entries)
        assert row.always_with == (["symbols"] if row.rule == "shouting" else [])


def test_filter_preserves_all_columns_without_python_udf_or_shuffle(spark):
    rows = [
        (1, CLEAN_TEXT),
        (1, CLEAN_TEXT),
        (None, CLEAN_TEXT),
        (2, None),
        (3, ""),
        (4, LOW_QUALITY_TEXTS["symbols"]),
    ]
    filtered_df = quality.drop_low_quality(
        with_colliding_columns(documents(spark, rows))
    )
    assert_rows_equal(filtered_df, [(*row, *COLLIDING_COLUMNS) for row in rows[:3]])
    assert filtered_df.columns == ["doc_id", "text", *COLLIDING_COLUMNS]
    assert "Python" not in get_query_plan(
        filtered_df
    ) and "Exchange" not in get_query_plan(filtered_df)


def test_empty_input_returns_no_rows(spark):
    evaluated_df = quality.evaluate_rules(documents(spark, []))
    assert (
        quality.apply_policy(evaluated_df).collect()
        == quality.compute_rule_ablations(evaluated_df).collect()
        == []
    )


def test_filter_decisions_agree_with_sample_labels(spark):
    data_dir = get_data_dir("sf0.01")
    labelled_df = queries.quality_verdicts(spark, data_dir).join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rate_by_label = dict(
        labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rate_by_label[0] < 0.02 and keep_rate_by_label[1] > 0.95
