"""Document quality rules, with failures stored as a bitmask.

Each text is scanned once to compute its metrics and set one bit per failed rule. Everything downstream is
bitwise arithmetic on those results: a policy is a mask of rules, so it can be changed, compared with another or
ablated rule by rule without rescanning the text. Only built-in functions are used, and computing the metrics
requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    getbit,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from sirena.functions.expressions import let
from sirena.operators.columns import with_pushdown_barrier, unique_column_name

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]+"
WINDOW_WORDS = 5

# Failure condition of each rule, as a SQL predicate over the metrics. A rule's position here is its bit in
# failure_bits, so new rules must be appended at the end.
RULES = {
    "too_short": "n_words < 10",
    "repeated_windows": "100 * n_repeat_words > 20 * n_words",
    "symbols": "n_symbols > 3 AND 100 * n_symbols > 10 * n_words",
    "repeated_lines": "n_dup_lines > 2 AND 100 * n_dup_lines > 30 * n_lines",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "stutter": "100 * n_echo_words > 30 * n_words",
}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: Sequence[str]

    @property
    def mask(self) -> int:
        """Bitmask of the policy's rules."""
        return sum({1 << list(RULES).index(rule) for rule in self.rules})


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_windows"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "symbols",
        "repeated_lines",
        "word_length",
        "few_letters",
        "shouting",
        "stutter",
    ),
)
POLICIES = (BASE_POLICY, PROSE_POLICY)


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(text) - length(regexp_replace(text, pattern, ""))


def _count_repeated_window_words(words: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once.

    Sorting makes duplicate windows adjacent. Most texts have no duplicate window hashes and skip the sort.
    """
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.text == get(sorted_windows, i - 1).text) | (
                window.text == get(sorted_windows, i + 1).text
            )

        return sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(WINDOW_WORDS)),
        )
        return aggregate(lengths, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_window(start)))
    windows = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_window(start)).alias("text"), start.alias("start")
        ),
    )
    return (
        when(size(words) <= WINDOW_WORDS, 0)
        .when(_count_duplicates(hashes) == 0, 0)
        .otherwise(
            let(let(sort_array(windows), find_duplicate_starts), count_covered_words)
        )
    )


def _quality_metrics(text: Column) -> Column:
    def compute_metrics(parts: Column) -> Column:
        words = parts.words
        lines = parts.lines
        joined = parts.joined
        counts = {
            "n_words": size(words),
            "word_chars": length(joined),
            "n_symbols": _count_matching_chars(joined, SYMBOL_PATTERN),
            "n_dup_lines": _count_duplicates(lines),
            "n_repeat_words": let(words, _count_repeated_window_words),
            "n_lines": size(lines),
            "n_letters": _count_matching_chars(joined, r"[\p{L}\p{M}]+"),
            "n_capitals": _count_matching_chars(joined, r"\p{Lu}+"),
            "n_echo_words": size(
                F.filter(words, lambda word, i: word == get(words, i - 1))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def build_text_parts(words: Column) -> Column:
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return struct(
            words.alias("words"),
            lines.alias("lines"),
            concat_ws("", words).alias("joined"),
        )

    return let(
        let(regexp_extract_all(text, lit(WORD_PATTERN), 0), build_text_parts),
        compute_metrics,
    )


def _with_quality_metrics(documents: DataFrame, output_col: str) -> DataFrame:
    return with_pushdown_barrier(
        documents.withColumn(output_col, _quality_metrics(coalesce("text", lit("")))),
        [output_col],
    )


def _failure_bits() -> Column:
    bits = (
        shiftleft(expr(predicate).cast("long"), bit)
        for bit, predicate in enumerate(RULES.values())
    )
    return reduce(lambda a, b: a.bitwiseOR(b), bits)


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for each row of ``documents``.

    Words are separated by ASCII whitespace. ``word_chars`` counts their code points, ``n_dup_lines`` the non-blank
    lines that duplicate an earlier line, ``n_repeat_words`` the words in five-word windows that occur more than
    once, and ``n_echo_words`` the words that repeat the previous word.

    Null text is treated as empty: all metrics are zero and it fails ``too_short``. Texts are never truncated and
    take O(n log n) time. Null ids and duplicate rows are preserved, and empty input returns an empty result.
    """
    metrics = _with_quality_metrics(documents.select("doc_id", "text"), "measured")
    return metrics.select("doc_id", "measured.*").withColumn(
        "failure_bits", _failure_bits()
    )


def passes_policy(policy: QualityPolicy) -> Column:
    """Return a predicate on ``failure_bits`` that is true when a row passes all of the policy's rules."""
    return col("failure_bits").bitwiseAND(policy.mask) == 0


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Add or replace ``policy_version``, ``kept`` and the policy's ``failed_rules`` on ``evaluate_rules`` output."""
    failed_bits = col("failure_bits").bitwiseAND(policy.mask)
    failed_rules = F.filter(
        lit(list(RULES)), lambda _, bit: getbit(failed_bits, bit) == 1
    )
    return rule_results.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": passes_policy(policy),
            "failed_rules": failed_rules,
        }
    )


def compute_rule_ablations(
    rule_results: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each rule of each policy, count the failing documents and what removing only that rule would recover.

    ``always_with`` lists the policy's other rules that all of those documents also fail; any such rule makes this
    one redundant. Results are pre-aggregated by bitmask, so each task shuffles at most 2^rules rows.
    Empty input returns an empty result.
    """
    bitmask_counts = rule_results.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            *map(
                lit, (policy.version, rule, policy.mask, QualityPolicy(0, [rule]).mask)
            )
        )
        for policy in policies
        for rule in policy.rules
    ]
    exploded = bitmask_counts.select(
        "*", inline(array(*policy_rules)).alias("policy_version", "rule", "mask", "bit")
    )
    failed_bits = col("failure_bits").bitwiseAND(col("mask"))
    rule_bit = col("bit")
    fails_rule = failed_bits.bitwiseAND(rule_bit) != 0

    def sum_if(col_name: str, condition: Column) -> Column:
        return F.sum(when(condition, col(col_name)).otherwise(0))

    totals = exploded.groupBy("policy_version", "rule").agg(
        sum_if("documents", failed_bits == 0).alias("kept_documents"),
        sum_if("documents", fails_rule).alias("failing_documents"),
        sum_if("documents", failed_bits == rule_bit).alias("regained_documents"),
        sum_if("words", failed_bits == rule_bit).alias("regained_words"),
        bit_and(when(fails_rule, failed_bits - rule_bit)).alias("always_with"),
    )
    return totals.withColumn(
        "always_with",
        F.filter(lit(list(RULES)), lambda _, bit: getbit("always_with", bit) == 1),
    )


def drop_low_quality(
    documents: DataFrame, policy: QualityPolicy = PROSE_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all their columns. Rules are applied as in ``evaluate_rules``."""
    row_col = unique_column_name(documents, "row")
    metrics = _with_quality_metrics(
        documents.select(struct("*").alias(row_col), "text"), "measured"
    )
    rule_results = metrics.select(row_col, "measured.*").withColumn(
        "failure_bits", _failure_bits()
    )
    return rule_results.filter(passes_policy(policy)).select(f"{row_col}.*")
