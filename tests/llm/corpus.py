"""Synthetic text generators and naive reference implementations for the corpus tests."""

import random
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names the operators use for intermediate columns, plus one that Spark would parse as a nested field path.
COLLIDING_COLUMNS = (
    "row",
    "measured",
    "document",
    "fingerprint",
    "root",
    "leaks",
    "line",
    "place",
    "removed_lines",
    "lost_lines",
    "losing_document",
    "n_words",
    "failure_bits",
    "kept",
    "ids",
    "length",
    "offset",
    "found",
    "digest",
    "payload",
    "host",
    "vote",
    "lines",
    "level",
    "message",
    "position",
    "deleted",
    "n_tokens",
    "_salt",
    "a.b",
)


def random_text(
    n_words: int, seed: object, alphabet: str = "abcdefghijklmnopqrstuvwxyzéñ"
) -> str:
    """Generate ``n_words`` space-separated random words, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def apply_random_edits(
    text: str, n_edits: int, rng: random.Random, alphabet: str = "abcxyzé"
) -> str:
    """Apply ``n_edits`` random insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(text)), rng.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        text = text[:pos] + rng.choice(alphabet) * n_added + text[pos + n_removed :]
    return text


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(3)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each of ``COLLIDING_COLUMNS`` as a literal column holding its own name."""
    return df.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMNS))


def distance(a: str, b: str, within_b: bool = False) -> int:
    """Return the edit distance from ``a`` to ``b``, or to the closest substring of ``b`` if ``within_b`` is set."""
    row = [0 if within_b else j for j in range(len(b) + 1)]
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[-1] + 1, prev_row[j] + (char_a != char_b))
            )
    return min(row) if within_b else row[-1]


def brute_force_components(
    items: Sequence, is_linked: Callable[[object, object], bool]
) -> list[int]:
    """Label each item with the lowest index in its connected component, by comparing all pairs."""
    labels = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if labels[i] != labels[j] and is_linked(items[i], items[j]):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels
