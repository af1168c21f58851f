"""Joins on edit distance and on substrings, as equi-joins on signatures rather than over all pairs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    flatten,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    shiftright,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from sirena.storage import materialize

_NGRAM_SIZES = [0, 1, 2, 4, 8]


def _explode_range(start: Column | int, stop: Column | int) -> Column:
    return explode(sequence(lit(start), lit(stop)))


def _repartition_for_explode(names: DataFrame, key: str) -> DataFrame:
    """Tasks are sized by their input, but each name is about to become dozens of signatures."""
    return names.repartition(names.sparkSession.sparkContext.defaultParallelism, key)


def find_single_edit_edges(
    names: DataFrame, block: Sequence[str], name: str, id_column: str
) -> DataFrame:
    """Edges between ids (``a``, ``b``) that connect all distinct names of a block that are one edit apart.

    Two names are that close exactly if both fit a pattern ``prefix + at most one character + suffix``.
    Each name has about twice as many patterns as characters, and is tied to the smallest id of each.
    That connects the same names as listing all pairs would, with a linear number of edges.
    """
    cuts = _repartition_for_explode(names, id_column).withColumn(
        "_cut", _explode_range(0, F.length(name) * 2)
    )
    prefix_length = shiftright("_cut", 1)
    pattern = [
        *block,
        F.left(name, prefix_length),
        substr(name, col("_cut") - prefix_length + 1),
    ]
    # A 128-bit hash stands for the pattern, so a long name isn't shuffled once per character.
    hashes = {f"_hash_{seed}": xxhash64(lit(seed), *pattern) for seed in (1, 2)}
    # At most one name per character of the alphabet fits a pattern, which bounds the window.
    smallest = F.min(id_column).over(Window.partitionBy(*hashes))
    links = cuts.withColumns(hashes).select(
        col(id_column).alias("a"), smallest.alias("b")
    )
    return links.filter(col("a") != col("b"))


def _segment(text: Column, segments: int, shift: Column | int = 0) -> Column:
    """The piece of ``text`` where segment ``_segment`` of a name of ``_length`` lies, moved by ``shift``."""
    start, end = (
        floor((col("_segment") + i) * col("_length") / segments).cast("int")
        for i in (0, 1)
    )
    return when(start + shift >= 0, substr(text, start + shift + 1, end - start)).alias(
        "_piece"
    )


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    block: Sequence[str],
    left_name: str,
    right_name: str,
    limit: int,
) -> DataFrame:
    """The pairs of a block whose names are at most ``limit`` edits apart, with their ``distance``.

    Each right name is cut into ``limit + 1`` segments. The edits must leave one of them intact, and can
    move it only so far, so the left names probe just those places (Pass-Join; Li et al., VLDB 2011).
    No pair is missed. A pair appears once for each segment through which it is found.
    """
    segments, length = limit + 1, F.length(left_name)
    indexed = right.select(
        "*",
        F.length(right_name).alias("_length"),
        _explode_range(0, limit).alias("_segment"),
    )
    indexed = indexed.select("*", _segment(col(right_name), segments))

    segment = col("_segment")
    surplus = length - col("_length")
    lowest_shift = greatest(-segment, surplus - (limit - segment))
    highest_shift = least(segment, surplus + (limit - segment))
    probes = (
        _repartition_for_explode(left, left_name)
        .withColumn(
            "_length", _explode_range(greatest(length - limit, lit(0)), length + limit)
        )
        .withColumn("_segment", _explode_range(0, limit))
        .withColumn("_shift", _explode_range(lowest_shift, highest_shift))
        .select("*", _segment(col(left_name), segments, col("_shift")))
    )
    return (
        probes.join(indexed, [*block, "_length", "_segment", "_piece"])
        .withColumn("distance", levenshtein(left_name, right_name, limit))
        .filter(col("distance") >= 0)
        .drop("_length", "_segment", "_shift", "_piece")
    )


def _ngrams(text: Column, sizes: Column) -> Column:
    """The substrings of a text that have one of the sizes."""

    def of_size(size: Column) -> Column:
        starts = sequence(lit(1), F.length(text) - size + 1)
        return transform(starts, lambda start: substr(text, start, size))

    return flatten(transform(sizes, of_size))


def _valid_ngram_sizes(text: Column) -> Column:
    return F.filter(lit(_NGRAM_SIZES), lambda size: size <= F.length(text))


def find_fragment_candidates(
    rows: DataFrame, text: str, searches: DataFrame, fragments: str
) -> DataFrame:
    """Pair each row with the searches whose fragments its text may all contain; the caller verifies.

    Each search is filed under the substring of its fragments that the fewest distinct texts have, so a common
    start such as SAN pairs nothing. No true pair is missed or repeated. Searches without fragments pair with
    nothing. ``rows`` is read twice.
    """
    longest = transform(
        fragments,
        lambda piece: _ngrams(piece, F.slice(_valid_ngram_sizes(piece), -1, 1)),
    )
    choices = (
        searches.select(fragments)
        .distinct()
        .withColumn("_anchor", explode(flatten(longest)))
    )
    substrings = explode(
        array_distinct(_ngrams(col(text), _valid_ngram_sizes(col(text))))
    )
    texts = _repartition_for_explode(rows.select(text).distinct(), text).withColumn(
        "_anchor", substrings
    )
    index = materialize(texts.join(choices, "_anchor", "left_semi"))
    frequencies = choices.join(index.groupBy("_anchor").count(), "_anchor", "left")
    rarest = frequencies.groupBy(fragments).agg(
        F.min(struct("count", "_anchor"))["_anchor"].alias("_anchor")
    )
    return rows.join(
        index.join(rarest, "_anchor").join(searches, fragments), text
    ).drop("_anchor")
