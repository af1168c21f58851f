"""Corpus-wide removal of exact and near-duplicate lines (Pass-Join: Li et al., VLDB 2011).

Each line is split into ``max_edits + 1`` segments, so any line within ``max_edits`` edits contains one of them
unchanged, near the same position. Segments are indexed by line length and segment number. Each line probes the index
for its own and slightly shorter lengths, using the few substrings that could match a segment. Lines long enough
for ``edit_rate`` to allow more edits get more segments and are joined by length band (``line_bands``).

1. Exact duplicates are collapsed into one distinct line, identified by a 128-bit hash.
2. Short lines are joined to the index on probe hashes. The resulting candidates are verified with a banded
   bit-parallel edit distance, in tiles of bounded size.
3. Long lines are indexed, probed and verified within the task for their band.
4. Linked lines form a cluster, whose first line is kept. A single salted join locates the other occurrences.
"""

from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial, reduce
from operator import getitem

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_except,
    array_join,
    arrow_udf,
    bit_xor,
    bool_or,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from sirena.functions.expressions import let
from sirena.llm.arrays import code_points, decoded, iter_text_batches
from sirena.llm.documents import WHITE_SPACE, document_key
from sirena.llm.line_bands import LINE_ID, LINKS, find_long_line_links
from sirena.llm.line_links import link_tiles, segment_probes
from sirena.operators.columns import with_pushdown_barrier, unique_column_name
from sirena.operators.components import connected_components
from sirena.operators.skew import (
    salt_bitmask_agg,
    compute_salt,
    decode_salt_bitmask,
    with_group_stats,
)
from sirena.session import shuffle_cleanup_scope
from sirena.storage import materialize, materialized

MAX_EDITS = 2
EDIT_RATE = 0.05
MIN_NEAR_CHARS = 20
BLOCK_LINES = 2**16

# A line occupies ceil(length / _CHARS_PER_POSITION) slots in a block.
_CHARS_PER_POSITION = 64
_COUNTERS_PER_GROUP = 6

_Materializer = Callable[[DataFrame], DataFrame]


def _explode_lines(documents: DataFrame) -> DataFrame:
    """Return one row per trimmed, non-blank line, with its position (``place``), two hash halves and ``length``."""
    keyed = with_pushdown_barrier(
        documents.select(document_key().alias("document"), "text"), ["document"]
    )
    # Trimming scans the whole line, so check the first and last bytes to skip it for most lines.
    is_padded = expr(
        "least(substr(binary(line), 1, 1), substr(binary(line), -1)) <= X'20'"
    )
    trimmed = when(is_padded, btrim("line", lit(WHITE_SPACE))).otherwise(col("line"))
    lines = keyed.select(
        "document", posexplode(split("text", "\n")).alias("line_no", "line")
    ).select(struct("document.*", "line_no").alias("place"), trimmed.alias("line"))
    return lines.filter("line != ''").withColumns(
        {
            "handle": xxhash64("line"),
            "check": xxhash64(lit(1), "line"),
            "length": length("line"),
        }
    )


def _probe_signatures(line_col: str, max_edits: int) -> Column:
    """Return one signature per probe: a hash of its substring, target line length and segment number."""

    @arrow_udf("array<long>")
    def segment_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in map(decoded, iter_text_batches(batches)):
            lengths = np.array(list(map(len, lines)))
            hashes = []
            for length_diff, segment, shift in segment_probes(max_edits):
                target_lengths = np.maximum(lengths - length_diff, 0)
                starts, ends = (
                    (target_lengths * i // (max_edits + 1) + shift).tolist()
                    for i in (segment, segment + 1)
                )
                substrings = map(getitem, lines, map(slice, starts, ends))
                seeds = (target_lengths << 16 | segment).tolist()
                hashes.append(
                    np.fromiter(
                        map(xxhash.xxh64_intdigest, map(str.encode, substrings), seeds),
                        np.uint64,
                    )
                )
            offsets = np.arange(len(lines) + 1) * len(hashes)
            yield pa.ListArray.from_arrays(
                offsets, np.stack(hashes, axis=1).view(np.int64).ravel()
            )

    return segment_signatures(line_col)


def _distinct_lines(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy(*LINE_ID).agg(
        F.min("place").alias("first"),
        count("*").alias("copies"),
        salt_bitmask_agg("salt").alias("salts"),
        *(any_value(column).alias(column) for column in ("length", "line")),
    )


def _build_segment_index(short_lines: DataFrame, max_edits: int) -> DataFrame:
    """Return one row per segment signature. ``only`` is the line's handle if just one line has it, otherwise null."""
    segments = short_lines.select(
        "handle", explode(F.slice("signatures", 1, max_edits + 1)).alias("signature")
    )
    return segments.groupBy("signature").agg(
        when(count("*") == 1, F.min("handle")).alias("only")
    )


def _probe_segment_index(
    short_lines: DataFrame, index: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``handle`` of each line that matches another in the index, with the shared signatures as ``hits``."""
    probes = short_lines.select(
        "handle", posexplode("signatures").alias("number", "signature")
    )
    matches = probes.join(index, "signature").filter("NOT `only` <=> handle")
    both_sides = f"inline(array(struct(handle, number <= {max_edits} AS indexed), struct(`only` AS handle, true AS indexed)))"
    hits = (
        matches.selectExpr("signature", both_sides).dropna(subset="handle").distinct()
    )
    return hits.groupBy("handle").agg(
        collect_list(struct("signature", "indexed")).alias("hits")
    )


def _char_histogram(line_col: str, n_bins: int) -> Column:
    """Return a character histogram with ``n_bins`` one-byte counts. A single edit changes at most two bins."""

    @arrow_udf("binary")
    def char_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lines in iter_text_batches(batches):
            codepoints, offsets = code_points(decoded(lines))
            bin_indices = (
                np.repeat(np.arange(len(lines)) * n_bins, np.diff(offsets))
                + codepoints % n_bins
            )
            counts = np.bincount(bin_indices, minlength=len(lines) * n_bins).astype(
                np.uint8
            )
            yield pa.array(list(map(bytes, counts.reshape(-1, n_bins))), pa.binary())

    return char_counts(line_col)


def _assign_buckets(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Assign lines to buckets so that any two near-duplicates share one in which the shorter is ``indexed``.

    Bucketing by segment alone would create oversized buckets of dissimilar lines. Near-duplicates also agree on at
    least one of ``2 * max_edits + 1`` groups of character counts, so adding each group to the key splits those
    buckets without losing any link.
    """
    bucket_keys = [
        xxhash64(
            "signature",
            lit(n),
            substring("counts", n * _COUNTERS_PER_GROUP + 1, _COUNTERS_PER_GROUP),
        )
        for n in range(2 * max_edits + 1)
    ]
    hits = candidates.select("id", "room", "counts", inline("hits"))
    return hits.select(
        "id", "room", "indexed", explode(array(*bucket_keys)).alias("bucket")
    )


def _buckets_to_verify(members: DataFrame, block_lines: int) -> DataFrame:
    """Return the buckets that may contain a link, deduplicated by content, with their number of ``blocks``."""
    buckets = members.groupBy("bucket").agg(
        count("*").alias("lines"),
        bool_or("indexed").alias("indexed"),
        least(ceil(F.sum("room") / block_lines), count("*"))
        .cast("int")
        .alias("blocks"),
        *(
            bit_xor(xxhash64(lit(seed), "id", "indexed")).alias(f"content_{seed}")
            for seed in (1, 2)
        ),
    )
    by_content = buckets.filter("lines > 1 AND indexed").groupBy(
        "content_1", "content_2", "blocks"
    )
    return by_content.agg(F.min("bucket").alias("bucket")).select("bucket", "blocks")


def _build_tiles(
    candidates: DataFrame, members: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Collect ``lines`` into one tile per bucket, or one per pair of blocks if the bucket has several."""
    memberships = collect_list(struct("bucket", "blocks", "indexed")).alias("seats")
    bucketed_lines = (
        members.join(buckets, "bucket")
        .groupBy("id")
        .agg(memberships)
        .join(candidates, "id")
    )
    block_id = pmod(xxhash64("place"), "blocks")
    return (
        bucketed_lines.select(
            col("id").alias("place"), "line", "counts", inline("seats")
        )
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .filter((col("blocks") == 1) | (col("other") != block_id))
        .groupBy("bucket", least(block_id, "other"), greatest(block_id, "other"))
        .agg(collect_list(struct("place", "line", "counts", "indexed")).alias("lines"))
        .select("lines")
    )


def _find_short_line_links(
    distinct_lines: DataFrame, max_edits: int, block_lines: int, persist: _Materializer
) -> DataFrame:
    """Return id pairs that connect all short lines (those with a non-null ``line``) within ``max_edits`` edits."""
    signatures = _probe_signatures("line", max_edits).alias("signatures")
    lines = persist(
        distinct_lines.filter("line IS NOT NULL").select(*LINE_ID, "line", signatures)
    )
    matched = lines.join(
        _probe_segment_index(
            lines, persist(_build_segment_index(lines, max_edits)), max_edits
        ),
        "handle",
    )
    counts = _char_histogram("line", (2 * max_edits + 1) * _COUNTERS_PER_GROUP).alias(
        "counts"
    )
    n_slots = ceil(length("line") / _CHARS_PER_POSITION).alias("room")
    candidates = persist(
        matched.select(struct(*LINE_ID).alias("id"), "line", "hits", counts, n_slots)
    )
    members = _assign_buckets(candidates, max_edits)
    tiles = _build_tiles(
        candidates, members, persist(_buckets_to_verify(members, block_lines))
    )
    return tiles.mapInArrow(partial(link_tiles, max_edits), LINKS)


def _find_lines_with_duplicates(
    distinct_lines: DataFrame, components: DataFrame
) -> DataFrame:
    """Return the lines with exact or near-duplicates, with the id of their cluster's representative as ``root``."""
    clusters = components.union(components.select("root", "root").distinct()).select(
        "node.*", "root"
    )
    lines = distinct_lines.join(clusters, list(LINE_ID), "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    return lines.select(
        *LINE_ID, "first", "salts", coalesce("root", struct(*LINE_ID)).alias("root")
    )


def _collect_removals(occurrences: DataFrame, duplicates: DataFrame) -> DataFrame:
    """Collect all but the first occurrence in each cluster into a ``removed`` array per ``document``."""
    lines = with_group_stats(
        duplicates, ["root"], {"kept": F.min("first")}, spread_by="handle"
    ).select(
        *LINE_ID,
        "kept",
        expr("first = kept").alias("exact"),
        explode(decode_salt_bitmask("salts")).alias("salt"),
    )
    joined = occurrences.join(lines, [*LINE_ID, "salt"])
    removal = expr(
        "struct(place.line_no, kept.doc_id AS kept_doc_id, kept.line_no AS kept_line_no, exact)"
    )
    document = struct("place.doc_id", "place.text_hash").alias("document")
    return (
        joined.filter("place != kept")
        .groupBy(document)
        .agg(sort_array(collect_set(removal)).alias("removed"))
    )


def _find_repeated_lines(
    documents: DataFrame,
    max_edits: int,
    min_near_chars: int,
    block_lines: int,
    edit_rate: float,
) -> DataFrame:
    """Return one row per ``document`` that has lines to remove, listing them in ``removed``."""
    if not 0 <= max_edits < min_near_chars:
        raise ValueError("max_edits must be at least 0 and below min_near_chars")
    if not 0 <= edit_rate < 0.5:
        raise ValueError("edit_rate must be at least 0 and below 0.5")
    lines = _explode_lines(documents)
    is_short = (col("length") >= min_near_chars) & (
        col("length") * float(edit_rate) < max_edits + 1
    )
    with shuffle_cleanup_scope(documents.sparkSession), ExitStack() as stack:

        def persist(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df))

        occurrences = persist(
            lines.withColumns(
                {"line": when(is_short, col("line")), "salt": compute_salt("place")}
            )
        )
        distinct_lines = persist(_distinct_lines(occurrences))
        long_links = [
            persist(links)
            for links in find_long_line_links(
                lines, distinct_lines, max_edits, min_near_chars, edit_rate
            )
        ]
        short_links = persist(
            _find_short_line_links(distinct_lines, max_edits, block_lines, persist)
        )
        components = connected_components(
            reduce(DataFrame.union, long_links, short_links)
        )
        return materialize(
            _collect_removals(
                occurrences,
                persist(_find_lines_with_duplicates(distinct_lines, components)),
            )
        )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return when(line_numbers.isNull(), text).otherwise(
        let(split(text, "\n"), join_remaining_lines)
    )


def deduplicate_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    block_lines: int = BLOCK_LINES,
    report_as: str = "removed_lines",
    edit_rate: float = EDIT_RATE,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and list them in the ``report_as`` column, keeping every input row.

    Texts are split on line feeds, and lines are compared after trimming whitespace. Identical lines are always linked.
    Lines of at least ``min_near_chars`` characters are also linked if their edit distance is at most
    ``max(max_edits, floor(edit_rate * length))``, where ``length`` is that of the longer line. There are no false
    negatives. In each cluster of linked lines, the first by ``doc_id`` and then position is kept. Each removed line is
    reported with its 0-based ``line_no``, the line kept for its cluster (``kept_doc_id``, ``kept_line_no``), and
    whether it is an ``exact`` duplicate of that line.

    Blank lines are always kept, and null and empty texts are unchanged. Lines and texts are never truncated. Null ids
    sort first, and ties on id are broken by a hash of the text. Rows with the same id and text are treated as one
    document and get the same result. Empty input produces empty output. An existing ``report_as`` column is
    overwritten. ``block_lines`` only controls the size of the verification tiles.
    """
    key_col = unique_column_name(documents, "losing_document")
    removed_col = unique_column_name(documents, "lost_lines")
    removals = _find_repeated_lines(
        documents, max_edits, min_near_chars, block_lines, edit_rate
    ).toDF(key_col, removed_col)
    joined = documents.join(removals, document_key() == col(key_col), "left")
    text = _remove_lines(col("text"), col(removed_col).line_no)
    return joined.withColumns(
        {"text": text, report_as: coalesce(removed_col, array())}
    ).drop(key_col, removed_col)


def drop_repeated_lines(
    documents: DataFrame,
    max_edits: int = MAX_EDITS,
    min_near_chars: int = MIN_NEAR_CHARS,
    edit_rate: float = EDIT_RATE,
) -> DataFrame:
    """Apply ``deduplicate_lines`` without the report column, dropping documents that become blank as a result."""
    report_col = unique_column_name(documents, "removed_lines")
    deduplicated = deduplicate_lines(
        documents, max_edits, min_near_chars, report_as=report_col, edit_rate=edit_rate
    )
    should_keep = (size(report_col) == 0) | (btrim("text", lit(WHITE_SPACE)) != "")
    return (
        with_pushdown_barrier(deduplicated, ["text"])
        .filter(should_keep)
        .drop(report_col)
    )
