"""Task-local edit-distance similarity join against one band of long lines.

By the pigeonhole principle, a line within ``limit`` edits of another contains at least one of any ``limit + 1``
disjoint segments of that line unchanged. Lines are therefore split into more segments than that and only the rarest
are indexed, so a passage or phrase shared by many lines does not generate candidate pairs. Lines with too few rare
segments are split again into narrower segments.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sirena.llm.arrays import (
    MIX,
    iter_bounded_slices,
    code_points,
    decoded,
    iter_range_pairs,
    to_star_edges,
    text_bytes,
    iter_text_batches,
)
from sirena.llm.edit_distance import TextSpans, pairs_within_distance

# Fraction of each line that is indexed initially. The remainder can be arbitrarily common.
_INDEXED_SHARE = 0.8
_WIDEST, _NARROWEST_CUT_AGAIN = 16, 3
_FEW_LINES = 8
_IN_CACHE = 2**15
_PROBES_AT_ONCE = 2**20
_PAIRS_AT_ONCE = 4096
_CHARS_COMPARED_AT_ONCE = 2**22
_PAIRS_REMEMBERED = 2**20
# An index key stores the segment's position in the low bits and its hash in the high bits.
_POSITIONS = 2**24 - 1
_OTHER_MIX = np.uint64(0xC2B2AE3D27D4EB4F)


class LineBatch:
    """A batch of valid UTF-8 texts. ``letters`` is a lossy encoding of them with one byte per character."""

    def __init__(self, texts: pa.Array):
        self.texts = texts
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.is_ascii = pc.binary_length(texts).to_numpy() == self.lengths
        self.letters = np.zeros(self.lengths.sum() + 2 * _WIDEST, np.uint8)
        offset = 0
        for data, _ in map(text_bytes, iter_text_batches([texts])):
            last_bytes = data[np.append(data[1:] >> 6 != 2, True)]
            self.letters[offset : offset + len(last_bytes)] = last_bytes
            offset += len(last_bytes)

    def hashes(self, at: np.ndarray | slice, width: int) -> np.ndarray:
        """Hash the ``width`` bytes of ``letters`` starting at each offset in ``at``."""
        words = np.ndarray(len(self.letters) - 7, "<u8", self.letters, 0, (1,))
        if width <= 8:
            return (words[at] & np.uint64(256**width - 1)) * MIX
        return words[at] * MIX + words[width - 8 :][at] * _OTHER_MIX

    def spans(self, rows: np.ndarray) -> TextSpans:
        """Return the ``letters`` spans of ``rows``. Their edit distance is a lower bound on that of the texts."""
        return TextSpans(self.letters, self.starts[rows], self.lengths[rows])

    def exact_spans(self, rows: np.ndarray) -> TextSpans:
        """Return the code point spans of ``rows``."""
        unique_rows, inverse = np.unique(rows, return_inverse=True)
        points, offsets = code_points(decoded(self.texts.take(unique_rows)))
        return TextSpans(points, offsets[inverse], self.lengths[rows])


def _keys(hashes: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return hashes & ~np.uint64(_POSITIONS) | positions.clip(0, _POSITIONS).astype(
        np.uint64
    )


def _slots(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _enumerate_group_members(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each member's group id and its index within the group."""
    group_ids = np.repeat(np.arange(len(sizes)), sizes)
    return group_ids, np.arange(len(group_ids)) - (np.cumsum(sizes) - sizes)[group_ids]


def _rarest_segments(
    lines: LineBatch, rows: np.ndarray, n_required: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted positions of each row's ``n_required`` rarest segments and their estimated repeats per row."""
    n_segments = lines.lengths[rows] // width
    bits = int(n_segments.sum()).bit_length() + 1
    chunks = list(iter_bounded_slices(np.cumsum(n_segments), _IN_CACHE))

    def hash_segments(chunk: slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row_idx, segment_idx = _enumerate_group_members(n_segments[chunk])
        return (
            row_idx,
            segment_idx,
            _slots(
                lines.hashes(
                    lines.starts[rows[chunk]][row_idx] + segment_idx * width, width
                ),
                bits,
            ),
        )

    counts = np.zeros(1 << bits, np.int32)
    positions = []
    repeat_counts = []
    for _, _, slots in map(hash_segments, chunks):
        np.add.at(counts, slots, np.int32(1))
    for chunk, (row_idx, segment_idx, slots) in zip(chunks, map(hash_segments, chunks)):
        collisions = counts[slots] - 1
        selected = np.sort(
            np.argsort(row_idx << 32 | collisions, kind="stable")[
                segment_idx < n_required[chunk][row_idx]
            ]
        )
        positions.append((segment_idx[selected] * width).astype(np.int32))
        repeat_counts.append(np.bincount(row_idx[selected], collisions[selected]))
    return np.concatenate(positions), np.concatenate(repeat_counts)


class _Probes(NamedTuple):
    """Substring hashes to look up, sorted by row, each with the first and last position it covers."""

    rows: np.ndarray
    hashes: np.ndarray
    firsts: np.ndarray
    lasts: np.ndarray


def _merge_repeated_probes(
    rows: np.ndarray,
    hashes: np.ndarray,
    positions: np.ndarray,
    repetitive_idx: np.ndarray,
) -> _Probes:
    """Build probes, merging those in ``repetitive_idx`` into one position range per row and hash."""
    if not len(repetitive_idx):
        return _Probes(rows, hashes, positions, positions)
    encoded = pa.array(
        hashes[repetitive_idx] + rows[repetitive_idx].astype(np.uint64)
    ).dictionary_encode()
    first_idx = np.full(len(encoded.dictionary), len(rows))
    last_idx = np.zeros(len(encoded.dictionary), np.int64)
    np.minimum.at(first_idx, encoded.indices.to_numpy(), repetitive_idx)
    np.maximum.at(last_idx, encoded.indices.to_numpy(), repetitive_idx)
    keep_mask = np.ones(len(rows), bool)
    last_positions = positions.copy()
    keep_mask[repetitive_idx], keep_mask[first_idx], last_positions[first_idx] = (
        False,
        True,
        positions[last_idx],
    )
    return _Probes(
        *(values[keep_mask] for values in (rows, hashes, positions, last_positions))
    )


class _BloomFilter:
    """Single-hash Bloom filter for about ``size`` entries. Rejects nearly all non-members with one memory read."""

    def __init__(self, size: int):
        self.bits = int(size).bit_length() + 5
        self.bytes = np.zeros(1 << self.bits - 3, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        """Add hashes to the filter."""
        slots = _slots(hashes, self.bits)
        np.bitwise_or.at(self.bytes, slots >> 3, (1 << (slots & 7)).astype(np.uint8))

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the hashes that may be in the filter."""
        slots = _slots(hashes, self.bits)
        return np.flatnonzero(
            (self.bytes.take(slots >> 3) >> (slots.astype(np.uint8) & 7) & 1).view(bool)
        )


class _SegmentIndex:
    """Inverted index of each row's rarest segments, keyed by hash and position.

    Rows with frequent segments are delegated to a ``narrower`` index if half-width segments are more selective.
    """

    def __init__(
        self, lines: LineBatch, rows: np.ndarray, limits: np.ndarray, width: int
    ):
        n_required = limits[rows] + 1
        is_delegated = np.zeros(len(rows), bool)
        positions, repeat_counts = _rarest_segments(lines, rows, n_required, width)
        is_frequent = repeat_counts > _FEW_LINES * n_required
        if is_frequent.any() and width // 2 >= _NARROWEST_CUT_AGAIN:
            _, narrower_counts = _rarest_segments(
                lines, rows[is_frequent], n_required[is_frequent], width // 2
            )
            is_delegated[is_frequent] = narrower_counts < repeat_counts[is_frequent]
        self.narrower = (
            _SegmentIndex(lines, rows[is_delegated], limits, width // 2)
            if is_delegated.any()
            else None
        )
        self.width = width
        self.sieve = _BloomFilter(len(positions))
        parts = []
        for chunk in iter_bounded_slices(np.cumsum(n_required), _IN_CACHE):
            row_idx, ranks = _enumerate_group_members(n_required[chunk])
            chunk_positions, positions = np.split(positions, [len(row_idx)])
            hashes = lines.hashes(
                lines.starts[rows[chunk]][row_idx] + chunk_positions, width
            )
            self.sieve.add(hashes)
            entries = np.stack(
                [rows[chunk][row_idx], chunk_positions, ranks], 1, dtype=np.int32
            )
            keep_mask = ~is_delegated[chunk][row_idx]
            parts.append(
                (
                    _keys(hashes, chunk_positions)[keep_mask],
                    entries.compress(keep_mask, axis=0),
                    hashes[~keep_mask],
                )
            )
        keys, entries, delegated_hashes = map(np.concatenate, zip(*parts))
        parts.clear()
        # A line can match a row in the narrower index only if it contains one of these segments.
        self.leads = np.unique(delegated_hashes)
        self.lead_sieve = _BloomFilter(len(self.leads))
        self.lead_sieve.add(self.leads)
        self.rows, self.positions, self.ranks = entries.take(np.argsort(keys), axis=0).T
        keys.sort()
        self.keys = keys
        self.directory_bits = max(1, len(keys).bit_length())
        self.directory = np.zeros((1 << self.directory_bits) + 1, np.int32)
        np.add.at(self.directory[1:], _slots(keys, self.directory_bits), np.int32(1))
        np.cumsum(self.directory, out=self.directory)

    def probes(self, lines: LineBatch, rows: np.ndarray) -> _Probes:
        """Return probes for the substrings of ``rows`` that pass the Bloom filter. ``rows`` must be ascending."""
        parts = []
        is_contiguous = rows[-1] - rows[0] + 1 == len(rows)
        for chunk_rows in map(
            rows.__getitem__,
            iter_bounded_slices(np.cumsum(lines.lengths[rows]), _IN_CACHE),
        ):
            if is_contiguous:
                at = slice(
                    lines.starts[chunk_rows[0]],
                    lines.starts[chunk_rows[-1]] + lines.lengths[chunk_rows[-1]],
                )
            else:
                row_idx, char_idx = _enumerate_group_members(lines.lengths[chunk_rows])
                at = lines.starts[chunk_rows][row_idx] + char_idx
            hits = self.sieve.passing(hashes := lines.hashes(at, self.width))
            parts.append((at.start + hits if is_contiguous else at[hits], hashes[hits]))
        offsets, hashes = map(np.concatenate, zip(*parts))
        counts = np.diff(offsets.searchsorted(lines.starts[rows]), append=len(offsets))
        # Without merging, a line that repeats one word would match every segment of a similar line at every position.
        probe_rows = np.repeat(rows, counts)
        is_repetitive = np.repeat(counts > lines.lengths[rows] // 6 + 16, counts)
        return _merge_repeated_probes(
            probe_rows,
            hashes,
            offsets - lines.starts[probe_rows],
            np.flatnonzero(is_repetitive),
        )

    def leading_on(self, probes: _Probes) -> np.ndarray:
        """Return the distinct probe rows that must also be looked up in the narrower index."""
        hits = self.lead_sieve.passing(probes.hashes)
        rows = probes.rows[hits[_isin_sorted(probes.hashes[hits], self.leads)]]
        return rows[np.diff(rows, prepend=-1) > 0]

    def _search(
        self, keys: np.ndarray, before: np.ufunc, starts: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first entry where ``before(entry, key)`` is false."""
        result, pending = starts.copy(), np.arange(len(keys))
        while len(active := np.flatnonzero(starts < stops)):
            pending, keys, starts, stops = (
                values[active] for values in (pending, keys, starts, stops)
            )
            is_before = before(self.keys.take(midpoints := (starts + stops) >> 1), keys)
            starts, stops = np.where(is_before, midpoints + 1, starts), np.where(
                is_before, stops, midpoints
            )
            result[pending] = starts
        return result

    def matches(
        self, hashes: np.ndarray, min_positions: np.ndarray, max_positions: np.ndarray
    ) -> np.ndarray:
        """Return the indices of probes with entries within their position bounds, and those entries' starts and stops."""
        slots = _slots(hashes, self.directory_bits)
        starts = self.directory.take(slots)
        stops = self.directory[1:].take(slots)
        starts = self._search(_keys(hashes, min_positions), np.less, starts, stops)
        stops = self._search(_keys(hashes, max_positions), np.less_equal, starts, stops)
        matched = np.flatnonzero(starts < stops)
        return np.stack([matched, starts[matched], stops[matched]])


class BandJoin:
    """Joins lines to band lines of equal or greater length that are within the band line's edit-distance limit.

    Lines already in the same connected component are not compared, so a cluster of near-duplicates costs about one
    edge per line.
    """

    def __init__(self, lines: LineBatch, limits: np.ndarray):
        self.lines = lines
        self.limits = limits
        self.parents = np.arange(len(limits))
        width = int(_INDEXED_SHARE * (lines.lengths / limits).min())
        width = max(1, min(width, _WIDEST, int((lines.lengths // (limits + 1)).min())))
        self.pairs_at_once = int(
            np.clip(_CHARS_COMPARED_AT_ONCE // lines.lengths.mean(), 1, _PAIRS_AT_ONCE)
        )
        self.index = _SegmentIndex(lines, np.arange(len(limits)), limits, width)

    def connect(self, probe_lines: LineBatch, max_limits: np.ndarray) -> np.ndarray:
        """Join ``probe_lines`` to the band. Passing the band's own lines performs a self-join.

        ``max_limits`` is the largest edit-distance limit that can apply to each probe line. Returns the probe rows
        connected to the band and, for each, a band row in the same component.
        """
        size = len(self.limits)
        nodes = np.arange(len(probe_lines.lengths)) + (
            node_offset := 0 if probe_lines is self.lines else size
        )
        self.parents = np.append(self.parents[:size], nodes[nodes >= size])
        pending = np.empty((2, 0), np.int64)
        for chunk in iter_bounded_slices(
            np.cumsum(probe_lines.lengths), _PROBES_AT_ONCE
        ):
            for pairs in _deduplicate_candidates(
                self._candidates(
                    probe_lines,
                    np.arange(chunk.start, chunk.stop),
                    max_limits,
                    node_offset,
                )
            ):
                pending = np.append(pending, pairs, axis=1)
                while pending.shape[1] >= self.pairs_at_once:
                    batch, pending = np.split(pending, [self.pairs_at_once], axis=1)
                    self._compare(probe_lines, batch, node_offset)
        self._compare(probe_lines, pending, node_offset)
        roots = self._classes(nodes)
        return np.stack([nodes - node_offset, roots])[:, roots < size]

    def own_links(self) -> np.ndarray:
        """Return an edge from each non-root band row to the current root (lowest row) of its component."""
        roots = self._classes(rows := np.arange(len(self.limits)))
        return np.stack([rows, roots])[:, rows != roots]

    def _classes(self, nodes: np.ndarray) -> np.ndarray:
        roots = self.parents[nodes]
        while (roots != (ancestors := self.parents[roots])).any():
            self.parents[nodes] = roots = ancestors
        return roots

    def _candidates(
        self,
        probe_lines: LineBatch,
        rows: np.ndarray,
        max_limits: np.ndarray,
        node_offset: int,
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs that share a segment.

        In a true match, some shared segment i has at most i edits before it and ``limit - i`` after it.
        """
        index = self.index
        while len(rows):
            rows, hashes, firsts, lasts = probes = index.probes(probe_lines, rows)
            matched, starts, stops = index.matches(
                hashes, firsts - max_limits[rows] // 2, lasts + max_limits[rows]
            )
            non_self = np.flatnonzero(
                (stops - starts > 1)
                | (index.rows[starts] != rows[matched] + node_offset)
            )
            matched = matched[non_self]
            starts = starts[non_self]
            stops = stops[non_self]
            rows = rows[matched]
            firsts = firsts[matched]
            lasts = lasts[matched]
            for probe, entry in self._unconnected(
                index, rows + node_offset, starts, stops
            ):
                left = rows[probe]
                right = index.rows[entry]
                edits_before = index.ranks[entry]
                position = index.positions[entry]
                length_diff = self.lines.lengths[right] - probe_lines.lengths[left]
                edits_after = self.limits[right] - edits_before
                min_shift = np.maximum(
                    np.maximum(-edits_before, length_diff - edits_after),
                    position - lasts[probe],
                )
                max_shift = np.minimum(
                    np.minimum(edits_before, length_diff + edits_after),
                    position - firsts[probe],
                )
                yield np.stack([left, right]).compress(
                    (length_diff >= 0) & (min_shift <= max_shift), axis=1
                )
            index, rows = index.narrower, index.leading_on(probes)

    def _unconnected(
        self,
        index: _SegmentIndex,
        nodes: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each probe paired with the entries in its range that belong to a different component.

        Ranges are scanned in exponentially growing steps. Runs of consecutive entries that are already connected to
        the probe are skipped as a whole.
        """
        probes, step = np.arange(len(nodes)), _FEW_LINES
        while len(probes):
            ends = np.minimum(starts + step, stops)
            entries = _union_ranges(starts, ends)
            is_boundary = (np.diff(self._classes(index.rows[entries])) != 0) | (
                np.diff(entries) > 1
            )
            run_firsts = entries[np.append(True, is_boundary)]
            run_lasts = entries[np.append(is_boundary, True)]
            for probe_idx, run_idx in iter_range_pairs(
                run_lasts.searchsorted(starts), run_firsts.searchsorted(ends)
            ):
                is_unconnected = self._classes(
                    nodes[probes[probe_idx]]
                ) != self._classes(index.rows[run_firsts[run_idx]])
                probe_idx = probe_idx[is_unconnected]
                run_idx = run_idx[is_unconnected]
                ranges = np.maximum(run_firsts[run_idx], starts[probe_idx]), np.minimum(
                    run_lasts[run_idx] + 1, ends[probe_idx]
                )
                for range_idx, entry in iter_range_pairs(*ranges):
                    yield probes[probe_idx[range_idx]], entry
            has_more = ends < stops
            probes = probes[has_more]
            starts = ends[has_more]
            stops = stops[has_more]
            step = step * _FEW_LINES

    def _compare(
        self, probe_lines: LineBatch, pairs: np.ndarray, node_offset: int
    ) -> None:
        """Verify candidate pairs and merge the components of those within the edit-distance limit."""
        pair_offsets = np.array([[node_offset], [0]])
        pairs = pairs[:, np.not_equal(*self._classes(pairs + pair_offsets))]
        left, right = pairs
        is_match = pairs_within_distance(
            self.lines.spans(right), probe_lines.spans(left), self.limits[right]
        )
        recheck_idx = np.flatnonzero(
            is_match & ~(self.lines.is_ascii[right] & probe_lines.is_ascii[left])
        )
        left, right = pairs[:, recheck_idx]
        exact_spans = self.lines.exact_spans(right), probe_lines.exact_spans(left)
        is_match[recheck_idx] = pairs_within_distance(*exact_spans, self.limits[right])
        nodes, roots = to_star_edges(self._classes(pairs[:, is_match] + pair_offsets))
        self.parents[nodes] = roots


def _deduplicate_candidates(candidates: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Drop most duplicate pairs. Each batch is in hash order, so a cluster's first pairs connect most of it."""
    seen = np.empty(0, np.uint64)
    for pairs in candidates:
        pair_hashes, first_idx = np.unique(
            (pairs[0] << 32 | pairs[1]).view(np.uint64) * MIX, return_index=True
        )
        is_new = ~_isin_sorted(pair_hashes, seen)
        seen = np.sort(
            np.append(seen[:_PAIRS_REMEMBERED], pair_hashes[is_new]), kind="stable"
        )
        yield pairs[:, first_idx[is_new]]


def _union_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return the integers in the union of the ranges, in ascending order."""
    starts, stops = np.sort(starts), np.sort(stops)
    starts[1:] = np.maximum(starts[1:], stops[:-1])
    range_idx, offsets = _enumerate_group_members(stops - starts)
    return starts[range_idx] + offsets
