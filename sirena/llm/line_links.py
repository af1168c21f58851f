"""Task-local verification of near-duplicate candidates among lines that share a segment.

Most tiles contain only a few lines, which are compared pairwise. Large tiles, such as a template filled in thousands
of times, are first split recursively on the segments where their lines differ. Lines that are already connected are
never compared, so each task returns a spanning forest rather than all matching pairs.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from sirena.llm.arrays import decoded, iter_range_pairs, text_bytes
from sirena.llm.edit_distance import within_distance

# Up to this many lines, comparing character histograms is cheaper than splitting the bucket further.
_FEW_LINES = 32
_AT_ONCE = 1024
_LOW_BITS = np.uint64(0x5555555555555555)

# (row index in the batch, whether the line is in this bucket via its own segment, text minus the bucket's shared parts)
_BucketMember = tuple[int, bool, str]


def segment_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return a (length difference, segment number, shift) tuple for each probe against an equal-length or shorter line.

    In any match, some segment i has at most i edits before it and ``max_edits - i`` after it, which bounds its shift
    from both sides. The first ``max_edits + 1`` probes are the line's own segments.
    """
    probes = [
        (length_diff, segment, shift)
        for length_diff in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]
    return sorted(probes, key=lambda probe: (probe[0], abs(probe[2])))


def _split_bucket(
    members: list[_BucketMember], max_edits: int
) -> list[list[_BucketMember]] | None:
    """Split a bucket without losing near-duplicate pairs, or return None if splitting would not save comparisons."""
    prefix_len = len(commonprefix([text for _, _, text in members]))
    suffix_len = len(commonprefix([text[prefix_len:][::-1] for _, _, text in members]))
    length = (
        next(len(text) for _, indexed, text in members if indexed)
        - prefix_len
        - suffix_len
    )
    if length <= max_edits:
        return None
    probes_by_length = defaultdict(list)
    buckets = defaultdict(list)
    for length_diff, segment, shift in segment_probes(max_edits):
        start, end = (
            length * i // (max_edits + 1) + shift for i in (segment, segment + 1)
        )
        probes_by_length[length + length_diff].append((segment, start, end, not shift))
    for row, indexed, text in members:
        infix = text[prefix_len : len(text) - suffix_len]
        for segment, start, end, is_unshifted in probes_by_length[len(infix)]:
            buckets[segment, infix[start:end]].append(
                (row, indexed and is_unshifted, infix[:start] + infix[end:])
            )
    sub_buckets = [
        bucket
        for bucket in buckets.values()
        if len(bucket) > 1 and any(indexed for _, indexed, _ in bucket)
    ]
    # A sub-bucket may still contain every line. That is progress, since a shared third of each text has been removed.
    return (
        sub_buckets
        if sum(len(bucket) ** 2 for bucket in sub_buckets) < 1.25 * len(members) ** 2
        else None
    )


class _TileBatch:
    """The lines in a batch of tiles, with a union-find structure tracking which distinct texts are connected."""

    def __init__(self, tiles: pa.ListArray, max_edits: int):
        self.max_edits = max_edits
        self.edges = tiles.offsets.to_numpy() - tiles.offsets[0].as_py()
        self.places, lines, counts, indexed = map(
            tiles.flatten().field, ("place", "line", "counts", "indexed")
        )
        self.indexed = indexed.to_numpy(zero_copy_only=False)
        encoded = lines.dictionary_encode()
        self.text_of = encoded.indices.to_numpy()
        self.texts = decoded(encoded.dictionary)
        # Pack the low two bits of up to 32 character counts so that a single XOR compares them all.
        low_bits = text_bytes(counts)[0].reshape(len(lines), -1)[:, :32] & 3
        self.sketches = sum(
            column.astype(np.uint64) << np.uint64(2 * n)
            for n, column in enumerate(low_bits.T)
        )
        self.parents = np.arange(len(self.texts))
        self.links = []

    def _classes(self, rows: np.ndarray) -> np.ndarray:
        roots = self.parents[text_ids := self.text_of[rows]]
        while (roots != (ancestors := self.parents[roots])).any():
            self.parents[roots] = self.parents[ancestors]
            roots = self.parents[roots]
        self.parents[text_ids] = roots
        return roots

    def _root(self, text: int) -> int:
        while (parent := self.parents.item(text)) != text:
            self.parents[text] = self.parents.item(parent)
            text = self.parents.item(text)
        return text

    def _compare(self, left: np.ndarray, right: np.ndarray) -> None:
        diff_bits = self.sketches[left] ^ self.sketches[right]
        is_candidate = (
            np.bitwise_count((diff_bits | diff_bits >> np.uint64(1)) & _LOW_BITS)
            <= 2 * self.max_edits
        )
        pairs = np.stack([left[is_candidate], right[is_candidate]], axis=1)
        for chunk in np.array_split(pairs, len(pairs) // _AT_ONCE + 1):
            unconnected_pairs = chunk[
                self._classes(chunk[:, 0]) != self._classes(chunk[:, 1])
            ]
            for rows, (a, b) in zip(
                unconnected_pairs.tolist(), self.text_of[unconnected_pairs].tolist()
            ):
                roots = self._root(a), self._root(b)
                if roots[0] != roots[1] and within_distance(
                    self.texts[a], self.texts[b], self.max_edits
                ):
                    self.parents[max(roots)] = min(roots)
                    self.links.append(rows)

    def _compare_within(self, rows: np.ndarray, bucket_ids: np.ndarray) -> None:
        """Compare each row with the indexed rows in its bucket that belong to a different cluster."""
        start_keys = bucket_ids.astype(np.int64) * len(self.texts)
        keys = start_keys + self._classes(rows)
        order = np.argsort(keys[self.indexed[rows]])
        indexed_rows = rows[self.indexed[rows]][order]
        indexed_keys = keys[self.indexed[rows]][order]
        # Indexed rows only probe lower keys, so that a pair of them is not compared twice.
        end_keys = np.where(self.indexed[rows], keys + 1, start_keys + len(self.texts))
        for bounds in ((start_keys, keys), (keys + 1, end_keys)):
            for probe_idx, entry_idx in iter_range_pairs(
                *(np.searchsorted(indexed_keys, bound) for bound in bounds)
            ):
                self._compare(rows[probe_idx], indexed_rows[entry_idx])

    def _open_buckets(self, tile: int) -> Iterator[list[int]]:
        """Recursively split a large tile and yield the rows of each bucket, skipping those found to be connected."""
        rows = range(self.edges[tile], self.edges[tile + 1])
        pending = [
            [
                (row, self.indexed.item(row), self.texts[self.text_of.item(row)])
                for row in rows
            ]
        ]
        while pending:
            members, sub_buckets = pending.pop(), None
            if len(members) > _FEW_LINES:
                # Comparing adjacent lines in sorted order is often enough to connect the whole bucket.
                sorted_rows = np.array(
                    [row for row, _, _ in sorted(members, key=lambda member: member[2])]
                )
                self._compare(sorted_rows[:-1], sorted_rows[1:])
                sub_buckets = (
                    _split_bucket(members, self.max_edits)
                    if np.ptp(self._classes(sorted_rows))
                    else []
                )
            if sub_buckets is None:
                yield [row for row, _, _ in members]
            else:
                pending += sub_buckets

    def spanning_links(self) -> pa.RecordBatch:
        """Return a spanning forest of the near-duplicate lines, as pairs of ``place`` values in ``a`` and ``b``."""
        sizes = np.diff(self.edges)
        tile_ids = np.repeat(np.arange(len(sizes)), sizes)
        small_tile_rows = np.flatnonzero(sizes[tile_ids] <= _FEW_LINES)
        self._compare_within(small_tile_rows, tile_ids[small_tile_rows])
        large_tile_buckets = chain.from_iterable(
            map(self._open_buckets, np.flatnonzero(sizes > _FEW_LINES))
        )
        for buckets in batched(large_tile_buckets, _AT_ONCE):
            self._compare_within(
                np.concatenate(buckets),
                np.repeat(np.arange(len(buckets)), list(map(len, buckets))),
            )
        endpoints = np.array(self.links, np.int64).reshape(-1, 2).T
        return pa.record_batch(
            [self.places.take(rows) for rows in endpoints], ["a", "b"]
        )


def link_tiles(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the links within each tile, given as a ``lines`` array of (place, line, counts, indexed) structs."""
    for batch in filter(len, batches):
        yield _TileBatch(batch["lines"], max_edits).spanning_links()
