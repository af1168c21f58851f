"""Bit-parallel edit distance (Myers 1999, Hyyrö 2003) for verifying candidate matches.

Each column of the distance matrix is encoded as two bit vectors, ``vp`` and ``vn``, marking vertical deltas of +1 and -1.
Following the literature, ``hp`` and ``hn`` mark horizontal deltas, ``d0`` zero diagonal deltas, and ``eq`` matches.
"""

from bisect import bisect_left
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_COLUMN_BATCH_SIZE = 48
# At or above this limit, the band is wide enough that cheaper prefilters are worth running.
_WIDE_BAND_THRESHOLD = 256


class TextSpans(NamedTuple):
    """Texts stored as (start, length) spans of a shared character array."""

    characters: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def points(self, index: int) -> np.ndarray:
        """Return the code points of the text at ``index``."""
        return self.characters[self.starts[index] :][: self.lengths[index]].astype(
            "<u4"
        )


def _common_prefix_length(a: str, b: str) -> int:
    return bisect_left(
        range(1, min(len(a), len(b)) + 1),
        True,
        key=lambda length: a[:length] != b[:length],
    )


def within_distance(a: str, b: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between ``a`` and ``b`` is at most ``limit``.

    Only a band of ``2 * limit + 1`` diagonals is computed; it shifts down one row per column.
    """
    distance = abs(len(a) - len(b))
    if distance > limit:
        return False
    for _ in range(2):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    band_mask = (1 << 2 * limit + 1) - 1
    bottom_row_bit = 1 << 2 * limit
    final_diagonal = 1 << limit + len(a) - len(b)
    vn = (1 << limit) - 1
    vp = band_mask ^ vn
    # Maps each character to its match mask within the band and the column where that mask was last updated.
    match_masks: dict[str, tuple[int, int]] = {}

    def get_match_mask(character: str, column: int) -> int:
        mask, last_column = match_masks.get(character, (0, column))
        return mask >> column - last_column

    for column in range(-limit, len(b)):
        if column + limit < len(a):
            match_masks[a[column + limit]] = (
                get_match_mask(a[column + limit], column) | bottom_row_bit,
                column,
            )
        if column < 0:
            continue
        eq = get_match_mask(b[column], column)
        d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
        if not d0 & final_diagonal:
            distance += 1
            if distance > limit:
                return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def _passes_qgram_filter(a: np.ndarray, b: np.ndarray, limit: int) -> bool:
    """Return whether ``b`` contains enough of the q-grams of ``a``. Each edit affects at most ``q`` of them."""
    qgram_hashes, num_buckets = (a, b), min(2 * len(a), 2**16) + 1
    for q in range(1, 4):
        counts_a, counts_b = (
            np.bincount(hashes % num_buckets, minlength=num_buckets)
            for hashes in qgram_hashes
        )
        if np.maximum(counts_a - counts_b, 0).sum() > q * limit:
            return False
        qgram_hashes = [
            hashes[:-1] * np.uint32(0x9E3779B1) + text[q:]
            for hashes, text in zip(qgram_hashes, (a, b))
        ]
    return True


def _lanes_to_int(lanes: np.ndarray) -> int:
    return int.from_bytes(lanes.tobytes(), "little")


def _int_to_lanes(packed: int, lanes: int, lane_bytes: int) -> np.ndarray:
    return np.frombuffer(
        packed.to_bytes(lanes * lane_bytes, "little"), np.uint8
    ).reshape(lanes, lane_bytes)


def _filter_by_banded_distance(
    a: TextSpans, b: TextSpans, limits: np.ndarray, pairs: np.ndarray, lane_bytes: int
) -> np.ndarray:
    """Return the ``pairs`` that are within their limits. Bands are packed into one integer, one lane per pair.

    The top bit of each lane is reserved for the carry. A pair's lane is dropped once its result is known.
    """
    bits = np.arange(8 * lane_bytes)
    distances = a.lengths[pairs] - b.lengths[pairs]
    upper_width = (len(bits) - 2 - distances) // 2
    in_band, in_upper_band = np.broadcast_arrays(
        bits < bits[-1], bits < upper_width[:, None]
    )
    masks = [
        in_band,
        bits == (upper_width + distances)[:, None],
        in_band & ~in_upper_band,
        in_upper_band,
    ]
    state = np.packbits(masks, axis=2, bitorder="little")
    columns = np.arange(_COLUMN_BATCH_SIZE + len(bits) - 1)
    accepted = [pairs[:0]]
    counter_bits = np.arange(_COLUMN_BATCH_SIZE.bit_length())
    while len(pairs):
        # Rows before a text's start or past its end don't affect its distance, so their values don't matter.
        a_chars = a.characters.take(
            (a.starts[pairs] - upper_width)[:, None] + columns, mode="clip"
        )
        b_chars = b.characters.take(
            b.starts[pairs, None] + columns[:_COLUMN_BATCH_SIZE], mode="clip"
        )
        matches = np.packbits(
            sliding_window_view(a_chars, len(bits), axis=1) == b_chars[:, :, None],
            bitorder="little",
        )
        matches = matches.reshape(len(pairs), _COLUMN_BATCH_SIZE, lane_bytes)
        # Treat columns past the end as matching every row, so they add nothing to the distance.
        matches[columns[:_COLUMN_BATCH_SIZE] >= b.lengths[pairs, None]] = 0xFF
        (band_mask, final_diagonal, vp, vn), zero_cost_steps = (
            map(_lanes_to_int, state),
            0,
        )
        for eq in map(_lanes_to_int, matches.view(f"V{lane_bytes}")[:, :, 0].T):
            d0 = ((((eq & vp) + vp) ^ vp) | eq | vn) & band_mask
            zero_cost_steps += d0 & final_diagonal
            hp = vn | (d0 | vp) ^ band_mask
            d0_shifted = d0 >> 1 & band_mask
            vp, vn = d0 & vp | (d0_shifted | hp) ^ band_mask, d0_shifted & hp
        state[2:] = [
            _int_to_lanes(packed, len(pairs), lane_bytes) for packed in (vp, vn)
        ]
        counters = np.unpackbits(
            _int_to_lanes(zero_cost_steps, len(pairs) + 1, lane_bytes),
            bitorder="little",
        )
        counter_offsets = (
            np.arange(len(pairs)) * len(bits)
            + upper_width
            + a.lengths[pairs]
            - b.lengths[pairs]
        )
        distances += _COLUMN_BATCH_SIZE - (
            counters[counter_offsets[:, None] + counter_bits] << counter_bits
        ).sum(axis=1)
        columns += _COLUMN_BATCH_SIZE
        within_limit = distances <= limits[pairs]
        finished = columns[0] >= b.lengths[pairs]
        accepted.append(pairs[within_limit & finished])
        active = np.flatnonzero(within_limit & ~finished)
        pairs, distances, upper_width, state = (
            pairs[active],
            distances[active],
            upper_width[active],
            state.take(active, 1),
        )
    return np.concatenate(accepted)


def _filter_close_pairs(
    a: TextSpans, b: TextSpans, limits: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    pairs = pairs[(a.lengths - b.lengths <= limits)[pairs]]
    accepted = [pairs[:0]]
    if (is_wide := limits[pairs] >= _WIDE_BAND_THRESHOLD).any():
        candidates = pairs[is_wide][
            [
                _passes_qgram_filter(a.points(pair), b.points(pair), limits[pair])
                for pair in pairs[is_wide]
            ]
        ]
        accepted.append(_filter_close_pairs(a, b, limits // 16, candidates))
        pairs = np.append(pairs[~is_wide], np.setdiff1d(candidates, accepted[-1]))
    # Round lane widths up to a few distinct sizes so that many pairs can be batched together.
    min_bytes = np.maximum(2, (limits[pairs] + 9) // 8)
    granularity = 1 << np.log2(min_bytes).astype(np.int64) - 1
    lane_sizes = -(-min_bytes // granularity) * granularity
    accepted += [
        _filter_by_banded_distance(a, b, limits, pairs[lane_sizes == size], size)
        for size in np.unique(lane_sizes).tolist()
    ]
    return np.concatenate(accepted)


def pairs_within_distance(a: TextSpans, b: TextSpans, limits: np.ndarray) -> np.ndarray:
    """Vectorized ``within_distance``. Each text in ``a`` must be at least as long as its counterpart in ``b``.

    An alignment with ``limit`` edits spans at most ``limit + 1`` diagonals, so only a slightly wider band is computed.
    """
    within_limit = np.zeros(len(limits), bool)
    within_limit[_filter_close_pairs(a, b, limits, np.arange(len(limits)))] = True
    return within_limit


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    match_masks: dict[str, int] = {}
    for row, character in enumerate(pattern):
        match_masks[character] = match_masks.get(character, 0) | 1 << row
    full_mask = (1 << len(pattern)) - 1
    last_row_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = (distance, 0)
    for end, character in enumerate(text, 1):
        eq = match_masks.get(character, 0)
        d0 = (((eq & vp) + vp) ^ vp) | eq | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        distance += bool(hp & last_row_bit) - bool(hn & last_row_bit)
        if distance < best[0]:
            best = (distance, end)
        vp = (hn << 1 | ~(d0 | hp << 1)) & full_mask
        vn = d0 & hp << 1 & full_mask
    return best


def find_closest_substring(
    pattern: str, text: str, limit: int
) -> tuple[int, int, int] | None:
    """Return (distance, start, end) of the first best match of ``pattern`` in ``text``, or None if beyond ``limit``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    # Pigeonhole filter: each edit affects at most one chunk, so most texts are rejected without an alignment.
    if (
        sum(pattern[pos : pos + 5] not in text for pos in range(0, len(pattern), 5))
        > limit
    ):
        return None
    distance, end = _find_best_match_end(pattern, text)
    if distance > limit:
        return None
    _, length = _find_best_match_end(
        pattern[::-1], text[max(0, end - len(pattern) - distance) : end][::-1]
    )
    return distance, end - length, end


def prefix_distances(patterns: np.ndarray, texts: np.ndarray, limit: int) -> np.ndarray:
    """Return the distance from each pattern prefix to the closest prefix of its text, indexed by (length, pair).

    Each pair is a column of both arrays, and ``texts`` has ``limit`` more rows. Distances are capped at ``limit + 1``.
    """
    diagonals = np.arange(-limit, limit + 1)
    initial_band = np.where(diagonals < 0, limit + 1, diagonals).astype(
        np.min_scalar_type(len(texts) + 2)
    )
    band = np.repeat(initial_band[:, None], patterns.shape[1], axis=1)
    texts = np.pad(texts, ((limit, 0), (0, 0)))
    distances = [band.min(axis=0)]
    for row, pattern_chars in enumerate(patterns):
        prev_band = band
        band = band + (texts[row : row + len(band)] != pattern_chars)
        np.minimum(band[:-1], prev_band[1:] + 1, out=band[:-1])
        for prev_cell, cell in zip(band, band[1:]):
            np.minimum(cell, prev_cell + 1, out=cell)
        distances.append(band.min(axis=0))
    return np.minimum(distances, limit + 1)
