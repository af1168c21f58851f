"""Edit-distance search index for short texts, based on the CGK embedding and bit-sampling LSH.

The embedding (Chakraborty, Goldenberg and Koucký, STOC 2016) is a random walk over a text: each step emits
the current letter, and a random bit that depends on the step and the letter decides whether to advance. Two
walks misaligned by an edit tend to resynchronize, so a small edit distance maps to a small Hamming distance. Hash
keys sample a few positions of the embedding. Using many walks with several keys each increases recall.

Each item is indexed by strided windows that extend almost to its end, up to 400 letters. Keys also include
the window's prefix, so the embedding is skipped at positions where no indexed window has the same prefix.
For partial matches, a second index has a short window at every offset.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from sirena.llm.arrays import MIX, code_points, iter_matching_pairs

PREFIX_LETTERS = 10

# The window stride grows by one per this many letters, capped at half the prefix length.
_LETTERS_PER_STRIDE = 32
_CHUNK_LETTERS = 400
_PARTIAL_MATCH_WINDOW = 20
_KEYS_PER_WALK = 12
# Four sampled one-byte symbols form a 32-bit key.
_SAMPLES_PER_KEY = 4
_EMBEDDING_BATCH_BYTES = 2**23
_SEED = 2016


def _window_length(letters: int) -> int:
    """Round a length down to three significant bits, so items of similar length share their walks."""
    shift = max(0, letters.bit_length() - 3)
    return letters >> shift << shift


def _window_starts(letters: int) -> range:
    last_start = letters - PREFIX_LETTERS
    return range(
        0,
        last_start + 1,
        min(PREFIX_LETTERS // 2, last_start // _LETTERS_PER_STRIDE + 1),
    )


def item_windows(letters: int) -> list[tuple[int, int]]:
    """Return ``(start, length)`` windows for matching a whole item. Long items use overlapping chunks."""
    return [
        (start, _window_length(min(_CHUNK_LETTERS, letters - start)))
        for start in _window_starts(letters)
    ]


def part_windows(letters: int) -> list[tuple[int, int]]:
    """Return ``(start, length)`` windows for matching any part of an item."""
    starts = range(letters - PREFIX_LETTERS + 1)
    return [
        (
            start,
            (
                _PARTIAL_MATCH_WINDOW
                if start + _PARTIAL_MATCH_WINDOW <= letters
                else PREFIX_LETTERS
            ),
        )
        for start in starts
    ]


def _prefix_hashes(symbols: np.ndarray, count: int) -> np.ndarray:
    """Hash the prefix at each of the first ``count`` positions, reading it as two overlapping 64-bit words."""
    first_words, last_words = (
        np.ndarray(count, "<u8", symbols, offset, (1,))
        for offset in (0, PREFIX_LETTERS - 8)
    )
    hashes = first_words * MIX
    hashes += last_words
    hashes *= MIX
    return hashes


class _HashTable:
    """Sorted 64-bit keys with a bitmap prefilter on their high bits that rejects most probes without a search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = values[order].astype(np.int32)
        filter_bits = min(24, len(keys).bit_length() + 6)
        self.shift = np.uint64(64 - filter_bits)
        self.present = np.zeros(1 << filter_bits, bool)
        self.present[keys >> self.shift] = True

    def lookup(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of matching probe indices and the values of the keys they match."""
        candidates = np.flatnonzero(
            self.present.take((probes >> self.shift).view(np.int64))
        )
        # Sort the probes for better cache locality during binary search.
        candidates = candidates[np.argsort(probes[candidates])]
        for probe_idx, key_idx in iter_matching_pairs(probes[candidates], self.keys):
            yield candidates[probe_idx], self.values[key_idx]


def embed_windows(
    symbols: np.ndarray, starts: np.ndarray, length: int, random_bits: np.ndarray
) -> np.ndarray:
    """Embed windows of ``length`` symbols into a (step, walk, window) array, zero-padded past each window's end.

    ``random_bits[step, walk, symbol]`` is 1 to advance; steps beyond the table wrap around. A walk advances every
    other step on average, so it runs for ``2 * length`` steps. ``symbols`` must extend that far past each start.
    """
    period, walks, alphabet_size = random_bits.shape
    positions = np.tile(starts, (walks, 1))
    ends = starts + length
    walk_offsets = np.arange(walks)[:, None] * alphabet_size
    embeddings = np.empty((2 * length, *positions.shape), np.uint8)
    for step, emitted in enumerate(embeddings):
        np.multiply(symbols.take(positions), positions < ends, out=emitted)
        positions += random_bits[step % period].take(emitted + walk_offsets)
    return embeddings


class WindowIndex:
    """LSH index over item windows. Each item must have at least ``PREFIX_LETTERS`` letters."""

    def __init__(
        self,
        items: Sequence[str],
        walks: int,
        window_fn: Callable[[int], list[tuple[int, int]]],
    ):
        rng = np.random.default_rng(_SEED)
        self.coins = rng.integers(0, 2, (1024, walks, 256), np.uint8)
        self.samples = rng.random((walks, _KEYS_PER_WALK, _SAMPLES_PER_KEY))
        windows = [
            (item_id, start, length)
            for item_id, item in enumerate(items)
            for start, length in window_fn(len(item))
        ]
        self.items, self.starts, lengths = np.array(windows).T
        self.longest = int(lengths.max())
        codepoints, offsets = code_points(list(items))
        symbols = self._symbols(codepoints)
        positions = offsets[self.items] + self.starts
        prefix_hashes = _prefix_hashes(symbols, len(codepoints))[positions]
        self.lengths_by_opening = _HashTable(
            *np.unique([prefix_hashes, lengths.astype(np.uint64)], axis=1)
        )
        keys, window_ids = [], []
        for batch_ids, batch_keys in self._keys(
            symbols, positions, lengths, prefix_hashes
        ):
            keys.append(batch_keys.ravel())
            window_ids.append(np.tile(batch_ids, len(batch_keys)))
        self.windows_by_key = _HashTable(
            np.concatenate(keys), np.concatenate(window_ids)
        )

    def _symbols(self, codepoints: np.ndarray) -> np.ndarray:
        """Truncate each code point to one byte and zero-pad the array. Byte collisions only add candidates."""
        return np.pad(codepoints.astype(np.uint8), (0, 2 * self.longest))

    def _keys(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        prefix_hashes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window indices and their LSH keys, shaped (table, window)."""
        walks = len(self.samples)
        table_ids = np.arange(walks * _KEYS_PER_WALK, dtype=np.uint64)[
            :, None
        ] << np.uint64(32)
        for length in np.unique(lengths).tolist():
            steps = (self.samples * 2 * length).astype(np.int64)
            window_ids = np.flatnonzero(lengths == length)
            batch_size = _EMBEDDING_BATCH_BYTES // (2 * length * walks) + 1
            for batch_ids in np.array_split(
                window_ids, range(batch_size, len(window_ids), batch_size)
            ):
                sampled = embed_windows(symbols, starts[batch_ids], length, self.coins)[
                    steps, np.arange(walks)[:, None, None]
                ]
                words = (
                    np.ascontiguousarray(sampled.swapaxes(2, 3))
                    .view("<u4")
                    .reshape(len(table_ids), -1)
                )
                yield batch_ids, (
                    (words | table_ids)
                    + (prefix_hashes[batch_ids] + np.uint64(length)) * MIX
                ) * MIX

    def collisions(
        self, codepoints: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of colliding windows as (item indices, offsets in the text, offsets in the item)."""
        symbols = self._symbols(codepoints)
        prefix_hashes = _prefix_hashes(symbols, len(codepoints))
        for starts, lengths in self.lengths_by_opening.lookup(prefix_hashes):
            for batch_ids, keys in self._keys(
                symbols, starts, lengths, prefix_hashes[starts]
            ):
                for probe_idx, window_ids in self.windows_by_key.lookup(keys.ravel()):
                    pairs = np.unique(
                        starts[batch_ids[probe_idx % len(batch_ids)]] * len(self.items)
                        + window_ids
                    )
                    text_offsets, window_ids = np.divmod(pairs, len(self.items))
                    yield self.items[window_ids], text_offsets, self.starts[window_ids]

    def candidates(self, codepoints: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield (item index, window start, implied item start) per collision. Both starts are offsets in the text."""
        for item_ids, text_offsets, item_offsets in self.collisions(codepoints):
            yield from zip(
                item_ids.tolist(),
                text_offsets.tolist(),
                (text_offsets - item_offsets).tolist(),
            )
