"""Detect full or partial benchmark leaks in documents, using exact and fuzzy matching.

Text is normalized to lowercase letters and digits, so whitespace, punctuation and markup symbols don't affect matching.
Sliding windows at every position of a document are looked up in a CGK index of the benchmark, and each
candidate is verified by exact edit distance. There are no false positives, and verbatim items are always found.
The number of random walks is increased until items with the maximum allowed edits reach the target recall.
Partial matches work the same way, using a second index of shorter windows that start at every letter of an item.

The corpus is never shuffled. The benchmark is broadcast in bounded-size blocks, with one corpus pass per block.
"""

import logging
import random
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, concat

from sirena.llm.arrays import code_points, iter_text_batches
from sirena.llm.cgk import PREFIX_LETTERS, WindowIndex, item_windows, part_windows
from sirena.llm.documents import share, to_valid_utf8
from sirena.llm.edit_distance import find_closest_substring, prefix_distances
from sirena.operators.columns import unique_column_name
from sirena.storage import materialize

log = logging.getLogger(__name__)

_WALK_COUNT_CANDIDATES = (4, 8, 12, 16, 24, 32, 48, 64)
# Sample size for estimating recall. Fewer items are sampled if their total length exceeds the letter budget.
_CALIBRATION_TRIALS = 400
_CALIBRATION_LETTERS = 1_000_000
# Long items have more index keys, so each run of this many letters counts as an extra entry in the block.
_LETTERS_PER_ENTRY = 64
_LEAKS_SCHEMA = "array<struct<item_id: long, distance: long, start: long, end: long>>"
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct([(name, pa.int64()) for name in ("item_id", "distance", "start", "end")])
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds, target recall and block size for leak detection.

    An item has leaked if a passage is within ``edit_rate * length`` edits of the full item, regardless of its length,
    or matches any ``part_letters`` consecutive letters of it at the same rate. Forty letters are about eight words.
    Items shorter than ``min_letters``, such as "yes", are too short to indicate a leak and are skipped. A benchmark
    block holds at most ``block_items`` items, fewer if they are long; its index takes about 50 kB per item.
    """

    edit_rate: float = 0.1
    min_letters: int = 20
    target_recall: float = 0.95
    block_items: int = 4000
    part_letters: int = 40

    def allowed_edits(self, letters: int) -> int:
        """Return the maximum edit distance that counts as a leak for an item of this length."""
        return int(self.edit_rate * letters)


def _normalize_code_points(points: np.ndarray) -> np.ndarray:
    """Case-fold alphanumeric code points and map all others to zero."""
    alphabet = [
        *range(128),
        *np.flatnonzero(np.bincount(points[points > 127])).tolist(),
    ]
    lookup = np.zeros(alphabet[-1] + 1, "<u4")
    lookup[alphabet] = [
        ord(chr(point).casefold()[0]) if chr(point).isalnum() else 0
        for point in alphabet
    ]
    return lookup.take(points)


def _decode_code_points(points: np.ndarray) -> str:
    return points.tobytes().decode("utf-32-le")


def normalize_text(text: str) -> str:
    """Normalize text for matching by case-folding it and removing non-alphanumeric characters."""
    normalized = _normalize_code_points(code_points([text])[0])
    return _decode_code_points(normalized[normalized > 0])


def _candidate_regions(starts: set[int], length: int, margin: int) -> list[list[int]]:
    """Return merged intervals that cover an item starting within ``margin`` of any of ``starts``."""
    regions = []
    for start in sorted(starts):
        if not regions or start - margin > regions[-1][1]:
            regions.append([start - margin, 0])
        regions[-1][1] = start + length + margin
    return regions


def _read(
    letters: np.ndarray,
    positions: np.ndarray,
    offsets: np.ndarray,
    text_ids: np.ndarray,
    fill: int,
) -> np.ndarray:
    """Gather the letters at ``positions``, one column per entry of ``text_ids``, using ``fill`` outside that text."""
    return np.where(
        (positions >= offsets[text_ids]) & (positions < offsets[text_ids + 1]),
        letters.take(positions, mode="clip"),
        fill,
    )


class LeakFinder:
    """Searches texts for one block of benchmark items, given as (id, normalized text) pairs."""

    def __init__(
        self,
        items: Sequence[tuple[int | None, str]],
        config: LeakSearchConfig,
        walks: int,
    ):
        self.items = items
        self.search = config
        self.walks = walks
        patterns = [letters for _, letters in items]
        self.index = WindowIndex(patterns, walks, item_windows)
        self.part_index = WindowIndex(patterns, walks, part_windows)
        self.letters, self.bounds = code_points(patterns)

    @classmethod
    def calibrated(
        cls, items: Sequence[tuple[int | None, str]], config: LeakSearchConfig
    ) -> "LeakFinder":
        """Build the finder with the fewest walks that reaches the target recall on maximally edited items.

        The target must be met for random edits, edits clustered at the start, and edited substrings.
        """
        rng = random.Random(0)
        sample = rng.choices(range(len(items)), k=_CALIBRATION_TRIALS)
        del sample[
            1
            + bisect(
                list(accumulate(len(items[item][1]) for item in sample)),
                _CALIBRATION_LETTERS,
            ) :
        ]
        originals = [items[item][1] for item in sample]
        edited_batches = [
            code_points(
                [
                    edit_fn(text, config.allowed_edits(len(text)), rng)
                    for text in originals
                ]
            )
            for edit_fn in (_apply_random_edits, _apply_prefix_edits)
        ]
        long_items = [
            item for item in sample if len(items[item][1]) > config.part_letters
        ]
        substrings = code_points(
            [
                _sample_edited_substring(items[item][1], config, rng)
                for item in long_items
            ]
        )
        for walks in _WALK_COUNT_CANDIDATES:
            finder = cls(items, config, walks)
            recall = min(
                len(finder._suspects(*batch).keys() & enumerate(sample))
                for batch in edited_batches
            ) / len(sample)
            if long_items:
                recall = min(
                    recall,
                    len(finder._parts(*substrings).keys() & enumerate(long_items))
                    / len(long_items),
                )
            if recall >= config.target_recall:
                return finder
        log.warning(
            "Only %.0f%% of the most edited items are found; allow fewer edits",
            100 * recall,
        )
        return finder

    def _suspects(
        self, letters: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[int]]:
        """Map each colliding (text, item) pair to the item's candidate start positions in ``letters``."""
        candidates = defaultdict(set)
        for item, window_start, item_start in self.index.candidates(letters):
            candidates[int(offsets.searchsorted(window_start, "right")) - 1, item].add(
                item_start
            )
        return candidates

    def _parts(
        self, letters: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], set[tuple[int, int, int]]]:
        """Map each (text, item) pair to its partial matches: (distance, start in ``letters``, start in the item)."""
        size = self.search.part_letters
        partial_matches = defaultdict(set)
        limit = self.search.allowed_edits(size)
        shifts = np.arange(size + 1)[:, None]
        forward_steps = np.arange(size + limit)[:, None]
        for items, text_pos, item_pos in self.part_index.collisions(letters):
            text_ids = offsets.searchsorted(text_pos, "right") - 1
            # Align backward and forward from each collision to verify all substrings around it at once.
            backward, forward = (
                prefix_distances(
                    _read(
                        self.letters,
                        self.bounds[items] + item_pos + steps[:size],
                        self.bounds,
                        items,
                        0,
                    ),
                    _read(letters, text_pos + steps, offsets, text_ids, 1),
                    limit,
                )
                for steps in (-1 - forward_steps, forward_steps)
            )
            in_bounds = (shifts <= item_pos) & (
                item_pos - shifts + size <= np.diff(self.bounds)[items]
            )
            distances = np.where(in_bounds, backward + forward[::-1], limit + 1)
            best_shift = distances.argmin(axis=0)
            min_distance = distances.min(axis=0)
            matches = np.stack(
                [
                    text_ids,
                    items,
                    min_distance,
                    text_pos - best_shift,
                    item_pos - best_shift,
                ],
                axis=1,
            )[min_distance <= limit]
            for text_id, item, *match in matches.tolist():
                partial_matches[text_id, item].add(tuple(match))
        return partial_matches

    def _passage(
        self, pattern: str, item_pos: int, letters: np.ndarray, text_pos: int
    ) -> tuple[int, int, int]:
        """Extend a partial match both ways while it matches exactly; return (distance to the full item, start, end)."""
        size = self.search.part_letters
        limit = self.search.allowed_edits(size)
        window_start = max(0, text_pos - limit)
        window = _decode_code_points(letters[window_start : text_pos + size + limit])
        _, start, end = find_closest_substring(
            pattern[item_pos : item_pos + size], window, limit
        )
        start = window_start + start
        end = window_start + end
        start -= len(
            commonprefix(
                [
                    pattern[:item_pos][::-1],
                    _decode_code_points(letters[max(0, start - item_pos) : start])[
                        ::-1
                    ],
                ]
            )
        )
        end += len(
            commonprefix(
                [
                    pattern[item_pos + size :],
                    _decode_code_points(letters[end : end + len(pattern)]),
                ]
            )
        )
        return (
            find_closest_substring(
                pattern, _decode_code_points(letters[start:end]), len(pattern)
            )[0],
            start,
            end,
        )

    def __call__(self, texts: list[str]) -> list[list[tuple]]:
        """Return the leaks in each text as (item id, distance, start, end) tuples."""
        points, raw_offsets = code_points(texts)
        normalized = _normalize_code_points(points)
        raw_positions = np.flatnonzero(normalized > 0)
        letters = normalized.take(raw_positions)
        offsets = np.searchsorted(raw_positions, raw_offsets)
        leaks = [[] for _ in texts]
        candidates = self._suspects(letters, offsets)
        partial_matches = self._parts(letters, offsets)
        for pair, pair_matches in partial_matches.items():
            candidates[pair].update(
                text_pos - item_pos for _, text_pos, item_pos in pair_matches
            )
        for (text_id, item), starts in sorted(candidates.items()):
            item_id, pattern = self.items[item]
            limit = self.search.allowed_edits(len(pattern))
            matches = []
            for start, end in np.clip(
                _candidate_regions(starts, len(pattern), limit),
                offsets[text_id],
                offsets[text_id + 1],
            ):
                if match := find_closest_substring(
                    pattern, _decode_code_points(letters[start:end]), limit
                ):
                    matches.append((match[0], start + match[1], start + match[2]))
            if not matches and (text_id, item) in partial_matches:
                (_, text_pos, item_pos), text_start = (
                    min(partial_matches[text_id, item]),
                    offsets[text_id],
                )
                distance, start, end = self._passage(
                    pattern,
                    item_pos,
                    letters[text_start : offsets[text_id + 1]],
                    text_pos - text_start,
                )
                matches.append((distance, text_start + start, text_start + end))
            if matches:
                distance, start, end = min(matches)
                first, last = raw_positions[[start, end - 1]] - raw_offsets[text_id]
                leaks[text_id].append((item_id, distance, first, last + 1))
        return leaks


def _apply_random_edits(letters: str, edits: int, chance: random.Random) -> str:
    edited = list(letters)
    for _ in range(edits):
        pos, (num_deleted, num_inserted) = chance.randrange(len(edited)), chance.choice(
            [(0, 1), (1, 0), (1, 1)]
        )
        edited[pos : pos + num_deleted] = chance.choices(letters, k=num_inserted)
    return "".join(edited)


def _apply_prefix_edits(letters: str, edits: int, chance: random.Random) -> str:
    """Apply one random edit to each of the first ``edits`` chunks of ``PREFIX_LETTERS // 2`` letters."""
    chunk_size = PREFIX_LETTERS // 2
    chunks = [
        letters[pos : pos + chunk_size] for pos in range(0, len(letters), chunk_size)
    ]
    return "".join(
        [_apply_random_edits(chunk, 1, chance) for chunk in chunks[:edits]]
        + chunks[edits:]
    )


def _sample_edited_substring(
    letters: str, config: LeakSearchConfig, chance: random.Random
) -> str:
    start = chance.randrange(len(letters) - config.part_letters + 1)
    return _apply_random_edits(
        letters[start : start + config.part_letters],
        config.allowed_edits(config.part_letters),
        chance,
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, config: LeakSearchConfig
) -> Iterator[list[tuple[int | None, str]]]:
    items_df = (
        benchmark.select("item_id", to_valid_utf8().alias("text"))
        .distinct()
        .orderBy("item_id", "text")
    )
    block, remaining_capacity = [], config.block_items
    for item_id, text in items_df.toLocalIterator():
        if len(letters := normalize_text(text)) >= config.min_letters:
            block.append((item_id, letters))
            remaining_capacity -= 1 + len(letters) // _LETTERS_PER_ENTRY
        if remaining_capacity <= 0:
            yield block
            block, remaining_capacity = [], config.block_items
    if block:
        yield block


def _find_leaks(broadcast_finder: Broadcast) -> Column:
    @arrow_udf(_LEAKS_SCHEMA)
    def find_leaks_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            yield pa.array(broadcast_finder.value(texts.to_pylist()), _LEAKS_ARROW_TYPE)

    return find_leaks_udf(to_valid_utf8())


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add a column listing the ``benchmark`` items (``item_id``, ``text``) found in each row's text, ordered by id.

    Each leak has an ``item_id``, the edit ``distance``, and the ``start`` and ``end`` of the closest passage in code
    points; ties go to the first passage. For a partial leak, the passage is the best partial match extended both ways
    while it matches exactly. Its ``distance`` is still measured against the full item, so it exceeds the allowed edits.

    Texts are never truncated, and null or empty texts have no leaks. Rows are processed independently, so null ids
    and duplicate rows need no special handling. Benchmark items are deduplicated, items without text never match, and
    items without an id are reported with a null id. An empty benchmark yields no leaks, and empty input yields no rows.
    An existing column named ``output_col`` is overwritten.
    """
    if config.min_letters < PREFIX_LETTERS or not 0 <= config.edit_rate < 0.5:
        raise ValueError(
            f"min_letters must be at least {PREFIX_LETTERS}, and edit_rate below 0.5"
        )
    if config.part_letters < 2 * PREFIX_LETTERS:
        raise ValueError(f"part_letters must be at least {2 * PREFIX_LETTERS}")
    result_df = documents.withColumn(output_col, array().cast(_LEAKS_SCHEMA))
    for block_index, block in enumerate(_iter_benchmark_blocks(benchmark, config)):
        if block_index:
            # Materialize the previous pass so that no task holds two indexes in memory.
            result_df = materialize(result_df)
            broadcast_finder.destroy()
        broadcast_finder = share(
            documents.sparkSession, LeakFinder.calibrated(block, config)
        )
        result_df = result_df.withColumn(
            output_col, concat(output_col, _find_leaks(broadcast_finder))
        )
    return result_df


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
) -> DataFrame:
    """Return the rows in which ``with_leaks`` finds no leaks, preserving the input schema."""
    leaks_col = unique_column_name(documents, "leaks")
    return (
        with_leaks(documents, benchmark, config, leaks_col)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )
