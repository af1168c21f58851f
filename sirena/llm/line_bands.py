"""Segment-based similarity join for long lines, whose edit distance threshold grows with their length.

A long line generates about one probe per character, which is too many to shuffle, so the lines are shuffled instead.
They are range-partitioned by length into bands of bounded size, and each task indexes one band (``line_segments``).
The index is probed by the band's own lines and by shorter lines that could match them, which are streamed rather
than held in memory. Tasks output only links between matching lines.

Lines are shuffled as compressed Arrow IPC payloads. If each line must probe many bands, the join runs in multiple
passes to limit disk usage to a few copies of the text.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, sequence

from sirena.llm.arrays import iter_bounded_slices
from sirena.llm.line_segments import BandJoin, LineBatch

BAND_CHARS = 2**26
LINE_ID = ("handle", "check")
LINKS = "a struct<handle: long, check: long>, b struct<handle: long, check: long>"

_PARCELS = "own int, first int, last int, lines binary"
# Per-line overhead in addition to the text, in characters.
_LINE_CHARS = 32
_SMALLEST_BAND_CHARS = 2**20
_COPIES_PER_PASS = 2.25
_RUN_CHARS = 2**23


@dataclass(frozen=True)
class LengthBands:
    """Range partitioning of lines by length, which determines the lines compared in each task.

    The partition key is the line length plus a hash-derived fraction, so lines of one length can span several bands.
    ``bounds`` holds each band's lower bound. The first band starts at the shortest line allowed extra edits.
    """

    edit_rate: float
    bounds: np.ndarray

    def longest_near(self, lengths: np.ndarray) -> np.ndarray:
        """Return an upper bound on the length of a near-duplicate for each of the given lengths."""
        max_lengths = (lengths / (1 - self.edit_rate)).astype(np.int64) + 1
        return max_lengths - (max_lengths - self._limits(max_lengths) > lengths)

    def _limits(self, lengths: np.ndarray) -> np.ndarray:
        return (self.edit_rate * lengths).astype(np.int64)

    def visited(
        self, lengths: np.ndarray, fractions: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each line's own band and the last band it probes; -1 means before the first band."""
        own_band = self.bounds.searchsorted(lengths + fractions, "right") - 1
        return own_band, self.bounds.searchsorted(self.longest_near(lengths) + 1) - 1

    def parcels(
        self, band_range: slice, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Deduplicate and serialize each batch, grouping lines by ``own`` band and bands probed in ``band_range``."""
        for batch in filter(len, batches):
            rows = _first_occurrence_rows(_extract_line_ids(batch))
            fractions = (batch["handle"].to_numpy()[rows] & 0xFFFFF) / 2**20
            own, last = self.visited(
                pc.utf8_length(batch["line"]).to_numpy()[rows], fractions
            )
            keys = np.stack(
                [
                    own,
                    np.maximum(own, band_range.start),
                    np.minimum(last, band_range.stop - 1),
                ],
                dtype=np.int32,
            )
            order = np.lexsort(keys)
            if len(order := order[(keys[1] <= keys[2])[order]]):
                groups = np.split(
                    order, np.flatnonzero(np.diff(keys[:, order]).any(axis=0)) + 1
                )
                payloads = pa.array(
                    [_serialize_lines(batch.take(rows[group])) for group in groups],
                    pa.binary(),
                )
                group_keys = keys[:, [group[0] for group in groups]]
                yield pa.record_batch(
                    [*group_keys, payloads], ["own", "first", "last", "lines"]
                )

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the links in each band. Input must be grouped by band, with the band's own lines first."""
        rows = (
            (band.as_py(), is_own.as_py(), lines)
            for batch in batches
            for band, is_own, lines in zip(*batch.columns)
        )
        for _, band_rows in groupby(rows, itemgetter(0)):
            yield from self._join(band_rows)

    def _join(
        self, band_rows: Iterator[tuple[int, bool, pa.Scalar]]
    ) -> Iterator[pa.RecordBatch]:
        join_sides = groupby(band_rows, itemgetter(1))
        has_own_lines, build_side = next(join_sides)
        if not has_own_lines:
            return
        band_ids, band_lines = _collect_distinct_lines(
            _deserialize_lines(lines for _, _, lines in build_side)
        )
        join = BandJoin(band_lines, self._limits(band_lines.lengths))
        join.connect(band_lines, self._reach(band_lines))
        for _, probe_side in join_sides:
            for table in _deserialize_lines(lines for _, _, lines in probe_side):
                probe_ids, probe_lines = _collect_distinct_lines([table])
                rows, roots = join.connect(probe_lines, self._reach(probe_lines))
                yield _to_link_batch(probe_ids[:, rows], band_ids[:, roots])
        yield _to_link_batch(*(band_ids[:, rows] for rows in join.own_links()))

    def _reach(self, lines: LineBatch) -> np.ndarray:
        return self._limits(self.longest_near(lines.lengths))


def _to_link_batch(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.StructArray.from_arrays(list(ids), LINE_ID) for ids in (a, b)], ["a", "b"]
    )


def _extract_line_ids(lines: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([lines[column].to_numpy() for column in LINE_ID])


def _first_occurrence_rows(ids: np.ndarray) -> np.ndarray:
    """Return row indices, excluding duplicates of the first row with the same ``handle``."""
    _, first_rows, inverse = np.unique(ids[0], return_index=True, return_inverse=True)
    keep_mask = ids[1] != ids[1, first_rows[inverse]]
    keep_mask[first_rows] = True
    return np.flatnonzero(keep_mask)


def _serialize_lines(lines: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, lines.schema, options=options) as writer:
        writer.write_batch(lines)
    return sink.getvalue().to_pybytes()


def _deserialize_lines(payloads: Iterable[pa.Scalar]) -> Iterator[pa.Table]:
    """Deserialize Arrow IPC payloads and combine them into tables of about ``_RUN_CHARS`` bytes."""
    tables, buffered_bytes = [], 0
    for payload in payloads:
        table = pa.ipc.open_stream(
            payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
        ).read_all()
        if tables and buffered_bytes + table.nbytes > _RUN_CHARS:
            yield pa.concat_tables(tables)
            tables, buffered_bytes = [], 0
        tables.append(table)
        buffered_bytes += table.nbytes
    yield pa.concat_tables(tables)


def _collect_distinct_lines(tables: Iterable[pa.Table]) -> tuple[np.ndarray, LineBatch]:
    """Return the ids and texts of the distinct lines, deduplicating incrementally to save memory."""
    ids, texts = np.empty((2, 0), np.int64), []
    for table in tables:
        n_seen = ids.shape[1]
        distinct_rows = _first_occurrence_rows(
            ids := np.append(ids, _extract_line_ids(table), axis=1)
        )
        ids = ids[:, distinct_rows]
        texts += table["line"].take(distinct_rows[n_seen:] - n_seen).chunks
    texts = pa.concat_arrays(texts)
    pa.default_memory_pool().release_unused()
    return ids, LineBatch(texts)


def _plan_passes(
    lengths: np.ndarray,
    counts: np.ndarray,
    is_long: np.ndarray,
    edit_rate: float,
    parallelism: int,
) -> Iterator[tuple[LengthBands, slice, np.ndarray]]:
    """Yield the bands, the range of bands to join and the line lengths to read for each pass.

    ``lengths`` must be ascending, and ``counts`` holds the number of lines of each length.
    """
    sizes = counts * (lengths + _LINE_CHARS)
    cum_sizes = np.cumsum(long_sizes := sizes[is_long])
    n_bands = max(
        -(-cum_sizes[-1] // BAND_CHARS),
        min(3 * parallelism, cum_sizes[-1] // _SMALLEST_BAND_CHARS),
    )
    offsets = np.linspace(0, cum_sizes[-1], n_bands, endpoint=False)
    bins = cum_sizes.searchsorted(offsets, "right")
    bands = LengthBands(
        edit_rate,
        lengths[is_long][bins] + 1 - (cum_sizes[bins] - offsets) / long_sizes[bins],
    )
    own, last = bands.visited(lengths, 0.5)
    loads = np.cumsum(
        np.bincount(own.clip(0), sizes, n_bands + 1)
        - np.bincount(last + 1, sizes, n_bands + 1)
    )[:-1]
    first, last = bands.visited(lengths, 0)
    for band_range in iter_bounded_slices(
        np.cumsum(loads), _COPIES_PER_PASS * sizes.sum()
    ):
        yield bands, band_range, lengths[
            (first < band_range.stop) & (last >= band_range.start)
        ]


def find_long_line_links(
    lines: DataFrame,
    distinct_lines: DataFrame,
    max_edits: int,
    min_near_chars: int,
    edit_rate: float,
) -> Iterator[DataFrame]:
    """Yield one DataFrame of links per pass, with the ``LINKS`` schema.

    Together, the links connect all near-duplicate pairs in which either line is allowed more than ``max_edits`` edits.
    ``lines`` provides each ``line`` with its id, and ``distinct_lines`` the ``length`` of each distinct line. Only
    the histogram of line lengths is collected to the driver.
    """
    histogram = (
        distinct_lines.filter(col("length") >= min_near_chars).groupBy("length").count()
    )
    lengths, counts = np.array(sorted(histogram.collect()), np.int64).reshape(-1, 2).T
    if not (is_long := edit_rate * lengths >= max_edits + 1).any():
        return
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    for bands, band_range, pass_lengths in _plan_passes(
        lengths, counts, is_long, edit_rate, parallelism
    ):
        pass_lines = lines.filter(
            col("length").between(int(pass_lengths[0]), int(pass_lengths[-1]))
        ).select(*LINE_ID, "line")
        # Reverse the partition order so the longest lines, which are the slowest to verify, are scheduled first.
        yield (
            pass_lines.mapInArrow(partial(bands.parcels, band_range), _PARCELS)
            .withColumn("band", explode(sequence("first", "last")))
            .selectExpr("band", "band = own AS own", "lines")
            .repartitionById(
                band_range.stop - band_range.start, band_range.stop - 1 - col("band")
            )
            .sortWithinPartitions("band", desc("own"))
            .mapInArrow(partial(LengthBands.links, bands), LINKS)
        )
