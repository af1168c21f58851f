"""Array helpers for tasks. They keep a task's working memory bounded, whatever its batches hold."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2**21
_PAIRS_AT_ONCE = 2**19

# The odd 64-bit multiplier of Fibonacci hashing.
MIX = np.uint64(0x9E3779B97F4A7C15)


def iter_bounded_slices(ends: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of items whose sizes, given as running totals, add up to ``limit`` at most; a larger item is alone."""
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield slice(start, stop)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of texts without nulls, and the offsets between which each text lies."""
    _, offsets, data = (wide := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_batches(
    batches: Iterator[pa.Array], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """The texts in order, in runs of about ``max_bytes``. No text is cut; a null one becomes empty."""
    for batch in filter(len, batches):
        texts = batch.fill_null("") if batch.null_count else batch
        for run in iter_bounded_slices(text_bytes(texts)[1][1:], max_bytes):
            yield texts[run]


def decoded(texts: pa.Array) -> list[str]:
    """Texts without nulls as Python strings. Bytes that aren't UTF-8 become U+FFFD."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All code points of the texts, and the offsets between which each text lies."""
    return np.frombuffer("".join(texts).encode("utf-32-le"), "<u4"), np.cumsum(
        [0, *map(len, texts)]
    )


def iter_range_pairs(
    starts: np.ndarray, stops: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every ``(i, j)`` with ``starts[i] <= j < stops[i]``, as two arrays of bounded length at a time."""
    sizes = stops - starts
    for run in iter_bounded_slices(np.cumsum(sizes), _PAIRS_AT_ONCE):
        counts = sizes[run]
        owners = np.repeat(np.arange(run.start, run.stop), counts)
        yield owners, np.arange(len(owners)) + np.repeat(
            starts[run] - (np.cumsum(counts) - counts), counts
        )


def iter_matching_pairs(
    probes: np.ndarray, sorted_keys: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions of all probes and keys that are equal, like ``range_pairs``."""
    return iter_range_pairs(
        np.searchsorted(sorted_keys, probes, "left"),
        np.searchsorted(sorted_keys, probes, "right"),
    )


def to_star_edges(links: np.ndarray) -> np.ndarray:
    """The same connections as ``links`` (two rows of ends), with one link from each node to its group's smallest."""
    nodes, ends = np.unique(links, return_inverse=True)
    ends = ends.reshape(links.shape)
    roots = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while (roots != (jumped := roots[roots])).any():
            roots = jumped
        ends = roots[ends]
        ends = ends[:, ends[0] != ends[1]]
    return np.stack([nodes, nodes[roots]])[:, roots != np.arange(len(nodes))]
