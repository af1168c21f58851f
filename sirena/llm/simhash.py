"""Near-duplicate detection with SimHash, using deletion-variant signatures as join keys.

When two fingerprints within Hamming distance k are split into k // 2 + 1 segments, at least one segment differs
in at most one bit. Replacing that bit with a wildcard makes the segments equal. An equi-join on all single-wildcard
variants therefore has no false negatives, and its keys are twice as long as with k + 1 exact-match segments.

Before the join, fingerprints are deduplicated and those sharing a segment value are grouped into a *cell* (a bucket).
Each variant thus has one row per join side, regardless of data skew. Large cells are verified in blocks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from sirena.llm.arrays import MIX, iter_matching_pairs, to_star_edges, iter_text_batches
from sirena.llm.documents import document_key
from sirena.operators.columns import unique_column_name
from sirena.operators.components import connected_components
from sirena.operators.skew import with_group_stats
from sirena.storage import materialize, materialized

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BLOCK_SIZE = 2048

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the SimHash of the full text as a long. A bit is set if it is set in over half the XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle. The fingerprint is zero if the text is null or has no words.
    """

    @arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_text_batches(batches):
            raw_texts = texts.cast(pa.large_binary()).to_pylist()
            yield pa.array(
                [_compute_simhash(raw_text, shingle_words) for raw_text in raw_texts],
                pa.int64(),
            )

    return simhash(text)


def _segment_bit_positions(max_distance: int) -> list[np.ndarray]:
    """Return the bit positions of each segment."""
    return np.array_split(np.arange(_FINGERPRINT_BITS), max_distance // 2 + 1)


def _bit_mask(bits: np.ndarray) -> int:
    return int(np.bitwise_or.reduce(np.int64(1) << bits))


def _assign_cells(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    cells = [
        struct(
            lit(segment_index).alias("segment"),
            col("fingerprint")
            .bitwiseAND(lit(_bit_mask(bits)).cast("long"))
            .alias("value"),
        )
        for segment_index, bits in enumerate(_segment_bit_positions(max_distance))
    ]
    return (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", inline(array(*cells)))
    )


def _find_neighbouring_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """Return candidate cell pairs: self-pairs, and cells that share a variant and may contain near-duplicates."""
    positions = array(
        *(lit(bits.tolist()) for bits in _segment_bit_positions(max_distance))
    )
    variants = cells.withColumn("wildcard", explode(positions[col("segment")]))

    def build_join_side(bit: int, alias: str) -> DataFrame:
        filtered = variants.filter(getbit("value", "wildcard") == bit)
        variant = expr("value | shiftleft(1L, wildcard)").alias("variant")
        return filtered.select(
            "wildcard", variant, "segment", "blocks", "in_all", "in_any"
        ).alias(alias)

    # Lower bound on the Hamming distance: bits always set in one cell and never in the other. Exact for singletons.
    lower_bound = expr("bit_count((a.in_all & ~b.in_any) | (b.in_all & ~a.in_any))")
    pairs = (
        build_join_side(0, "a")
        .join(build_join_side(1, "b"), ["wildcard", "variant"])
        .filter(lower_bound <= max_distance)
    )
    return pairs.selectExpr(
        "a.segment",
        "variant ^ shiftleft(1L, wildcard) AS value_a",
        "variant AS value_b",
        "a.blocks AS blocks_a",
        "b.blocks AS blocks_b",
    ).union(
        cells.filter("in_all != in_any").select(
            "segment", "value", "value", "blocks", "blocks"
        )
    )


def _block_pairs(cell_pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    def join_blocks(pairs: DataFrame, side: str, first_block: Column) -> DataFrame:
        join_keys = ["segment", f"value_{side}", f"block_{side}"]
        exploded = pairs.withColumn(
            join_keys[-1], explode(sequence(first_block, col(f"blocks_{side}") - 1))
        )
        return exploded.join(blocks.toDF(*join_keys, side), join_keys)

    with_a_blocks = join_blocks(cell_pairs, "a", lit(0))
    with_both_blocks = join_blocks(
        with_a_blocks, "b", expr("if(value_a = value_b, block_a, 0)")
    )
    return with_both_blocks.select("segment", "a", "b")


def _verify_block_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the near-duplicate edges within block pairs, reduced to one edge per fingerprint per batch.

    The bits outside the segment are split into k + 1 bands. Near-duplicates match exactly in at least one band,
    so only fingerprints with a matching band are compared.
    """
    other_bits = [
        np.setdiff1d(np.arange(_FINGERPRINT_BITS), bits)
        for bits in _segment_bit_positions(max_distance)
    ]
    band_masks = np.array(
        [
            [_bit_mask(band) for band in np.array_split(bits, max_distance + 1)]
            for bits in other_bits
        ]
    )
    for batch in batches:
        a, b = (batch[side].flatten().to_numpy() for side in "ab")
        pair_index_a, pair_index_b = (
            batch[side].value_parent_indices().to_numpy() for side in "ab"
        )
        pair_hashes = (np.arange(len(batch), dtype=np.uint64) * MIX).view(np.int64)
        edges = np.empty((2, 0), np.int64)
        for masks in band_masks[batch["segment"].to_numpy()].T:
            keys = (b & masks[pair_index_b]) ^ pair_hashes[pair_index_b]
            order = np.argsort(keys)
            for left, right in iter_matching_pairs(
                (a & masks[pair_index_a]) ^ pair_hashes[pair_index_a], keys[order]
            ):
                candidates = np.stack([a[left], b[order[right]]])
                distances = np.bitwise_count(
                    (candidates[0] ^ candidates[1]).view(np.uint64)
                )
                edges = to_star_edges(
                    np.hstack(
                        [
                            edges,
                            candidates[
                                :, (distances > 0) & (distances <= max_distance)
                            ],
                        ]
                    )
                )
        yield pa.record_batch(list(edges), ["a", "b"])


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Map each ``fingerprint`` to ``root``, the minimum of its connected component. Roots themselves are omitted.

    ``block_size`` is the number of fingerprints per cell that a task compares at once; it does not affect results.
    """
    members = _assign_cells(fingerprints, max_distance)
    cell_stats = members.groupBy("segment", "value").agg(
        ceil(count("*") / block_size).cast("int").alias("blocks"),
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
    )
    with materialized(cell_stats) as cells:
        joined = members.join(cells.filter("blocks > 1"), ["segment", "value"], "left")
        block_id = pmod(F.hash("fingerprint"), coalesce("blocks", lit(1)))
        with materialized(
            joined.groupBy("segment", "value", block_id).agg(
                collect_list("fingerprint")
            )
        ) as blocks:
            pairs = _block_pairs(_find_neighbouring_cells(cells, max_distance), blocks)
            edges = pairs.mapInArrow(
                partial(_verify_block_pairs, max_distance), "a long, b long"
            )
            return connected_components(edges).toDF("fingerprint", "root")


def _with_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        documents.select(
            document_key().alias("document"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    clustered = fingerprints.join(
        cluster_fingerprints(fingerprints, max_distance), "fingerprint", "left"
    )
    with_roots = clustered.withColumn("root", coalesce("root", "fingerprint"))
    stats = {"component_id": F.min("document.doc_id"), "component_size": count("*")}
    return with_group_stats(with_roots, ["root"], stats, spread_by="document")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for each row of ``documents``.

    Documents within Hamming distance ``max_distance`` are connected, and each connected component is identified by
    its minimum ``doc_id``. Texts are never truncated; null and empty texts have fingerprint zero and are matched
    like any other. ``component_id`` is null only if every ID in the component is null. Duplicate rows are
    preserved, and empty input returns an empty result.
    """
    grouped = _with_duplicate_groups(documents, shingle_words, max_distance)
    return grouped.select(
        "document.doc_id", "fingerprint", "component_id", "component_size"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the minimum ``doc_id`` in each ``near_duplicate_groups`` component, including ties."""
    key_col = unique_column_name(documents, "document")
    duplicates = _with_duplicate_groups(documents, shingle_words, max_distance).filter(
        "NOT document.doc_id <=> component_id"
    )
    duplicate_keys = materialize(
        duplicates.select(col("document").alias(key_col)).distinct()
    )
    return documents.join(duplicate_keys, document_key() == col(key_col), "left_anti")
