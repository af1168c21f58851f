"""Pack documents into training sequences with bounded-space online best-fit bin packing (Csirik and Johnson, 2001).

Only documents longer than a sequence are split. Each incoming piece is assigned to the open sequence it fits most
tightly. If it fits none, a new sequence is opened, first closing the fullest one if the open limit would be exceeded.
Each task therefore keeps a small, bounded state regardless of the number of pieces, and never buffers a piece.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    substr,
    xxhash64,
)

from sirena.functions.expressions import named
from sirena.llm.tokenization import ID_BYTES, token_ids

SEQUENCE_TOKENS = 2048
MAX_OPEN_SEQUENCES = 256
END_OF_DOCUMENT = 0
DOCUMENTS_PER_STREAM = 16_000

_SEQUENCE_BITS = 36


class BestFitPacker:
    """Tracks one partition's open sequences. Bit n of ``free_spaces`` is set if one has exactly n tokens free."""

    def __init__(
        self, capacity: int = SEQUENCE_TOKENS, max_open: int = MAX_OPEN_SEQUENCES
    ):
        self.capacity, self.max_open = capacity, max_open
        self.free_spaces = 0
        self.by_free_space: dict[int, list[int]] = defaultdict(list)
        self.open_count = self.started = 0

    def _take_fullest(self, min_free: int) -> tuple[int, int]:
        """Pop the fullest open sequence with at least ``min_free`` tokens free; return its id and free space."""
        fit_mask = self.free_spaces >> min_free
        free_space = min_free + (fit_mask & -fit_mask).bit_length() - 1
        sequence_id = self.by_free_space[free_space].pop()
        if not self.by_free_space[free_space]:
            self.free_spaces ^= 1 << free_space
        self.open_count -= 1
        return sequence_id, free_space

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece of ``length`` tokens to a sequence and return the sequence id and offset."""
        if length is None or not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if self.free_spaces >> length:
            sequence_id, free_space = self._take_fullest(length)
        else:
            if self.open_count == self.max_open and length < self.capacity:
                self._take_fullest(1)
            sequence_id = self.started
            free_space = self.capacity
            self.started += 1
        if free_space > length:
            self.by_free_space[free_space - length].append(sequence_id)
            self.free_spaces |= 1 << free_space - length
            self.open_count += 1
        return sequence_id, self.capacity - free_space


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append an end-of-document token and split it into pieces of ``capacity`` tokens.

    The last piece may be shorter. Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length`` and ``ids`` (token ids as binary).
    """
    eod_token = lit(END_OF_DOCUMENT.to_bytes(ID_BYTES, "little"))
    tokenized = documents.select(
        "doc_id",
        concat(token_ids(documents.sparkSession, tokenizer_path), eod_token).alias(
            "ids"
        ),
    )
    byte_offsets = sequence(lit(0), F.length("ids") - 1, lit(capacity * ID_BYTES))
    pieces = tokenized.select(
        "*", posexplode(byte_offsets).alias("piece", "byte")
    ).withColumn("ids", substr("ids", col("byte") + 1, lit(capacity * ID_BYTES)))
    return pieces.selectExpr(
        "doc_id",
        "piece",
        f"byte div {ID_BYTES} AS start",
        f"length(ids) div {ID_BYTES} AS length",
        "ids",
    )


def _pack_batches(
    capacity: int, max_open: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    packer = BestFitPacker(capacity, max_open)
    base_id = TaskContext.get().partitionId() << _SEQUENCE_BITS
    for batch in batches:
        placements = np.array(
            list(map(packer.place, batch["length"].to_pylist())), np.int64
        ).reshape(-1, 2)
        yield batch.append_column(
            "sequence_id", pa.array(base_id + placements[:, 0])
        ).append_column("offset", pa.array(placements[:, 1]))


def pack_pieces(
    pieces: DataFrame,
    num_partitions: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns. Offsets start at 0 and leave no gaps.

    Pieces are hash-partitioned and sorted by hash, and each partition is packed independently. This mixes
    sources, spreads long documents across partitions, and makes placements deterministic on task retry.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_hash = xxhash64(*map(named, pieces.columns))
    shuffled = pieces.repartition(num_partitions, row_hash).sortWithinPartitions(
        row_hash
    )
    schema = pieces.withColumns(
        dict.fromkeys(("sequence_id", "offset"), lit(None).cast("long"))
    ).schema
    return shuffled.mapInArrow(partial(_pack_batches, capacity, max_open), schema)


def choose_stream_count(documents: DataFrame) -> int:
    """Return a partition count that keeps tasks small while wasting little space on partially filled sequences."""
    return documents.count() // DOCUMENTS_PER_STREAM + 1


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    max_open: int = MAX_OPEN_SEQUENCES,
) -> DataFrame:
    """Run ``tokenize_into_pieces`` followed by ``pack_pieces``, keeping token ids and dropping other input columns.

    Null or empty text yields one piece containing only the end-of-document token, and there is no limit on text
    length. Null ids and duplicate rows are packed like any other row. Ties between equally good fits go to the
    most recently filled sequence. Empty input returns an empty result.
    """
    return pack_pieces(
        tokenize_into_pieces(documents, tokenizer_path, capacity),
        choose_stream_count(documents),
        capacity,
        max_open,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return grouped.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )
