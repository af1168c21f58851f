import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from sirena.llm import packing, queries, tokenization
from sirena.llm.tokenization import CachingEncoder, resolve_tokenizer_path
from tests.llm.corpus import documents, random_text, with_colliding_columns
from tests.support import assert_rows_equal, get_data_dir, fetch_sql_rows


def reference_token_ids(path, texts):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def as_bytes(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture
def path():
    return resolve_tokenizer_path(queries.TRAINING_TOKENIZER)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokenization, "_CACHE_BYTES", 5000)
    rng = random.Random(4)
    encoder = CachingEncoder(resolve_tokenizer_path(name))
    fragments = [
        *"   \n\n\t\r\xa0\x1c \u0301\x00.'1éΣİ語😀",
        "the",
        "The",
        "'s",
        "#",
        "-",
        "<|endoftext|>",
    ]
    assert encoder.by_word
    for _ in range(5):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(400)
        ]
        assert encoder(pa.array(texts)).to_pylist() == list(
            map(as_bytes, reference_token_ids(resolve_tokenizer_path(name), texts))
        )
    assert encoder(pa.array(["", ""])).to_pylist() == [b"", b""]


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding(path, tmp_path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.normalizer = normalizers.Prepend("start ")
    tokenizer.save(modified_path := str(tmp_path / "altered.json"))
    texts = ["two words", "", "and three more"]
    assert CachingEncoder(modified_path)(pa.array(texts)).to_pylist() == list(
        map(as_bytes, reference_token_ids(modified_path, texts))
    )


@pytest.mark.parametrize("max_open", [1, 3, 50])
def test_bitset_best_fit_matches_linear_scan(max_open):
    rng = random.Random(max_open)
    packer = packing.BestFitPacker(40, max_open)
    free_space, next_sequence_id = {}, 0
    for length in rng.choices(range(1, 41), k=2000):
        candidates = [
            sequence_id
            for sequence_id in reversed(free_space)
            if free_space[sequence_id] >= length
        ]
        if not candidates and len(free_space) == max_open and length < 40:
            del free_space[min(reversed(free_space), key=free_space.get)]
        sequence_id = min(candidates, key=free_space.get, default=next_sequence_id)
        next_sequence_id += not candidates
        remaining = free_space.pop(sequence_id, 40)
        if remaining > length:
            free_space[sequence_id] = remaining - length
        assert packer.place(length) == (sequence_id, 40 - remaining)
    with pytest.raises(ValueError, match="1 to 40"):
        packer.place(41)


def count_sequences(packed_rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_packs_sample_losslessly_with_low_padding(spark, path):
    doc_ids, texts = zip(
        *fetch_sql_rows("SELECT doc_id, text FROM documents", get_data_dir("sf0.01"))
    )
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(piece := [*ids, 0][start : start + 2048]),
            zlib.crc32(as_bytes(piece)),
        )
        for doc_id, ids in zip(doc_ids, reference_token_ids(path, texts))
        for start in range(0, len(ids) + 1, 2048)
    ]
    packed_rows = queries.packed_pieces(spark, get_data_dir("sf0.01")).collect()
    assert_rows_equal([row[:5] for row in packed_rows], expected)
    assert (
        count_sequences(packed_rows, 2048)
        < 1.02 * sum(row.length for row in packed_rows) / 2048
    )


def test_edge_case_rows_round_trip_through_assembled_sequences(spark, path):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a b"),
        (3, "a b"),
        (4, "a " * 15),
        (5, "a " * 16),
    ]
    rows.append((6, random_text(9000, 1)))
    packed_df = packing.pack_documents(
        with_colliding_columns(documents(spark, rows)), path, capacity=16, max_open=2
    )
    pieces = packed_df.collect()
    sequences = {
        row[0]: row.ids for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == count_sequences(pieces, 16)
    assert_rows_equal(
        [
            (
                row.doc_id,
                row.start,
                sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
            )
            for row in pieces
        ],
        [
            (doc_id, start, as_bytes([*ids, 0][start : start + 16]))
            for (doc_id, _), ids in zip(
                rows, reference_token_ids(path, [text for _, text in rows])
            )
            for start in range(0, len(ids) + 1, 16)
        ],
    )


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "id * 37 % 64 + 1 AS length", "'old' AS offset"
    )
    baseline, repartitioned = (
        packing.pack_pieces(df, 3, 64).collect()
        for df in (pieces_df, pieces_df.repartition(7))
    )
    assert_rows_equal(baseline, repartitioned)
    assert count_sequences(baseline, 64) < 290


def test_empty_input_returns_no_rows(spark, path):
    assert (
        packing.assemble_sequences(
            packing.pack_documents(documents(spark, []), path)
        ).collect()
        == []
    )
