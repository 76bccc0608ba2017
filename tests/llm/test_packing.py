"""Tests for tokenization and best-fit sequence packing. Every token must be packed exactly once."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pricebook.llm import tokenizing
from pricebook.llm.packing import pack_best_fit, pack_sequences
from pricebook.llm.queries import TOKENIZER_FILE, packed_pieces
from tests.llm.made_up import documents, generate_text, with_conflicting_columns
from tests.support import to_multiset

_PARTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u3000\u0301\u030c\0.,'sJİΣß7é😀线",
    "the",
    "'ll",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def tokenizer_file(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_sequences(sequences, capacity):
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        offset = 0
        for piece in row.pieces:
            assert piece.offset == offset
            offset += piece.length
            yield piece.doc_id, piece.start, piece.doc_tokens, ids[
                piece.offset : offset
            ]
        assert offset == len(ids) <= capacity


def split_into_windows(docs, capacity):
    return [
        (doc_id, start, len(ids), ids[start : start + capacity])
        for doc_id, ids in docs
        for start in range(0, len(ids), capacity)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 15), max_size=60), st.sampled_from([15, 16, 17]))
def test_best_fit_matches_linear_scan_reference(lengths, capacity):
    lengths, free_capacities = sorted(lengths, reverse=True), []
    for length in lengths:
        best_fit = min(
            (free for free in free_capacities if free >= length), default=None
        )
        if best_fit is not None:
            free_capacities.remove(best_fit)
        free_capacities.append((best_fit or capacity) - length)
    sequences = pack_best_fit(lengths, capacity)
    assert sorted(piece for sequence in sequences for piece in sequence) == list(
        range(len(lengths))
    )
    assert sorted(
        capacity - sum(lengths[piece] for piece in sequence) for sequence in sequences
    ) == sorted(free_capacities)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_word_caching_and_eviction_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 3000)
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    rng = random.Random(1)
    encoder = tokenizing.Encoder(
        Path(tokenizer_file(name)).read_text(encoding="utf-8"), "<u2"
    )
    batches = [
        ["".join(rng.choices(_PARTS, k=rng.randrange(40))) for _ in range(300)]
        for _ in range(5)
    ]
    for texts in ([None, ""], *batches, [" "]):
        actual = [
            np.frombuffer(ids, "<u2").tolist()
            for ids in encoder.encode(pa.array(["x", *texts])[1:]).to_pylist()
        ]
        assert actual == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]


def test_packing_is_lossless_dense_and_independent_of_partitioning(spark, ids_of):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, int(rng.expovariate(1 / 30)))) for n in range(900)]
    packed = [
        sorted(
            pack_sequences(
                docs, tokenizer_file(), 128, end_id=1, bytes_per_shard=80_000
            ).collect()
        )
        for docs in (
            documents(spark, rows),
            documents(spark, rows[::-1]).repartition(3),
        )
    ]
    expected = split_into_windows(
        [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows], 128
    )
    assert to_multiset(unpack_sequences(packed[0], 128)) == to_multiset(expected)
    assert sum(len(ids) for *_, ids in expected) >= 0.98 * 128 * len(packed[0])
    assert len({row.sequence_id >> 32 for row in packed[0]}) > 1
    assert packed[0] == packed[1]


def test_handles_edge_case_rows_and_end_id_above_uint16(spark, ids_of):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, "a " * 15),
        (3, "a " * 15),
        (4, generate_text(random.Random(3), 20_000)),
    ]
    sequences = pack_sequences(
        with_conflicting_columns(documents(spark, rows)), tokenizer_file(), 16, 70_000
    ).collect()
    assert to_multiset(unpack_sequences(sequences, 16)) == to_multiset(
        split_into_windows(
            [(doc_id, [*ids_of(text), 70_000]) for doc_id, text in rows], 16
        )
    )
    assert pack_sequences(documents(spark, []), tokenizer_file(), 16, 1).collect() == []


@pytest.mark.parametrize("hot_id", [7, None])
def test_duplicate_rows_do_not_skew_shards(spark, ids_of, hot_id):
    rng = random.Random(4)
    rows = [(hot_id, generate_text(rng, 9))] * 1000 + [
        (n, generate_text(rng, 9)) for n in range(10, 1010)
    ]
    sequences = pack_sequences(
        documents(spark, rows), tokenizer_file(), 128, 1, bytes_per_shard=25_000
    ).collect()
    assert to_multiset(unpack_sequences(sequences, 128)) == to_multiset(
        split_into_windows([(doc_id, [*ids_of(text), 1]) for doc_id, text in rows], 128)
    )
    shard_sizes = Counter(
        row.sequence_id >> 32 for row in sequences for _ in row.pieces
    )
    assert len(shard_sizes) >= 8 and max(shard_sizes.values()) < 1.5 * len(rows) / len(
        shard_sizes
    )


def test_packed_pieces_include_token_id_checksums(spark, ids_of):
    rows = [(n, generate_text(random.Random(n), 400 * n)) for n in range(6)]
    expected = [
        (
            doc_id,
            start,
            len(ids),
            zlib.crc32(np.array(ids, "<u4").tobytes()),
            doc_tokens,
        )
        for doc_id, start, doc_tokens, ids in split_into_windows(
            [(doc_id, [*ids_of(text), 1]) for doc_id, text in rows], 2048
        )
    ]
    assert to_multiset(
        packed_pieces(documents(spark, rows)).drop("sequence_id", "offset", "ids")
    ) == to_multiset(expected)
