"""Pack documents into training sequences using best-fit decreasing bin packing.

See Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Only documents longer than a sequence are split,
into full-length pieces and a remainder. Pieces are then assigned, longest first, to the open sequence with the least
free space that fits them.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Container, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh3_64_intdigest

from pricebook.llm.tokenizing import shared_encoder, slices_by_bytes
from pricebook.llm.workers import BATCH_BYTES, prepare_workers
from pricebook.operators.joins import MAX_HOT_KEYS
from pricebook.runtime import run_in_parallel

_PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, ids binary, salt long"
)
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = f"sequence_id long, ids binary, pieces array<struct<{': long, '.join(_PIECE_FIELDS)}: long>>"
# Memory overhead per piece, excluding token ids. Keeps shards of tiny documents bounded too.
_BYTES_PER_ROW = 64
# Salting threshold. Up to this many rows per id (e.g. epochs of a mix) may send identical pieces to the same shard.
_ROWS_PER_ID = 64


class OpenSequences:
    """Segment tree of partially filled sequences, indexed by free space.

    Leaf r stores r if any sequence has space for exactly r more tokens. Internal nodes store their subtree's maximum.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def add(self, sequence_idx: int, free_space: int) -> None:
        """Register a sequence with the given free space."""
        self._with_room[free_space].append(sequence_idx)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``length`` and return its index and free space, or None if none fits."""
        if self._most_room[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        free_space = node - self._leaves
        sequence_idx = self._with_room[free_space].pop()
        self._update(free_space)
        return sequence_idx, free_space

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._most_room[node] = free_space if self._with_room[free_space] else 0
        while node := node // 2:
            self._most_room[node] = max(
                self._most_room[2 * node], self._most_room[2 * node + 1]
            )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack pieces by best fit in the given order and return the piece indices for each sequence."""
    sequences: list[list[int]] = []
    open_sequences = OpenSequences(capacity)
    for piece_idx, length in enumerate(lengths):
        sequence_idx, free_space = open_sequences.take_tightest(length) or (
            len(sequences),
            capacity,
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(piece_idx)
        if free_space > length:
            open_sequences.add(sequence_idx, free_space - length)
    return sequences


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    bytes_per_shard: int = 8 << 20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and pack the result into sequences of at most ``capacity`` tokens.

    Each output row has a unique ``sequence_id``, unpadded token ``ids`` as little-endian uint32, and its ``pieces``
    in order: ``doc_id``, ``start`` in the document, ``length``, ``doc_tokens`` and ``offset`` in the sequence. Null or
    empty text yields only ``end_id``. Rows with null or duplicate ids are packed too, since the epochs of a mix arrive
    as duplicate rows. Other columns are ignored, and empty input produces empty output.

    Pieces are hash-partitioned into shards of about ``bytes_per_shard`` of text, and each shard is packed by one task.
    The result is independent of input partitioning unless an id has more than 64 rows, in which case each copy is
    salted to avoid shard skew.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    # Use two bytes per token id where possible to reduce shuffle size.
    token_dtype = (
        "<u2"
        if max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    broadcast_tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    total_bytes, hot_ids = run_in_parallel(
        spark,
        lambda: texts.agg(
            F.expr(f"sum(coalesce(octet_length(text), 0) + {_BYTES_PER_ROW}L)")
        ).first()[0]
        or 1,
        lambda: _crowded_ids(texts),
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(broadcast_tokenizer.value, token_dtype)
        end_token = np.array(end_id, token_dtype).tobytes()
        salt_assigner = _SaltAssigner(hot_ids)
        for batch in batches:
            for rows in slices_by_bytes(batch["text"], BATCH_BYTES):
                yield _split_into_pieces(
                    batch["doc_id"][rows],
                    encoder.encode(batch["text"][rows]),
                    end_token,
                    capacity,
                    salt_assigner,
                )
            pa.default_memory_pool().release_unused()

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, token_dtype, capacity)

    shard_expr = f"pmod(xxhash64(doc_id, start, ids, salt), {math.ceil(total_bytes / bytes_per_shard)}) AS shard"
    pieces = texts.mapInArrow(tokenize_and_split, _PIECE_SCHEMA).selectExpr(
        "* EXCEPT (salt)", shard_expr
    )
    return pieces.groupBy("shard").applyInArrow(pack, _SEQUENCE_SCHEMA)


def _crowded_ids(texts: DataFrame) -> frozenset[int | None]:
    """Return the hot document ids to salt.

    Any other id has at most ``_ROWS_PER_ID`` rows or accounts for less than 1 / ``MAX_HOT_KEYS`` of all rows.
    """
    hot_counts = texts.groupBy("doc_id").count().filter(f"count > {_ROWS_PER_ID}")
    return frozenset(
        row.doc_id
        for row in hot_counts.orderBy(F.desc("count"), "doc_id")
        .limit(MAX_HOT_KEYS)
        .collect()
    )


class _SaltAssigner:
    """Assigns a distinct salt to each copy of a row with a hot id, and 0 to all other rows.

    Copies are counted per task, so a retried task sends the same pieces to the same shards regardless of input row
    order.
    """

    def __init__(self, hot_ids: Container[int | None]):
        self._crowded_ids = hot_ids
        self._first = TaskContext.get().partitionId() << 32
        self._copies: Counter[int] = Counter()

    def draw(self, doc_id: int | None, token_ids: bytes) -> int:
        if doc_id not in self._crowded_ids:
            return 0
        row_hash = xxh3_64_intdigest(f"{doc_id} ".encode() + token_ids)
        self._copies[row_hash] += 1
        return self._first + self._copies[row_hash]


def _split_into_pieces(
    doc_ids: pa.Array,
    encoded_texts: pa.Array,
    end_token: bytes,
    capacity: int,
    salt_assigner: _SaltAssigner,
) -> pa.RecordBatch:
    pieces, byte_width = [], len(end_token)
    for row_idx, (doc_id, encoded_text) in enumerate(
        zip(doc_ids.to_pylist(), encoded_texts)
    ):
        token_ids = encoded_text.as_py() + end_token
        num_tokens = len(token_ids) // byte_width
        salt = salt_assigner.draw(doc_id, token_ids)
        for start in range(0, num_tokens, capacity):
            length = min(capacity, num_tokens - start)
            pieces.append(
                (
                    row_idx,
                    start,
                    length,
                    num_tokens,
                    token_ids[byte_width * start : byte_width * (start + length)],
                    salt,
                )
            )
    row_indices, *columns = map(pa.array, zip(*pieces))
    names = ["doc_id", "start", "length", "doc_tokens", "ids", "salt"]
    return pa.record_batch([doc_ids.take(row_indices), *columns], names=names)


def _pack_shard(shard: pa.Table, token_dtype: str, capacity: int) -> pa.Table:
    tiebreakers = [
        (column, "ascending") for column in ("doc_id", "start", "doc_tokens", "ids")
    ]
    sort_order = pc.sort_indices(shard, [("length", "descending"), *tiebreakers])
    sequences = pack_best_fit(shard["length"].take(sort_order).to_pylist(), capacity)
    packed = shard.take(sort_order.take(np.concatenate(sequences))).combine_chunks()

    piece_counts = [len(sequence) for sequence in sequences]
    list_offsets = np.cumsum([0, *piece_counts])
    token_offsets = np.concatenate([[0], packed["length"].to_numpy().cumsum()])
    sequence_offsets = token_offsets[list_offsets]
    packed = packed.append_column(
        "offset",
        pa.array(token_offsets[:-1] - np.repeat(sequence_offsets[:-1], piece_counts)),
    )
    token_ids = np.frombuffer(b"".join(packed["ids"].to_pylist()), token_dtype).astype(
        "<u4"
    )
    pieces = packed.select(_PIECE_FIELDS).to_struct_array().combine_chunks()
    return pa.table(
        {
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + np.arange(len(sequences)),
            "ids": [
                part.tobytes() for part in np.split(token_ids, sequence_offsets[1:-1])
            ],
            "pieces": pa.ListArray.from_arrays(list_offsets, pieces),
        }
    )
