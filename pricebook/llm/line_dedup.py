"""Deduplicate blocks of lines across a corpus.

Documents are split into content-defined chunks at local minima of a rolling hash of their line hashes, following
Schleimer, Wilkerson and Aiken, "Winnowing" (2003). A boundary depends only on nearby lines, never on the previous
boundary, so a repeated block is chunked identically wherever it appears, except near its ends. Short blocks and the
ends of long ones are detected by also comparing the line windows that span chunk boundaries.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from pricebook.llm.corpus import DOCUMENT_KEY, to_keyed_rows
from pricebook.llm.workers import apply_text_udf
from pricebook.operators.joins import skew_aware_join
from pricebook.sources.tables import scratch_table

# The base and the prime modulus of the polynomial rolling hash.
_HASH_BASE = 1_000_000_007
_HASH_MODULUS = (1 << 61) - 1


@dataclass(frozen=True)
class LineChunker:
    """Split text into content-defined chunks of lines, ignoring blank lines.

    A boundary is a ``window`` of lines with the minimum hash among ``max_step`` consecutive windows. The first and last
    windows are also boundaries. Each boundary is a chunk, as is each gap between two boundaries, extended by one line
    on either side. A text's passages are its chunks plus all its other windows, so two copies of a block of ``window``
    or more lines are fully covered by shared passages.
    """

    window: int = 2
    max_step: int = 3

    def __post_init__(self):
        if self.window < 2 or self.max_step < 1:
            raise ValueError(
                f"expected a window of two or more lines and a positive step, got {self}"
            )

    def chunks(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return each chunk's zero-based start line, exclusive end line and content hash."""
        lines, nonblank = _split_lines(text)
        return self._hashed(lines, nonblank, self._cut(lines, nonblank))

    def passages(self, text: bytes) -> list[tuple[int, int, int]]:
        """Return all chunks and sliding windows, without duplicates, in the same format as ``chunks``."""
        lines, nonblank = _split_lines(text)
        windows = (
            (start, start + self.window)
            for start in range(len(nonblank) - self.window + 1)
        )
        return self._hashed(lines, nonblank, {*self._cut(lines, nonblank), *windows})

    def chunk_hash(self, chunk: bytes) -> int:
        """Compute the hash used to find candidate duplicate passages."""
        return xxh3_64_intdigest(chunk) >> 1

    def _cut(
        self, lines: Sequence[bytes], nonblank: Sequence[int]
    ) -> list[tuple[int, int]]:
        """Return the chunks as index ranges into ``nonblank``, the list of non-blank line numbers."""
        boundaries = self._boundaries(
            self._window_hashes([xxh3_64_intdigest(lines[index]) for index in nonblank])
        )
        windows = [(start, start + self.window) for start in boundaries]
        return windows + [
            (end - 1, start + 1)
            for (_, end), (start, _) in pairwise(windows)
            if end < start
        ]

    def _hashed(
        self,
        lines: Sequence[bytes],
        nonblank: Sequence[int],
        ranges: Iterable[tuple[int, int]],
    ) -> list[tuple[int, int, int]]:
        spans = [
            (nonblank[start], nonblank[end - 1] + 1) for start, end in sorted(ranges)
        ]
        return [
            (start, end, self.chunk_hash(b"\n".join(lines[start:end])))
            for start, end in spans
        ]

    def _window_hashes(self, line_hashes: Sequence[int]) -> list[int]:
        outgoing_weight = pow(_HASH_BASE, self.window, _HASH_MODULUS)
        hashes, rolling_hash = [], 0
        for incoming, outgoing in zip(
            line_hashes, [0] * self.window + list(line_hashes)
        ):
            rolling_hash = (
                rolling_hash * _HASH_BASE + incoming - outgoing * outgoing_weight
            ) % _HASH_MODULUS
            hashes.append(rolling_hash)
        return hashes[self.window - 1 :]

    def _boundaries(self, hashes: Sequence[int]) -> list[int]:
        ranges = (
            range(start, start + self.max_step)
            for start in range(len(hashes) - self.max_step + 1)
        )
        local_minima = (min(indices, key=hashes.__getitem__) for indices in ranges)
        return sorted({0, *local_minima, len(hashes) - 1}) if hashes else []


def remove_repeated_chunks(
    docs: DataFrame, chunker: LineChunker = LineChunker()
) -> DataFrame:
    """Remove passages from each row's ``text`` that exactly match an earlier passage in the corpus. All rows are kept.

    The defaults fully remove every repeated block of two or more non-blank lines. Occurrences are ordered by ``doc_id``
    (nulls first), then by line number. The ``removed`` column, which replaces any existing column of that name, lists
    the ``first_line`` and exclusive ``end_line`` of each removed span, with overlapping passages merged. Null, empty
    and single-line texts are unchanged, and a later duplicate of an entire multi-line text becomes blank. The first
    occurrence of every non-blank line is kept. Rows with the same id and text are one document and get the same result.

    Hashes only identify candidates. These are then grouped by their exact bytes with map-side partial aggregation,
    so a passage that appears in every document does not cause skew.
    """
    passages = apply_text_udf(
        chunker.passages,
        "array<struct<first_line: int, end_line: int, chunk_hash: long>>",
        "text",
    )
    # Compute the key before exploding, to avoid rehashing the full text for every chunk.
    keyed_df = docs.select(F.expr(DOCUMENT_KEY), passages.alias("chunks"))
    # With a plain ``inline``, Spark adds a filter for empty arrays that would run the UDF twice per text.
    chunks_df = scratch_table(
        keyed_df.select("key", F.inline_outer("chunks")).filter(
            "chunk_hash IS NOT NULL"
        )
    )
    duplicate_hashes_df = chunks_df.groupBy("chunk_hash").count().filter("count > 1")
    candidates_df = (
        skew_aware_join(chunks_df, duplicate_hashes_df, ["chunk_hash"], "left_semi")
        .groupBy("key")
        .agg(F.expr("collect_set(struct(first_line, end_line)) AS suspects"))
    )

    # Both consumers read the full rows, so Spark can reuse a single shuffle of the texts.
    joined_df = to_keyed_rows(docs).join(candidates_df, "key", "left")
    contents_df = joined_df.filter("suspects IS NOT NULL").mapInArrow(
        _extract_candidate_chunks,
        joined_df.selectExpr(
            "key", "suspects", "CAST(NULL AS array<binary>) AS contents"
        ).schema,
    )
    originals_df = (
        contents_df.selectExpr(
            "key", "inline(arrays_zip(suspects, contents)) AS (span, content)"
        )
        .groupBy("content")
        .agg(F.expr("min(struct(key, span)) AS earliest"))
        .groupBy("earliest.key")
        .agg(F.expr("collect_list(earliest.span) AS originals"))
    )
    # Pack the spans because ``array_except`` uses a hash set for numbers but compares structs pairwise.
    duplicates = F.array_except(
        _pack_spans("suspects"), F.coalesce(_pack_spans("originals"), F.array())
    ).alias("copies")
    bounds = [
        "sort_array(transform(copies, span -> int(shiftright(span, 32)))) AS firsts",
        "sort_array(transform(copies, span -> int(shiftright(span, 32) + span % shiftleft(1L, 32)))) AS ends",
    ]
    merged_bounds = [
        F.expr(
            "filter(firsts, (edge, at) -> coalesce(edge >= get(ends, at - 1), true))"
        ).alias("first_line"),
        F.expr(
            "filter(ends, (edge, at) -> coalesce(edge <= get(firsts, at + 1), true))"
        ).alias("end_line"),
    ]
    removed = F.coalesce(F.arrays_zip(*merged_bounds), F.array()).alias("removed")
    annotated_df = (
        joined_df.join(originals_df, "key", "left")
        .select("row", duplicates)
        .selectExpr("row", *bounds)
        .select("row", removed)
    )

    text = F.when(
        F.size("removed") > 0, _remove_line_spans("row.text", "removed")
    ).otherwise(F.col("row.text"))
    updated_row = (
        F.col("row").withField("text", text).withField("removed", F.col("removed"))
    )
    return annotated_df.select(updated_row.alias("row")).select("row.*")


def _split_lines(text: bytes) -> tuple[list[bytes], list[int]]:
    """Return the lines of a text and the indices of the non-blank ones."""
    lines = text.split(b"\n")
    return lines, [index for index, line in enumerate(lines) if line.strip()]


def _pack_spans(spans: str) -> Column:
    """Pack each span's start line and length into one long.

    A long's hash XORs its two halves, so packing the start and end lines instead would cause hash collisions.
    """
    return F.expr(
        f"transform({spans}, at -> shiftleft(bigint(at.first_line), 32) + at.end_line - at.first_line)"
    )


def _extract_candidate_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = []
        for text, spans in zip(
            batch["row"].field("text").cast(pa.binary()), batch["suspects"].to_pylist()
        ):
            lines = text.as_py().split(b"\n")
            contents.append(
                [
                    b"\n".join(lines[span["first_line"] : span["end_line"]])
                    for span in spans
                ]
            )
        yield batch.select(["key", "suspects"]).append_column(
            "contents", pa.array(contents, pa.list_(pa.binary()))
        )


def _remove_line_spans(text: str, spans: str) -> Column:
    """Remove the lines covered by the spans. The outer ``transform`` ensures the text is split only once."""
    starts = f"array(0) || {spans}.end_line"
    ends = f"{spans}.first_line || array(size(lines))"
    remaining_lines = f"flatten(zip_with({starts}, {ends}, (since, until) -> slice(lines, since + 1, until - since)))"
    return F.expr(
        rf"array_join(transform(array(split({text}, '\n')), lines -> {remaining_lines})[0], '\n')"
    )
