"""Tests for content-defined chunking and line deduplication. Only exact duplicates of earlier chunks are removed."""

import random
from itertools import pairwise

import pytest

from pricebook.llm.line_dedup import LineChunker, remove_repeated_chunks
from pricebook.runtime import session_settings
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan


class CollidingChunking(LineChunker):
    def chunk_hash(self, chunk):
        return len(chunk) % 3


def lines(seed, count):
    rng = random.Random(seed)
    return [generate_text(rng, 6) for _ in range(count)]


def chunk_texts(text_lines):
    return [
        tuple(text_lines[start:end])
        for start, end, _ in LineChunker().chunks("\n".join(text_lines).encode())
    ]


def reference_dedup(rows, chunking=LineChunker()):
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        input_lines = text.split("\n")
        output_lines = list(input_lines)
        nonblank_indices = [
            index for index, line in enumerate(input_lines) if line.strip()
        ]
        windows = {
            (first, last + 1)
            for first, last in zip(
                nonblank_indices, nonblank_indices[chunking.window - 1 :]
            )
        }
        for start, end in sorted(
            windows | {chunk[:2] for chunk in chunking.chunks(text.encode())}
        ):
            chunk = tuple(input_lines[start:end])
            if chunk in seen:
                output_lines[start:end] = [None] * (end - start)
            seen.add(chunk)
        results.append(
            (doc_id, "\n".join(line for line in output_lines if line is not None))
        )
    return results


def test_chunks_cover_all_lines_and_respect_size_limits():
    text_lines = lines(1, 300) + ["again"] * 100
    spans = [
        range(start, end)
        for start, end, _ in LineChunker().chunks("\n".join(text_lines).encode())
    ]
    assert (spans[0].start, spans[-1].stop) == (0, len(text_lines))
    assert {previous.stop - current.start for previous, current in pairwise(spans)} == {
        0,
        1,
    }
    assert set(map(len, spans)) == {2, 3}


@pytest.mark.parametrize("size", [4, 6, 20])
def test_shared_block_yields_matching_chunks_in_different_contexts(size):
    for seed in range(0, 1500, 5):
        block = lines(seed, size)
        chunks_a, chunks_b = (
            set(chunk_texts(lines(seed + n, 3 + n) + block + lines(seed + n + 2, 5)))
            for n in (1, 2)
        )
        shared = {line for chunk in chunks_a & chunks_b for line in chunk}
        assert shared and set(block[2:-2]) <= shared <= set(block)


@pytest.mark.parametrize("size", [2, 3, 4, 7])
def test_removes_entire_duplicate_block_between_unique_lines(spark, size):
    rows, expected = [], []
    for seed in range(0, 300, 5):
        block = ("\n\n" if seed % 2 else "\n").join(lines(seed, size))
        original = "\n".join([*lines(seed + 1, 4), block, *lines(seed + 2, 5)])
        prefix = lines(seed + 3, 3)
        suffix = lines(seed + 4, 4)
        rows += [(seed, original), (seed + 1, "\n".join([*prefix, block, *suffix]))]
        expected += [
            (seed, original, []),
            (seed + 1, "\n".join(prefix + suffix), [(3, 4 + block.count("\n"))]),
        ]
    assert to_multiset(
        remove_repeated_chunks(documents(spark, rows)), "doc_id", "text", "removed"
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "chunking", [LineChunker(), LineChunker(2, 8), LineChunker(5, 9)], ids=str
)
def test_handles_nested_chunks_and_windows_and_shared_boundaries(spark, chunking):
    rng = random.Random(2)
    letters = ["", *"abcdefghijklmnopqrst"[: 20 if chunking.window == 2 else 3]]
    rows = [
        (n, "\n".join(rng.choices(letters, k=rng.randrange(2, 60)))) for n in range(60)
    ]
    actual = remove_repeated_chunks(documents(spark, rows), chunking)
    assert to_multiset(actual, "doc_id", "text") == to_multiset(
        reference_dedup(rows, chunking)
    )


def test_removed_spans_list_each_dropped_line_once_and_distinct_lines_are_preserved(
    spark,
):
    rng = random.Random(1)
    texts = [
        "\n".join(rng.choices("abcdefg", k=rng.randrange(2, 40))) for _ in range(40)
    ] + ["x\n" * 50 + "x"]
    result = remove_repeated_chunks(documents(spark, enumerate(texts))).collect()
    for row in result:
        removed_indices = [index for span in row.removed for index in range(*span)]
        assert removed_indices == sorted(set(removed_indices))
        assert row.text.split() == [
            line
            for n, line in enumerate(texts[row.doc_id].split())
            if n not in removed_indices
        ]
    assert {line for row in result for line in row.text.split()} == set("abcdefgx")


def test_duplicate_of_long_document_becomes_empty(spark):
    text = "\n".join(map(str, range(200_000)))
    assert to_multiset(
        remove_repeated_chunks(documents(spark, [(1, text), (2, text)])), "text"
    ) == to_multiset([(text,), ("",)])


@pytest.mark.parametrize("shift", [1, 2, 3, 10])
def test_prepending_lines_changes_only_leading_chunk_boundaries(shift):
    block = lines(2, 200)
    assert set(chunk_texts(block)[1:]) <= set(chunk_texts(lines(3, shift) + block))


@pytest.mark.parametrize(
    "chunking", [LineChunker(), CollidingChunking()], ids=["hashes", "colliding hashes"]
)
def test_dedup_matches_sequential_reference(spark, chunking):
    shared = lines(4, 40)
    rows = [
        (n, "\n".join(lines(100 + n, n % 5) + shared[n % 7 :] + lines(200 + n, n % 3)))
        for n in range(30)
    ]
    rows += [
        (30, "\n".join(lines(5, 30) * 3)),
        (31, "\n\n".join(shared)),
        (32, "\n".join(lines(6, 30_000) + shared)),
    ]
    rows += [(33, rows[3][1]), (34, "\n".join(lines(7, 9) + shared[:1]))]
    expected = reference_dedup(rows)
    assert to_multiset(
        remove_repeated_chunks(documents(spark, rows), chunking), "doc_id", "text"
    ) == to_multiset(expected)
    assert sum(shared[20] in text for _, text in expected) == 2
    assert (expected[0], expected[33], expected[34]) == (rows[0], (33, ""), rows[34])


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "one"),
        (4, "one"),
        (5, "a\r\nb\n"),
        (5, "a\r\nb\n"),
        (6, "\na\r\nb"),
    ]
    rows += [(None, "c\nd"), (7, "c\nd"), (7, "\n \n")]
    result = remove_repeated_chunks(
        with_conflicting_columns(documents(spark, rows)).selectExpr("*", "0 AS removed")
    )
    actual = result.collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(
        [*rows[:6], (6, ""), rows[7], (7, ""), rows[9]]
    )
    assert to_multiset(
        (row.doc_id, *span) for row in actual for span in row.removed
    ) == to_multiset([(6, 1, 3), (7, 0, 2)])
    assert_conflicting_columns_preserved(actual)


def test_handles_empty_input(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark):
    docs = documents(spark, [(n, "\n".join(lines(n % 3, 4))) for n in range(9)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = remove_repeated_chunks(docs)
        result.collect()
    plan_nodes = (
        get_physical_plan(result).partition("== Initial Plan ==")[0].splitlines()
    )
    assert any("ReusedExchange" in node and "row#" in node for node in plan_nodes)
    # One shuffle each for the documents, the duplicate candidates and their first occurrences.
    assert (
        sum(
            "- Exchange hashpartitioning(" in node and "key" in node
            for node in plan_nodes
        )
        <= 3
    )
