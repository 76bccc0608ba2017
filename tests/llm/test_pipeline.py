"""End-to-end corpus pipeline tests on synthetic data. Each stage consumes the previous stage's output."""

import random

import pytest

import corpus_pipeline
from pricebook.llm.corpus import TABLES
from pricebook.sources.tables import scratch_table
from tests.llm.made_up import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df

CLEAN, JUNK = range(60), range(60, 90)
COPY, NEAR_COPY, QUOTING, REPEATED, LONG = range(90, 95)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input rows and each stage's output rows, keyed by stage name."""
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: "\n".join(generate_text(rng, 9) for _ in range(20)) for n in CLEAN}
    texts |= {n: generate_text(rng, 90).upper().replace(" ", "!! ") for n in JUNK}
    texts |= {
        COPY: texts[0],
        NEAR_COPY: texts[1].replace("\n", " "),
        QUOTING: f"{generate_text(rng, 300)}\n{texts[2]}",
    }
    texts |= {REPEATED: generate_text(rng, 99), LONG: generate_text(rng, 20_000)}
    rows = [(n, text, (None, "a", "b")[n % 3]) for n, text in texts.items()]
    rows += [rows[REPEATED], (None, generate_text(rng, 99)), (98, None), (99, "")]
    docs = with_conflicting_columns(documents(spark, rows))
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = make_df(
        spark, TABLES["labels"], [(n, int(n in CLEAN), 0) for n in range(20, 80)]
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))

    results = {"input": docs.collect()}
    for name, stage in corpus_pipeline.STAGES:
        docs = scratch_table(stage(spark, docs, str(data_dir)))
        results[name] = docs.collect()
    return results


def ids(rows):
    return to_multiset((row.doc_id,) for row in rows if row.text)


def test_stages_before_packing_preserve_columns(stages):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert list(stages[name][0].asDict()) == list(stages["input"][0].asDict())
        assert all(row.n_chars == len(row.text) for row in stages[name] if row.text)
        assert_conflicting_columns_preserved(stages[name])


def test_quality_classifier_drops_only_low_quality_documents(stages):
    assert ids(stages["input"]) - ids(stages["quality_classifier"]) == to_multiset(
        zip(JUNK)
    )


def test_line_dedup_removes_exact_duplicate_and_quoted_text(stages):
    before, after = (
        {row.doc_id: row.text for row in stages[name]}
        for name in ("quality_classifier", "line_dedup")
    )
    assert {doc_id for doc_id in before if before[doc_id] != after.get(doc_id)} == {
        COPY,
        QUOTING,
    }
    assert COPY not in after and before[2].split("\n")[-1] not in after[QUOTING]


def test_near_dedup_keeps_one_document_per_cluster(stages):
    assert ids(stages["line_dedup"]) - ids(stages["simhash_near_dedup"]) == to_multiset(
        [(NEAR_COPY,), (REPEATED,)]
    )


def test_mixing_preserves_word_count_and_upsamples_small_sources(stages):
    words_before, words_after = (
        sum(len((row.text or "").split()) for row in stages[name])
        for name in ("simhash_near_dedup", "source_mixing")
    )
    assert abs(words_before - words_after) <= 2
    assert ids(stages["source_mixing"])[None,] == 3


def test_packing_includes_every_mixed_row(stages):
    first_pieces = [piece for piece in stages["packing"] if piece.start == 0]
    assert to_multiset((piece.doc_id,) for piece in first_pieces) == ids(
        stages["source_mixing"]
    )
    assert sum(len(piece.ids) for piece in stages["packing"]) == 4 * sum(
        piece.doc_tokens for piece in first_pieces
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        make_df(spark, TABLES[name], []).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
