"""Corpus queries that run the operators with production settings, given a SparkSession and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.functions.sql import is_in
from pricebook.llm.corpus import read_corpus_table
from pricebook.llm.line_dedup import remove_repeated_chunks
from pricebook.llm.mixing import plan_mix, assign_cyclic_weights
from pricebook.llm.packing import pack_sequences
from pricebook.llm.quality import QualityModel, train_quality_model
from pricebook.llm.secret_scan import PLAIN_KINDS, scan_secrets
from pricebook.llm.simhash import simhash_components
from pricebook.llm.toxicity import train_toxicity_model
from pricebook.llm.vector_search import quantize, top_inner_products

THRESHOLD = 0.3
QUALITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 5 = 0"
TOXICITY_HOLDOUT_FILTER = "crc32(string(doc_id)) % 4 = 2"
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT asking.vec_id AS query_id, other.vec_id, list_dot_product(asking.vector, other.vector)::BIGINT AS score
    FROM vectors asking JOIN vectors other ON asking.vec_id != other.vec_id
    WHERE asking.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 20
"""


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines from each document that duplicate an earlier chunk in the corpus."""
    return remove_repeated_chunks(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "text",
        "size(removed) AS removed_chunks",
        "aggregate(removed, 0, (lines, span) -> lines + span.end_line - span.first_line) AS removed_lines",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix samples from each document."""
    plan = training_mix(_read_documents(spark, data_dir))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as a string, with counts and a checksum of the plain regex matches."""

    def serialize_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    plain_spans_expr = f"filter(secrets, span -> {is_in('span.kind', PLAIN_KINDS)})"
    return scan_secrets(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(secrets, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PLAIN_KINDS
        ],
        f"sha2({serialize_spans(plain_spans_expr)}, 256) AS base_sha256",
        f"{serialize_spans('secrets')} AS spans",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each embedding whose ``vec_id`` is a multiple of 20."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"), scale=64)
    return top_inner_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packed_pieces(_read_documents(spark, data_dir)).drop("ids")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model trained with a 20% holdout."""
    return _scores(
        _read_documents(spark, data_dir),
        quality_model(spark, data_dir).score(),
        QUALITY_HOLDOUT_FILTER,
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the id of the first document in its near-duplicate group."""
    groups = simhash_components(
        _read_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with a 25% holdout."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_HOLDOUT_FILTER)
    )
    return _scores(docs, model.score(), TOXICITY_HOLDOUT_FILTER)


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled documents in ``data_dir``, excluding the holdout set."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_HOLDOUT_FILTER)
    return train_quality_model(_read_documents(spark, data_dir), labels)


def training_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with the same total word count as ``docs``, weighting sources by ``SOURCE_WEIGHTS``."""
    return plan_mix(
        docs,
        assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        share=1.0,
        max_epochs=MAX_EPOCHS,
    )


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the documents and return one row per piece, with its slice of the sequence's ``ids`` and their checksum.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    sequences = pack_sequences(docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    piece_token_ids = F.expr("substring(ids, int(4 * offset + 1), int(4 * length))")
    pieces = sequences.selectExpr("sequence_id", "ids", "inline(pieces)").withColumn(
        "ids", piece_token_ids
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, holdout_filter: str
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(f"NOT ({holdout_filter})").selectExpr(
        "doc_id", f"{label_col} AS label"
    )


def _scores(docs: DataFrame, score_col: Column, holdout_filter: str) -> DataFrame:
    scored = docs.select(
        "doc_id", F.expr(holdout_filter).alias("held_out"), score_col.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
