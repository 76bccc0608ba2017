"""Corpus table schemas, the document key, and bounded sampling of training data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.sources.tables import scratch_table, get_table_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "embeddings": "vec_id long, embedding array<double>",
    "pages": "page_id long, url string, html string",
}

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite key of id and text hash. Rows with the same id and text are one document; rows with a shared or null id are
# distinguished by their text. Keys sort by id, nulls first. The hash is nullable so that the key has the same type
# before and after it is written to a table, which lets joins on it reuse the same partitioning.
DOCUMENT_KEY = (
    "struct(doc_id, IF(text IS NULL, NULL, xxhash64(text)) AS text_hash) AS key"
)


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(get_table_path(corpus_dir, name))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and a ``row`` struct of its columns. Nesting avoids column name collisions."""
    return docs.selectExpr(DOCUMENT_KEY, "struct(*) AS row")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents, returning ``text``, ``label`` and a hash of the id as ``draw``.

    Rows in ``labels`` are ignored unless they have a ``doc_id`` and a ``label`` of 0 or 1. The lowest hashes are
    selected, so the sample is deterministic. Duplicate ids collapse to one row with the maximum label and text.
    """
    sampled_labels_df = (
        labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(max(label)) AS label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_rows)
    )
    labelled_df = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    return scratch_table(
        labelled_df.groupBy("draw", "label").agg(
            F.expr("coalesce(max(text), '') AS text")
        )
    )
