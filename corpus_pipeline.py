"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus tables. All stages
except the last return the columns of the documents table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebook.llm import queries
from pricebook.llm.corpus import WORD_PATTERN, read_corpus_table
from pricebook.llm.line_dedup import remove_repeated_chunks
from pricebook.llm.mixing import apply_mix
from pricebook.llm.simhash import drop_near_duplicates
from pricebook.sources.tables import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Only the text is scored, and null text is treated as empty."""
    return docs.filter(
        queries.quality_model(spark, sf_dir).score() >= queries.THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove blocks of lines seen earlier in the corpus, and drop documents that lose all their words as a result.

    Rows with null or empty text pass through unchanged. Duplicate rows are not deduplicated against each other.
    """
    deduped_df = remove_repeated_chunks(
        docs.selectExpr("doc_id", "text", "struct(* EXCEPT (text)) AS others")
    )
    filtered_df = deduped_df.filter(
        (F.size("removed") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return _with_char_count(
        filtered_df.select("text", "others.*").to(docs.schema.toNullable())
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first row of each SimHash cluster. Duplicate rows share a cluster, as do all texts without words."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and truncate documents to match each source's target share.

    A null source is treated as its own source. Texts without words are dropped.
    """
    return _with_char_count(apply_mix(docs, queries.training_mix(docs)))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return the pieces with their token ids. Null text counts as empty."""
    return queries.packed_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
