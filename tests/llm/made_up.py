"""Text generators and document helpers for tests. All words and documents are synthetic."""

import random

from tests.support import make_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for temporary columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "copy",
    "size",
    "count",
    "draw",
    "suffix",
    "component",
    "whole",
    "start",
    "ids",
    "a.b",
)

_SYLLABLES = "an ble cé dor en fi gu hol in jä ka lo mer nu os pra".split()


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(rng: random.Random, word_count: int) -> str:
    """Generate random sentences with ``word_count`` words in total."""
    word_list = words(rng, word_count)
    return " ".join(
        " ".join(word_list[start : start + 9]).capitalize() + "."
        for start in range(0, word_count, 9)
    )


def documents(spark, rows):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    records = [
        (doc_id, text, "en", (*source, "web")[0], text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return make_df(spark, DOCUMENT_COLUMNS, records)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
