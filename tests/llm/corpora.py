"""Small synthetic corpora for the tests."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Document = tuple[int | None, str | None]

# The operators' internal column names, a case variant of an input column, and a name that needs quoting.
CLASHING_NAMES = """
    shard row_id key load owner group_size rate copies n_tokens is_clean score spans label place vector extra_0
    TEXT a.b
""".split()


def make_df(
    spark: SparkSession,
    rows: list[tuple],
    num_partitions: int = 3,
    **column_types: pa.DataType,
) -> DataFrame:
    """Build a DataFrame from tuples. Without ``column_types``, the schema is ``(doc_id, text)``."""
    schema = pa.schema(column_types or {"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(num_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each of ``CLASHING_NAMES``, with the column name as its value."""
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of random words."""
    rng = random.Random(seed)
    return " ".join(make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def make_word(word_id: int) -> str:
    """Encode ``word_id`` as a unique alphabetic word."""
    return "".join(
        ("ba", "de", "fi", "go", "hu", "ka", "me", "no", "pu", "ré")[int(digit)]
        for digit in str(word_id)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace up to ``num_edits`` randomly chosen words with out-of-vocabulary words."""
    rng, words = random.Random(seed), text.split()
    for edit in range(num_edits):
        words[rng.randrange(len(words))] = f"x{make_word(seed)}x{make_word(edit)}"
    return " ".join(words)


def edge_case_documents() -> list[Document]:
    """Return documents with nulls, blank and very long texts, extreme ids, duplicate rows, and an id with two texts."""
    passage = random_text(900, 60)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "\x00 😀 Ünï İ"),
        (9005, random_text(901, 30_000)),
        (9006, "z" * 50_000),
        (None, None),
        (None, passage),
        (9007, passage),
        (9007, passage),
        (9007, random_text(902, 30)),
        (-(2**63), random_text(903, 25)),
        (2**63 - 2, random_text(903, 25)),
    ]


def as_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
