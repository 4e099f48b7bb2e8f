"""Helpers for selecting document columns without name collisions and for sampling labelled examples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.operators.columns import require_columns

_RANDOM_BITS = 53


def alias_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Give all columns except ``names`` positional aliases to avoid collisions with an operator's own columns."""
    require_columns(df, names)
    name_by_position = {df.columns.index(name): name for name in names}
    return df.toDF(
        *(
            name_by_position.get(position, f"extra_{position}")
            for position in range(len(df.columns))
        )
    )


def restore_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    """Undo ``alias_extra_columns``, returning exactly the columns of ``original_df``."""
    current_columns = set(df.columns)
    names = [
        f"extra_{i}" if f"extra_{i}" in current_columns else name
        for i, name in enumerate(original_df.columns)
    ]
    return df.select(*names).toDF(*original_df.columns)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a long and ``text`` with nulls replaced by empty strings."""
    return alias_extra_columns(docs, "doc_id", "text").selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(text, '') AS text"
    )


def deterministic_rand(*columns: Column | str) -> Column:
    """Hash ``columns`` to a pseudo-random number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - _RANDOM_BITS) / float(
        1 << _RANDOM_BITS
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_examples`` labelled documents, deduplicated by text.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. If an id or a text has multiple
    labels, or an id has multiple texts, the maximum is used. Ids are sampled first to avoid shuffling the corpus.
    """
    id_labels = (
        alias_extra_columns(labels, "doc_id", "label")
        .select("doc_id", "label")
        .dropna()
    )
    id_labels = (
        id_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .withColumn("draw", deterministic_rand("doc_id"))
    )
    candidates = id_labels.filter(
        F.col("draw") < 2 * (max_examples + 10) / max(id_labels.count(), 1)
    )
    sampled_labels = candidates.orderBy("draw", "doc_id").limit(max_examples)
    examples = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    deduped_by_id = examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduped_by_id.groupBy("text").agg(F.max("label").alias("label"))
