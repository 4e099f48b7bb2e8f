"""Tests that task retries (e.g. after executor loss) do not drop or duplicate rows."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpora import as_multiset, replace_random_words, make_df, random_text
from tripmart.llm import recipe
from tripmart.llm.exact_dedup import drop_exact_duplicates
from tripmart.llm.jaccard_join import near_duplicate_groups
from tripmart.llm.packing import pack_documents
from tripmart.llm.personal_data import sanitise
from tripmart.llm.substring_dedup import remove_repeated_passages

OPERATORS = {
    "exact copies": drop_exact_duplicates,
    "near copies": near_duplicate_groups,
    "passages": lambda docs: remove_repeated_passages(docs, shard_bytes=2000).drop(
        "removed"
    ),
    "personal data": lambda docs: sanitise(docs).drop("spans"),
    "packing": lambda docs: pack_documents(
        docs, recipe.get_tokenizer_path(), stretch_bytes=4000
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retry_does_not_change_output(spark, settings, name):
    @F.udf("string")
    def fail_on_first_attempt(doc_id, text):
        if doc_id % 40 == 39 and TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test")
        return text

    settings(
        {
            f"spark.sql.execution.{kind}.maxRecordsPerBatch": "5"
            for kind in ("arrow", "python.udf")
        }
    )
    docs = make_df(
        spark,
        [
            (
                n,
                f"{replace_random_words(random_text(n % 25, 60), n, n % 2)} u{n % 25}@example.org",
            )
            for n in range(120)
        ],
    )
    flaky_docs = docs.withColumn("text", fail_on_first_attempt("doc_id", "text"))
    assert as_multiset(OPERATORS[name](flaky_docs)) == as_multiset(
        OPERATORS[name](docs)
    )
