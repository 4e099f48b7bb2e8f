"""Turn raw documents into training sequences: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous stage and is checkpointed to the cluster's shared storage, so losing
an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm import recipe
from tripmart.scratch import scratch_scope, new_scratch_path, write_and_reread
from tripmart.session import build_session
from tripmart.sources.dataset import read_table

STAGES = [
    ("toxicity", recipe.remove_toxic),
    ("exact_dedup", recipe.remove_copies),
    ("jaccard_join", recipe.remove_near_copies),
    ("source_mixing", recipe.mix_sources),
    ("packing", recipe.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed sequence segments."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        checkpoint_path = new_scratch_path(spark, name)
        with scratch_scope(spark):
            docs = write_and_reread(stage(spark, docs, sf_dir), checkpoint_path, "zstd")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the pieces of the packed sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output, compression="zstd")


if __name__ == "__main__":
    main()
