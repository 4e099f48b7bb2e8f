"""Run streaming queries with the available-now trigger and replay static tables as streams."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmart.schemas import Schema, to_ddl
from tripmart.sources.filesystem import Location


def read_parquet_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read Parquet files recursively from ``path`` as a stream with an explicit schema."""
    return (
        spark.readStream.schema(to_ddl(schema))
        .option("recursiveFileLookup", True)
        .parquet(path)
    )


def start_available_now(
    writer: DataStreamWriter, checkpoint_path: str
) -> StreamingQuery:
    """Start a query that resumes from ``checkpoint_path``, processes all available data, and then stops."""
    return (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def process_available_batches(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint_path: str,
) -> None:
    """Call ``handler`` with each new micro-batch and its batch ID. After a failure, Spark replays the last batch."""
    start_available_now(
        stream_df.writeStream.foreachBatch(handler), checkpoint_path
    ).awaitTermination()


def replay_in_micro_batches(
    df: DataFrame, base_path: str, pieces: int = 3
) -> Iterator[DataFrame]:
    """Split ``df`` into ``pieces`` partitions, yielding a stream after moving each one into its source directory.

    Rows are hash-partitioned, so they do not arrive in time or ID order. A job that processes the available data
    after each yield stops and resumes from its checkpoint between partitions.
    """
    spark = df.sparkSession
    staging_dir = Location(spark, f"{base_path}/waiting")
    source_dir = Location(spark, f"{base_path}/watched")
    df.withColumn("piece", F.pmod(F.xxhash64("*"), F.lit(pieces))).write.partitionBy(
        "piece"
    ).parquet(staging_dir.path)
    for name in staging_dir.child_names():
        if name.startswith("piece="):
            (staging_dir / name).move_to(source_dir / name.replace("=", "-"))
            yield read_parquet_stream(spark, source_dir.path, dict(df.dtypes))
