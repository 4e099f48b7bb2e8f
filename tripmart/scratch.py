"""Scratch storage for intermediate results, kept in a shared directory so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tripmart.session import runs_on_one_machine, temporary_setting
from tripmart.sources.filesystem import OwnedFolder

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)

# Default Parquet row group size, which each writer buffers in memory.
_ROW_GROUP_BYTES = 128 * 1024 * 1024


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch folder that all executors can reach, which ``spark.checkpoint.dir`` names.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not runs_on_one_machine(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="tripmart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique directory path in shared scratch space."""
    return f"{_SCOPE.get() or get_scratch_root(spark)}/tripmart-{purpose}-{uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a shared scratch directory and delete it on exit. No result may depend on its files afterwards."""
    folder = OwnedFolder(spark, new_scratch_path(spark, purpose))
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch paths generated within the block. Generate the output path before entering it."""
    with temporary_folder(spark, "scope") as scope_dir:
        token = _SCOPE.set(scope_dir)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def write_and_reread(
    frame: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Write ``frame`` as a new Parquet table and return a scan of that table."""
    frame.write.parquet(path, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_partitioned_and_reread(
    frame: DataFrame, flag_columns: Sequence[str], path: str, compression: str
) -> DataFrame:
    """Like ``write_and_reread``, but partitioned by a few boolean ``flag_columns`` to enable partition pruning.

    Each task uses concurrent writers instead of sorting its rows, and splits one row group's buffer size among them.
    """
    spark = frame.sparkSession
    num_partitions = 2 ** len(flag_columns)
    writer = frame.write.partitionBy(*flag_columns).option(
        "parquet.block.size", _ROW_GROUP_BYTES // num_partitions
    )
    # Spark falls back to sorting as soon as the number of open writers reaches this limit.
    with temporary_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", num_partitions + 1
    ):
        writer.parquet(path, compression=compression)
    return spark.read.schema(frame.schema).parquet(path)


def materialize(
    frame: DataFrame, purpose: str, compression: str | None = None
) -> DataFrame:
    """Compute ``frame`` once and persist it to shared scratch space.

    The Parquet copy enables column pruning for each reader and gives the planner accurate size statistics.
    """
    return write_and_reread(
        frame, new_scratch_path(frame.sparkSession, purpose), compression
    )


class IterationState:
    """Materialized state of an iterative computation. Only the latest version is retained in scratch space."""

    def __init__(self, purpose: str):
        self._purpose = purpose
        self._folder: OwnedFolder | None = None

    def replace(self, frame: DataFrame) -> DataFrame:
        """Persist ``frame``, which may depend on the previous version, and then delete that version."""
        folder = OwnedFolder(
            frame.sparkSession, new_scratch_path(frame.sparkSession, self._purpose)
        )
        materialized = write_and_reread(frame, f"{folder.path}/rows")
        self.free()
        self._folder = folder
        return materialized

    def free(self) -> None:
        """Delete the latest version. Call this only when no result depends on it."""
        if self._folder is not None:
            self._folder.remove()
            self._folder = None


def truncate_lineage(frame: DataFrame) -> DataFrame:
    """Create a reliable checkpoint of ``frame``. For narrow aggregates this is cheaper than ``materialize``."""
    get_scratch_root(frame.sparkSession)
    return frame.checkpoint()
