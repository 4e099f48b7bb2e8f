"""Exact text deduplication using an extendible hash index (Fagin et al., 1979) on shared storage.

The leading bits of a text's hash select a directory slot, which points to a bucket. A bucket that would overflow is
split on the next bit, doubling the directory if necessary. Each bucket is a key range processed by a single task,
which chains entries with the same hash and merges only byte-identical texts. The index supports incremental updates:
adding a batch rewrites only the affected buckets.
"""

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm.arrays import run_starts
from tripmart.llm.documents import select_id_and_text, alias_extra_columns
from tripmart.llm.tasks import ROW_BYTES, map_arrow_partitions, rechunk_batches
from tripmart.operators.skew import lookup_join
from tripmart.scratch import temporary_folder, new_scratch_path, write_and_reread
from tripmart.sources.filesystem import Location

BUCKET_BYTES = 32 << 20

# The directory has at most 2 ** MAX_DEPTH slots. Beyond that, buckets grow instead of splitting; tasks stream them.
MAX_DEPTH = 20

_KEY_BITS = 63
_SPARE_BITS = 2
_COMBINER_BYTES = 32 << 20
_ENTRY_COLUMNS = ("key", "load", "group_size", "chain_length")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by text, preserving all columns. See ``TextIndex`` for matching and tie-breaking rules."""
    return TextIndex.in_scratch(docs).kept_documents()


@dataclass(frozen=True)
class Directory:
    """Mapping from slots to buckets. Bucket 1 covers all keys, and bucket ``b`` splits into ``2b`` and ``2b + 1``."""

    slots: np.ndarray

    @property
    def depth(self) -> int:
        """Global depth: the number of leading key bits used to select a slot."""
        return len(self.slots).bit_length() - 1

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id for each key."""
        return self.slots[keys >> (_KEY_BITS - self.depth)]

    def split(self, buckets: np.ndarray) -> "Directory":
        """Split each given bucket in two, doubling the directory if any of them has only one slot."""
        slots = np.repeat(self.slots, 2 if buckets.max() >= len(self.slots) else 1)
        affected = np.flatnonzero(np.isin(slots, buckets))
        slots_per_half = len(slots) >> (np.log2(slots[affected]).astype(np.int64) + 1)
        slots[affected] = (len(slots) + affected) // slots_per_half
        return Directory(slots)

    def grown_for(
        self, keys: np.ndarray, sizes: np.ndarray, capacity: int
    ) -> "Directory":
        """Split buckets until each has a total size within ``capacity`` or holds only one of the distinct ``keys``."""
        directory = self
        while True:
            key_buckets = directory.bucket_of(keys)
            buckets, bucket_indices, key_counts = np.unique(
                key_buckets, return_inverse=True, return_counts=True
            )
            overflowing = buckets[
                (np.bincount(bucket_indices, sizes) > capacity) & (key_counts > 1)
            ]
            if not len(overflowing):
                return directory
            directory = directory.split(overflowing)


class TextIndex:
    """Persistent index of distinct document texts, stored under ``root``. Concurrent writers are not supported.

    Texts are compared byte for byte regardless of length, and null equals the empty string. Among duplicates, the row
    with the largest ``doc_id`` is kept; null ids rank last and ties are broken arbitrarily. Repeated rows all count
    towards the group size. Adding an empty batch leaves the contents unchanged. All batches must have the same schema.
    Reducing ``hash_bits`` lengthens the collision chains but does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        bucket_bytes: int = BUCKET_BYTES,
        hash_bits: int = _KEY_BITS,
    ):
        self._spark = spark
        self._root = Location(spark, root)
        self._bucket_bytes = bucket_bytes
        versions = [
            name
            for name in (self._root / "directory").child_names()
            if name.endswith(".json")
        ]
        metadata = (
            json.loads((self._root / "directory" / versions[-1]).read_text())
            if versions
            else {}
        )
        self._version = len(versions)
        self._hash_bits = metadata.get("hash_bits", hash_bits)
        self._columns = metadata.get("columns")
        self._schema = StructType.fromJson(metadata["schema"]) if metadata else None
        self._folders = {
            int(bucket): folder
            for bucket, folder in metadata.get("folders", {}).items()
        }
        self.directory = Directory(np.array(metadata.get("slots", [1])))

    @classmethod
    def in_scratch(cls, docs: DataFrame) -> "TextIndex":
        """Build a temporary index of ``docs`` in scratch storage for the current run."""
        return cls(
            docs.sparkSession, new_scratch_path(docs.sparkSession, "text-index")
        ).add(docs)

    def add(self, docs: DataFrame) -> "TextIndex":
        """Add a batch atomically. New bucket files become visible only after the new directory is committed."""
        size_expr = f"coalesce(octet_length(text), 0) + {ROW_BYTES}L AS load"
        entries = alias_extra_columns(docs, "doc_id", "text").withColumn(
            "key", self._key()
        )
        entries = entries.selectExpr(
            "*", size_expr, "1L AS group_size", "1 AS chain_length"
        )
        if self._schema is None:
            self._columns, self._schema = docs.columns, entries.schema.toNullable()
        elif (docs.columns, entries.schema.simpleString()) != (
            self._columns,
            self._schema.simpleString(),
        ):
            raise ValueError(
                f"this index holds documents with other columns or types: {self._columns}"
            )

        keys, sizes, is_new = self._measure(entries)
        is_affected = np.isin(
            self.directory.bucket_of(keys), self.directory.bucket_of(keys[is_new])
        )
        replaced = set(self.directory.bucket_of(keys[is_affected]).tolist())
        directory = self.directory.grown_for(
            keys[is_affected], sizes[is_affected], self._bucket_bytes
        )
        buckets = np.unique(directory.bucket_of(keys[is_affected]))
        written = (
            self._write_buckets(
                entries.union(self._entries(replaced)), directory, buckets
            )
            if replaced
            else {}
        )
        unchanged = {
            bucket: folder
            for bucket, folder in self._folders.items()
            if bucket not in replaced
        }
        self._commit(directory, unchanged | written)
        return self

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated documents, one row per distinct text."""
        return self._entries().drop(*_ENTRY_COLUMNS).toDF(*self._columns)

    def groups_of(self, docs: DataFrame, **text_exprs: Column) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size`` and ``kept`` for each row of already indexed ``docs``.

        ``kept`` is true if the row has the retained id, including all repeats of that row. ``text_exprs`` defines
        additional columns derived from ``text``. A single-entry chain means all texts with that hash were verified
        equal during indexing, so texts are compared again only for hash collisions.
        """
        keyed_docs = select_id_and_text(docs).withColumn("key", self._key())
        entries = self._entries()
        groups = entries.selectExpr(
            *_ENTRY_COLUMNS, "bigint(doc_id) AS keep_id", "coalesce(text, '') AS text"
        )
        derived = [column.alias(name) for name, column in text_exprs.items()]
        matched = keyed_docs.select("key", "doc_id", *derived).join(
            groups.filter("chain_length = 1").drop("text"), "key"
        )
        collisions = groups.filter("chain_length > 1")
        if not collisions.isEmpty():
            colliding_docs = lookup_join(
                keyed_docs, collisions.select("key").distinct(), ["key"], "semi"
            )
            matched = matched.unionByName(
                colliding_docs.join(collisions, ["key", "text"])
                .select("*", *derived)
                .drop("text")
            )
        return matched.selectExpr(
            "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", *text_exprs
        )

    def _key(self) -> Column:
        hashed = F.shiftrightunsigned(
            F.xxhash64(F.coalesce("text", F.lit(""))), 64 - self._hash_bits
        )
        return F.shiftleft(hashed, _KEY_BITS - self._hash_bits)

    def _entries(self, buckets: set[int] | None = None) -> DataFrame:
        if self._schema is None:
            raise FileNotFoundError(f"no index at {self._root.path}")
        folders = [
            folder
            for bucket, folder in self._folders.items()
            if buckets is None or bucket in buckets
        ]
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._root.path}/{folder}" for folder in folders)
        )

    def _measure(
        self, new_entries: DataFrame
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute a size histogram over at most ``2 ** MAX_DEPTH`` key ranges, a few times finer than the buckets.

        Returns each non-empty range's start key, its deduplicated size in bytes, and whether it has any new entries.
        """
        existing = self._entries().selectExpr("key", "load", "false AS is_new")
        entry_sizes = existing.union(new_entries.selectExpr("key", "load", "true"))
        key_sizes = entry_sizes.groupBy("key").agg(
            F.max("load").alias("load"), F.max("is_new").alias("is_new")
        )
        with temporary_folder(self._spark, "key-loads") as folder:
            key_sizes = write_and_reread(key_sizes, f"{folder}/loads")
            buckets_needed = max(
                (key_sizes.agg(F.sum("load")).first()[0] or 0) / self._bucket_bytes, 1
            )
            depth = min(
                max(
                    math.ceil(math.log2(buckets_needed)) + _SPARE_BITS,
                    self.directory.depth,
                ),
                MAX_DEPTH,
            )
            range_start = F.shiftleft(
                F.shiftright("key", _KEY_BITS - depth), _KEY_BITS - depth
            )
            histogram = (
                key_sizes.groupBy(range_start)
                .agg(F.sum("load"), F.max("is_new"))
                .toArrow()
            )
        keys, sizes, is_new = (column.to_numpy() for column in histogram.columns)
        return keys, sizes, is_new

    def _write_buckets(
        self, entries: DataFrame, directory: Directory, buckets: np.ndarray
    ) -> dict[int, str]:
        """Repartition entries by bucket, deduplicate and write them, and return each bucket's output folder."""
        routing = self._spark.sparkContext.broadcast((directory, buckets))

        def assign_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
            target_directory, target_buckets = routing.value
            # Combine duplicates map-side, so a frequent text is shuffled only once per chunk.
            for merged in map(
                _merge_duplicate_texts, rechunk_batches(batches, _COMBINER_BYTES)
            ):
                partition_ids = np.searchsorted(
                    target_buckets, target_directory.bucket_of(merged["key"].to_numpy())
                )
                yield merged.append_column("owner", [partition_ids.astype(np.int32)])

        schema = StructType(list(self._schema.fields)).add("owner", "integer")
        shuffled = map_arrow_partitions(
            entries, assign_partitions, schema
        ).repartitionById(len(buckets), F.col("owner"))
        version_path = f"buckets/{self._version:08}-{uuid4().hex}"
        deduplicated = map_arrow_partitions(
            shuffled.sortWithinPartitions("key"), _deduplicate_bucket, schema
        )
        deduplicated.write.parquet(
            f"{self._root.path}/{version_path}", partitionBy="owner", compression="zstd"
        )
        return {
            bucket: f"{version_path}/owner={partition_id}"
            for partition_id, bucket in enumerate(buckets.tolist())
        }

    def _commit(self, directory: Directory, folders: dict[int, str]) -> None:
        metadata = {
            "hash_bits": self._hash_bits,
            "columns": self._columns,
            "schema": self._schema.jsonValue(),
            "slots": directory.slots.tolist(),
            "folders": folders,
        }
        (self._root / "directory" / f"{self._version:08}.json").create_text(
            json.dumps(metadata)
        )
        self.directory, self._folders, self._version = (
            directory,
            folders,
            self._version + 1,
        )


def _deduplicate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Deduplicate a bucket's entries, which must be sorted by key. Only the last chain is buffered between chunks."""
    pending_chain = []
    for entries in rechunk_batches(batches):
        merged = _merge_duplicate_texts(pa.concat_tables([*pending_chain, entries]))
        last_chain_start = len(merged) - merged["chain_length"][-1].as_py()
        pending_chain = [merged.slice(last_chain_start)]
        yield merged.slice(0, last_chain_start)
    yield from pending_chain


def _merge_duplicate_texts(entries: pa.Table) -> pa.Table:
    """Return one entry per distinct text, sorted by key. Hash collisions are resolved by comparing bytes."""
    ranked = entries.select(["key", "doc_id", "group_size"]).append_column(
        "row", [np.arange(len(entries))]
    )
    ranked = ranked.sort_by([("key", "ascending"), ("doc_id", "descending")])
    keys = ranked["key"].to_numpy()
    row_ids = ranked["row"].to_numpy()
    sizes = ranked["group_size"].to_numpy().copy()
    texts = entries["text"].cast(pa.binary())
    starts = run_starts(keys)
    counts = np.diff(starts, append=len(keys))
    chain_lengths = np.ones(len(keys), np.int32)
    for start, count in zip(starts[counts > 1], counts[counts > 1]):
        chain: list[tuple[bytes, int]] = []
        for idx in range(start, start + count):
            text = texts[row_ids[idx]].as_py() or b""
            match_idx = next(
                (seen_idx for seen_text, seen_idx in chain if seen_text == text), None
            )
            if match_idx is None:
                chain.append((text, idx))
            else:
                sizes[match_idx], sizes[idx] = sizes[match_idx] + sizes[idx], 0
        chain_lengths[start : start + count] = len(chain)
    is_kept = sizes > 0
    merged = entries.drop_columns(["group_size", "chain_length"]).take(row_ids[is_kept])
    merged = merged.append_column("group_size", [sizes[is_kept]]).append_column(
        "chain_length", [chain_lengths[is_kept]]
    )
    return merged.select(entries.column_names)
