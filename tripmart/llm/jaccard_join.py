"""An exact self-join of documents on the Jaccard similarity of their word shingles, using T-occurrence search.

1. Compute each shingle's document frequency. Shingles unique to one document need no posting list, and a document
   with too many of them can't reach the required overlap with any other.
2. Deduplicate identical shingle sets into one node, so a group of duplicates is searched once.
3. Two similar sets share one of their rarest shingles (the prefix and position filters of Xiao et al., 2008). Pick a
   leader among the sets with each such shingle, and group sets into cells by leader, so every link lies within a cell.
4. Partition cells into blocks of bounded size, in which each set probes an inverted index with ``divide_skip``.

Grouping needs only enough links to connect each component. A large cell is therefore searched block by block first,
with the leader replicated to every block. Only sets still unconnected to the leader are then compared across blocks.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    get_bytes_and_offsets,
    run_starts,
)
from tripmart.llm.divide_skip import InvertedIndex
from tripmart.llm.documents import (
    select_id_and_text,
    restore_columns,
    alias_extra_columns,
)
from tripmart.llm.shards import (
    FREQUENCY_LOOKUP,
    SHARD_BYTES,
    LookupRequest,
    Shards,
    unpack_responses,
    build_frequency_request,
)
from tripmart.llm.tasks import to_spark_schema
from tripmart.llm.words import TokenizedTexts
from tripmart.operators.graphs import connected_components
from tripmart.scratch import materialize

BLOCK_SETS = 128

# A set with more shingles than this takes up multiple slots when blocks are sized.
_SHINGLES_PER_SLOT = 4096

_PROFILES_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "row_id": pa.int64(),
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        # The representative: the first row in the shard with the same set. Null if the document can have no links.
        "twin": pa.int64(),
        # The remaining fields are populated for representatives only.
        "digest": pa.binary(),
        "shingles": pa.binary(),
        "prefix": pa.list_(pa.int64()),
        "n_indexed": pa.int64(),
        "n_shared": pa.int64(),
        "typicality": pa.float64(),
    }
)
_EDGES_SCHEMA = pa.schema({"source": pa.int64(), "target": pa.int64()})
_LINKS_SCHEMA = _EDGES_SCHEMA.append(pa.field("similarity", pa.float64()))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Assign each document to a near-duplicate group. See ``JaccardJoin.groups``."""
    return JaccardJoin(select_id_and_text(docs), shingle_words, threshold).groups()


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one document per near-duplicate group. See ``JaccardJoin.kept_documents``."""
    return JaccardJoin(docs, shingle_words, threshold).kept_documents()


class JaccardJoin:
    """Link documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Texts are ASCII-lowercased and split on ASCII whitespace, and shingles are compared by 64-bit fingerprint. A text
    with too few words forms a single shingle. A null or blank text has no shingles and no links. Texts are never
    truncated. Rows are identified independently of ``doc_id``, so repeated rows are linked like any other duplicates.
    Null ids sort last. Empty input gives empty output. ``block_sets`` and ``shard_bytes`` bound per-task memory and
    don't affect the results.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        block_sets: int = BLOCK_SETS,
        shard_bytes: int = SHARD_BYTES,
    ):
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )
        self._docs = docs
        self._threshold = Fraction(threshold).limit_denominator()
        self._block_sets = block_sets
        self._corpus = Shards.of_documents(
            alias_extra_columns(docs, "doc_id", "text"), shard_bytes
        )
        frequencies = self._corpus.select("text").inquire(
            FREQUENCY_LOOKUP, partial(_request_frequencies, shingle_words)
        )
        build_profiles = partial(_build_profiles, shingle_words, self._threshold)
        profiles = self._corpus.select("doc_id", "text").visit(
            build_profiles, to_spark_schema(_PROFILES_SCHEMA), frequencies
        )
        self._profiles = materialize(profiles, "shingle-sets")

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``set_id`` for each row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``set_id`` is the smallest
        with the same non-empty shingle set.
        """
        linked = self._profiles.join(self._keepers, "twin").withColumn(
            "component_id", F.col("keeper.doc_id")
        )
        singletons = self._profiles.filter("twin IS NULL").select(
            "doc_id", "n_shingles", "doc_id", "doc_id"
        )
        return linked.select("doc_id", "n_shingles", "component_id", "set_id").union(
            singletons
        )

    def kept_documents(self) -> DataFrame:
        """Return the row with the smallest id in each group, with all its columns. Ties are broken by read order."""
        linked = self._profiles.join(self._keepers, "twin")
        dropped = linked.filter("row_id != keeper.row_id").select("shard", "row_id")
        return restore_columns(
            self._corpus.visit(_drop_rows, self._corpus.rows.schema, dropped),
            self._docs,
        )

    def pairs(self) -> DataFrame:
        """Return every link between distinct sets: ``set_id``, a greater ``other_set_id``, and their ``similarity``.

        Unlike ``groups``, this is quadratic in the size of a group of texts that are all similar but not identical.
        """
        links = self._links
        for endpoint in ("source", "target"):
            links = links.join(
                self._sets.selectExpr(
                    f"node AS {endpoint}", f"first.doc_id AS {endpoint}_id"
                ),
                endpoint,
            )
        ordered_ids = (
            "least(source_id, target_id) AS set_id",
            "greatest(source_id, target_id) AS other_set_id",
        )
        return links.selectExpr(*ordered_ids, "similarity")

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows linked to it, including duplicates.

        This requires the same search as ``pairs``. Duplicates are counted per set, without enumerating their pairs.
        """
        linkable = self._profiles.filter("twin IS NOT NULL")
        shard_counts = linkable.groupBy("twin").agg(
            F.max("digest").alias("digest"), F.count("*").alias("rows")
        )
        shard_counts = materialize(
            shard_counts.join(self._sets, "digest").select("twin", "node", "rows"),
            "set-sizes",
        )
        rows_per_node = shard_counts.groupBy("node").agg(F.sum("rows").alias("rows"))
        symmetric_edges = self._links.select("source", "target").union(
            self._links.select("target", "source")
        )
        neighbours = (
            symmetric_edges.toDF("linked", "node")
            .join(rows_per_node, "node")
            .select("linked", "rows")
        )
        degrees = (
            rows_per_node.union(neighbours)
            .groupBy("node")
            .agg((F.sum("rows") - 1).alias("n_links"))
        )
        degree_lookup = shard_counts.join(degrees, "node").select("twin", "n_links")
        singletons = self._profiles.filter("twin IS NULL").selectExpr("doc_id", "0L")
        return (
            linkable.join(degree_lookup, "twin")
            .select("doc_id", "n_links")
            .union(singletons)
        )

    @cached_property
    def _links(self) -> DataFrame:
        """All links between nodes, deduplicated."""
        members = self._members.withColumn("label", F.col("node"))
        block_pairs = self._meetings(members, members).filter(
            "own_block <= other_block"
        )
        return materialize(
            self._search(block_pairs, _find_all_links, _LINKS_SCHEMA).distinct(),
            "all-links",
        )

    @cached_property
    def _twins(self) -> DataFrame:
        """One representative row per shard for each set that may have links."""
        return self._profiles.filter("row_id = twin")

    @cached_property
    def _sets(self) -> DataFrame:
        """Each distinct set's ``digest``, its graph ``node``, and its ``first`` row by id."""
        first_row = F.expr(
            "min(struct(doc_id IS NULL AS lacks_id, doc_id, row_id)) AS first"
        )
        by_shard = (
            self._profiles.filter("twin IS NOT NULL")
            .groupBy("twin")
            .agg(F.max("digest").alias("digest"), first_row)
        )
        sets = by_shard.groupBy("digest").agg(
            F.min("twin").alias("node"), F.min("first").alias("first")
        )
        return materialize(sets, "distinct-sets")

    @cached_property
    def _members(self) -> DataFrame:
        """The sets in each ``cell``, with their shingles. A cell is keyed by its leader's node id."""
        nodes = self._twins.withColumnRenamed("twin", "node")
        prefixes = nodes.select(
            "node", "n_shingles", "prefix", "n_indexed", "n_shared", "typicality"
        )
        tokens = prefixes.join(self._sets, "node", "semi").selectExpr(
            "*", "posexplode(prefix) AS (rank, token)"
        )
        # Position filter: a pair need only match on its rarest common shingle, so rarer ones can't add to its overlap.
        numerator, denominator = self._threshold.as_integer_ratio()
        max_size_expr = f"(n_shared - rank) * {numerator + denominator} DIV {numerator} - n_shingles AS largest_partner"
        tokens = tokens.selectExpr(
            "*", "rank < n_indexed AS indexed", max_size_expr
        ).drop("prefix")
        # Pick the set with the highest typicality as leader, since it is the most likely to link to all the others.
        leaders = tokens.groupBy("token").agg(
            F.expr("max(if(indexed, struct(typicality, node), NULL)).node AS cell"),
            F.expr("min(if(indexed, n_shingles, NULL)) AS smallest"),
            F.count("*").alias("holders"),
        )
        # Materialize first so that Spark can split the skewed partitions of frequent tokens in the join.
        leaders = materialize(
            leaders.filter("holders > 1 AND cell IS NOT NULL").drop("holders"),
            "leaders",
        )
        candidates = tokens.join(leaders, "token").filter(
            "indexed OR largest_partner >= smallest"
        )
        members = candidates.groupBy("cell", "node").agg(
            F.max("indexed").alias("indexed"),
            F.max("largest_partner").alias("largest_partner"),
        )
        return materialize(
            members.join(nodes.select("node", "n_shingles", "shingles"), "node"),
            "cells",
        )

    @cached_property
    def _keepers(self) -> DataFrame:
        """A lookup from each representative (``twin``) to its ``set_id`` and its group's first row (``keeper``)."""
        sets = _with_component_label(self._sets, self._components())
        canonical_rows = materialize(
            sets.groupBy("label").agg(F.min("first").alias("keeper")), "keepers"
        )
        resolved = sets.join(canonical_rows, "label").selectExpr(
            "digest", "first.doc_id AS set_id", "keeper"
        )
        return materialize(
            self._twins.select("twin", "digest")
            .join(resolved, "digest")
            .drop("digest"),
            "groups",
        )

    def _components(self) -> DataFrame:
        """Return the connected ``component`` of each linked ``node``."""
        cells = self._block_counts(self._members, "blocks")
        block_ids = F.when(
            F.col("node") == F.col("cell"), _all_block_ids("blocks")
        ).otherwise(F.array(_block_id("blocks")))
        blocks = self._members.join(cells, "cell").select(
            "*", F.explode(block_ids).alias("own_block")
        )
        blocks = blocks.withColumns(
            {"other_block": F.col("own_block"), "label": F.col("node")}
        )
        components = self._connect(blocks)

        split_cells = cells.filter("blocks > 1")
        if split_cells.isEmpty():
            return components
        leaders = _with_component_label(
            split_cells.selectExpr("cell AS node"), components
        ).toDF("cell", "leader_label")
        members = materialize(
            _with_component_label(self._members.join(leaders, "cell"), components),
            "split-cells",
        )
        unconnected = members.filter("label != leader_label")
        if unconnected.isEmpty():
            return components
        merged = self._connect(
            self._meetings(unconnected, _apply_size_filter(members, unconnected))
        )
        relabelled = _with_component_label(
            components.toDF("member", "node"), merged
        ).select("member", "label")
        return merged.join(components, "node", "anti").union(relabelled)

    def _block_counts(self, members: DataFrame, count_col: str) -> DataFrame:
        slots = F.sum(F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT))
        return materialize(
            members.groupBy("cell").agg(
                F.ceil(slots / self._block_sets).alias(count_col)
            ),
            "block-counts",
        )

    def _meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Replicate sets to pair every block of ``left`` with every block of ``right`` within each cell."""
        cells = self._block_counts(left, "own_blocks").join(
            self._block_counts(right, "other_blocks"), "cell"
        )
        cells = materialize(cells, "block-counts")

        def replicate(
            sets: DataFrame, block_col: str, other_block_col: str
        ) -> DataFrame:
            other_block_ids = F.explode(_all_block_ids(f"{other_block_col}s")).alias(
                other_block_col
            )
            return sets.join(cells, "cell").select(
                "*", _block_id(f"{block_col}s").alias(block_col), other_block_ids
            )

        return replicate(left, "own_block", "other_block").unionByName(
            replicate(right, "other_block", "own_block")
        )

    def _search(self, blocks: DataFrame, search_fn, schema: pa.Schema) -> DataFrame:
        keys = ("cell", "own_block", "other_block")
        threshold = self._threshold
        sets = blocks.select(
            *keys,
            "node",
            "label",
            "indexed",
            "n_shingles",
            "largest_partner",
            "shingles",
        )
        return sets.groupBy(*keys).applyInArrow(
            lambda block: search_fn(_Block(block, threshold)), to_spark_schema(schema)
        )

    def _connect(self, blocks: DataFrame) -> DataFrame:
        edges = materialize(
            self._search(blocks, _find_connecting_edges, _EDGES_SCHEMA), "links"
        )
        return materialize(connected_components(edges), "components")


def _block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return F.expr(f"sequence(0L, {count_col} - 1)")


def _apply_size_filter(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep members whose size allows a match, as query or indexed set, with one of the ``candidates`` in their cell."""
    limits = candidates.groupBy("cell").agg(
        F.expr("min(if(indexed, n_shingles, NULL)) AS smallest"),
        F.max("largest_partner").alias("largest"),
    )
    with_limits = members.join(materialize(limits, "size-limits"), "cell")
    return with_limits.filter(
        "largest_partner >= smallest OR indexed AND n_shingles <= largest"
    ).select(members.columns)


def _with_component_label(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``label``: the component of the row's ``node``, or the node itself if it has no links."""
    return (
        rows.join(components, "node", "left")
        .withColumn("label", F.coalesce("component", "node"))
        .drop("component")
    )


def _build_shingle_sets(
    docs: pa.Table, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a shard's sorted, distinct shingles; each document's set, as indices into them; and the set offsets."""
    words = TokenizedTexts(pc.ascii_lower(docs["text"]))
    lengths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - lengths + 1
    fingerprints = words.fingerprints(
        concat_ranges(words.bounds[:-1], counts),
        np.repeat(lengths.astype(np.int32), counts),
    )
    shingles, entries = np.unique(fingerprints, return_inverse=True)
    entries |= np.repeat(np.arange(len(docs)) << 32, counts)
    entries.sort()
    entries = entries[run_starts(entries)]
    return (
        shingles,
        entries.astype(np.int32),
        np.searchsorted(entries, np.arange(len(docs) + 1) << 32),
    )


def _request_frequencies(
    shingle_words: int, docs: pa.Table, _notes: pa.Table
) -> LookupRequest:
    shingles, entries, _ = _build_shingle_sets(docs, shingle_words)
    return build_frequency_request(shingles, np.bincount(entries))


def _build_profiles(
    shingle_words: int, threshold: Fraction, docs: pa.Table, replies: pa.Table
) -> pa.Table:
    shingles, entries, offsets = _build_shingle_sets(docs, shingle_words)
    frequencies = unpack_responses(replies)[entries]
    sizes = np.diff(offsets).tolist()
    n_shared = np.diff(sizes_to_offsets(frequencies > 1)[offsets]).tolist()
    profiles = docs.select(["shard", "row_id", "doc_id"]).to_pylist()
    representatives = {}
    for row, profile in enumerate(profiles):
        profile["n_shingles"] = sizes[row]
        if (
            n_shared[row]
            and n_shared[row] * threshold.denominator
            >= sizes[row] * threshold.numerator
        ):
            doc_slice = slice(offsets[row], offsets[row + 1])
            doc_shingles = shingles[entries[doc_slice]]
            digest = xxhash.xxh3_128_digest(doc_shingles)
            if digest not in representatives:
                representatives[digest] = profile["row_id"]
                profile |= {"digest": digest} | _build_search_terms(
                    doc_shingles, frequencies[doc_slice], threshold
                )
            profile["twin"] = representatives[digest]
    return pa.Table.from_pylist(profiles, _PROFILES_SCHEMA)


def _build_search_terms(
    shingles: np.ndarray, frequencies: np.ndarray, threshold: Fraction
) -> dict:
    """Build the search fields of a set's profile, excluding shingles unique to its document.

    A set probes for smaller matches with its ``prefix``. The first ``n_indexed`` shingles of that prefix are enough
    for every larger match to find it.
    """
    size = len(shingles)
    n_unshared = int(np.count_nonzero(frequencies == 1))
    prefix_indices = np.argsort(frequencies, kind="stable")[
        : size - math.ceil(threshold * size) + 1
    ]
    return {
        "shingles": shingles[frequencies > 1].tobytes(),
        "prefix": shingles[prefix_indices[n_unshared:]].view(np.int64),
        "n_indexed": size - _required_overlap(threshold, size, size) + 1 - n_unshared,
        "n_shared": size - n_unshared,
        "typicality": frequencies[prefix_indices].mean(),
    }


def _required_overlap(threshold: Fraction, size: int, other_size: int) -> int:
    return -(
        -threshold.numerator
        * (size + other_size)
        // (threshold.numerator + threshold.denominator)
    )


class _Block:
    """The sets searched in one UDF call, in ascending order of size. Sets with equal ``labels`` are not compared."""

    def __init__(self, sets: pa.Table, threshold: Fraction):
        sets = sets.sort_by([("n_shingles", "ascending"), ("node", "ascending")])
        sets = sets.take(run_starts(sets["node"].to_numpy()))
        buffer, byte_offsets = get_bytes_and_offsets(sets["shingles"])
        shingles = buffer.view(np.uint64)
        self._index = InvertedIndex(
            shingles, byte_offsets // shingles.itemsize, sets["indexed"].to_numpy()
        )
        self._threshold = threshold
        self._sizes = sets["n_shingles"].to_pylist()
        self._largest_partners = sets["largest_partner"].to_pylist()
        self.labels = sets["label"].to_numpy().copy()

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield the labels and similarity of each similar pair. The caller may merge labels during iteration."""
        for query, size in enumerate(self._sizes):
            first_candidate = bisect_left(
                self._sizes, math.ceil(self._threshold * size)
            )
            candidates = range(
                first_candidate,
                bisect_right(self._sizes, self._largest_partners[query], hi=query),
            )
            next_candidate = partial(self._next_with_other_label, query)
            if next_candidate(first_candidate) not in candidates:
                continue
            min_overlap = _required_overlap(
                self._threshold, size, self._sizes[first_candidate]
            )
            for candidate, overlap in self._index.search(
                query, candidates, min_overlap, next_candidate
            ):
                if overlap >= _required_overlap(
                    self._threshold, size, self._sizes[candidate]
                ):
                    yield self.labels[query], self.labels[candidate], overlap / (
                        size + self._sizes[candidate] - overlap
                    )

    def _next_with_other_label(self, query: int, start: int) -> int:
        offsets = np.flatnonzero(self.labels[start:] != self.labels[query])
        return start + int(offsets[0]) if len(offsets) else len(self.labels)


def _find_connecting_edges(block: _Block) -> pa.Table:
    """Merge the labels of linked sets during the search, and return an edge from each old label to its new one."""
    old_labels = block.labels.copy()
    for source, target, _ in block.links():
        block.labels[block.labels == max(source, target)] = min(source, target)
    changed = old_labels != block.labels
    return pa.table([old_labels[changed], block.labels[changed]], schema=_EDGES_SCHEMA)


def _find_all_links(block: _Block) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(_LINKS_SCHEMA.names, link)) for link in block.links()], _LINKS_SCHEMA
    )


def _drop_rows(rows: pa.Table, dropped: pa.Table) -> pa.Table:
    return rows.filter(
        pc.invert(pc.is_in(rows["row_id"], dropped["row_id"].combine_chunks()))
    )
