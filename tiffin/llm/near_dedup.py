"""Cluster near-duplicate documents using MinHash LSH with tensored banding and exact verification.

1. Documents with identical shingle sets are deduplicated to one representative.
2. LSH keys are built from pairs of half-keys. A unique half-key cannot be part of a shared key, so
   most documents are filtered out before any pair is generated.
3. Buckets with the same smallest member are merged into a candidate group (the ``circle`` column),
   so documents that collide in hundreds of tables are compared once. Tasks compare a group's full
   shingle sets and emit connected components, never all matching pairs.
4. A group too large for one task is split into blocks, which usually connects most of it into one
   component. Only the members outside that component are then compared with the other blocks. This
   step is exact, and is the only one that can scale superlinearly.
5. A passage shared by very many documents creates oversized groups whose members are similar but
   below the threshold. Before each comparison, these groups are pruned in linear time: a member is
   dropped if too few of its shingles occur outside its own component to reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm.arrays import iter_chunks, matrix_to_list_array
from tiffin.llm.frames import broadcast_if_small, select_id_and_text, exclude_documents
from tiffin.llm.minhash import (
    TensoredBanding,
    find_component_roots,
    build_adjacency_matrix,
    build_shingle_sets,
)
from tiffin.llm.stars import merge_stars
from tiffin.operators.joins import lookup_join
from tiffin.storage.scratch import checkpoint


@dataclass(frozen=True)
class NearDuplicateDetector:
    """Matches documents whose ``shingle_words``-word shingle sets are at least ``percent`` similar.

    Blocks are limited to roughly ``block_documents`` documents and ``block_shingles`` shingles to
    bound task memory. If any candidate group has more than ``crowded_blocks`` blocks, all
    multi-block groups are pruned first. These three settings do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    banding: TensoredBanding = TensoredBanding()
    block_documents: int = 768
    block_shingles: int = 500_000
    crowded_blocks: int = 8

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

        ``component_id`` is the smallest id in the connected component, and that document is kept.
        The similarity threshold is inclusive. Texts are compared in full, regardless of length.

        Null texts and texts without words never match. Rows with a null id never match either;
        they are kept and have a null component. Duplicate rows are preserved, other columns are
        ignored, and empty input produces an empty result.
        """
        docs = select_id_and_text(docs)
        schema = "doc_id long, n_shingles long, digest binary, halves array<long>"
        compute_signatures = partial(
            _compute_signatures, self.shingle_words, self.banding
        )
        signatures = checkpoint(docs.mapInArrow(compute_signatures, schema))
        representatives = checkpoint(
            signatures.filter("digest IS NOT NULL")
            .groupBy("digest", "n_shingles")
            .agg(F.min("doc_id").alias("node"), F.any_value("halves").alias("halves"))
        )
        roots = self._link(docs, checkpoint(_build_candidate_groups(representatives)))
        roots_by_digest = lookup_join(
            representatives.select("digest", "node"), roots, ["node"]
        )
        component_id = F.coalesce("root", "node", "doc_id")
        return lookup_join(
            signatures.drop("halves"), roots_by_digest, ["digest"]
        ).select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    def keep_first(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the smallest id per component and preserving the schema."""
        return exclude_documents(
            docs, checkpoint(self.components(docs).filter("NOT kept").select("doc_id"))
        )

    def _link(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Return the component root of each representative connected to a smaller id."""
        members = self._thinned(docs, members.withColumn("root", F.col("node")))
        # Replicate each group's smallest member to all its blocks so their components can merge.
        block_ids = F.when(F.col("node") == F.col("circle"), _all_block_ids("blocks"))
        tiles = F.explode(block_ids.otherwise(F.array(_block_id("blocks"))))
        roots = merge_stars(self._compare(docs, members.withColumn("tile", tiles)))
        multi_block_members = members.filter("blocks > 1").drop("blocks", "root")
        if not multi_block_members.count():
            return roots
        labelled_members = lookup_join(multi_block_members, roots, ["node"]).withColumn(
            "root", F.coalesce("root", "node")
        )
        remaining_tiles = checkpoint(
            self._remaining_tiles(self._thinned(docs, checkpoint(labelled_members)))
        )
        return merge_stars(roots.union(self._compare(docs, remaining_tiles)))

    def _thinned(self, docs: DataFrame, members: DataFrame) -> DataFrame:
        """Add block counts and, if any group is oversized, prune members that cannot gain a match."""
        members = self._with_blocks(members)
        is_multi_block = F.col("blocks") > 1
        if not members.filter(F.col("blocks") > self.crowded_blocks).count():
            return members
        # Members of an oversized group also appear in many medium-sized groups, so prune those too.
        multi_block_members = members.filter(is_multi_block)
        with_overlap = lookup_join(
            multi_block_members,
            self._shingles_found_elsewhere(docs, multi_block_members),
            ["node"],
            "inner",
        )
        eligible = with_overlap.filter(
            100 * F.col("elsewhere") >= self.percent * F.col("n_shingles")
        )
        retained = members.filter(~is_multi_block).unionByName(
            eligible.drop("elsewhere")
        )
        return self._with_blocks(checkpoint(retained.drop("blocks")))

    def _shingles_found_elsewhere(
        self, docs: DataFrame, members: DataFrame
    ) -> DataFrame:
        """Return an upper bound on each node's shingle overlap with a member of another component."""
        doc_roots = checkpoint(members.selectExpr("node AS doc_id", "root").distinct())
        texts = checkpoint(
            lookup_join(docs, broadcast_if_small(doc_roots), ["doc_id"], "inner")
        )
        explode_shingles = partial(_explode_shingles, self.shingle_words)
        node_shingles = texts.mapInArrow(
            explode_shingles, "node long, root long, shingle long"
        )
        shingle_flags = node_shingles.groupBy("shingle").agg(
            (F.min("root") < F.max("root")).alias("shared")
        )
        shared_shingles = broadcast_if_small(
            checkpoint(shingle_flags.filter("shared").select("shingle"))
        )
        matches = node_shingles.join(shared_shingles, "shingle", "left_semi")
        return matches.groupBy("node").agg(F.count("*").alias("elsewhere"))

    def _with_blocks(self, members: DataFrame) -> DataFrame:
        block_counts = members.groupBy("circle").agg(
            self._blocks_for(F.lit(True)).alias("blocks")
        )
        return checkpoint(lookup_join(members, block_counts, ["circle"], "inner"))

    def _remaining_tiles(self, members: DataFrame) -> DataFrame:
        """Build tiles that pair members outside a group's largest component with the whole group."""
        component_sizes = members.groupBy("circle", "root").count()
        main_root = F.max(F.struct("count", "root"))["root"]
        largest_components = component_sizes.groupBy("circle").agg(
            main_root.alias("main")
        )
        is_outer = F.col("root") != F.col("main")
        with_main_root = checkpoint(
            lookup_join(members, largest_components, ["circle"], "inner")
        )
        block_counts = with_main_root.groupBy("circle").agg(
            self._blocks_for(is_outer).alias("outer"),
            self._blocks_for(~is_outer).alias("inner"),
        )
        # Outer blocks are numbered first and pair with all blocks; inner blocks only with outer ones.
        block_id = F.when(is_outer, _block_id("outer")).otherwise(
            F.col("outer") + _block_id("inner")
        )
        n_paired_blocks = F.col("outer") + F.when(is_outer, F.col("inner")).otherwise(0)
        return (
            lookup_join(
                with_main_root,
                block_counts.filter(F.col("outer") > 0),
                ["circle"],
                "inner",
            )
            .select(
                "circle",
                "node",
                block_id.alias("own"),
                n_paired_blocks.alias("partners"),
            )
            .withColumn("other", F.explode(_all_block_ids("partners")))
            .select(
                "circle", "node", F.sort_array(F.array("own", "other")).alias("tile")
            )
        )

    def _blocks_for(self, condition: Column) -> Column:
        by_documents = F.count_if(condition) / self.block_documents
        by_shingles = (
            F.sum(F.when(condition, F.col("n_shingles"))) / self.block_shingles
        )
        return F.ceil(F.greatest(by_documents, by_shingles))

    def _compare(self, docs: DataFrame, tiled_members: DataFrame) -> DataFrame:
        """Group documents by tile and link each to the smallest connected id within that tile."""
        tile_assignments = tiled_members.selectExpr(
            "node AS doc_id", "xxhash64(circle, tile) AS tile"
        )
        texts = lookup_join(
            docs, broadcast_if_small(tile_assignments), ["doc_id"], "inner"
        )
        width = self.shingle_words
        threshold_pct = self.percent
        return texts.groupBy("tile").applyInArrow(
            lambda tile: _cluster_tile(tile, width, threshold_pct),
            "node long, root long",
        )


def _compute_signatures(
    width: int, banding: TensoredBanding, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = build_shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        is_excluded = (sizes == 0) | chunk["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        digests = pa.array(
            list(map(xxhash.xxh3_128_digest, shingle_sets)),
            pa.binary(),
            mask=is_excluded,
        )
        columns = [
            chunk["doc_id"],
            sizes,
            digests,
            matrix_to_list_array(banding.half_keys(shingle_sets)),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "halves"])


def _explode_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = build_shingle_sets(chunk["text"], width)
        row_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(shingles) for shingles in shingle_sets]
        )
        node_rows = (
            chunk.select(["doc_id", "root"])
            .take(row_indices)
            .rename_columns(["node", "root"])
        )
        yield node_rows.append_column(
            "shingle", pa.array(np.concatenate(shingle_sets).view(np.int64))
        )


def _cluster_tile(tile: pa.Table, width: int, threshold_pct: int) -> pa.Table:
    tile = tile.sort_by("doc_id")
    shingle_sets = [
        shingles
        for chunk in iter_chunks(tile.to_batches())
        for shingles in build_shingle_sets(chunk["text"], width)
    ]
    nodes = tile["doc_id"].to_numpy()
    roots = nodes[
        find_component_roots(build_adjacency_matrix(shingle_sets, threshold_pct))
    ]
    return pa.table({"node": nodes[roots < nodes], "root": roots[roots < nodes]})


def _build_candidate_groups(representatives: DataFrame) -> DataFrame:
    """Assign each ``node`` with a shared LSH key to groups keyed by its buckets' smallest members."""
    half_keys = representatives.select(
        "node", "n_shingles", F.explode("halves").alias("key")
    )
    shared_by_node = _filter_shared_buckets(half_keys).groupBy("node", "n_shingles")
    shared_half_keys = shared_by_node.agg(
        F.sort_array(F.collect_list("key")).alias("halves")
    )
    lsh_keys = (
        checkpoint(shared_half_keys.filter(F.size("halves") > 1))
        .selectExpr("*", "posexplode(halves) AS (before, half)")
        .selectExpr(
            "node", "n_shingles", "half", "explode(slice(halves, 1, before)) AS other"
        )
        .select("node", "n_shingles", F.xxhash64("half", "other").alias("key"))
    )
    return (
        _filter_shared_buckets(lsh_keys)
        .select("circle", "node", "n_shingles")
        .distinct()
    )


def _filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries with a non-unique ``key``, adding the bucket's smallest node as ``circle``."""
    buckets = entries.groupBy("key").agg(
        F.min("node").alias("circle"), F.count("*").alias("n")
    )
    shared_buckets = checkpoint(buckets.filter("n > 1").drop("n"))
    return entries.join(broadcast_if_small(shared_buckets), "key")


def _block_id(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("circle", "node"), F.col(block_count_col))


def _all_block_ids(block_count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(block_count_col) - 1)
