"""Exact Jaccard similarity self-join on word shingles, and the resulting near-duplicate groups.

This is a metric-space join. Sets are assigned to the Voronoi regions of pivots and replicated to every region that
may contain a match. Regions are partitioned recursively, first across the cluster and then within tasks, and the
leaf regions are joined exactly.

The distance between unrelated texts is always close to 1, so a document pivot can only separate the documents near
it. The join therefore alternates between two kinds of pivots:

- Shingle pivots separate distant documents. Each shingle defines a region, and most documents share none of theirs.
  A document's window of pivots is wider than necessary, so it can skip its largest regions, which come from
  boilerplate. Regions with the same minimum member are merged, so similar documents are compared a few times
  rather than once per shingle.
- Document pivots split regions that are too large for one task, with windows derived from the triangle inequality.
  Documents near no pivot fall back to shingle pivots, with the region's frequent shingles ordered last.

Identical sets are deduplicated before the join. A region that no pivot can shrink is joined in bounded-size tiles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from officine.llm.columns import ROW_KEY, row_key, unpack_row
from officine.llm.shingles import (
    SAMPLE_SIZE,
    JaccardSpace,
    ShingleSets,
    label_components,
    build_shingle_sets,
    get_set_sizes,
)
from officine.llm.tasks import (
    add_computed_columns,
    split_batches_by_key,
    map_partitions,
)
from officine.llm.tokens import list_array, sizes_to_offsets
from officine.operators.graph import connected_components
from officine.operators.joins import (
    broadcast_if_small,
    lookup_join,
    salted_lookup_join,
    union_all,
)
from officine.sources.scratch import ScratchTable, materialise, release_shuffles

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Each task joins two blocks. For block sizing, a set counts as max(1, n_shingles / SHINGLES_PER_DOCUMENT) documents.
BLOCK_DOCUMENTS = 512
SHINGLES_PER_DOCUMENT = 1024

_WINDOW_SCHEMA = "pivots array<long>, spare int"


class JaccardJoin:
    """Self-join that matches documents with a Jaccard similarity of at least `threshold`.

    Each document is represented by its set of `width`-word shingles, with ASCII letters lowercased. A shorter
    document has a single shingle. Long texts are not truncated, the threshold is inclusive, and texts that are null
    or have no words never match. Every row is a document, even if its id is null or duplicated. Empty input gives
    empty results, and other columns are ignored regardless of their names.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        width: int = SHINGLE_WORDS,
        doc_id: str = "doc_id",
        text: str = "text",
        block_documents: int = BLOCK_DOCUMENTS,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )
        space = JaccardSpace(Fraction(threshold).limit_denominator(10**6))

        def compute_set_metadata(texts):
            sets = build_shingle_sets(texts, width)
            set_ids = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            windows = _sets_to_list_array(
                [space.shingle_window(shingles) for shingles in sets]
            )
            return (
                get_set_sizes(sets),
                set_ids,
                windows,
                space.spare_pivots(get_set_sizes(sets)),
            )

        self._space = space
        self._width = width
        self._block_documents = block_documents
        input_cols = col(doc_id).alias("doc_id"), col(text).alias("text")
        self._rows = docs.select(
            struct("*").alias("row"), *row_key(doc_id, text), *input_cols
        )
        metadata = add_computed_columns(
            self._rows,
            "text",
            compute_set_metadata,
            f"n_shingles long, set_id binary, {_WINDOW_SCHEMA}",
        )
        table = ScratchTable(
            metadata.drop("row", "text").withColumn("member", xxhash64("set_id")),
            "documents",
        )
        self._regions = _assign_shingle_regions(
            table.rows.withColumn("window", col("member"))
        )
        table.replace(table.rows.drop("pivots", "spare"))
        self._documents = table.rows
        self._sets = self._fetch_sets(self._regions)

    def members(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `set_id` (shared by duplicates, null for an empty set)."""
        return self._documents.select("doc_id", "n_shingles", "set_id")

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: `a`, `b`, `similarity`. `members` maps sets to documents."""
        return self._join(spanning=False).distinct()

    def groups(self) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id` (minimum id in its connected component)."""
        return self._with_leaders().select(
            "doc_id", "n_shingles", col("leader.doc_id").alias("component_id")
        )

    def one_per_group(self) -> DataFrame:
        """Return each group's representative row unchanged. Null ids sort last, and duplicate rows are kept once."""
        representatives = (
            self._with_leaders().where("leader = standing").select(*ROW_KEY)
        )
        representatives = materialise(representatives.distinct(), "leaders")
        release_shuffles(representatives.sparkSession)
        return unpack_row(
            self._rows.select("row", *ROW_KEY)
            .dropDuplicates(ROW_KEY)
            .join(representatives, ROW_KEY)
        )

    def _with_leaders(self) -> DataFrame:
        components = connected_components(self._join(spanning=True)).withColumnRenamed(
            "node", "set_id"
        )
        labelled = lookup_join(
            self._documents.drop("member"), components, ["set_id"]
        ).withColumns(
            {
                "component": coalesce("component", "set_id"),
                "standing": struct(
                    isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY
                ),
            }
        )
        labelled = materialise(labelled, "components")
        representatives = labelled.groupBy("component").agg(
            F.min("standing").alias("leader")
        )
        return lookup_join(labelled, representatives, ["component"]).withColumn(
            "leader", coalesce("leader", "standing")
        )

    def _join(self, spanning: bool) -> DataFrame:
        """Return set id pairs (`a`, `b`): all matches, or if `spanning`, only enough edges to preserve connectivity."""
        spark = self._rows.sparkSession
        regions = self._regions
        sets = self._sets
        leaf_regions = []
        pairs = []
        previous_cost = float("inf")
        while True:
            sized_regions = _add_block_counts(
                regions.withColumn("guest", lit(False)), sets, self._block_documents
            )
            sized_regions = materialise(sized_regions, "blocks")
            oversized = sized_regions.where("home_blocks > 1")
            cost, n_oversized = oversized.agg(F.sum("home_blocks"), count("*")).first()
            if not cost or cost > 0.75 * previous_cost:
                leaf_regions.append(sized_regions)
                break
            member_sets = lookup_join(
                sets,
                broadcast_if_small(oversized.select("member"), n_oversized),
                ["member"],
                "left_semi",
            )
            assignments = materialise(
                _split_large_regions(oversized, member_sets, self._space), "placed"
            )
            release_shuffles(spark)
            nearby_pivots = assignments.select("member", inline("near"))
            pivot_regions = nearby_pivots.select(
                xxhash64("pivot").alias("region"), "member", "guest"
            ).distinct()
            leaf_regions.append(sized_regions.where("home_blocks = 1"))
            leaf_regions.append(
                _add_block_counts(
                    pivot_regions, sets, self._block_documents, connected=spanning
                )
            )
            if spanning:
                primary_members = assignments.select("set_id", inline("near")).where(
                    "NOT guest"
                )
                pairs.append(primary_members.selectExpr("pivot AS a", "set_id AS b"))
            regions = _assign_shingle_regions(assignments)
            previous_cost = cost
        return union_all(
            [
                *pairs,
                _join_tiles(
                    _tiles(union_all(leaf_regions)), sets, self._space, spanning
                ),
            ]
        )

    def _fetch_sets(self, regions: DataFrame) -> DataFrame:
        """Materialise `shingles` for the sets that share a region. Most sets do not, and are never stored."""
        width = self._width

        def compute_shingles(texts):
            return [_sets_to_list_array(build_shingle_sets(texts, width))]

        candidates = (
            lookup_join(self._documents, regions, ["member"], "left_semi")
            .groupBy("member", "set_id", "n_shingles")
            .agg(F.min(struct(*ROW_KEY)).alias("example"))
            .select("member", "set_id", "n_shingles", "example.*")
        )
        texts = (
            self._rows.select(*ROW_KEY, "text")
            .dropDuplicates(ROW_KEY)
            .join(candidates, ROW_KEY)
        )
        sets = materialise(
            add_computed_columns(
                texts, "text", compute_shingles, "shingles array<long>"
            ).drop("text", *ROW_KEY),
            "sets",
        )
        release_shuffles(sets.sparkSession)
        return sets


def _sets_to_list_array(sets: ShingleSets) -> pa.Array:
    return list_array(sizes_to_offsets(get_set_sizes(sets)), np.concatenate(sets))


def _assign_shingle_regions(windows: DataFrame) -> DataFrame:
    """Assign members to merged shingle regions, skipping each window's most frequent pivots and singleton regions."""
    spark = windows.sparkSession
    window_pivots = windows.select("window", explode("pivots").alias("pivot"))
    table = ScratchTable(
        window_pivots.groupBy("pivot").count().where("count > 1"), "regions"
    )
    release_shuffles(spark)
    table.replace(
        salted_lookup_join(
            window_pivots, table.rows, ["pivot"], "inner", counts=table.rows
        )
        .groupBy("window")
        .agg(
            expr("sort_array(collect_set(struct(count, pivot)), false).pivot AS shared")
        )
        .join(windows.select("window", "member", "spare").distinct(), "window")
        .selectExpr(
            "member", "explode(slice(shared, spare + 1, size(shared))) AS pivot"
        )
    )
    release_shuffles(spark)
    member_bounds = table.rows.groupBy("pivot").agg(
        F.min("member").alias("region"), F.max("member").alias("last")
    )
    merged = lookup_join(
        table.rows, member_bounds.where("region < last"), ["pivot"], "inner"
    )
    table.replace(merged.select("region", "member").distinct())
    release_shuffles(spark)
    return table.rows


def _add_block_counts(
    regions: DataFrame, sets: DataFrame, block_documents: int, connected: bool = False
) -> DataFrame:
    """Add each region's block counts for primary members (`home_blocks`) and replicas (`guest_blocks`)."""
    weights = sets.select(
        "member",
        greatest(col("n_shingles") / SHINGLES_PER_DOCUMENT, lit(1)).alias("weight"),
    )
    capped_weight = least("weight", lit(block_documents))
    block_counts = (
        lookup_join(regions, weights, ["member"], "inner")
        .groupBy("region")
        .agg(
            *(
                ceil(
                    F.sum(when(condition, capped_weight).otherwise(0)) / block_documents
                ).alias(name)
                for name, condition in (
                    ("home_blocks", ~col("guest")),
                    ("guest_blocks", col("guest")),
                )
            )
        )
    )
    active_regions = block_counts.where("home_blocks > 0").withColumn(
        "connected", lit(connected)
    )
    return lookup_join(regions, active_regions, ["region"], "inner")


def _tiles(regions: DataFrame) -> DataFrame:
    """Replicate each `member` to one `task` per block that its own block must be compared with.

    Replica-replica block pairs are skipped because their primary regions cover them. Primary-primary block pairs
    are skipped when the region is already `connected`.
    """
    block_expr = "if(guest, home_blocks + pmod(member, guest_blocks), pmod(member, home_blocks)) AS block"
    first_block = "if(connected AND NOT guest, home_blocks, 0)"
    last_block = "home_blocks + if(guest, 0, guest_blocks) - 1"
    return (
        regions.where("guest_blocks > 0 OR NOT connected")
        .selectExpr(
            "*", block_expr, f"explode(sequence({first_block}, {last_block})) AS other"
        )
        .where("block != other OR home_blocks + guest_blocks = 1")
        .selectExpr(
            "xxhash64(region, least(block, other), greatest(block, other)) AS task",
            "member",
        )
        .distinct()
    )


def _apply_per_task(
    task_members: DataFrame,
    sets: DataFrame,
    func: Callable[[pa.RecordBatch, ShingleSets], Iterator],
    schema: str,
) -> DataFrame:
    """Group rows by `task` and apply `func` to each group's rows and shingle sets, sorted by member."""

    def process_partition(batches):
        for _, chunks in groupby(split_batches_by_key(batches, "task"), itemgetter(0)):
            batch = pa.concat_batches([chunk for _, chunk in chunks])
            shingles = batch["shingles"]
            yield from func(
                batch,
                np.split(
                    shingles.flatten().to_numpy(),
                    np.cumsum(shingles.value_lengths())[:-1],
                ),
            )

    with_sets = lookup_join(task_members, sets.drop("n_shingles"), ["member"], "inner")
    return map_partitions(
        with_sets.repartition("task").sortWithinPartitions("task", "member"),
        process_partition,
        schema,
    )


def _split_large_regions(
    oversized: DataFrame, sets: DataFrame, space: JaccardSpace
) -> DataFrame:
    """Assign members of oversized regions to nearby document pivots (`near`) and new shingle pivots (`pivots`).

    Every block of a region receives the same small sample, so all blocks choose the same pivots and shingle order.
    """

    def assign_pivots(batch, all_sets):
        in_sample = batch["in_sample"].to_numpy(False)
        sample, block_sets = (
            [all_sets[i] for i in np.flatnonzero(mask)]
            for mask in (in_sample, ~in_sample)
        )
        if not block_sets:
            return
        pivot_indices = space.choose_pivots(sample)
        pivot_ids = batch["set_id"].filter(in_sample).take(pivot_indices).to_pylist()
        primaries, membership = space.voronoi(
            block_sets, [sample[pivot] for pivot in pivot_indices]
        )
        nearby_pivots = [
            [(pivot_ids[p], bool(p != primary)) for p in np.flatnonzero(row)]
            for primary, row in zip(primaries, membership)
        ]
        shingle_counts = pd.Series(np.concatenate(sample)).value_counts()
        repeat_counts = np.append(shingle_counts.to_numpy() - 1, 0)

        def build_window(shingles):
            rare_first = np.argsort(
                repeat_counts[shingle_counts.index.get_indexer(shingles)], kind="stable"
            )
            return space.shingle_window(shingles[rare_first])

        windows = [
            build_window(shingles) if primary < 0 else shingles[:0]
            for shingles, primary in zip(block_sets, primaries)
        ]
        key_cols = batch.select(["task", "member", "set_id"]).filter(~in_sample).columns
        yield *key_cols, nearby_pivots, _sets_to_list_array(
            windows
        ), space.spare_pivots(get_set_sizes(block_sets))

    rank_in_region = row_number().over(Window.partitionBy("region").orderBy("member"))
    samples = oversized.withColumn("place", rank_in_region).where(
        col("place") <= SAMPLE_SIZE
    )
    sample_rows = samples.selectExpr(
        "*", "true AS in_sample", "explode(sequence(0, home_blocks - 1)) AS block"
    )
    member_rows = oversized.selectExpr(
        "*", "false AS in_sample", "pmod(member, home_blocks) AS block"
    )
    task_members = union_all([sample_rows, member_rows]).selectExpr(
        "xxhash64(region, block) AS task", "member", "in_sample"
    )
    schema = f"task long, member long, set_id binary, near array<struct<pivot: binary, guest: boolean>>, {_WINDOW_SCHEMA}"
    return _apply_per_task(task_members, sets, assign_pivots, schema).withColumn(
        "window", xxhash64("task", "member")
    )


def _join_tiles(
    tiles: DataFrame, sets: DataFrame, space: JaccardSpace, spanning: bool
) -> DataFrame:
    def find_all_pairs(batch, tile_sets):
        similarity = space.join(tile_sets)
        left, right = np.nonzero(np.triu(similarity, 1))
        yield batch["set_id"].take(left), batch["set_id"].take(right), similarity[
            left, right
        ]

    def find_spanning_pairs(batch, tile_sets):
        roots = label_components(space.join(tile_sets) > 0)
        if len(non_roots := np.flatnonzero(roots != np.arange(len(tile_sets)))):
            yield batch["set_id"].take(roots[non_roots]), batch["set_id"].take(
                non_roots
            )

    if spanning:
        return _apply_per_task(tiles, sets, find_spanning_pairs, "a binary, b binary")
    return _apply_per_task(
        tiles, sets, find_all_pairs, "a binary, b binary, similarity double"
    )
