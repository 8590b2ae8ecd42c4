"""Find every full-length maximal repeat in a corpus, with all of its occurrences.

The bucket scan in `repeats` finds candidate start positions, but its lookahead is limited to one fragment. This
module sorts those few suffixes in full into a distributed enhanced suffix array. One task scans each block and
emits a compact summary of the longest common prefix (LCP) intervals that touch its boundaries. A second pass over
the summaries finds the intervals that span blocks, so no task ever holds all occurrences of a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from officine.llm.columns import ROW_KEY, row_key
from officine.llm.repeats import (
    MAX_BUCKET_SUFFIXES,
    MIN_LENGTH,
    merge_pieces,
    search_repeats,
)
from officine.llm.suffix_array import (
    DIVERSE,
    common_prefix,
    find_maximal_intervals,
    summarise_block,
)
from officine.llm.tasks import split_batches_by_key, map_partitions
from officine.operators.joins import lookup_join
from officine.operators.numbering import number_rows
from officine.sources.scratch import materialise

BLOCK_SUFFIXES = 1 << 14

_INTERVAL_SCHEMA = "first long, last long, size long"


def maximal_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    doc_id: str = "doc_id",
    text: str = "text",
    block_suffixes: int = BLOCK_SUFFIXES,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: `repeat_id`, `size`, `doc_id` and `start`.

    Sizes and offsets are in UTF-8 bytes. A repeat has at least `min_length` bytes and is maximal if extending it in
    either direction would lose an occurrence. Edge cases are handled as in `remove_repeats`, except that duplicate
    rows are listed once. Other columns are ignored.
    """
    content = col(text).cast("binary").alias("content")
    texts = docs.select(*row_key(doc_id, text), col(doc_id).alias("doc_id"), content)
    suffixes = materialise(_find_left_diverse_suffixes(texts, min_length), "suffixes")
    # Emit two entries for a suffix that occurs more than once, so that it forms its own interval.
    suffix_entries = (
        suffixes.groupBy("digest", "subtree")
        .agg(
            expr("first(suffix) AS suffix"),
            _before(),
            expr("least(sum(copies), 2) AS entries"),
        )
        .selectExpr(
            "digest",
            "subtree",
            "suffix",
            "before",
            "explode(sequence(1, entries)) AS entry",
        )
    )
    suffix_array = number_rows(
        materialise(suffix_entries, "suffixes"), ["suffix", "entry"], "rank"
    )
    ranks = (
        _find_repeat_intervals(suffix_array, block_suffixes)
        .selectExpr("*", f"explode(sequence(first, last, {block_suffixes})) AS part")
        .repartition("first", "last", "part")
        .selectExpr(
            "*",
            f"explode(sequence(part, least(part + {block_suffixes - 1}, last))) AS rank",
        )
    )
    interval_members = lookup_join(
        ranks,
        suffix_array.filter("entry = 1").select("rank", "digest"),
        ["rank"],
        "inner",
    )
    occurrences = lookup_join(
        suffixes.select("digest", "doc_id", "start"),
        interval_members,
        ["digest"],
        "inner",
    )
    return occurrences.selectExpr(
        "concat(first, '-', last) AS repeat_id", "size", "doc_id", "start"
    )


def _before() -> Column:
    return expr(f"IF(min(before) = max(before), min(before), {DIVERSE}) AS before")


def _find_left_diverse_suffixes(texts: DataFrame, min_length: int) -> DataFrame:
    """Return the suffixes of each `subtree` whose preceding bytes differ, truncated to the end of the repeated span."""
    pieces = search_repeats(
        texts.drop("doc_id"), min_length, MAX_BUCKET_SUFFIXES, merge=False
    )
    unique_docs = texts.groupBy(*ROW_KEY, "doc_id").agg(
        count("*").alias("copies"), F.first("content").alias("content")
    )
    docs_with_repeats = materialise(
        merge_pieces(pieces).join(unique_docs, ROW_KEY), "repeating"
    )
    starts = docs_with_repeats.selectExpr("*", "explode(starts) AS start").selectExpr(
        *ROW_KEY,
        "start",
        f"unhex(md5(substring(content, start + 1, {min_length}))) AS subtree",
        f"IF(start = 0, {DIVERSE}, int(conv(hex(substring(content, start, 1)), 16, 10))) AS before",
    )
    diverse_subtrees = (
        starts.groupBy("subtree")
        .agg(_before())
        .filter(col("before") == DIVERSE)
        .select("subtree")
    )
    span_end = "filter(removed.end, place -> place > start)[0]"
    return (
        lookup_join(starts, diverse_subtrees, ["subtree"], "left_semi")
        .groupBy(*ROW_KEY)
        .agg(expr("collect_set(struct(start, subtree, before)) AS kept"))
        .join(docs_with_repeats, ROW_KEY)
        .selectExpr("doc_id", "copies", "content", "removed", "inline(kept)")
        .withColumn(
            "suffix", expr(f"substring(content, start + 1, {span_end} - start)")
        )
        .selectExpr(
            "doc_id",
            "copies",
            "start",
            "subtree",
            "before",
            "suffix",
            "unhex(md5(suffix)) AS digest",
        )
    )


def _find_repeat_intervals(suffix_array: DataFrame, block_suffixes: int) -> DataFrame:
    """Return each maximal repeat's rank range (`first`, `last`) and `size`. Adjacent blocks overlap by one suffix."""
    block_expr = f"explode(sequence((rank - 1) DIV {block_suffixes}, rank DIV {block_suffixes})) AS block"
    blocks = suffix_array.selectExpr("*", block_expr).selectExpr(
        "xxhash64(subtree, block) AS task",
        "xxhash64(subtree) AS tree",
        "rank",
        "suffix",
        "before",
    )
    sorted_blocks = blocks.repartition("task").sortWithinPartitions("task", "rank")
    scanned = materialise(
        map_partitions(
            sorted_blocks, _scan_blocks, f"{_INTERVAL_SCHEMA}, before int, tree long"
        ),
        "intervals",
    )
    # An overlapping suffix appears in two block summaries, and only the earlier one has its LCP length.
    summaries = scanned.filter("tree IS NOT NULL").groupBy(
        "tree", "first", "last", "before"
    )
    sorted_summaries = (
        summaries.agg(F.max("size").alias("size"))
        .repartition("tree")
        .sortWithinPartitions("tree", "first")
    )
    cross_block_intervals = map_partitions(
        sorted_summaries, _scan_outlines, _INTERVAL_SCHEMA
    )
    return (
        scanned.filter("tree IS NULL")
        .select(*cross_block_intervals.columns)
        .unionByName(cross_block_intervals)
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each block's inner intervals and its summary, where `size` is the LCP length with the previous suffix."""
    for _, chunks in groupby(split_batches_by_key(batches, "task"), itemgetter(0)):
        lcp, preceding_bytes, ranks, previous_suffix = [], [], [], b""
        for _, chunk in chunks:
            suffixes, tree = chunk["suffix"].to_pylist(), chunk["tree"][0].as_py()
            lcp += map(common_prefix, [previous_suffix, *suffixes], suffixes)
            preceding_bytes += chunk["before"].to_pylist()
            ranks += chunk["rank"].to_pylist()
            previous_suffix = suffixes[-1]
        inner_intervals = [
            (ranks[interval.start], ranks[interval.stop - 1], size, None, None)
            for size, interval in find_maximal_intervals(lcp, preceding_bytes)
            if interval.start > 0 and interval.stop < len(ranks)
        ]
        summary = [
            (ranks[first], ranks[last], lcp[first], byte, tree)
            for first, last, byte in summarise_block(lcp, preceding_bytes)
        ]
        yield zip(*inner_intervals, *summary)


def _scan_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for _, chunks in groupby(split_batches_by_key(batches, "tree"), itemgetter(0)):
        rows = pa.concat_batches([chunk for _, chunk in chunks]).to_pydict()
        intervals = find_maximal_intervals(rows["size"], rows["before"])
        repeats = [
            (rows["first"][interval.start], rows["last"][interval.stop - 1], size)
            for size, interval in intervals
        ]
        yield np.array(repeats, np.int64).reshape(-1, 3).T
