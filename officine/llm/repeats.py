"""Exact substring deduplication with a distributed suffix array, partitioned by content.

Suffixes are bucketed by the anchor of their first `min_length` bytes, so each subtree of the LCP interval tree at
or below that depth falls in a single bucket. Adjacent suffixes usually share an anchor and are shuffled together
as one fragment. Fragments are first processed as hashes: text is fetched only for repeated anchors, and only once
per distinct fragment. Each task then scans the enhanced suffix array of its buckets for maximal repeats.

Skewed buckets are split recursively with longer anchors. At the last level the anchor is the whole window, so a
bucket holds a single fragment no matter how often a passage occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    struct,
)

from officine.llm.columns import ROW_KEY, row_key, unpack_row
from officine.llm.suffix_array import EnhancedSuffixArray, split_into_fragments
from officine.llm.tasks import map_partitions, slice_bounds, slice_batches
from officine.llm.tokens import sizes_to_offsets
from officine.operators.joins import lookup_join, find_skewed_keys
from officine.sources.scratch import ScratchTable, materialise, release_shuffles

MIN_LENGTH = 400
MAX_BUCKET_SUFFIXES = 1 << 17
# Sizes in bytes, chosen so that a kernel's arrays fit in the CPU cache.
_CHUNK_BYTES = 1 << 16
_BUCKET_BATCH_SIZE = 1 << 17


def remove_repeats(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bucket_suffixes: int = MAX_BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every substring of at least `min_length` UTF-8 bytes that also occurs at another position in the corpus.

    Adds `n_bytes`, the merged `removed` spans as (`start`, `end`), their total length `n_removed` and the `kept`
    bytes, which may be split mid-character. All occurrences are removed, including overlapping ones and those
    within a single document. Matches never cross document boundaries.

    Null and empty texts have zero bytes, and long texts are not truncated. Every row is a separate document, even
    if its id is null or duplicated, so duplicate rows match each other. Empty input returns an empty result. Other
    columns pass through unless an output column has the same name.
    """
    content = coalesce(col(text_col), lit("")).cast("binary").alias("content")
    texts = docs.select(struct("*").alias("row"), *row_key(id_col, text_col), content)
    spans = search_repeats(
        texts.drop("row"), min_length, max_bucket_suffixes, merge=True
    )
    merged_spans = materialise(merge_pieces(spans).drop("starts"), "runs")
    release_shuffles(docs.sparkSession)
    kept_segments_sql = """zip_with(array(0L) || removed.end, removed.start || array(n_bytes),
        (first, last) -> string(substring(content, first + 1, last - first)))"""
    deduped = (
        lookup_join(texts, merged_spans, ROW_KEY)
        .withColumns(
            {
                "removed": coalesce("removed", array()),
                "n_bytes": F.length("content").cast("long"),
            }
        )
        .withColumn(
            "n_removed",
            expr("aggregate(removed, 0L, (total, run) -> total + run.end - run.start)"),
        )
        .withColumn("kept", concat_ws("", expr(kept_segments_sql)).cast("binary"))
    )
    return unpack_row(deduped, "n_bytes", "removed", "n_removed", "kept")


def merge_pieces(spans: DataFrame) -> DataFrame:
    """Merge each text's overlapping or adjacent spans into `removed`, keeping the original offsets in `starts`."""
    # With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    return (
        spans.groupBy(*ROW_KEY)
        .agg(expr("collect_set(struct(start, start + size AS end)) AS pieces"))
        .selectExpr(
            *ROW_KEY,
            "sort_array(pieces.start) AS starts",
            "sort_array(pieces.end) AS ends",
        )
        .selectExpr(
            *ROW_KEY,
            "starts",
            "filter(starts, (place, i) -> coalesce(place > get(ends, i - 1), true)) AS start",
            "filter(ends, (place, i) -> coalesce(get(starts, i + 1) > place, true)) AS end",
        )
        .selectExpr(*ROW_KEY, "starts", "arrays_zip(start, end) AS removed")
    )


def search_repeats(
    texts: DataFrame,
    window: int,
    max_suffixes: int,
    merge: bool,
    anchors_per_window: int = 0,
) -> DataFrame:
    """Find the spans (`start`, `size`) in each keyed text's `content` that are maximal repeats within their bucket.

    Only the longest span per start offset is returned. With `merge`, overlapping spans are merged during the search.
    """
    if not anchors_per_window:
        texts = texts.withColumn("copies", lit(1))
        anchors_per_window = window - window // 3
    spark = texts.sparkSession
    fragments = ScratchTable(
        _build_fragment_index(texts, window, anchors_per_window), "fragments"
    )
    anchors = fragments.rows.groupBy("anchor").agg(
        expr("sum(copies) > 1 OR any(recurs) AS recurs")
    )
    fragments.replace(
        lookup_join(fragments.rows, anchors.filter("recurs"), ["anchor"], "left_semi")
    )
    release_shuffles(spark)
    passages = materialise(_deduplicate_passages(fragments.rows, texts), "passages")
    release_shuffles(spark)

    skewed_keys = (
        find_skewed_keys(passages, ["key_a"], max_suffixes // anchors_per_window or 1)
        if anchors_per_window > 1
        else None
    )
    if skewed_keys is None:
        repeats = _scan(passages, window, merge)
    else:
        skewed, non_skewed = (
            lookup_join(passages, skewed_keys, ["key_a"], how)
            for how in ("left_semi", "left_anti")
        )
        skewed_repeats = search_repeats(
            skewed, window, max_suffixes, merge, anchors_per_window // 8 or 1
        )
        if merge:
            skewed_repeats = merge_pieces(skewed_repeats).select(
                *ROW_KEY, inline("removed")
            )
            skewed_repeats = skewed_repeats.selectExpr(
                *ROW_KEY, "start", "end - start AS size"
            )
        repeats = _scan(non_skewed, window, merge).unionByName(skewed_repeats)
    fragment_spans = repeats.toDF("anchor", "digest", "offset", "size")
    occurrences = lookup_join(
        fragments.rows.drop("size"), fragment_spans, ["anchor", "digest"], "inner"
    )
    return occurrences.selectExpr(*ROW_KEY, "start + offset AS start", "size")


def _build_fragment_index(
    texts: DataFrame, window: int, anchors_per_window: int
) -> DataFrame:
    """Return the position, anchor and digest of every fragment, without its text."""

    def index_partition(batches):
        for batch in slice_batches(batches, "content"):
            chunks = [
                (row, start, content[start : start + _CHUNK_BYTES + window - 1])
                for row, content in enumerate(batch["content"].to_pylist())
                for start in range(0, len(content) - window + 1, _CHUNK_BYTES)
            ]
            lengths = np.array([len(chunk) for *_, chunk in chunks])
            for lo, hi in slice_bounds(lengths, _CHUNK_BYTES):
                rows, chunk_starts, contents = zip(*chunks[lo:hi])
                data, offsets = b"".join(contents), sizes_to_offsets(lengths[lo:hi])
                starts, sizes, anchors, recurs = split_into_fragments(
                    data, offsets, window, anchors_per_window
                )
                digests = [
                    xxhash.xxh3_64_digest(data[pos : pos + n])
                    for pos, n in zip(starts.tolist(), sizes.tolist())
                ]
                chunk_ids = np.searchsorted(offsets, starts, "right") - 1
                passthrough = (
                    batch.select([*ROW_KEY, "copies"])
                    .take(np.array(rows)[chunk_ids])
                    .columns
                )
                text_offsets = (
                    starts + (np.array(chunk_starts) - offsets[:-1])[chunk_ids]
                )
                yield *passthrough, text_offsets, sizes, anchors, np.frombuffer(
                    b"".join(digests), np.int64
                ), recurs

    schema = "key_a long, key_b long, copies long, start long, size int, anchor long, digest long, recurs boolean"
    return map_partitions(
        texts.filter(F.length("content") >= window), index_partition, schema
    )


def _deduplicate_passages(fragments: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the text of each distinct fragment, keyed by anchor and digest."""
    fragments_by_text = (
        fragments.groupBy("anchor", "digest")
        .agg(
            expr("sum(copies) AS copies"),
            expr("min(struct(key_a, key_b, start, size)) AS place"),
        )
        .groupBy("place.key_a", "place.key_b")
        .agg(
            expr(
                "sort_array(collect_list(struct(place.start, place.size, anchor, digest, copies))) AS wanted"
            )
        )
    )
    return (
        texts.drop("copies")
        .dropDuplicates(ROW_KEY)
        .join(fragments_by_text, ROW_KEY)
        .select("content", inline("wanted"))
        .selectExpr(
            "anchor AS key_a",
            "digest AS key_b",
            "copies",
            "substring(content, start + 1, size) AS content",
        )
    )


def _scan(passages: DataFrame, window: int, merge: bool) -> DataFrame:
    def scan_partition(batches):
        for batch in _rebatch_by_bucket(batches):
            contents = batch["content"].to_pylist()
            suffix_array = EnhancedSuffixArray(
                contents, batch["copies"].to_numpy() > 1, window
            )
            rows, starts, sizes = _pieces(suffix_array, max(map(len, contents)), merge)
            yield *batch.select(ROW_KEY).take(rows).columns, starts, sizes

    partitioned = passages.repartition("key_a").sortWithinPartitions("key_a")
    return map_partitions(
        partitioned, scan_partition, "key_a long, key_b long, start long, size long"
    )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup passages into small batches without splitting any bucket. The input must be sorted by bucket."""
    pending = []
    for batch in slice_batches(batches, "content", _BUCKET_BATCH_SIZE):
        bucket_keys = batch["key_a"].to_numpy()
        if last_bucket_start := int(np.searchsorted(bucket_keys, bucket_keys[-1])):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _pieces(
    suffix_array: EnhancedSuffixArray, max_length: int, merge: bool
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the fragment index, offset and size of each occurrence of a maximal repeat."""
    repeat_lengths = np.zeros(len(suffix_array.offset), np.int64)
    for length, interval in suffix_array.maximal_repeats():
        np.maximum(repeat_lengths[interval], length, out=repeat_lengths[interval])
    starts = (suffix_array.fragment * (max_length + 1) + suffix_array.offset)[
        repeat_lengths > 0
    ]
    ends = starts + repeat_lengths[repeat_lengths > 0]
    if merge and len(starts):
        starts, ends = np.sort(starts), np.sort(ends)
        gaps = starts[1:] > ends[:-1]
        starts = starts[np.append(True, gaps)]
        ends = ends[np.append(gaps, True)]
    return *np.divmod(starts, max_length + 1), ends - starts
