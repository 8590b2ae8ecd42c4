"""Product search and pagination."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, islice

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from officine.functions.text import contains_pattern, lower_ascii
from officine.operators.joins import broadcast_if_small, union_all
from officine.operators.limits import validate_limit
from officine.operators.numbering import number_rows
from officine.schemas import PRODUCTS
from officine.sources.catalogue import Catalogue
from officine.sources.scratch import ScratchTable, materialise
from officine.sources.tables import create_literal_table

logger = logging.getLogger(__name__)

PAGE_SIZE = 100
MAX_PAGE_SIZE = 500
SEARCHES_PER_SCAN = 64
# Up to this depth (offset + limit), a per-task top-N is the cheapest way to fetch a page.
SHALLOW_ROWS = 1000
# Sample size for deep pagination. The range is narrowed until at most this many off-page rows need sorting.
SAMPLE_ROWS = 1000
SORT_ORDER = (
    "denomination",
    *(name for name in PRODUCTS.columns if name != "denomination"),
)


@dataclass(frozen=True)
class Search:
    """Filters and pagination parameters for one search. Null or empty filters are ignored."""

    request_id: int
    q: str | None
    statut: str | None
    etat: str | None
    titulaire: str | None
    row_limit: int | None
    row_offset: int

    @property
    def is_deep(self) -> bool:
        return self.row_offset + self.row_limit > SHALLOW_ROWS

    def condition(self) -> Column:
        """Build a predicate that requires all filters to match. Expects the columns from `_add_search_columns`."""
        exact_filters = {"statut_amm": self.statut, "etat_commercialisation": self.etat}
        pattern_filters = {"_name": self.q, "_holder": self.titulaire}
        predicates = [
            col(name) == value for name, value in exact_filters.items() if value
        ]
        predicates += [
            contains_pattern(col(name), pattern)
            for name, pattern in pattern_filters.items()
            if pattern
        ]
        return (
            reduce(lambda left, right: left & right, predicates)
            if predicates
            else lit(True)
        )


def search_products(
    catalogue: Catalogue,
    q: str | None = None,
    statut: str | None = None,
    etat: str | None = None,
    titulaire: str | None = None,
    limit: int | None = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return one page of products matching all given filters, sorted by name and then by code.

    `statut` and `etat` are exact matches on the authorisation status and marketing state. `q` and `titulaire` are
    substring matches on the name and holder; they ignore case for ASCII letters only, and `%` and `_` are wildcards.
    """
    validate_limit("limit", limit, MAX_PAGE_SIZE)
    validate_limit("offset", offset)
    search = Search(0, q, statut, etat, titulaire, limit, offset)
    matches = (
        _add_search_columns(catalogue.products)
        .filter(search.condition())
        .select(*PRODUCTS.columns)
    )
    if limit is None:
        page = number_rows(matches, SORT_ORDER, "match_no").filter(
            col("match_no") > offset
        )
    elif search.is_deep:
        page = _get_deep_pages(catalogue.products, [search])
    else:
        return matches.orderBy(*SORT_ORDER).offset(offset).limit(limit)
    return page.orderBy("match_no").select(*PRODUCTS.columns)


def refused_searches(requests: DataFrame) -> DataFrame:
    """Return search requests with an out-of-range limit or offset, along with the rejection `reason`."""
    rejected = _validate_searches(requests).filter("reason IS NOT NULL")
    return rejected.select("request_id", "row_limit", "row_offset", "reason")


def answer_search_requests(catalogue: Catalogue, requests: DataFrame) -> DataFrame:
    """Return the result page for each search in `requests`. `match_no` is the row's position in the full result set.

    Filters are converted to predicates and batched into shared scans instead of joining requests to products.
    Rejected requests produce no rows and are logged as warnings.
    """

    def iter_valid_searches():
        for *fields, reason in _validate_searches(requests).toLocalIterator():
            if reason:
                logger.warning("search %s refused: %s", fields[0], reason)
            else:
                yield Search(*fields)

    searches = iter_valid_searches()
    pages = [_build_empty_pages(catalogue.products)]
    while batch := list(islice(searches, SEARCHES_PER_SCAN)):
        for is_deep, get_pages in (
            (False, _get_shallow_pages),
            (True, _get_deep_pages),
        ):
            if sub_batch := [search for search in batch if search.is_deep == is_deep]:
                pages.append(get_pages(catalogue.products, sub_batch))
    return union_all(pages)


def catalogue_pages(catalogue: Catalogue, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate the full product list for serving, assigning row and page numbers in name order."""
    if page_size < 1:
        raise ValueError(f"page_size must be positive, got {page_size}")
    products = catalogue.products.select("cis", "denomination", "titulaire")
    numbered = number_rows(products, ["denomination", "cis", "titulaire"], "row_no")
    return numbered.selectExpr(
        "row_no", f"(row_no - 1) div {page_size} + 1 AS page_no", *products.columns
    )


def _validate_searches(requests: DataFrame) -> DataFrame:
    """Return the `Search` fields for each search request, with a rejection `reason` that is null if it is valid."""
    reason = (
        when(col("row_limit") < 0, "negative limit")
        .when(col("row_limit") > MAX_PAGE_SIZE, f"limit above {MAX_PAGE_SIZE}")
        .when(col("row_offset") < 0, "negative offset")
    )
    return (
        requests.filter(col("route") == "search")
        .fillna({"row_limit": PAGE_SIZE, "row_offset": 0})
        .select(
            "request_id",
            "q",
            "statut",
            "etat",
            "titulaire",
            "row_limit",
            "row_offset",
            reason.alias("reason"),
        )
    )


def _add_search_columns(products: DataFrame) -> DataFrame:
    return products.withColumns(
        {
            "_name": lower_ascii(col("denomination")),
            "_holder": lower_ascii(col("titulaire")),
        }
    )


def _find_matches(products: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Pair each search index with its matching products, each as a `row` struct that sorts by `SORT_ORDER`."""
    search_indices = array_compact(
        array(
            *(when(search.condition(), index) for index, search in enumerate(searches))
        )
    )
    return _add_search_columns(products).select(
        explode(search_indices).alias("search"), struct(*SORT_ORDER).alias("row")
    )


def _build_page_bounds(products: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return each search's index and request id, with the `first` and `last` match positions of its page."""
    bounds = [
        (
            index,
            search.request_id,
            search.row_offset + 1,
            search.row_offset + search.row_limit,
        )
        for index, search in enumerate(searches)
        if search.row_limit
    ]
    return create_literal_table(
        products.sparkSession,
        bounds,
        "search int, request_id long, first long, last long",
    )


def _select_page_rows(numbered: DataFrame) -> DataFrame:
    return numbered.selectExpr(
        "request_id", "bigint(match_no)", *(f"row.{name}" for name in PRODUCTS.columns)
    )


def _get_shallow_pages(products: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return the pages for shallow searches in a single scan, where each task emits only its top-N matches."""
    return _select_page_rows(
        _find_matches(products, searches)
        .withColumn(
            "match_no", row_number().over(Window.partitionBy("search").orderBy("row"))
        )
        .filter(
            col("match_no")
            <= max(search.row_offset + search.row_limit for search in searches)
        )
        .join(
            broadcast_if_small(_build_page_bounds(products, searches), len(searches)),
            "search",
        )
        .filter("match_no BETWEEN first AND last")
    )


def _get_deep_pages(products: DataFrame, searches: Sequence[Search]) -> DataFrame:
    """Return pages at any offset, sorting only a short span of matches around each page.

    A span is bounded by two cut points, `low` and `high`. Each cut point sorts just before (`side` -1) or after
    (`side` 1) all duplicates of a full row, so convergence is unaffected by shared name prefixes or identical names.
    """
    matches = _find_matches(products, searches).withColumn(
        "at", expr("struct(row, 0 AS side)")
    )
    unbounded = lit(None).cast(matches.schema["at"].dataType)
    match_counts = (
        matches.groupBy("search")
        .count()
        .join(_build_page_bounds(products, searches), "search")
        .filter("count >= first")
    )
    initial_state = {
        "low": unbounded,
        "high": unbounded,
        "before": lit(0),
        "spare": col("count"),
    }
    spans = ScratchTable(match_counts.withColumns(initial_state), "spans")

    def filter_matches(bounds: DataFrame) -> DataFrame:
        in_bounds = "coalesce(at > low, true) AND coalesce(at < high, true)"
        return matches.join(broadcast_if_small(bounds, len(searches)), "search").filter(
            in_bounds
        )

    for seed in count():
        if spans.rows.filter(col("spare") > SAMPLE_ROWS).isEmpty():
            break
        spans_with_cuts = materialise(
            spans.rows.join(_choose_pivots(filter_matches(spans.rows), seed), "search"),
            "cuts",
        )
        spans.replace(_narrowed(filter_matches(spans_with_cuts), spans_with_cuts))
    running_count = F.sum("copies").over(
        Window.partitionBy("search").orderBy("row")
    ) + col("before")
    return _select_page_rows(
        filter_matches(spans.rows)
        .groupBy("search", "request_id", "first", "last", "before", "row")
        .agg(F.count("*").alias("copies"))
        .withColumn("end", running_count)
        .filter("end >= first AND end - copies < last")
        .withColumn(
            "match_no",
            expr(
                "explode(sequence(greatest(end - copies + 1, first), least(end, last)))"
            ),
        )
    )


def _choose_pivots(spanned: DataFrame, seed: int) -> DataFrame:
    """Sample two pivot rows per search and return the cut points (`cuts`) around them.

    The pivots enclose the requested page with high probability (Floyd and Rivest, 1975).
    """

    def build_pivot_expr(position_col: str, sign: str) -> str:
        expected_index = f"({position_col} - before) / count * size(sample)"
        return f"sample[int(greatest(least({expected_index} {sign} sqrt(size(sample)), size(sample) - 1), 0))]"

    pivots = (build_pivot_expr("first", "-"), build_pivot_expr("last", "+"))
    cuts = ", ".join(
        f"struct({pivot} AS row, {side} AS side)"
        for pivot in pivots
        for side in (-1, 1)
    )
    sample_key = xxhash64(lit(seed), monotonically_increasing_id())
    return (
        spanned.withColumn("draw", sample_key)
        .withColumn(
            "rank", row_number().over(Window.partitionBy("search").orderBy("draw"))
        )
        .filter(col("rank") <= SAMPLE_ROWS)
        .groupBy("search", "first", "last", "before", "count")
        .agg(sort_array(collect_list("row")).alias("sample"))
        .selectExpr("search", f"sort_array(array_distinct(array({cuts}))) AS cuts")
    )


def _narrowed(spanned: DataFrame, spans: DataFrame) -> DataFrame:
    """Count the matches between cut points and narrow each span to the blocks that overlap its page.

    Each odd-numbered block contains only a pivot row and its duplicates.
    """
    blocks = (
        spanned.groupBy(
            "search",
            "first",
            "last",
            "before",
            expr("size(filter(cuts, cut -> cut < at)) AS block"),
        )
        .count()
        .withColumn(
            "end",
            F.sum("count").over(Window.partitionBy("search").orderBy("block"))
            + col("before"),
        )
        .filter("end >= first AND end - count < last")
    )
    off_page_count = "greatest(first - 1 - (end - count), 0) + greatest(end - last, 0)"
    span_stats = blocks.groupBy("search").agg(
        expr("min(block) AS lowest"),
        expr("max(block) AS highest"),
        expr("min(end - count) AS before"),
        expr("sum(count) AS count"),
        expr(f"sum(IF(block % 2 = 0, {off_page_count}, 0)) AS spare"),
    )
    bounds = [
        "coalesce(get(cuts, lowest - 1), low) AS low",
        "coalesce(get(cuts, highest), high) AS high",
    ]
    narrowed_spans = spans.drop("before", "count", "spare").join(span_stats, "search")
    return narrowed_spans.selectExpr(
        "search", "request_id", "first", "last", "before", "count", "spare", *bounds
    )


def _build_empty_pages(products: DataFrame) -> DataFrame:
    return products.limit(0).selectExpr(
        "0L AS request_id", "0L AS match_no", *PRODUCTS.columns
    )
