"""Products as nested records, each with its rows from the six child tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.types import ArrayType, StructField, StructType

from officine.functions.keys import null_key_salt
from officine.operators.joins import lookup_join, union_all
from officine.schemas import CHILD_FEEDS, PRODUCTS
from officine.sources.catalogue import Catalogue

# Maximum number of codes to push down as a scan filter. Larger sets use a semi join.
MAX_PUSHED_CODES = 1000
RECORD_SCHEMA = StructType(
    [StructField("specialite", PRODUCTS.schema)]
    + [StructField(feed.name, ArrayType(feed.schema)) for feed in CHILD_FEEDS]
)


def product_detail(catalogue: Catalogue, cis: str | None = None) -> DataFrame:
    """Return nested records for one or all products: a `specialite` struct and one array of rows per child table.

    Packs are sorted by code and the other arrays by id. An unknown product returns no row, even if orphan rows
    reference it. Each record is a single row with all its children, so the largest must fit in executor memory.
    """
    return _build_nested_records(
        catalogue if cis is None else _filter_by_product_codes(catalogue, [cis])
    )


def answer_detail_requests(catalogue: Catalogue, requests: DataFrame) -> DataFrame:
    """The record for every detail request in a table of requests. `found` is false for an unknown product."""
    detail_requests = requests.filter(col("route") == "detail").select(
        "request_id", "cis"
    )
    codes = [
        row.cis
        for row in detail_requests.select("cis")
        .dropna()
        .distinct()
        .take(MAX_PUSHED_CODES + 1)
    ]
    if len(codes) <= MAX_PUSHED_CODES:
        filtered = _filter_by_product_codes(catalogue, codes)
    else:
        filtered = Catalogue(
            catalogue.spark,
            lambda name: lookup_join(
                catalogue[name], detail_requests, ["cis"], "left_semi"
            ),
        )
    responses = lookup_join(
        detail_requests,
        _build_nested_records(filtered).withColumn("cis", col("specialite.cis")),
        ["cis"],
    )
    return responses.selectExpr(
        "request_id", "cis", "specialite IS NOT NULL AS found", *RECORD_SCHEMA.names
    )


def _filter_by_product_codes(catalogue: Catalogue, codes: list[str]) -> Catalogue:
    return Catalogue(
        catalogue.spark, lambda name: catalogue[name].filter(col("cis").isin(codes))
    )


def _build_nested_records(catalogue: Catalogue) -> DataFrame:
    """Aggregate all seven tables into nested records in one shuffle. Groups with only orphan rows are dropped."""
    product_struct = struct(*PRODUCTS.columns)
    parents = catalogue.products.select(
        "cis", product_struct.alias("specialite"), null_key_salt("cis").alias("keyless")
    )
    children = (
        catalogue[feed.name]
        .filter("cis IS NOT NULL")
        .select("cis", struct(*feed.columns).alias(feed.name))
        for feed in CHILD_FEEDS
    )
    return (
        union_all([parents, *children])
        .groupBy("cis", "keyless")
        .agg(
            *(
                expr(f"sort_array(collect_list({name})) AS {name}")
                for name in RECORD_SCHEMA.names
            )
        )
        .selectExpr(
            "explode(specialite) AS specialite", *(feed.name for feed in CHILD_FEEDS)
        )
    )
