"""Data quality reports for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline

from officine.operators.joins import broadcast_if_small, union_all
from officine.schemas import CHILD_FEEDS, FEEDS, PRODUCTS
from officine.sources.catalogue import Catalogue
from officine.sources.tables import create_literal_table


def orphan_audit(catalogue: Catalogue) -> DataFrame:
    """For each child table, count rows with a null or unknown product code and products with no child rows.

    All seven tables are counted per code in a single aggregation to avoid joins.
    """
    codes = union_all(
        catalogue[name].selectExpr("cis", f"{index} AS source")
        for index, name in enumerate(FEEDS)
    )
    counts_by_code = codes.groupBy("cis").agg(
        *(
            F.expr(f"count_if(source = {index}) AS {name}")
            for index, name in enumerate(FEEDS)
        )
    )
    flagged = counts_by_code.selectExpr(
        "*", f"IF(cis IS NULL, NULL, {PRODUCTS.name} > 0) AS known"
    )
    summary_exprs = (f"""struct(
            '{name}' AS table_name,
            coalesce(sum({name}), 0) AS n_rows,
            coalesce(sum(IF(cis IS NULL, {name}, 0)), 0) AS n_null_cis,
            coalesce(sum(IF(NOT known, {name}, 0)), 0) AS n_orphan_rows,
            count_if(NOT known AND {name} > 0) AS n_orphan_codes,
            count_if(known AND {name} = 0) AS n_products_without
        )""" for name in (feed.name for feed in CHILD_FEEDS))
    return flagged.agg(array(*map(F.expr, summary_exprs)).alias("tables")).select(
        inline("tables")
    )


def column_profile(catalogue: Catalogue) -> DataFrame:
    """Profile each text column of the seven tables: null, empty, padded and exact distinct counts, and max length.

    Each table is scanned once. Values are pre-aggregated, so each distinct value is inspected only once.
    """
    columns = [(feed.name, field) for feed in FEEDS.values() for field in feed.layout]
    unpivoted = union_all(
        catalogue[feed.name]
        .selectExpr(f"posexplode(array({', '.join(feed.layout)})) AS (place, value)")
        .selectExpr(
            f"place + {columns.index((feed.name, feed.layout[0]))} AS column_no",
            "value",
        )
        for feed in FEEDS.values()
    )
    count_exprs = {
        "n_rows": "sum(count)",
        "n_null": "sum(IF(value IS NULL, count, 0))",
        "n_empty": "sum(IF(value = '', count, 0))",
        "n_padded": "sum(IF(startswith(value, ' ') OR endswith(value, ' '), count, 0))",
        "n_distinct": "count(value)",
    }
    profiles = (
        unpivoted.groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.expr("max(length(value)) AS max_length"),
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        )
    )
    column_names = create_literal_table(
        catalogue.spark,
        [(index, *column) for index, column in enumerate(columns)],
        "column_no int, table_name string, column_name string",
    )
    return column_names.join(
        broadcast_if_small(profiles, len(columns)), "column_no", "left"
    ).selectExpr(
        "table_name",
        "column_name",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "max_length",
    )
