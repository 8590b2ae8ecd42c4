"""Helpers for building small test tables and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from officine.plans.sql import read_plan_sql
from officine.schemas import TABLE_SCHEMAS
from officine.sources.catalogue import Catalogue
from officine.sources.tables import create_literal_table

STORED_AT = datetime(2025, 1, 1, 7, 0, 0, 123456)


@contextmanager
def settings(spark, values):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def fill_row_defaults(table_name, rows):
    """Expand partial rows to the table schema, defaulting to sequential IDs, a fixed `updated_at` and nulls."""
    columns = TABLE_SCHEMAS[table_name].names
    filled_rows = [
        {"id": row_id, "updated_at": STORED_AT, **row}
        for row_id, row in enumerate(rows, 1)
    ]
    assert all(row.keys() <= set(columns) for row in rows)
    return [{column: row.get(column) for column in columns} for row in filled_rows]


def make_table(spark, name, rows):
    return create_literal_table(
        spark,
        [tuple(row.values()) for row in fill_row_defaults(name, rows)],
        TABLE_SCHEMAS[name],
    )


def make_catalogue(spark, **tables):
    return Catalogue.of(
        spark, **{name: make_table(spark, name, rows) for name, rows in tables.items()}
    )


def write_tables(data_dir, **tables):
    """Write every table to `data_dir` as Parquet. Tables that are not provided are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        table = pa.Table.from_pylist(
            fill_row_defaults(name, tables.get(name, [])), to_arrow_schema(schema)
        )
        pq.write_table(
            table,
            data_dir / f"{name}.parquet",
            row_group_size=max(1, math.ceil(len(table) / 8)),
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_archive_tables(*deliveries):
    """Build the `deliveries` and `feed_lines` tables from (feed, fetched_at, http_status, lines) tuples."""
    delivery_rows, line_rows = [], []
    for delivery_id, (feed, fetched_at, status, lines) in enumerate(deliveries, 1):
        delivery_rows.append(
            {
                "delivery_id": delivery_id,
                "feed": feed,
                "fetched_at": fetched_at,
                "http_status": status,
            }
        )
        for line in lines:
            line_rows.append(
                {
                    "line_id": 3 * len(line_rows),
                    "delivery_id": delivery_id,
                    "line_bytes": line,
                }
            )
    return {"deliveries": delivery_rows, "feed_lines": line_rows}


def make_feed_line(feed, **fields):
    return "\t".join(fields.get(name) or "" for name in feed.layout).encode("latin-1")


def rows(df):
    return [tuple(row) for row in df.collect()]


def query(data_dir, sql):
    """Run SQL in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def query_rows(data_dir, sql):
    return [tuple(row.values()) for row in query(data_dir, sql).to_pylist()]


def assert_same_rows(actual, expected, ordered=False):
    """Assert that the rows are equal, allowing a small relative tolerance for floats."""

    def sort_key(row):
        return repr(
            [
                round(value, 7) + 0.0 if isinstance(value, float) else value
                for value in row
            ]
        )

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11)
        return left == right

    if not ordered:
        actual = sorted(actual, key=sort_key)
        expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_statement(spark, plan, data_dir, **kwargs):
    """Assert that a plan's schema and rows match its reference SQL, including row order if the SQL specifies one."""
    sql = read_plan_sql(plan)
    expected = query(data_dir, sql)
    result = plan(spark, data_dir, **kwargs)
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    expected_rows = [tuple(row.values()) for row in expected.to_pylist()]
    assert_same_rows(rows(result), expected_rows, ordered="\nORDER BY" in sql)


# Exercises large-data code paths on small inputs: many splits, many partitions and no automatic broadcast joins.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.files.maxPartitionBytes": "4096",
    "spark.sql.files.openCostInBytes": "512",
}
