"""A snapshot of the catalogue: its seven tables and the load log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from officine import schemas
from officine.sources.tables import create_literal_table, read_table


class Catalogue:
    """Source tables for reports, accessed by table name (`catalogue["smr"]`) or property (`catalogue.benefit`).

    Tables are loaded lazily, so a report only lists files for the tables it reads.
    """

    def __init__(self, spark: SparkSession, table_loader: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_table = table_loader
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Catalogue:
        """Read the catalogue from `<data_dir>/<table>.parquet`."""
        return cls(spark, lambda name: read_table(spark, data_dir, name))

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> Catalogue:
        """Build a catalogue from DataFrames keyed by table name. Omitted tables are empty."""
        unknown_tables = sorted(tables.keys() - schemas.CATALOGUE_SCHEMAS.keys())
        if unknown_tables:
            raise ValueError(f"unknown tables: {', '.join(unknown_tables)}")

        def load_table(name: str) -> DataFrame:
            return (
                tables[name]
                if name in tables
                else create_literal_table(spark, [], schemas.CATALOGUE_SCHEMAS[name])
            )

        return cls(spark, load_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables.setdefault(name, self._open_table(name))
        return self._tables[name]

    @property
    def products(self) -> DataFrame:
        """One row per product. `cis` is nullable, and its non-null values are unique."""
        return self[schemas.PRODUCTS.name]

    @property
    def packs(self) -> DataFrame:
        """One row per pack. `cip13` is nullable, and its non-null values are unique."""
        return self[schemas.PACKS.name]

    @property
    def compositions(self) -> DataFrame:
        return self[schemas.COMPOSITIONS.name]

    @property
    def memberships(self) -> DataFrame:
        """The mapping of generic groups to their products."""
        return self[schemas.GROUPS.name]

    @property
    def alerts(self) -> DataFrame:
        return self[schemas.ALERTS.name]

    @property
    def benefit(self) -> DataFrame:
        return self[schemas.BENEFIT.name]

    @property
    def added_benefit(self) -> DataFrame:
        return self[schemas.ADDED_BENEFIT.name]

    @property
    def log(self) -> DataFrame:
        return self[schemas.LOG]
