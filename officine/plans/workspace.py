"""Input and output locations for load plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from officine.jobs.refresh import refresh
from officine.sources.archive import Archive
from officine.sources.feeds import Delivery
from officine.sources.files import Files
from officine.sources.scratch import make_work_path
from officine.sources.store import Store


class Workspace:
    """Provides the archive in `data_dir` and the `landing` and `store` directories in `output_dir`.

    Without an `output_dir`, the landed files are temporary and are deleted when the application exits.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.archive = Archive.read(spark, data_dir)
        self.root = output_dir or make_work_path(spark, "load")
        self.store_dir = f"{self.root}/store"
        self.landing_dir = (
            f"{self.root}/landing"
            if output_dir
            else Files(spark).temporary_folder(self.root, "landing").path
        )

    def land(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        return self.archive.land(deliveries, self.landing_dir)

    def open_store(self, seeded: bool = True) -> Store:
        """Reopen or create the store. A new store starts from the tables in `data_dir` if `seeded`, otherwise empty."""
        return Store.create(
            self.spark, self.store_dir, self.data_dir if seeded else None
        )

    def load(self, deliveries: Sequence[Delivery], seeded: bool = True) -> Store:
        store = self.open_store(seeded)
        refresh(store, self.land(deliveries))
        return store
