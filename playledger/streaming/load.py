"""Incrementally load pages into the warehouse as they arrive."""

from pyspark.sql import DataFrame

from playledger.plans.ingest import LoadMode, ingest
from playledger.sources.table import Table
from playledger.sources.warehouse import Warehouse
from playledger.streaming.job import Reader, StreamJob


class LoadStream(StreamJob):
    """Loads a stream of pages. Progress is tracked by file, not cursor, so late plays load too."""

    def __init__(self, warehouse: Warehouse, responses: Reader) -> None:
        super().__init__(warehouse.spark, f"{warehouse.path}/page_stream")
        self.warehouse = warehouse
        self.responses = responses

    @property
    def tables(self) -> list[Table]:
        """The warehouse tables."""
        return self.warehouse.tables

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Run the ingest job. It inserts only new keys, so it is idempotent without a batch ID."""
        ingest(self.warehouse, batch, self.responses(), LoadMode.ALL)

    def read(self) -> DataFrame:
        """Return the facts that have been appended to the warehouse."""
        facts = self.warehouse.facts
        return facts.appended_between(0, facts.last_commit().number)

    def compact(self) -> None:
        """Compact the warehouse tables by merging their commits."""
        self.warehouse.compact()
