"""Raw zone that stores unmodified API response pages for replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from playledger.functions.times import utc_date
from playledger.schemas import DATE, LONG, TEXT, TIMESTAMP, build_schema
from playledger.sources.table import Table

LANDED_PAGE = build_schema(
    page_id=LONG, listener_id=LONG, fetched_at=TIMESTAMP, fetch_date=DATE, body=TEXT
)


class RawZone:
    """JSON Lines files with one page per line, partitioned by fetch date.

    The body is stored as a JSON string, so it round-trips unchanged even if it is not valid JSON.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Each batch spans few dates, so shuffling the bodies again to rebalance is not worthwhile.
        self.table = Table(
            spark,
            path,
            LANDED_PAGE,
            ["page_id"],
            "fetch_date",
            file_format="json",
            gather=False,
        )

    def exists(self) -> bool:
        """Return whether the raw zone table has been created."""
        return self.table.exists()

    def land(self, pages: DataFrame) -> DataFrame:
        """Insert pages that have not landed yet and return them, read back from storage."""
        return self.table.insert_new(_prepare_for_landing(pages))

    def land_saved(self, pages: DataFrame) -> DataFrame:
        """Like ``land``, but scan all partitions to skip pages landed under another date."""
        return self.table.append(
            lambda: _prepare_for_landing(pages).join(
                self.table.read(), "page_id", "left_anti"
            )
        )

    def pages(self) -> DataFrame:
        """Read all landed pages. Filter on ``fetch_date`` to prune partitions."""
        if not self.exists():
            raise FileNotFoundError(
                f"No raw zone at {self.table.path}: land some pages first"
            )
        return self.table.read()

    def stream(self, checkpoint_dir: str) -> DataFrame:
        """Stream all pages as they land, tracking progress under ``checkpoint_dir``."""
        return self.table.stream(checkpoint_dir)


def read_saved_responses(spark: SparkSession, path: str, listener_id: int) -> DataFrame:
    """Read saved API responses, one per file, as pages for a single listener.

    The page ID is a hash of the listener and body, so copied or re-saved files deduplicate to one
    page, with their earliest modification time as ``fetched_at``. Store these pages with
    ``RawZone.land_saved``.
    """
    files = spark.read.text(str(path), wholetext=True)
    responses = files.select(
        col("value").alias("body"), "_metadata.file_modification_time"
    )
    listener_col = lit(listener_id).cast("long")
    return (
        responses.groupBy("body")
        .agg(F.min("file_modification_time").alias("fetched_at"))
        .select(
            xxhash64(listener_col, "body").alias("page_id"),
            listener_col.alias("listener_id"),
            "fetched_at",
            "body",
        )
    )


def _prepare_for_landing(pages: DataFrame) -> DataFrame:
    return pages.withColumn("fetch_date", utc_date("fetched_at")).dropDuplicates(
        ["page_id"]
    )
