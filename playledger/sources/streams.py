"""File stream sources that never skip files and process backlogs in size-limited micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playledger.sources.folders import Folder

BATCH_SIZE_SETTING = "spark.playledger.stream.batchBytes"
DEFAULT_BATCH_BYTES = 64 << 30


def file_stream(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Return a file stream reader with an explicit schema."""
    return spark.readStream.schema(schema).options(
        # By default, Spark ignores a file that is over a week older than the newest it has seen.
        maxFileAge="36500d",
        maxBytesPerTrigger=spark.conf.get(BATCH_SIZE_SETTING, str(DEFAULT_BATCH_BYTES)),
    )


def stream_folders(
    source: DataStreamReader,
    root: Folder,
    checkpoint_dir: str,
    get_globs: Callable[[], list[str]],
) -> DataFrame:
    """Stream files from the folders under ``root`` that match the patterns from ``get_globs``.

    The patterns are persisted under ``checkpoint_dir`` on the first run and reused on restart.
    Recomputing them after a compaction would cause rewritten rows to be processed as new.
    """
    origin = Folder(root.spark, checkpoint_dir) / "_origin"
    patterns = origin.write_once("folders.txt", lambda: ",".join(get_globs()))
    return source.option("recursiveFileLookup", True).load(
        f"{root.path}/{{{patterns}}}"
    )
