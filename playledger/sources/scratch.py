"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import itertools
import shutil
import tempfile

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.folders import Folder, ManagedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the session's configured checkpoint folder.

    If none is set, local mode falls back to a temporary folder. On a cluster this raises an error
    instead, because the files would be scattered across the nodes' local disks.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        path = _create_temp_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return Folder(spark, path)


class ScratchFolder(ManagedFolder):
    """A private temporary folder inside the shared checkpoint folder.

    It is deleted on exit from a ``with`` block, or otherwise when the Spark application ends.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(get_checkpoint_folder(spark), "scratch")
        self.remove_at_exit()
        self._numbers = itertools.count()

    def save(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet and return a scan of the written files.

        This truncates the lineage and gives Spark accurate size statistics for planning joins.
        """
        path = (self / f"step-{next(self._numbers)}").path
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` until the application ends, for plans that read it more than once."""
    return ScratchFolder(df.sparkSession).save(df)


def _create_temp_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="playledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
