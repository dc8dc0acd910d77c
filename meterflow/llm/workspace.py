"""Tables that a job writes on the way, in the folder all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from meterflow.plans.workspace import shared_dir


class Workspace:
    """A folder of its own for one run of a job.

    Writing a table and reading it again cuts its lineage: what follows no longer depends on
    the executors that made it. Results are read lazily from the tables, so the folder stays
    until its user, done with the result, removes it; tables that nothing reads any more can be
    dropped earlier."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write the rows and read them back."""
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        self._made.add(path)
        self.free_shuffles()
        return self.spark.read.schema(df.schema).parquet(path)

    def free_shuffles(self) -> None:
        """Let Spark delete the shuffle files of finished steps, which it does once the driver has
        collected its references to them. Left to itself that can take longer than the whole job."""
        self.spark.sparkContext._jvm.System.gc()

    def drop(self, name: str) -> None:
        """Remove a table that this workspace wrote."""
        path = f"{self.folder}/{name}"
        if path in self._made:
            self._made.remove(path)
            where = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            where.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(where, True)
