"""A keyed result table kept current by upserts from micro-batches.

Each micro-batch writes a complete new version of the table into its own
folder, named by the batch id, from the previous version and the batch's
changed rows. A batch that is replayed after a failure rewrites the same
folder from the same inputs, so a restart neither loses nor double-counts
rows; readers see the newest version that finished writing (it has Spark's
_SUCCESS marker). Versions that this table object wrote itself are deleted
once two newer ones exist, so a long-running stream keeps two copies of its
result; versions from earlier runs are left alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_PREFIX = "v="
_NEW = "_ts_new"
_TOUCHED = "_ts_touched"


class VersionedTable:
    def __init__(self, path: str, keys: Sequence[str], schema: StructType):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self._written: list[int] = []

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.path)
        return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def versions(self, spark: SparkSession) -> list[int]:
        """Batch ids of the versions that finished writing, oldest first."""
        fs, jvm = self._fs(spark)
        root = jvm.org.apache.hadoop.fs.Path(self.path)
        if not fs.exists(root):
            return []
        out = []
        for st in fs.listStatus(root):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(_PREFIX):
                if fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                    out.append(int(name[len(_PREFIX):]))
        return sorted(out)

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest finished version (older than batch ``before`` if given), or an empty table."""
        vs = [v for v in self.versions(spark) if before is None or v < before]
        if not vs:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(f"{self.path}/{_PREFIX}{vs[-1]:012d}")

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """New version: the current rows whose keys are not in ``rows``, plus ``rows``.

        ``rows`` is read once: reading a micro-batch again would restore and save its state again.
        """
        spark = rows.sparkSession
        new = rows.select(*self.schema.names)
        if any(v < batch_id for v in self.versions(spark)):
            # An aggregate by the same keys is already partitioned by them, so only the current rows are shuffled.
            cur = self.read(spark, before=batch_id).repartition(*self.keys).withColumn(_NEW, F.lit(False))
            both = cur.unionByName(new.repartition(*self.keys).withColumn(_NEW, F.lit(True)))
            touched = F.max(_NEW).over(Window.partitionBy(*self.keys))
            new = both.withColumn(_TOUCHED, touched).where(F.col(_NEW) == F.col(_TOUCHED)).drop(_NEW, _TOUCHED)
        new.write.mode("overwrite").parquet(f"{self.path}/{_PREFIX}{batch_id:012d}")
        if batch_id not in self._written:
            self._written.append(batch_id)
        self._prune(spark)

    def _prune(self, spark: SparkSession) -> None:
        """Delete this object's own versions older than the newest two."""
        keep = sorted(self._written)[-2:]
        fs, jvm = self._fs(spark)
        for v in sorted(self._written):
            if v < keep[0]:
                fs.delete(jvm.org.apache.hadoop.fs.Path(f"{self.path}/{_PREFIX}{v:012d}"), True)
                self._written.remove(v)
