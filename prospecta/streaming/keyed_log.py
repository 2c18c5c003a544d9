"""A keyed table maintained from micro-batches: one row per key, earliest or latest.

Each micro-batch is reduced to one row per key (the smallest or largest row by an order
column, all columns kept) and written under its own ``batches/batch_id=<n>`` folder.
Writing a batch again (a replay after a restart) overwrites the same folder, so every
batch lands exactly once; merging the same rows under another batch id changes nothing,
because taking the minimum or maximum again is idempotent.

Reading the table reduces the newest committed snapshot together with the batches that
came after it, per key, in one aggregate (merge-on-read); ``batch_id`` is a partition
column, so older batches are pruned from the scan. :meth:`KeyedLog.compact` writes a new
snapshot ``snapshots/upto=<n>`` holding the table as of batch ``n``; a snapshot counts
only once its write has committed (``_SUCCESS``), so a failed compaction leaves the
previous state in force.

The choice of row never depends on arrival order inside a batch or across batches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _fs_children(spark: SparkSession, path: str) -> list[tuple[str, bool]]:
    """(name, has _SUCCESS) of the folders directly under ``path``; empty if missing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isDirectory():
            child = status.getPath()
            out.append((child.getName(), fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS"))))
    return out


@dataclass
class KeyedLog:
    path: str
    keys: tuple[str, ...]
    order: str
    keep: str = "first"
    #: Folders that this object wrote, with the last batch that each one holds.
    _written: dict[str, int] = field(default_factory=dict, init=False, repr=False)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.path}/{kind}={batch_id}"
        rows.write.mode("overwrite").parquet(path)
        self._written[path] = batch_id

    def _drop_replaced(self, spark: SparkSession, version: int) -> None:
        """Delete this object's folders whose rows are all in snapshot ``version``."""
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        kept = f"{self.path}/snapshots/upto={version}"
        for path in [p for p, last in self._written.items() if last <= version and p != kept]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            del self._written[path]

    def reduce(self, df: DataFrame) -> DataFrame:
        """One row per key of ``df``: the first or last by ``order`` (all columns)."""
        others = [c for c in df.columns if c not in self.keys and c != self.order]
        row = F.struct(F.col(self.order), *[F.col(c) for c in others])
        pick = F.min(row) if self.keep == "first" else F.max(row)
        one = df.groupBy(*self.keys).agg(pick.alias("_r"))
        return one.select(
            *[F.col(c) if c in self.keys else F.col(f"_r.{c}").alias(c) for c in df.columns]
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Store one micro-batch; writing the same batch id again replaces it."""
        self._write(self.reduce(batch), "batches/batch_id", batch_id)

    def snapshot_version(self, spark: SparkSession) -> int | None:
        """The last batch id folded into the newest committed snapshot, if any."""
        versions = [
            int(name.split("=", 1)[1])
            for name, committed in _fs_children(spark, f"{self.path}/snapshots")
            if committed and name.startswith("upto=")
        ]
        return max(versions) if versions else None

    def _stored(self, spark: SparkSession, schema: StructType) -> tuple[DataFrame | None, int | None]:
        names = schema.fieldNames()
        version = self.snapshot_version(spark)
        parts = []
        if version is not None:
            parts.append(spark.read.schema(schema).parquet(f"{self.path}/snapshots/upto={version}").select(*names))
        batch_ids = [
            int(name.split("=", 1)[1])
            for name, committed in _fs_children(spark, f"{self.path}/batches")
            if committed and name.startswith("batch_id=")
        ]
        newer = [b for b in batch_ids if version is None or b > version]
        if newer:
            batches = spark.read.parquet(f"{self.path}/batches")
            if version is not None:
                batches = batches.where(F.col("batch_id") > version)
            parts.append(batches.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
        if not parts:
            return None, version
        stored = parts[0]
        for p in parts[1:]:
            stored = stored.unionByName(p)
        return stored, max(newer) if newer else version

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The table: one row per key over the newest snapshot and later batches."""
        stored, _ = self._stored(spark, schema)
        if stored is None:
            return spark.createDataFrame([], schema)
        return self.reduce(stored)

    def compact(self, spark: SparkSession, schema: StructType) -> int | None:
        """Fold everything stored so far into a new snapshot; returns its batch id.

        What the snapshot before it had replaced is deleted, as far as this object wrote it.
        Tables read since that snapshot stay readable until the next call.
        """
        stored, upto = self._stored(spark, schema)
        previous = self.snapshot_version(spark)
        if stored is None or upto is None or upto == previous:
            return previous
        self._write(self.reduce(stored), "snapshots/upto", upto)
        if previous is not None:
            self._drop_replaced(spark, previous)
        return upto
