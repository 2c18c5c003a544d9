"""Writing datasets: stage tables, refreshable datasets and per-period outputs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, Token

from pyspark.sql import DataFrame, SparkSession

from prospecta.session import scratch_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that the innermost block of ``passing_tables`` has to delete.
_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def _new_folder(spark: SparkSession, purpose: str) -> str:
    path = scratch_dir(spark, purpose)
    if _passing.get() is not None:
        _passing.get().append(path)
    return path


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete the tables that the block materializes when it ends, but those stored with the function it gives.

        with passing_tables(spark) as keep:
            large = materialize(df, "large")
            result = keep(large.groupBy("k").count(), "counts")

    Long jobs store many intermediate tables; without this they would all stay until the end.
    """
    made: list[str] = []
    outer = _passing.set(made)

    def keep(df: DataFrame, purpose: str) -> DataFrame:
        path = scratch_dir(spark, purpose)
        if outer.old_value is not Token.MISSING and outer.old_value is not None:
            outer.old_value.append(path)
        return write_stage(df, path)

    try:
        yield keep
    finally:
        _passing.reset(outer)
        for folder in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(folder)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def settled(spark: SparkSession, purpose: str, make: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``make`` returns, and delete all tables that it materialized on the way."""
    with passing_tables(spark) as keep:
        return keep(make(), purpose)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Store ``df`` as Parquet in a fresh scratch folder and read it back.

    Used to cut lineage: the plan is computed once, later reads prune columns, and a
    lost executor recomputes from the stored files rather than the upstream plan.
    """
    return write_stage(df, _new_folder(df.sparkSession, purpose))


def write_stage(df: DataFrame, path: str) -> DataFrame:
    """Write a stage table (replacing an earlier run's) and read it back.

    Reading back cuts the lineage: later stages, and any recomputation after a lost
    executor, start from the written files instead of the whole upstream plan.
    """
    with _shuffles_deleted_early(df.sparkSession):
        df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def _shuffles_deleted_early(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each query when it ends, not when Spark's driver next collects garbage.

    A long job would otherwise hold those of many finished queries at once.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
