"""The keyed log behind the invoice streams: exactly-once merges, replays, compaction,
and a Structured Streaming run with a restart."""

import os

from pyspark.sql import functions as F

from prospecta.jobs import streams
from prospecta.sources.tables import INVOICES
from prospecta.streaming import invoices as stream_jobs
from prospecta.streaming.keyed_log import KeyedLog

SCHEMA = "k string, t long, v string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _table(log, spark):
    return sorted(tuple(r) for r in log.read(spark, _rows(spark, []).schema).collect())


def test_first_and_last_rows_survive_replays_and_compaction(spark, scratch_dir):
    first = KeyedLog(f"{scratch_dir}/first", ("k",), "t", "first")
    last = KeyedLog(f"{scratch_dir}/last", ("k",), "t", "last")
    batches = [
        [("a", 5, "a5"), ("b", 1, "b1"), ("a", 3, "a3")],
        [("a", 9, "a9"), ("c", 2, "c2")],
        [("b", 0, "b0")],
    ]
    schema = _rows(spark, []).schema
    for i, b in enumerate(batches):
        for log in (first, last):
            log.merge(_rows(spark, b), i)
            if i == 1:
                log.compact(spark, schema)
    first.merge(_rows(spark, batches[1]), 1)
    last.merge(_rows(spark, batches[0]), 7)
    assert _table(first, spark) == [("a", 3, "a3"), ("b", 0, "b0"), ("c", 2, "c2")]
    assert _table(last, spark) == [("a", 9, "a9"), ("b", 1, "b1"), ("c", 2, "c2")]
    assert first.snapshot_version(spark) == 1
    assert first.compact(spark, schema) == 2 and _table(first, spark)[0] == ("a", 3, "a3")
    # What the first snapshot held is gone; the second one and what it was made from remain.
    assert sorted(p for p in os.listdir(f"{scratch_dir}/first/batches") if "=" in p) == ["batch_id=2"]
    assert len(os.listdir(f"{scratch_dir}/first/snapshots")) == 2


def test_stream_with_restart_counts_each_invoice_once(spark, scratch_dir):
    # made-up invoices: one re-sent copy, one exact repeat, one late load
    base = dict(codigo_establecimiento="001", tipo_id_comprador="07", id_comprador="9999999999999",
                id_establecimiento="00000000001", ruc_vendedor="1790000000001")
    def inv(num, day, month, total, loaded):
        return dict(base, dia=day, mes=month, anio=2025, numero_comprobante=num, total=total, cargado_en=loaded)
    rows = [
        inv("001-001-000000001", 3, 1, 10.0, "2025-01-03 10:00:00"),
        inv("001-001-000000002", 4, 1, 5.5, "2025-01-04 10:00:00"),
        inv("001-001-000000002", 4, 1, 5.5, "2025-01-04 10:00:00"),
        inv("001-001-000000001", 3, 1, 10.0, "2025-02-20 10:00:00"),
        inv("001-001-000000003", 28, 1, 2.0, "2025-04-01 10:00:00"),
    ]
    df = spark.createDataFrame(rows).select(
        *[F.col(f.name).cast(f.dataType) for f in INVOICES.fields]
    )
    landing = f"{scratch_dir}/landing"
    for i, part in enumerate([df.limit(0).union(df.where(F.col("cargado_en") < "2025-02-01")),
                              df.where(F.col("cargado_en") >= "2025-02-01")]):
        part.coalesce(1).write.mode("overwrite").parquet(f"{landing}/part={i}")
    log = stream_jobs.first_load_log(f"{scratch_dir}/log")
    ckpt = f"{scratch_dir}/ckpt"
    reader = lambda: spark.readStream.schema(INVOICES).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", 1).parquet(landing)
    stream_jobs.run_into_log(reader(), log, ckpt, compact_every=1).awaitTermination()
    stream_jobs.run_into_log(reader(), log, ckpt, compact_every=1).awaitTermination()
    first = log.read(spark, INVOICES)
    site = {tuple(r) for r in stream_jobs.site_month(first).collect()}
    assert site == {(1, "2025/01", 3, 17.5, 17.5 / 3)}
    buckets = {(r.bucket, r.invoices) for r in stream_jobs.delay_buckets(first).collect()}
    assert buckets == {("on_time", 2), ("very_late", 1)}
    assert os.path.isdir(f"{scratch_dir}/log/snapshots")
