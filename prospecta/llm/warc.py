"""WARC archives: written by Spark, indexed first, then read by byte ranges.

Each file holds uncompressed records. A payload that several pages share is stored once,
as the response of the page with the smallest id; the others are revisit records that name it.

The index has a row for each record: file, offset, length, URL and digest. To read
selected records, their index rows are sorted by place, and ranges that lie close together are
fetched with one read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package
from prospecta.sources.sinks import materialize

#: Smaller payloads are always stored: a revisit record would save nothing.
LEAST_SHARED_BYTES = 100
#: Records this close to each other are fetched together, up to so many bytes.
GAP, FETCH = 1 << 16, 1 << 23
#: A table of shared payloads below this size may be broadcast; a larger one is joined by shuffle.
BROADCAST_ROWS = 500_000
PAGE = "urn:page:"
#: Says that a revisit record stands for a payload with the same digest.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "file string, offset long, length long, header_bytes long, page_id string, url string, digest string, record_type string, refers_to string"


def write_archives(
    pages: DataFrame, folder: str, id_column: str = "page_id", url: str = "url", html: str = "html", date: Column | None = None
) -> None:
    """Write a record for each row of ``pages`` to new files in ``folder``.

    A null payload counts as empty. Line breaks in a URL are percent-encoded; a null
    URL gives a record without one. ``date`` is when a page was fetched, by default the time of writing.
    A null id gives a record without a page's id, which is read back as null.
    """
    rows = pages.select(
        F.col(id_column).alias("id"),
        F.replace(F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")).alias("url"),
        F.coalesce(F.col(html), F.lit("")).alias("payload"),
        F.date_format(
            F.to_utc_timestamp(F.current_timestamp() if date is None else F.coalesce(date, F.current_timestamp()), F.current_timezone()),
            "yyyy-MM-dd'T'HH:mm:ss'Z'",
        ).alias("date"),
    ).withColumn("digest", F.sha2(F.encode("payload", "UTF-8"), 256))
    shared = materialize(
        rows.where(F.octet_length("payload") >= LEAST_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "first"),
        "shared-payloads",
    )
    shared = F.broadcast(shared) if shared.count() <= BROADCAST_ROWS else shared
    rows = rows.join(shared, "digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))
    body = F.when(revisit, F.lit("")).otherwise(F.col("payload"))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.when(revisit, F.lit("WARC-Type: revisit")).otherwise(F.lit("WARC-Type: response")),
        F.concat(F.lit(f"WARC-Record-ID: <{PAGE}"), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(">")),
        F.concat(F.lit("WARC-Date: "), F.col("date")),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisit, F.lit(f"WARC-Profile: {SAME_PAYLOAD}")),
        F.when(revisit, F.concat(F.lit(f"WARC-Refers-To: <{PAGE}"), F.col("first").cast("string"), F.lit(">"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(body).cast("string")),
    )
    # A record ends with two line breaks, which the writer puts after each row.
    rows.select(F.concat(header, F.lit("\r\n\r\n"), body)).write.option("lineSep", "\r\n\r\n").text(folder)


def _store(path: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = path.partition(":/")
    return fs.FileSystem.from_uri(f"{scheme}:///{rest.lstrip('/')}" if scheme == "file" else path)


def _header(data: bytes) -> dict[str, str]:
    lines = data.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _records(path: str) -> Iterator[dict]:
    """Index rows of one file; payloads are skipped."""
    store, name = _store(path)
    with store.open_input_file(name) as file:
        at, size = 0, file.size()
        while at < size:
            want = 1 << 12
            while (end := (data := file.read_at(want, at)).find(b"\r\n\r\n")) < 0 and at + want < size:
                want *= 4
            head = _header(data[:end])
            length = int(head["content-length"])
            yield {
                "file": path, "offset": at, "length": end + 4 + length, "header_bytes": end + 4,
                "page_id": head["warc-record-id"][len(PAGE) + 1 : -1] or None, "url": head.get("warc-target-uri"),
                "digest": head["warc-payload-digest"].partition(":")[2], "record_type": head["warc-type"],
                "refers_to": head["warc-refers-to"][len(PAGE) + 1 : -1] if "warc-refers-to" in head else None,
            }
            at += end + 4 + length + 4


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """INDEX rows of every record in the files of ``folder``."""
    ship_package()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        for batch in batches:
            for path in batch.column("path"):
                rows = []
                for row in _records(path.as_py()):
                    rows.append(row)
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist(rows, schema=kind or schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=kind or schema)

    schema = pa.schema(
        [(n, pa.int64() if t == "long" else pa.string()) for n, t in (c.split(" ") for c in INDEX.split(", "))]
    )
    # Only names are read here, not the files' content.
    files = spark.read.format("binaryFile").load(folder).select("path").repartition("path")
    return materialize(files.mapInArrow(scan, INDEX), "warc-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records of the given ``index`` rows with their ``payload``."""
    ship_package()
    columns = "page_id string, url string, digest string, record_type string, refers_to string"
    names = [c.split(" ")[0] for c in columns.split(", ")]

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[dict] = []
            for row in [*batch.to_pylist(), None]:
                last = held[-1] if held else None
                if last and (
                    row is None
                    or row["file"] != last["file"]
                    or row["offset"] - (last["offset"] + last["length"]) > GAP
                    or row["offset"] + row["length"] - held[0]["offset"] > FETCH
                ):
                    store, name = _store(last["file"])
                    start = held[0]["offset"]
                    with store.open_input_file(name) as file:
                        data = file.read_at(last["offset"] + last["length"] - start, start)
                    payloads = [
                        data[r["offset"] - start + r["header_bytes"] : r["offset"] - start + r["length"]] for r in held
                    ]
                    arrays = [pa.array([r[n] for r in held], pa.string()) for n in names]
                    yield pa.RecordBatch.from_arrays([*arrays, pa.array(payloads, pa.binary())], names=[*names, "payload"])
                    held = []
                if row is not None:
                    held.append(row)

    partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = index.repartitionByRange(partitions, "file", "offset").sortWithinPartitions("file", "offset")
    return placed.mapInArrow(fetch, columns + ", payload binary")
