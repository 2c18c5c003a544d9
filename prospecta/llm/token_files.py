"""Token files: one id array for many documents with Elias-Fano coded boundaries.

A file holds, in this order and in little-endian numbers:

* the magic ``PTOK1``, a byte for the width of an id (2 or 4), then as 64-bit integers
  the number of documents n, the number of ids u, and the number of low bits l;
* the ids of all documents, one after another;
* the low l bits of each of the n document ends, packed;
* the high bits of the ends in unary: bit (end >> l) + i is set for the i-th end.

Boundaries take about 2 + log2(u / n) bits a document instead of 64. ``select`` finds the
i-th set bit, which gives the i-th end without unpacking those before it.

Documents are written in ascending order of their id: the ids' order is spread over the
files by range. Each task writes files of bounded size under names of its own, and only
files that a finished task reported are in the manifest, so a lost or repeated task leaves
no wrong data behind.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package
from prospecta.llm.byte_pairs import byte_symbols, token_table
from prospecta.llm.chunks import ChunkEncoder
from prospecta.sources.sinks import materialize

MAGIC = b"PTOK1"
HEADER = "<5sBqqq"
HEADER_SIZE = struct.calcsize(HEADER)
FILE_IDS = 4_000_000
CACHE_ENTRIES = 600_000
WORD = re.compile(" [A-Za-zÀ-ÖØ-öø-ɏ]+")  # a space and Latin letters


@lru_cache(maxsize=1)
def library_encoder(definition: str, width: int) -> ChunkEncoder:
    """Encodes texts by the tokenizers library, as packed ids of ``width`` bytes.

    A Python worker keeps it, with the chunks it knows, for all tasks that it runs.
    """
    from tokenizers import Tokenizer

    sizes = np.array([len(token) for token in token_table(definition)])  # bytes that each id stands for

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    kind = f"<u{width}"
    # Only a normalizer or an added token of letters could make more of a word than one unit of the model.
    parts = json.loads(definition)
    direct = not parts.get("normalizer") and not any(t["content"].strip().isalpha() for t in parts["added_tokens"])
    model, symbols = tokenizer.model, dict(enumerate(byte_symbols()))

    def encode_words(words: list[str]) -> list[bytes]:
        """Words of letters by the library's model itself, without the search for words in a text."""
        ids: list[int] = []
        ends = [0]
        for word in "\n".join(words).encode().decode("latin-1").translate(symbols).split(symbols[10]):
            ids += [token.id for token in model.tokenize(word)]
            ends.append(width * len(ids))
        packed = np.array(ids, kind).tobytes()
        return [packed[a:b] for a, b in zip(ends, ends[1:])]

    def encode(chunks: list[str]) -> list[bytes]:
        words = list(filter(WORD.fullmatch, chunks)) if direct else []
        if not words:
            return encode_any(chunks)
        found = dict(zip(words, encode_words(words)))
        others = [chunk for chunk in chunks if chunk not in found]
        found.update(zip(others, encode_any(others)))
        return [found[chunk] for chunk in chunks]

    def encode_any(chunks: list[str]) -> list[bytes]:
        """Chunks joined to longer texts of the same ids, which saves a call for each."""
        out: list[bytes] = []
        held: list[str] = []
        for at, chunk in enumerate([*chunks, None]):
            joins = chunk is not None and len(chunk) > 1 and chunk.strip() == chunk[1:]
            if held and (not joins or len(held) == 1000):
                joined = tokenizer.encode_batch_fast(["".join(held)], add_special_tokens=False)[0]
                ids = np.array(joined.ids, kind)
                chunk_ends = np.cumsum([len(c.encode()) for c in held])
                ends = (np.searchsorted(np.cumsum(sizes[ids]), chunk_ends) + 1) * ids.itemsize
                packed_ids, ends = ids.tobytes(), ends.tolist()
                out += [packed_ids[a:b] for a, b in zip([0, *ends], ends)]
                held = []
            if joins:
                held.append(chunk)
            elif chunk is not None:
                ids = tokenizer.encode(chunk, add_special_tokens=False).ids if chunk else []
                out.append(np.array(ids, kind).tobytes())
        return out

    return ChunkEncoder(encode, CACHE_ENTRIES)


def id_width(tokenizer_file: str) -> int:
    """Bytes that hold every id of the tokenizer, 2 or 4."""
    from tokenizers import Tokenizer

    return 2 if Tokenizer.from_file(tokenizer_file).get_vocab_size() <= 1 << 16 else 4


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as a URI or an absolute path."""
    return fs.FileSystem.from_uri(folder)


class Boundaries:
    """Elias-Fano code of an ascending sequence, with ``select``."""

    def __init__(self, n: int, low_bits: int, low: np.ndarray, high: np.ndarray):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        # Set bits before each byte: the directory that select searches.
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(high), dtype=np.int64)])

    @classmethod
    def of(cls, ends: np.ndarray, total: int) -> Boundaries:
        n = len(ends)
        low_bits = max(0, int(total // max(n, 1)).bit_length() - 1)
        bits = (ends[:, None] >> np.arange(low_bits)) & 1
        low = np.packbits(bits.astype(np.uint8).ravel(), bitorder="little")
        high = np.zeros((total >> low_bits) + n + 1, dtype=np.uint8)
        high[(ends >> low_bits) + np.arange(n)] = 1
        return cls(n, low_bits, low, np.packbits(high, bitorder="little"))

    def select(self, i: int | np.ndarray) -> np.ndarray:
        """Ends number ``i`` (from 0), an integer or an array."""
        i = np.atleast_1d(np.asarray(i, dtype=np.int64))
        byte = np.searchsorted(self._before, i, side="right") - 1
        bits = np.unpackbits(self.high[byte][:, None], axis=1, bitorder="little")
        within = (np.cumsum(bits, axis=1) <= (i - self._before[byte])[:, None]).sum(1)
        upper = byte * 8 + within - i
        at = i[:, None] * self.low_bits + np.arange(self.low_bits)
        lower = (((self.low[at >> 3] >> (at & 7)) & 1).astype(np.int64) << np.arange(self.low_bits)).sum(1)
        return (upper << self.low_bits) | lower

    def tobytes(self) -> bytes:
        return self.low.tobytes() + self.high.tobytes()


def pack_file(documents: list[bytes], width: int) -> bytes:
    """The bytes of a token file; ``documents`` holds the packed ids of each document."""
    ends = np.cumsum([len(d) // width for d in documents], dtype=np.int64)
    total = int(ends[-1]) if documents else 0
    code = Boundaries.of(ends, total)
    return struct.pack(HEADER, MAGIC, width, len(documents), total, code.low_bits) + b"".join(documents) + code.tobytes()


class TokenFile:
    """A token file opened for reading; ``file`` can read at any position."""

    def __init__(self, file):
        self._file = file
        magic, self.width, self.n_documents, self.n_ids, low_bits = struct.unpack(HEADER, file.read_at(HEADER_SIZE, 0))
        if magic != MAGIC:
            raise ValueError("not a token file")
        n, at = self.n_documents, HEADER_SIZE + self.n_ids * self.width
        n_low = (n * low_bits + 7) // 8
        n_high = ((self.n_ids >> low_bits) + n + 1 + 7) // 8
        tail = np.frombuffer(file.read_at(n_low + n_high, at), dtype=np.uint8)
        self.boundaries = Boundaries(n, low_bits, tail[:n_low], tail[n_low:])

    def documents(self, first: int, last: int) -> Iterator[np.ndarray]:
        """Ids of the documents from ``first`` up to but not including ``last``."""
        if last <= first:
            return
        ends = self.boundaries.select(np.arange(max(first - 1, 0), last))
        starts = np.concatenate([[0], ends[:-1]]) if first == 0 else ends[:-1]
        ends = ends if first == 0 else ends[1:]
        base = int(starts[0])
        data = self._file.read_at((int(ends[-1]) - base) * self.width, HEADER_SIZE + base * self.width)
        ids = np.frombuffer(data, dtype=f"<u{self.width}")
        for a, b in zip(starts - base, ends - base):
            yield ids[a:b]


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int | None = None,
    order: str = "doc_id",
    text: str = "text",
    file_ids: int = FILE_IDS,
) -> DataFrame:
    """Encode the texts and write their ids in ascending ``order``; returns the manifest.

    Texts are encoded by the tokenizers library without special tokens; ``end_id`` closes
    each document if given. A null text counts as empty. ``folder`` is a URI or absolute path that
    all executors reach. The manifest has a row for each file with the ``order`` values of
    its documents as array ``keys``, the number of documents and ids, and ``start``, the
    number of ids in the files before it. Rows with a null ``order`` come first; repeated rows
    are all written.
    """
    ship_package()
    key_type = documents.schema[order].dataType.simpleString()
    width = id_width(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    end = b"" if end_id is None else end_id.to_bytes(width, "little")
    filesystem, root = open_store(folder)
    filesystem.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        keys: list = []
        held: list[bytes] = []
        size = number = 0

        def flush() -> pa.RecordBatch:
            nonlocal keys, held, size, number
            path = f"{base}/{uuid.uuid4().hex}.tokens"
            with store.open_output_stream(path) as out:
                out.write(pack_file(held, width))
            row = {"file": path, "number": number, "keys": keys, "n_documents": len(held), "n_ids": size // width}
            keys, held, size, number = [], [], 0, number + 1
            return pa.RecordBatch.from_pylist([row], schema=manifest_type)

        manifest_type, encoder = None, library_encoder(definition, width)
        for batch in batches:
            if manifest_type is None:
                manifest_type = pa.schema(
                    [("file", pa.string()), ("number", pa.int32()), ("keys", pa.list_(batch.schema.field("key").type)),
                     ("n_documents", pa.int64()), ("n_ids", pa.int64())]
                )
            texts = (value.as_py() for value in batch.column("text"))
            for key, ids in zip(batch.column("key"), encoder.texts(texts)):
                keys.append(key.as_py())
                held.append(ids + end)
                size += len(held[-1])
                if size >= file_ids * width:
                    yield flush()
        if held:
            yield flush()

    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        documents.select(order, text)
        .repartitionByRange(partitions, order)
        .sortWithinPartitions(order)
        .select(F.col(order).alias("key"), F.col(text).alias("text"))
    )
    written = materialize(
        ordered.mapInArrow(write, f"file string, number int, keys array<{key_type}>, n_documents long, n_ids long")
        .withColumn("part", F.spark_partition_id()),
        "token-manifest",
    )
    # One row for each file: sums before each part first, then before each file of a part.
    parts = written.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    before_part = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("ids").over(before_part), F.lit(0)).alias("part_start"))
    before_file = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    return written.join(parts, "part").select(
        "file", "keys", "n_documents", "n_ids",
        (F.col("part_start") + F.coalesce(F.sum("n_ids").over(before_file), F.lit(0))).alias("start"),
    )


def read_token_files(manifest: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """Read every document of the manifest's files back.

    Returns ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32``, the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    ship_package()
    key_type = manifest.schema["keys"].dataType.elementType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, keys, start in zip(*(batch.column(c) for c in ("file", "keys", "start"))):
                with store.open_input_file(path.as_py()) as source:
                    tokens = TokenFile(source)
                    sums, sizes = [], []
                    for first in range(0, tokens.n_documents, 1000):
                        for ids in tokens.documents(first, min(first + 1000, tokens.n_documents)):
                            sizes.append(len(ids))
                            sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
                n = np.array(sizes, dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [keys.values, pa.array(start.as_py() + np.cumsum(n) - n), pa.array(n), pa.array(sums, pa.int64())],
                    names=[key, "start", "n_tokens", "ids_crc32"],
                )

    files = manifest.select("file", "keys", "start").repartition("file")
    return files.mapInArrow(read, f"`{key}` {key_type}, start long, n_tokens long, ids_crc32 long")
