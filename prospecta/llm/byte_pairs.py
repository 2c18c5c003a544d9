"""Byte-pair encoding and decoding with a contiguous rank array per word.

A word is held as a row of parts and, beside it, the merge rank of every two adjacent
parts. The smallest rank is merged (the leftmost of equal ones), the boundary between
its parts is deleted, and the ranks next to it are looked up again, until no adjacent
pair can be merged. Words of one length form a matrix, so numpy runs these steps for all
new words of a batch at once. Words longer than ``SHORT`` bytes take the same merges
from a heap, because shifting a long row for each merge would cost the square of its length.

Token ids are kept as binary, little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package
from prospecta.llm.chunks import ChunkEncoder

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
SHORT = 64
NO_MERGE = np.iinfo(np.int32).max


def byte_symbols() -> list[str]:
    """The character that stands for each byte value in byte-level vocabularies."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    symbols = {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}
    return [symbols[b] for b in range(256)]


def token_table(definition: str) -> list[bytes]:
    """The bytes that each token id of a byte-level tokenizer file stands for."""
    data = json.loads(definition)
    special = {t["content"]: t["id"] for t in data["added_tokens"]}
    vocab = data["model"]["vocab"] | special
    value = {s: b for b, s in enumerate(byte_symbols())}
    table = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        table[i] = token.encode() if token in special else bytes(value[c] for c in token)
    return table


def decode_ids(packed: bytes, table: list[bytes]) -> str:
    """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
    ids = np.frombuffer(packed, dtype="<u4").tolist()
    return b"".join(map(table.__getitem__, ids)).decode("utf-8", "replace")


class BytePairs:
    """Vocabulary and merges of a byte-level tokenizer file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        vocab = data["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.byte_ids = np.array([vocab[s] for s in byte_symbols()], dtype=np.int32)
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in merges], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order.astype(np.int32)
        self._merged = np.array([vocab[a + b] for a, b in merges], dtype=np.int32)
        self._split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair = (left.astype(np.int64) << 32) | right
        at = np.minimum(np.searchsorted(self._keys, pair), len(self._keys) - 1)
        return np.where(self._keys[at] == pair, self._ranks[at], NO_MERGE)

    def _merge_rows(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge words of one length; returns the parts and how many of each row count."""
        rows, width = parts.shape
        result, length = parts.copy(), np.full(rows, width)
        ranks = np.full((rows, width), NO_MERGE, dtype=np.int32)
        if width > 1:
            ranks[:, :-1] = self._rank(parts[:, :-1], parts[:, 1:])
        active, columns = np.arange(rows), np.arange(width)
        while active.size:
            row = np.arange(active.size)
            at = ranks.argmin(1)
            best = ranks[row, at]
            going = best < NO_MERGE
            if not going.all():
                done = ~going
                result[active[done]] = parts[done]
                active, parts, ranks, at, best = active[going], parts[going], ranks[going], at[going], best[going]
                row = np.arange(active.size)
                if not active.size:
                    break
            parts[row, at] = self._merged[best]
            # Delete the boundary behind the merged part: everything after it moves up by one.
            source = np.minimum(columns + (columns > at[:, None]), width - 1)
            parts = np.take_along_axis(parts, source, 1)
            ranks = np.take_along_axis(ranks, np.minimum(columns + (columns >= at[:, None]), width - 1), 1)
            length[active] -= 1
            left = length[active]
            ranks[row, left - 1] = NO_MERGE
            behind = np.flatnonzero(at < left - 1)
            ranks[behind, at[behind]] = self._rank(parts[behind, at[behind]], parts[behind, at[behind] + 1])
            before = np.flatnonzero(at > 0)
            ranks[before, at[before] - 1] = self._rank(parts[before, at[before] - 1], parts[before, at[before]])
        return result, length

    def _merge_long(self, ids: np.ndarray) -> np.ndarray:
        """The same merges for one long word, smallest rank first from a heap."""
        parts = ids.tolist()
        following = [*range(1, len(parts)), -1]
        previous = [*range(-1, len(parts) - 1)]
        first = self._rank(ids[:-1], ids[1:])
        heap = [(int(first[i]), int(i), parts[i], parts[i + 1]) for i in np.flatnonzero(first < NO_MERGE)]
        heapq.heapify(heap)

        def offer(i: int) -> None:
            j = following[i] if i >= 0 else -1
            if j >= 0:
                rank = int(self._rank(np.array([parts[i]]), np.array([parts[j]]))[0])
                if rank < NO_MERGE:
                    heapq.heappush(heap, (rank, i, parts[i], parts[j]))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = following[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i], parts[j] = int(self._merged[rank]), -1
            following[i] = following[j]
            if following[j] >= 0:
                previous[following[j]] = i
            following[j] = -1
            offer(i)
            offer(previous[i])
        return np.array([p for p in parts if p >= 0], dtype=np.int32)

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, one after another, and the number of ids of each."""
        raw = [p.encode() for p in pieces]
        sizes = np.fromiter(map(len, raw), dtype=np.int64, count=len(raw))
        starts = np.cumsum(sizes) - sizes
        flat = self.byte_ids[np.frombuffer(b"".join(raw), dtype=np.uint8)]
        counts = sizes.copy()
        found = []
        for width in np.unique(sizes[sizes > 0]):
            rows = np.flatnonzero(sizes == width)
            if width > SHORT:
                merged = [self._merge_long(flat[s : s + width]) for s in starts[rows]]
                counts[rows] = [len(m) for m in merged]
                found.append((rows, np.concatenate(merged)))
                continue
            parts, length = self._merge_rows(flat[starts[rows][:, None] + np.arange(width)])
            counts[rows] = length
            found.append((rows, parts[np.arange(width) < length[:, None]]))
        out = np.empty(int(counts.sum()), dtype="<u4")
        place = np.cumsum(counts) - counts
        for rows, ids in found:
            n = counts[rows]
            within = np.arange(ids.size) - np.repeat(np.cumsum(n) - n, n)
            out[np.repeat(place[rows], n) + within] = ids
        return out, counts

    def encode(self, chunks: list[str]) -> list[bytes]:
        """Ids of each chunk as packed bytes. Special tokens in a text become their own id."""
        special = [bool(self._split and "<|" in c and self._split.search(c)) for c in chunks]
        split = [[] if s else PIECES.findall(c) for c, s in zip(chunks, special)]
        ids, counts = self.encode_pieces([p for pieces in split for p in pieces])
        ends = np.concatenate([[0], np.cumsum(counts)])
        piece_ends = np.cumsum([0, *map(len, split)])
        at, packed = (ends[piece_ends] * 4).tolist(), ids.tobytes()
        out = [packed[a:b] for a, b in zip(at[:-1], at[1:])]
        for i in np.flatnonzero(special):
            out[i] = b"".join(
                int(self.special[s]).to_bytes(4, "little") if s in self.special else self.encode([s])[0]
                for s in self._split.split(chunks[i])
                if s
            )
        return out


def read_definition(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(text: Column | str, tokenizer_file: str) -> Column:
    """Packed token ids of a text column; null and empty texts give no ids.

    The tokenizer file is read where the plan is built and travels with the function.
    """
    ship_package()
    definition = read_definition(tokenizer_file)

    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = ChunkEncoder(BytePairs(definition).encode)
        for batch in batches:
            texts = (value.as_py() for value in batch)
            yield pa.array(encoder.texts(texts), type=pa.binary())

    return F.arrow_udf(packed, "binary")(text)


def decode(token_ids: Column | str, tokenizer_file: str) -> Column:
    """The text of packed token ids; null ids give null."""
    ship_package()
    definition = read_definition(tokenizer_file)

    def unpacked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = token_table(definition)
        for batch in batches:
            ids = (value.as_py() for value in batch)
            yield pa.array((None if i is None else decode_ids(i, table) for i in ids), type=pa.string())

    return F.arrow_udf(unpacked, "string")(token_ids)


def token_count(token_ids: Column | str) -> Column:
    """Number of ids in a packed column."""
    return (F.octet_length(token_ids) / 4).cast("long")
