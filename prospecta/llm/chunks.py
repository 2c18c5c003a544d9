"""Encoding texts chunk by chunk with a cache of encoded chunks.

Byte-level tokenizers attach a single space to the word after it, so a text can be cut
in front of every single space that stands between two non-space characters, and each
chunk encoded by itself. Most chunks repeat, so a task encodes each only once. A new chunk
is cut once more, where punctuation follows a word and where a line starts, because words
repeat more often than words with what stands behind them.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import regex

_INNER_CUT = re.compile(r"(?<=[^\W_])(?=[.,!?;:#$%*])|(?<=\S)(?=\n\S)")
_CUT = regex.compile(r"(?<=\S) (?=\S)")
GROUP_CHARS = 1_000_000
CACHE_ENTRIES = 200_000


class ChunkEncoder:
    """``encode(list of strings) -> list of bytes`` applied to whole texts through a cache.

    Texts are handled in groups of about ``GROUP_CHARS`` characters, and the cache
    starts afresh beyond ``cache_entries`` chunks, so memory stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], cache_entries: int = CACHE_ENTRIES):
        self._encode, self._cache_entries = encode, cache_entries
        self._after_space: dict[str, bytes] = {}
        self._inner: dict[str, bytes] = {}

    def texts(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        group: list[list[str]] = []
        size = 0
        for text in texts:
            text = text or ""
            group.append(text.split(" "))
            size += len(text)
            if size > GROUP_CHARS:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, group: list[list[str]]) -> list[bytes]:
        cache = self._after_space
        if len(cache) + len(self._inner) > self._cache_entries:
            cache.clear()
            self._inner.clear()
        missing = set().union(*group).difference(cache)
        # A space next to other white space belongs to a run that must stay in one chunk.
        runs = {part for part in missing if part != part.strip() or not part}
        if runs:
            group = [parts if runs.isdisjoint(parts) else _CUT.split(" ".join(parts)) for parts in group]
            missing = {part for parts in group for part in parts[1:]}.difference(cache)
        self._learn(missing)
        firsts = self._encode([parts[0] for parts in group])
        return [first + b"".join(map(cache.__getitem__, parts[1:])) for first, parts in zip(firsts, group)]

    def _learn(self, chunks: set[str]) -> None:
        """Encode new chunks, each of which follows a space."""
        words, inner = self._after_space, self._inner
        whole = {chunk for chunk in chunks if chunk.isalpha()}
        cut = [_INNER_CUT.split(chunk) for chunk in chunks - whole]
        heads = list(whole.union([pieces[0] for pieces in cut]).difference(words))
        words.update(zip(heads, self._encode([" " + head for head in heads])))
        cut = [pieces for pieces in cut if len(pieces) > 1]
        rests = list({piece for pieces in cut for piece in pieces[1:]}.difference(inner))
        inner.update(zip(rests, self._encode(rests)))
        words.update(("".join(p), words[p[0]] + b"".join(map(inner.__getitem__, p[1:]))) for p in cut)
