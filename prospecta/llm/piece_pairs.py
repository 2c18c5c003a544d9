"""SentencePiece byte-pair encoding and decoding by the last tokens of prefixes.

The tokens of a prefix of a word are also the first tokens of every longer prefix that
they fit into, so it is enough to know each prefix's last token. Exactly one token may be
it: the one where merging its characters and those of the token before leaves both as they
are. From each prefix the search goes on with the longest token that may follow. Where none
may, the prefix is not part of the word's tokens, and it is never tried again.

A word takes time in proportion to its length, however long it is. Token ids are kept as
binary, little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from prospecta.functions.shipping import ship_package

SPACE = "▁"
WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
CACHE_ENTRIES = 200_000
PAIR_ENTRIES = 400_000
NEVER = float("-inf")


def _each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


class PieceTexts:
    """The texts that the ids of a model stand for: all that decoding needs."""

    def __init__(self, model: bytes):
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        codecs.register_error("each-byte", _each_byte)
        single = [i for i in ids if library.is_byte(i)]
        self._hidden = {i for i in ids if library.is_control(i)}
        value = {i: bytes([b]) for b, i in enumerate(single)} | dict.fromkeys(self._hidden, b"")
        value[library.unk_id()] = " ⁇ ".encode()
        self._table = [value.get(i) if i in value else library.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        dummy = library.normalize("a").startswith(SPACE)
        self._spaced = {i for i in ids if dummy and i not in value and library.id_to_piece(i).startswith(SPACE)}

    def decode(self, packed: bytes) -> str:
        """The text of packed ids; bytes that are no valid UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed, dtype="<u4").tolist()
        while ids and ids[-1] in self._hidden:
            ids.pop()
        opening = next((i for i, token in enumerate(ids) if token not in self._hidden), 0)
        ids = ids[opening:]
        if self._hidden.isdisjoint(ids):
            text = self._surface(ids)
        else:  # bytes on both sides of a control id form no common character
            text = "".join(self._surface(run) for _, run in groupby(ids, self._hidden.__contains__))
        return text[1:] if ids and ids[0] in self._spaced else text

    def _surface(self, ids: Iterable[int]) -> str:
        return b"".join(map(self._table.__getitem__, ids)).decode("utf-8", "each-byte")


class PiecePairs(PieceTexts):
    """The pieces of a byte-pair model with byte fallback, its encoder and its decoder."""

    def __init__(self, model: bytes):
        super().__init__(model)
        library = SentencePieceProcessor(model_proto=model)
        ids = range(library.get_piece_size())
        self._normalize = library.normalize
        self._begin, self._end = library.bos_id(), library.eos_id()
        single = [i for i in ids if library.is_byte(i)]
        if len(single) != 256:
            raise ValueError("the model has no byte pieces for characters outside its vocabulary")
        self._bytes = [int(i).to_bytes(4, "little") for i in single]
        plain = [i for i in ids if i not in self._hidden and i != library.unk_id() and not library.is_byte(i)]
        self._score = {library.id_to_piece(i): library.get_score(i) for i in plain}
        packed = {library.id_to_piece(i): int(i).to_bytes(4, "little") for i in plain}
        # Number 0 stands for no token; a character that only longer pieces have is a token too.
        self._pieces, self._packed, self._lengths, self._shorter = [""], [b""], [0], [0]
        self._openings = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        self._longest: dict[str, int] = {"": 0}  # for each beginning of a piece, the longest piece in it
        for piece in sorted(packed.keys() | set("".join(packed))):
            self._add(piece, packed.get(piece) or self._fallback(piece))
        self._reach = max(self._lengths)
        self._follows: dict[int, bool] = {}
        # Pieces that join words would need whole texts as words.
        self._joined = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self._score)
        self._courses: dict[str, tuple[list[float], list[str], list[str]]] = {}
        self._words: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _add(self, piece: str, packed: bytes) -> int:
        """Number a new piece; those that it starts with must be there already."""
        number, known = len(self._pieces), len(piece) - 1
        while piece[:known] not in self._longest:
            known -= 1
        shorter = self._longest[piece[:known]]
        self._longest.update((piece[:n], shorter) for n in range(known + 1, len(piece)))
        self._longest[piece] = number
        self._openings.add_word(piece)
        self._pieces.append(piece)
        self._packed.append(packed)
        self._lengths.append(len(piece))
        self._shorter.append(shorter)
        return number

    def _course(self, token: str) -> tuple[list[float], list[str], list[str]]:
        """How the characters of a token merge: each merge's score, and the first and last part before it.

        The final entry holds the outermost parts left when nothing more can merge.
        """
        parts, scores, firsts, lasts = [*token], [], [token[0]], [token[-1]]
        while True:
            found = [self._score.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(found, default=NEVER)
            scores.append(best)
            if best == NEVER:
                return scores, firsts, lasts
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            firsts.append(parts[0])
            lasts.append(parts[-1])

    def _merge_keeps(self, left: str, right: str) -> bool:
        """Whether merging the characters of two tokens, best score first, never joins one with the other."""
        courses = self._courses
        for token in (left, right):
            if token not in courses:
                courses[token] = self._course(token)
        (left_scores, _, lasts), (right_scores, firsts, _) = courses[left], courses[right]
        i = j = 0
        while True:
            across = self._score.get(lasts[i] + firsts[j], NEVER)
            inside, beyond = left_scores[i], right_scores[j]
            if across > inside and across >= beyond:
                return False
            if inside == beyond == NEVER:
                return lasts[i] == left and firsts[j] == right
            if inside >= beyond:
                i += 1
            else:
                j += 1

    def _fallback(self, text: str) -> bytes:
        return b"".join(self._bytes[b] for b in text.encode())

    def _may_follow(self, before: int, number: int) -> bool:
        """Whether a token may stand behind another one or, behind number 0, at the start of a word."""
        piece = self._pieces[number]
        return self._merge_keeps(self._pieces[before], piece) if before else self._course(piece)[1][-1] == piece

    def _learn(self, words: Iterable[str]) -> None:
        """Encode new words."""
        packed, lengths, shorter, follows = self._packed, self._lengths, self._shorter, self._follows
        longest, opening, reach = self._longest, self._openings.longest_prefix, self._reach
        for word in words:
            tokens: list[int] = []
            left: set[int] = set()  # ends of prefixes behind which nothing fits
            at = before = 0
            size = len(word)
            while at < size:
                ahead = word[at : at + reach]
                # A character that no piece has is a token of its own from now on.
                number = longest[ahead[: opening(ahead)]] or self._add(ahead[0], self._fallback(ahead[0]))
                while True:
                    pair = before << 32 | number
                    possible = follows.get(pair)
                    if possible is None:
                        possible = follows[pair] = self._may_follow(before, number)
                    if possible and at + lengths[number] not in left:
                        break
                    number = shorter[number]
                    while not number:
                        left.add(at)
                        before = tokens.pop()
                        at -= lengths[before]
                        number, before = shorter[before], tokens[-1] if tokens else 0
                tokens.append(number)
                at += lengths[number]
                before = number
            self._words[word] = b"".join([packed[number] for number in tokens])

    def forget(self) -> None:
        """Drop what was learned from texts, so that a worker without texts to encode holds no memory for it."""
        self._words, self._older = {}, {}
        self._follows.clear()

    def encode(self, texts: Iterable[str | None], begin: bool = False, end: bool = False) -> Iterator[bytes]:
        """Packed ids of each text. Frequent words are encoded once; rare ones leave the cache with its older half."""
        first = int(self._begin).to_bytes(4, "little") if begin else b""
        final = int(self._end).to_bytes(4, "little") if end else b""
        for text in texts:
            whole = self._normalize(text or "")
            words = [whole] if self._joined else WORDS.findall(whole)
            if 2 * len(self._words) > CACHE_ENTRIES:
                self._older, self._words = self._words, {}
            known, older = self._words, self._older
            new = set(words).difference(known)
            recalled = {word: older[word] for word in new if word in older}
            known.update(recalled)
            new.difference_update(recalled)
            if len(self._follows) > PAIR_ENTRIES:
                self._follows.clear()
            self._learn(new)
            yield first + b"".join(map(known.__getitem__, words)) + final


@lru_cache(maxsize=1)
def piece_encoder(model: bytes) -> PiecePairs:
    """A Python worker keeps it for all tasks that it runs, but without the words that they had."""
    return PiecePairs(model)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(text: Column | str, model_file: str, begin: bool = False, end: bool = False) -> Column:
    """Packed token ids of a text column, with the begin and end ids if asked for.

    Null and empty texts have no other ids. The model file is read where the plan is built
    and travels with the function.
    """
    ship_package()
    model = _read(model_file)

    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_encoder(model)
        try:
            for batch in batches:
                yield pa.array(pieces.encode((value.as_py() for value in batch), begin, end), type=pa.binary())
        finally:
            pieces.forget()

    return F.arrow_udf(packed, "binary")(text)


def decode(token_ids: Column | str, model_file: str) -> Column:
    """The text of packed token ids; null ids give null."""
    ship_package()
    model = _read(model_file)

    def unpacked(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = PieceTexts(model)
        for batch in batches:
            ids = (value.as_py() for value in batch)
            yield pa.array((None if i is None else pieces.decode(i) for i in ids), type=pa.string())

    return F.arrow_udf(unpacked, "string")(token_ids)
