"""Fill-in-the-middle training examples from whole texts.

A text is cut into units, a word with the white space before it, and at two places
between units into prefix, middle and suffix. An example shows the model prefix and
suffix and asks for the middle. Each batch runs through ``pyarrow.compute`` as columns:
all units of its texts lie in one flat array beside the number of their text, are told
apart by their place, and are joined again piece by piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = "<[PSM]>"
#: Bytes of text handled at once; a longer text is handled by itself.
GROUP_BYTES = 4_000_000
_UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"
_CUT = b"\xff"  # stands in no UTF-8 text


def _ints(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.int64))


def _split(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The units of all texts in one array, and the number of the text that each is from."""
    marked = pc.replace_substring_regex(text.cast(pa.binary()), pattern=_UNIT, replacement=rb"\1" + _CUT)
    lists = pc.split_pattern(marked, pattern=_CUT)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(units), 0)
    return units.filter(filled), parents.filter(filled).to_numpy(zero_copy_only=False)


def _join(units: pa.Array, parents: np.ndarray, chosen: np.ndarray, n_texts: int) -> pa.Array:
    """The chosen units of each text as one string, empty where none is chosen."""
    ends = np.cumsum(np.bincount(parents[chosen], minlength=n_texts))
    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
    lists = pa.ListArray.from_arrays(offsets, units.filter(pa.array(chosen)))
    return pc.binary_join(lists, b"")


def examples(text: pa.Array, draws: list[np.ndarray], rate: int, suffix_first: int) -> dict[str, pa.Array]:
    """Unit count, form, piece lengths and output of each text; four random numbers decide."""
    text = pc.fill_null(text, "")
    units, parents = _split(text)
    n = np.bincount(parents, minlength=len(text))
    place = np.arange(len(parents)) - (np.cumsum(n) - n)[parents]
    cuts = [draws[0] % (n + 1), draws[1] % (n + 1)]
    first, second = np.minimum(*cuts)[parents], np.maximum(*cuts)[parents]
    prefix, middle, suffix = (
        _join(units, parents, chosen, len(text))
        for chosen in (place < first, (place >= first) & (place < second), place >= second)
    )
    plain = pc.or_(pc.match_substring_regex(text, MARKS), pa.array((n == 0) | (draws[2] % 100 >= rate)))
    spm = pa.array(draws[3] % 100 < suffix_first)
    p, s, m = (mark.encode() for mark in (PREFIX, SUFFIX, MIDDLE))
    cut = pc.if_else(
        spm,
        pc.binary_join_element_wise(s, suffix, p, prefix, m, middle, b""),
        pc.binary_join_element_wise(p, prefix, s, suffix, m, middle, b""),
    )
    nothing = pa.scalar(None, pa.int64())

    def length(piece: pa.Array) -> pa.Array:
        return pc.if_else(plain, nothing, pc.utf8_length(piece.cast(pa.string())).cast(pa.int64()))

    return {
        "n_units": _ints(n),
        "form": pc.if_else(plain, "plain", pc.if_else(spm, "spm", "psm")),
        "prefix_chars": length(prefix),
        "middle_chars": length(middle),
        "output": pc.if_else(plain, text, cut.cast(pa.string())),
    }


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``GROUP_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
    number = np.cumsum(sizes, dtype=np.int64) // GROUP_BYTES
    starts = np.flatnonzero(np.diff(number, prepend=-1))
    for start, end in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, end - start)


def fill_in_middle(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", seed: int = 42, rate: int = 50, suffix_first: int = 80
) -> DataFrame:
    """One training example for each row of ``docs``.

    ``doc_id``; ``n_units``; ``form``; ``prefix_chars`` and ``middle_chars``, null for plain
    texts; ``output``. About ``rate`` percent of the texts are rearranged, of those
    ``suffix_first`` percent as ``spm`` (suffix, prefix, middle) and the others as ``psm``
    (prefix, suffix, middle), each piece behind its mark; the rest stays ``plain``. So do
    empty texts, and those that contain a mark, because they could not be restored.

    The choice depends on ``seed`` and id only: repeated rows give equal examples, and rows
    without an id all use the same random numbers. A null text counts as empty. Other
    columns are ignored.
    """
    ship_package()
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), *drawn)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _groups(batch):
                draws = [part[f"draw{i}"].to_numpy(zero_copy_only=False) for i in range(4)]
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part["doc_id"]} | examples(part["text"], draws, rate, suffix_first)
                )

    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(
        run,
        f"doc_id {kind}, n_units long, form string, prefix_chars long, middle_chars long, output string",
    )


def restore(output: Column | str, form: Column | str) -> Column:
    """The text that an example was made from."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    pieces = F.split(output, MARKS)
    return F.when(form == "plain", output).otherwise(
        F.when(form == "psm", F.concat(pieces[1], pieces[3], pieces[2])).otherwise(
            F.concat(pieces[2], pieces[3], pieces[1])
        )
    )
