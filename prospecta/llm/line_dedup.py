"""Fuzzy deduplication of lines by MinHash over character shingles.

Equal lines are one line from the start. Every other line has a signature of minima of
hashed character shingles, cut into bands; similar lines almost surely agree in a band.
In each band lines are first compared with the line of their bucket that shares most buckets with others, by
the exact Jaccard index of their shingles. That joins most lines of a bucket to one component.
For the others, small sketches of the lines are compared for all pairs between components, which rules
most of them out. Where these pairs are very many, the bucket's lines go through an exact similarity join,
which finds the links that are left without comparing all pairs. Of each component the first line in the corpus stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package
from prospecta.llm.ngram_join import (
    BROADCAST_ROWS,
    broadcast_if_small,
    fragment_groups,
    fragment_hashes,
    may_link,
    set_key,
    set_links,
    sketch,
    with_leaders,
)
from prospecta.llm.shingles import distinct, mix
from prospecta.operators.components import connected_components
from prospecta.sources.sinks import materialize, settled

SHINGLE_BYTES = 9
#: One changed letter changes most long shingles of a short line, so those have shorter ones.
SHORT_SHINGLE_BYTES = 3
BANDS, ROWS = 12, 5
#: Lines from so many characters on have long shingles.
LONG_CHARS = 40
#: Lines up to so many have short ones. Those between have both, so that similar lines never miss each other.
SHORT_CHARS = 50
#: Lines are hashed in blocks of about so many bytes, which stay in a core's cache.
BLOCK = 1 << 16
#: Where the components of a bucket have up to so many pairs of lines between them, the sketches of all these are
#: compared. That takes about a microsecond a pair, and the search in other buckets some ten milliseconds a line,
#: so it is the faster way here, and no bucket keeps a task busy for more than seconds.
MOST_PAIRS = 2_000_000
#: Bits that number the lines of a block.
PAIR_BITS = np.uint64(11)


def _blocks(lines: pa.Array) -> Iterator[tuple[int, int]]:
    """First and last place (exclusive) of runs of lines with about BLOCK bytes together."""
    ends = np.cumsum(pc.binary_length(lines).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + BLOCK, side="right")))
        stop = min(stop, start + (1 << int(PAIR_BITS)))
        yield start, stop
        start = stop


def line_shingles(lines: pa.Array, width: int = SHINGLE_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` bytes (up to 9), line after line, and where each line's begin.

    No line may be shorter than a run.
    """
    lines = pa.concat_arrays([lines.cast(pa.large_string())])
    places = np.frombuffer(lines.buffers()[1], dtype=np.int64)[lines.offset : lines.offset + len(lines) + 1]
    data = np.frombuffer(lines.buffers()[2], dtype=np.uint8)[places[0] : places[-1]]
    places = places - places[0]
    over = width - 1
    # Eight bytes are read as one number at every place; a ninth is added, or those beyond the run are cut off.
    if width > 8:
        eight = np.ndarray(len(data) - over, dtype="<u8", buffer=data, strides=(1,))
        runs = mix(eight * np.uint64(0x9E3779B97F4A7C15) + data[over:])
    else:
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        eight = np.ndarray(len(data) - over, dtype="<u8", buffer=padded, strides=(1,))
        runs = mix((eight << np.uint64(64 - 8 * width)) + np.uint64(width))
    inside = np.ones(len(runs), dtype=bool)
    inside[(places[1:-1, None] - np.arange(1, over + 1)).ravel()] = False
    return runs[inside], places[:-1] - over * np.arange(len(lines))


def widths(lines: pa.Array) -> list[tuple[int, np.ndarray]]:
    """Each width of shingles and which lines have it; lines of under SHORT_SHINGLE_BYTES bytes have none."""
    chars = pc.utf8_length(lines).to_numpy(zero_copy_only=False)
    size = pc.binary_length(lines).to_numpy(zero_copy_only=False)
    return [
        (SHINGLE_BYTES, chars >= LONG_CHARS),
        (SHORT_SHINGLE_BYTES, (chars <= SHORT_CHARS) & (size >= SHORT_SHINGLE_BYTES)),
    ]


def band_hashes(lines: pa.Array, width: int = SHINGLE_BYTES) -> np.ndarray:
    """For each line, one number for each band of its signature."""
    runs, starts = line_shingles(lines, width)
    runs = (runs >> np.uint64(32)).astype(np.uint32)
    factors = (mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    lowest = np.empty((BANDS * ROWS, len(lines)), dtype=np.uint64)
    product = np.empty_like(runs)
    for row, factor in zip(lowest, factors):
        row[:] = np.minimum.reduceat(np.multiply(runs, factor, out=product), starts)
    bands = np.arange(BANDS, dtype=np.uint64)[:, None]
    for rows in lowest.reshape(BANDS, ROWS, len(lines)).swapaxes(0, 1):
        bands = mix(bands + rows)
    return np.ascontiguousarray(bands.T).view(np.int64)


def signature(line: Column | str) -> Column:
    """The bands of a line for each width of its shingles."""
    ship_package()

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            kinds = widths(batch)
            has = np.stack([chosen for _, chosen in kinds], axis=1)
            bands = np.empty((len(batch), len(kinds), BANDS), dtype=np.int64)
            for kind, (width, chosen) in enumerate(kinds):
                lines = batch.filter(pa.array(chosen))
                blocks = [band_hashes(lines[i:j], width) for i, j in _blocks(lines)]
                if blocks:
                    bands[chosen, kind] = np.concatenate(blocks)
            ends = np.concatenate([[0], np.cumsum(BANDS * has.sum(axis=1))]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, bands[has].ravel())

    return F.arrow_udf(sign, "array<long>")(line)


def jaccard_at_least(lefts: pa.Array, rights: pa.Array, percent: int, width: int = SHINGLE_BYTES) -> np.ndarray:
    """Whether the distinct shingles of each left line and the right one beside it are that similar."""

    def of_pairs(lines: pa.Array) -> np.ndarray:
        runs, starts = line_shingles(lines, width)
        pair = np.repeat(np.arange(len(lines), dtype=np.uint64), np.diff(starts, append=len(runs)))
        return distinct((runs >> PAIR_BITS) | (pair << (np.uint64(64) - PAIR_BITS)))

    def sizes(shingles: np.ndarray) -> np.ndarray:
        return np.bincount((shingles >> (np.uint64(64) - PAIR_BITS)).astype(np.int64), minlength=len(lefts))

    a, b = of_pairs(lefts), of_pairs(rights)
    both = np.sort(np.concatenate([a, b]))
    common = sizes(both[1:][both[1:] == both[:-1]])
    return 100 * common >= percent * (sizes(a) + sizes(b) - common)


def similar(left: Column | str, right: Column | str, percent: int) -> Column:
    """Whether two lines have shingles of one width with a Jaccard index of at least ``percent``."""
    ship_package()

    def compare(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for lefts, rights in batches:
            out = np.zeros(len(lefts), dtype=bool)
            for (width, of_left), (_, of_right) in zip(widths(lefts), widths(rights)):
                chosen = of_left & of_right
                a, b = lefts.filter(pa.array(chosen)), rights.filter(pa.array(chosen))
                found = [jaccard_at_least(a[i:j], b[i:j], percent, width) for i, j in _blocks(a)]
                if found:
                    out[chosen] |= np.concatenate(found)
            yield pa.array(out)

    return F.arrow_udf(compare, "boolean")(left, right)


def _lines(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Lines that say something, trimmed, with their text's key, place and content key.

    Short lines without a letter (rules, list marks, page numbers) only give a text its form.
    """
    exploded = documents.select(
        F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("content")).alias("document"),
        F.posexplode(F.split(text_column, "\n")).alias("place", "line"),
    )
    exploded = exploded.withColumn("line", F.trim("line")).where(
        (F.char_length("line") >= LONG_CHARS) | F.col("line").rlike(r"\p{L}")
    )
    return exploded.withColumn("key", F.xxhash64("line"))


def _shingle_sets(line: Column | str, percent: int) -> Column:
    """For each width of a line's shingles, the key of their set, the hashes of its fragments, the set and its sketch."""
    ship_package()
    many = pa.list_(pa.int64())
    kind = pa.list_(pa.struct([("key", pa.int64()), ("fragments", many), ("part", many), ("bits", many)]))

    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for width, chosen in widths(batch):
                for i in np.flatnonzero(chosen).tolist():
                    shingles = distinct(line_shingles(batch[i : i + 1], width)[0])
                    fragments = fragment_hashes(shingles, percent)
                    found[i].append({"key": set_key(shingles), "fragments": fragments, "part": shingles.view(np.int64), "bits": sketch(shingles)})
            yield pa.array(found, type=kind)

    return F.arrow_udf(sets, "array<struct<key: long, fragments: array<long>, part: array<long>, bits: array<long>>>")(line)


def line_sketches(line: Column | str) -> Column:
    """For each width, the number ``n`` of a line's shingles (0 if it has none of that width) and their sketch."""
    ship_package()
    kind = pa.list_(pa.struct([("n", pa.int64()), ("bits", pa.list_(pa.int64()))]))

    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        none = {"n": 0, "bits": []}
        for batch in batches:
            found = [[none, none] for _ in range(len(batch))]
            for place, (width, chosen) in enumerate(widths(batch)):
                for i in np.flatnonzero(chosen).tolist():
                    shingles = distinct(line_shingles(batch[i : i + 1], width)[0])
                    found[i][place] = {"n": len(shingles), "bits": sketch(shingles)}
            yield pa.array(found, type=kind)

    return F.arrow_udf(sketches, "array<struct<n: long, bits: array<long>>>")(line)


def may_be_similar(left: Column, right: Column, percent: int) -> Column:
    """False where the sketches of two lines show that they are not similar."""
    kinds = [(left[i], right[i]) for i in range(2)]
    long, short = ((x["n"] > 0) & (y["n"] > 0) & may_link(x["n"], x["bits"], y["n"], y["bits"], percent) for x, y in kinds)
    return long | short


def exact_links(texts: DataFrame, percent: int) -> DataFrame:
    """``src`` and ``dst``, keys of similar lines that connect all that similarity connects.

    ``texts`` has ``key`` and ``line``, each line once.
    """
    sets = texts.select(F.col("key").alias("id"), F.explode(_shingle_sets("line", percent)).alias("s")).select("id", "s.*")
    sets = materialize(sets, "line-sets")
    groups = materialize(fragment_groups(sets.select("id", "key", "fragments")), "line-groups")
    once = sets.dropDuplicates(["key"])
    sketches = materialize(once.select("key", F.size("part").alias("n"), "bits"), "set-sketches")
    segments = materialize(once.select("key", F.lit(0).alias("fragment"), "part"), "line-segments")
    # One line speaks for all with the same set.
    firsts = materialize(sets.groupBy("key").agg(F.min("id").alias("first")), "line-firsts")
    links = (
        set_links(groups, sketches, lambda pairs: segments, percent)
        .join(firsts.select(F.col("key").alias("src"), F.col("first").alias("a")), "src")
        .join(firsts.select(F.col("key").alias("dst"), F.col("first").alias("b")), "dst")
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
    return links.unionByName(sets.join(firsts, "key").where("id <> first").select(F.col("first").alias("src"), F.col("id").alias("dst")))


def _similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``src`` and ``dst`` of those pairs ``a``, ``b`` of line keys whose lines are similar."""
    return (
        pairs.join(texts.select(F.col("key").alias("a"), F.col("line").alias("line_a")), "a")
        .join(texts.select(F.col("key").alias("b"), F.col("line").alias("line_b")), "b")
        .where(similar("line_a", "line_b", percent))
        .select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )


def _shared_buckets(lines: DataFrame) -> DataFrame:
    """``fragment`` (the band) and ``key`` of the lines in each bucket of different lines, with its leader's key ``a``."""
    signed = materialize(lines.select("key", signature("line").alias("bands")), "line-bands")
    buckets = signed.select("key", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("key").alias("first"), F.max("key").alias("last")).where("first <> last").select("band")
    # Most buckets hold a single line. Where the others are few enough, the lines needn't move to find them.
    members = buckets.join(broadcast_if_small(materialize(shared, "shared-bands")), "band").distinct()
    return with_leaders(materialize(members.withColumnRenamed("band", "fragment"), "bucket-members"))


def line_components(lines: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``label`` of the lines, by key, that are similar to others."""
    members = settled(lines.sparkSession, "line-buckets", lambda: _shared_buckets(lines))
    pairs = materialize(
        members.where("key <> a").select(F.least("key", "a").alias("a"), F.greatest("key", "a").alias("b")).distinct(),
        "line-pairs",
    )
    wanted = broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
    texts = materialize(
        lines.select("key", "line").join(wanted, "key", "left_semi").groupBy("key").agg(F.min("line").alias("line")),
        "line-texts",
    )
    labels = connected_components(_similar_pairs(pairs, texts, percent))
    links = settled(lines.sparkSession, "late-links", lambda: _links_between(members, labels, texts, percent))
    if links.isEmpty():
        return labels
    # Whole components are joined here, so their lines needn't go through the search again.
    merged = connected_components(links).select(F.col("node").alias("part"), F.col("label").alias("whole"))
    return labels.join(merged, F.col("label") == F.col("part"), "full").select(
        F.coalesce("node", "part").alias("node"), F.coalesce("whole", "label").alias("label")
    )


def _links_between(members: DataFrame, labels: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """``src`` and ``dst``, labels of components that similar lines of a bucket connect.

    A line that ``labels`` doesn't have is its own component.
    """
    labels = labels.withColumnRenamed("node", "key")
    # A bucket's leader has been compared with all others.
    inner = members.where("key <> a").select(F.col("fragment").alias("band"), "key")
    inner = inner.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key"))
    parts = inner.groupBy("band", "label").agg(F.count(F.lit(1)).alias("n"))
    open_buckets = (
        parts.groupBy("band")
        .agg(
            F.max(F.struct("n", "label"))["label"].alias("common"),
            ((F.pow(F.sum("n"), F.lit(2)) - F.sum(F.pow("n", F.lit(2)))) / 2).alias("pairs"),
        )
        .where("pairs > 0")
    )
    rest = materialize(inner.join(open_buckets, "band"), "open-buckets")
    if rest.isEmpty():
        return rest.select(F.col("label").alias("src"), F.col("label").alias("dst"))
    small = rest.where(F.col("pairs") <= MOST_PAIRS)
    lines_of = broadcast_if_small(small.select("key").distinct())
    sketches = materialize(texts.join(lines_of, "key", "left_semi").select("key", line_sketches("line").alias("sketch")), "line-sketches")
    small = small.join(sketches, "key")
    left, right = (small.select("band", "common", *[F.col(c).alias(f"{c}_{x}") for c in ("key", "label", "sketch")]) for x in "ab")
    # Lines of a bucket's largest component needn't meet each other, so they stand on one side only.
    between = left.where("label_a <> common").join(right.drop("common"), "band")
    between = between.where("label_a <> label_b and (label_b = common or key_a < key_b)")
    between = between.where(may_be_similar(F.col("sketch_a"), F.col("sketch_b"), percent))
    between = between.select(F.least("key_a", "key_b").alias("a"), F.greatest("key_a", "key_b").alias("b")).distinct()
    links = _similar_pairs(materialize(between, "inner-pairs"), texts, percent)
    large = rest.where(F.col("pairs") > MOST_PAIRS)
    if not large.isEmpty():
        large = materialize(large.select("key").distinct(), "large-buckets")
        links = links.unionByName(exact_links(texts.join(large, "key", "left_semi"), percent))
    for end in ("src", "dst"):
        links = links.join(labels.withColumnRenamed("key", end), end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    return links.where("src <> dst").distinct()


def duplicate_lines(documents: DataFrame, id_column: str, text_column: str, percent: int) -> DataFrame:
    """``document`` and ``places`` of the lines that go."""
    lines = _lines(documents, id_column, text_column)
    labels = settled(documents.sparkSession, "line-components", lambda: line_components(lines, percent))
    places = lines.select("document", "place", "key").join(labels.withColumnRenamed("node", "key"), "key", "left")
    places = materialize(places.select("document", "place", F.coalesce("label", "key").alias("label")), "line-places")
    firsts = places.groupBy("label").agg(F.min(F.struct("document", "place")).alias("stays"), F.count(F.lit(1)).alias("n"))
    return (
        places.join(firsts.where("n > 1"), "label")
        .where("struct(document, place) <> stays")
        .groupBy("document")
        .agg(F.collect_set("place").alias("places"))
    )


def without_duplicate_lines(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = 80
) -> DataFrame:
    """``documents`` with each line kept only where it, or one much like it, comes first.

    Lines are similar when their character shingles have a Jaccard index of at least
    ``percent``; short lines have shorter shingles. Short lines without a letter always stay. The order is that of the ids, then of the lines in a text. Texts that lose all lines become empty; null texts
    stay null. Adds ``n_removed``, the number of lines taken out (replacing a column of that name).
    Equal rows (same id and text) count as one document and stay alike.
    """
    gone = settled(
        documents.sparkSession, "duplicate-lines", lambda: duplicate_lines(documents, id_column, text_column, percent)
    )
    if (gone.agg(F.sum(F.size("places") + 2)).first()[0] or 0) <= BROADCAST_ROWS:
        gone = F.broadcast(gone)  # so that the texts needn't move
    gone = gone.select(
        F.col("document.id").alias("_gone_id"), F.col("document.content").alias("_gone_content"), "places"
    ).withColumnRenamed("places", "_gone_places")
    joined = documents.join(
        gone,
        documents[id_column].eqNullSafe(gone["_gone_id"]) & (F.xxhash64(documents[text_column]) == gone["_gone_content"]),
        "left",
    )
    stays = F.filter(F.split(text_column, "\n"), lambda line, i: ~F.array_contains("_gone_places", i))
    text = F.when(F.col("_gone_places").isNull(), F.col(text_column)).otherwise(F.array_join(stays, "\n"))
    return (
        joined.withColumn(text_column, text)
        .withColumn("n_removed", F.coalesce(F.size("_gone_places"), F.lit(0)).cast("long"))
        .drop("_gone_id", "_gone_content", "_gone_places")
    )
