"""Similarity join of texts by the Jaccard index of their word n-grams.

N-grams have one global order, that of their hashes, which is cut into fragments.

*Candidates.* Two similar sets differ in few n-grams. If the order is cut into more
fragments than that, one fragment holds the same n-grams in both sets. So every set emits
the hashes of its fragments, and similar sets meet in at least one. How fine the cut must
be depends on the size of a set; sets of nearly equal size use a common cut.

*Sketches.* A set's sketch has a bit for each of some ranges of hashes: whether the number of its
n-grams there is odd. Two sketches differ in at most as many bits as their sets in n-grams, so most
candidates that don't link are ruled out without their n-grams.

*Overlaps.* The common n-grams of a candidate pair are counted in each fragment of a
coarser cut separately and summed for the pair, so no task needs a whole long text.

*Large groups.* Equal sets count as one from the start. Among sets that share a fragment,
one in the middle leads, and the others are compared with the leader only. Two sets
that link to the leader are connected already. A set x that does not link to it can only
link to a set y in another component. In small groups the sketches of such pairs are compared. In large
ones, x and y can only link if they differ from the leader in the same n-grams: with dx and dy
n-grams different from the leader's, at least (dx + dy - d) / 2 of them must be common,
where d is how many n-grams linked sets may differ in. Such pairs are needed only between the
components that the leaders' links have made. They are found by the rarest of those differences that
two components have, and counted like the others. No link between different components is lost,
and neither a group of copies nor a second group that resembles it turns into all its pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prospecta.functions.shipping import ship_package
from prospecta.llm.shingles import WordHashes, mix, shingle_set
from prospecta.operators.components import connected_components
from prospecta.sources.sinks import materialize, passing_tables, settled

#: Fragments in which overlaps are counted.
FRAGMENTS = 8
#: Rows of a few numbers that may be broadcast; more are joined by shuffle.
BROADCAST_ROWS = 2_000_000
#: In groups of up to so many sets, the sketches of all pairs between components are compared.
SMALL_GROUP = 128


def most_different(both: Column | int | float, percent: int):
    """In how many n-grams two linked sets can differ that hold ``both`` n-grams together.

    From 100 * common >= percent * union with common = (both - d) / 2, union = (both + d) / 2.
    """
    return both * (100 - percent) / (100 + percent)


def fragment_hashes(shingles: np.ndarray, percent: int) -> np.ndarray:
    """A hash for each fragment of a set, in the cuts of its own and the next size class."""
    n = len(shingles)
    if n == 0:
        return np.empty(0, dtype=np.int64)
    # Class c holds sizes in [r**c, r**(c+1)); linked sets are in the same or adjacent classes.
    ratio = 100 / percent
    own = int(np.floor(np.log(n) / np.log(ratio) + 1e-9))
    content = mix(shingles ^ np.uint64(0x5851F42D4C957F2D))
    found = []
    for size_class in (own, own + 1):
        different = int(most_different(2 * ratio ** (size_class + 1), percent) + 1e-6)
        if different == 0:
            continue  # only equal sets link, and those are one already
        # A few fragments more, because empty ones are not emitted unless they have to be.
        cuts = different + 1 + (different + 7) // 8
        fragment = ((shingles >> np.uint64(32)) * np.uint64(cuts)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], fragment[1:] != fragment[:-1]]))
        sums, places = np.add.reduceat(content, starts), fragment[starts]
        if len(starts) <= different:
            empty = np.setdiff1d(np.arange(cuts, dtype=np.uint64), places)
            sums, places = np.concatenate([sums, np.zeros(len(empty), np.uint64)]), np.concatenate([places, empty])
        found.append(mix(sums + mix(places + (np.uint64(size_class) << np.uint64(40)))))
    return np.concatenate(found).view(np.int64) if found else np.empty(0, dtype=np.int64)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Parities of the numbers of hashes in equal parts of their range, packed into 64-bit words.

    There are at least twice as many parts as hashes, and always a power of two.
    """
    parts = 1 << max(6, (2 * len(shingles) - 1).bit_length())
    odd = np.bincount((shingles & np.uint64(parts - 1)).astype(np.int64), minlength=parts) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(n: Column, bits: Column, other_n: Column, other_bits: Column, percent: int) -> Column:
    """False where the sizes or sketches of two sets show that they differ in too many n-grams to link."""

    def xor(x: Column, y: Column) -> Column:
        return F.zip_with(x, y, lambda p, q: p.bitwiseXOR(q))

    def half(x: Column) -> Column:
        words = (F.size(x) / 2).cast("int")
        return xor(F.slice(x, F.lit(1), words), F.slice(x, words + 1, words))

    def far(x: Column, y: Column) -> Column:
        different = F.aggregate(xor(x, y), F.lit(0), lambda total, word: total + F.bit_count(word))
        return different * (100 + percent) > (n + other_n) * (100 - percent)

    sizes, other_sizes = F.size(bits), F.size(other_bits)
    return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & ~(
        F.when(sizes == other_sizes, far(bits, other_bits))
        .when(sizes == 2 * other_sizes, far(half(bits), other_bits))
        .when(2 * sizes == other_sizes, far(bits, half(other_bits)))
        .otherwise(False)
    )


def set_key(shingles: np.ndarray) -> int:
    """One number for a whole set; equal sets have the same."""
    total = mix(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate(arrays) if arrays else np.empty(0, np.int64))


def _profile(text: Column, size: int, percent: int) -> Column:
    ship_package()
    kind = pa.struct([("n", pa.int64()), ("key", pa.int64()), ("fragments", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])

    def profiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for batch in batches:
            n, keys, fragments, bits = [], [], [], []
            for value in batch:
                shingles = shingle_set(value.as_py(), size, hashes)
                n.append(len(shingles))
                keys.append(set_key(shingles))
                fragments.append(fragment_hashes(shingles, percent))
                bits.append(sketch(shingles))
            columns = [pa.array(n, pa.int64()), pa.array(keys, pa.int64()), _lists(fragments), _lists(bits)]
            yield pa.StructArray.from_arrays(columns, fields=list(kind))

    return F.arrow_udf(profiles, "struct<n: long, key: long, fragments: array<long>, bits: array<long>>")(text)


def _segments(text: Column, size: int) -> Column:
    """The set's key and its n-grams in each of FRAGMENTS parts of the global order."""
    ship_package()

    def segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        cuts = (np.arange(1, FRAGMENTS, dtype=np.uint64)) * np.uint64(2**64 // FRAGMENTS)
        for batch in batches:
            keys, parts = [], []
            for value in batch:
                shingles = shingle_set(value.as_py(), size, hashes)
                keys.append(set_key(shingles))
                parts += [p.view(np.int64) for p in np.split(shingles, np.searchsorted(shingles, cuts))]
            ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
            inner = pa.ListArray.from_arrays(ends, np.concatenate(parts) if parts else np.empty(0, np.int64))
            outer = pa.ListArray.from_arrays(np.arange(0, len(parts) + 1, FRAGMENTS, dtype=np.int32), inner)
            yield pa.StructArray.from_arrays([pa.array(keys, pa.int64()), outer], names=["key", "parts"])

    return F.arrow_udf(segments, "struct<key: long, parts: array<array<long>>>")(text)


def _compare(pairs: DataFrame, segments: DataFrame, percent: int, differences: bool = False) -> DataFrame:
    """Pairs ``a``, ``b`` with their sizes, whether they link and, if asked for, the n-grams they differ in."""
    left = segments.select(F.col("key").alias("a"), "fragment", F.col("part").alias("in_a"))
    right = segments.select(F.col("key").alias("b"), "fragment", F.col("part").alias("in_b"))
    partial = (
        pairs.select("a", "b")
        .join(left, "a")
        .join(right, ["b", "fragment"])
        .select(
            "a",
            "b",
            F.size("in_a").alias("size_a"),
            F.size("in_b").alias("size_b"),
            F.size(F.array_intersect("in_a", "in_b")).alias("common"),
            *([F.concat(F.array_except("in_a", "in_b"), F.array_except("in_b", "in_a")).alias("different")] if differences else []),
        )
    )
    summed = partial.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("size_a", "size_b", "common")],
        *([F.flatten(F.collect_list("different")).alias("different")] if differences else []),
    )
    union = F.col("size_a") + F.col("size_b") - F.col("common")
    return summed.withColumn("linked", 100 * F.col("common") >= percent * union)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def fragment_groups(profile: DataFrame) -> DataFrame:
    """``fragment``, ``key`` and the leader's key ``a`` of the sets in each group with an equal fragment."""
    # One text speaks for all with the same set, so that copies alone don't make a fragment shared.
    copied = profile.groupBy("key").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("texts")).where("texts > 1")
    copied = broadcast_if_small(materialize(copied.select("key", "first"), "copied-sets"))
    emitted = (
        profile.join(copied, "key", "left")
        .where("first is null or id = first")
        .select("key", F.explode("fragments").alias("fragment"))
    )
    # Most fragments occur once. Counting them moves half the bytes that their sets' keys would.
    shared = emitted.groupBy("fragment").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1").select("fragment")
    shared = broadcast_if_small(materialize(shared, "shared-fragments"))
    return with_leaders(materialize(emitted.join(shared, "fragment").distinct(), "fragment-members"))


def with_leaders(members: DataFrame) -> DataFrame:
    """``members``, the distinct ``key`` of each ``fragment``, with the key ``a`` of the one that leads its group."""
    # The set that shares most with others lies in the middle of its group.
    sizes = members.groupBy("fragment").agg(F.count(F.lit(1)).alias("sets"))
    weights = members.join(sizes, "fragment").groupBy("key").agg(F.sum("sets").alias("weight"))
    leaders = members.join(weights, "key").groupBy("fragment").agg(
        F.max(F.struct("weight", "key"))["key"].alias("a")
    )
    return members.join(leaders, "fragment").select("fragment", "a", "key")


def _near(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose sketches don't rule a link out."""
    left = sketches.select(F.col("key").alias("a"), F.col("n").alias("n_a"), F.col("bits").alias("bits_a"))
    right = sketches.select(F.col("key").alias("b"), F.col("n").alias("n_b"), F.col("bits").alias("bits_b"))
    near = may_link(F.col("n_a"), F.col("bits_a"), F.col("n_b"), F.col("bits_b"), percent)
    return pairs.join(left, "a").join(right, "b").where(near).select("a", "b")


def _open_groups(groups: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of groups whose members are in several components, with their ``label`` and the group's size ``sets``.

    A leader's own links are known, so a group with one other member can't miss any.
    """
    labelled = groups.join(labels.withColumnRenamed("node", "key"), "key", "left").withColumn("label", F.coalesce("label", "key"))
    members = labelled.where("key <> a").groupBy("fragment").agg(
        (F.count(F.lit(1)) + 1).alias("sets"), F.min("label").alias("low"), F.max("label").alias("high")
    )
    several = members.where("low <> high").select("fragment", "sets")
    return labelled.join(broadcast_if_small(materialize(several, "open-fragments")), "fragment")


def _pairs_between(groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs of members of different components of a group whose sketches don't rule a link out."""
    members = groups.where("key <> a").select("fragment", "key", "label").join(sketches, "key")
    left, right = (members.select("fragment", *[F.col(c).alias(f"{c}_{x}") for c in ("key", "label", "n", "bits")]) for x in "ab")
    near = may_link(F.col("n_a"), F.col("bits_a"), F.col("n_b"), F.col("bits_b"), percent)
    found = left.join(right, "fragment").where("key_a < key_b and label_a <> label_b").where(near)
    return found.select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()


def _rare_differences(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """The n-grams by which members of a group can meet a member of another component.

    Each row has the group's leader ``a``, the ``ngram``, a set ``x`` with its ``label``, its size ``n`` and its
    number ``d`` of differences, and whether the n-gram counts for ``x`` as the smaller or larger of two sets by ``d``.
    """
    gap = 100 - percent
    total = 100 + percent
    d = F.size("different")
    # Linked sets differ in at most gap / total of their sizes' sum, and in size by percent.
    largest = F.floor(F.col("size_b") * (1 + 100 / percent) * gap / total + 1e-6)
    # A linked set meets an unlinked one, whose own distance from the leader is known to be large.
    least_common = F.ceil((total * d + gap * (F.col("size_a") - F.col("size_b")) + 1) / (2 * total) - 1e-9)
    linked_length = d - least_common + 1
    labelled = compared.join(labels.select(F.col("node").alias("b"), "label"), "b", "left")
    members = labelled.withColumn("label", F.coalesce("label", "b")).select(
        "a",
        F.col("b").alias("x"),
        "label",
        F.col("size_b").alias("n"),
        d.alias("d"),
        F.when(F.col("linked"), linked_length).otherwise(F.floor(largest / 2) + 1).alias("as_smaller"),
        F.when(F.col("linked"), linked_length).otherwise(largest + 1).alias("as_larger"),
        F.explode("different").alias("ngram"),
    )
    # Only n-grams of two components can lead from one to the other.
    repeated = (
        members.groupBy("a", "ngram")
        .agg(F.count(F.lit(1)).alias("times"), F.min("label").alias("low"), F.max("label").alias("high"))
        .where("low <> high")
        .select("a", "ngram", "times")
    )
    repeated = broadcast_if_small(materialize(repeated, "repeated-differences"))
    # The differences that no other component has are the rarest: they come first and need no rows.
    pair = Window.partitionBy("a", "x")
    among_repeated = F.row_number().over(pair.orderBy("times", "ngram"))
    ranked = members.join(repeated, ["a", "ngram"]).withColumn(
        "rank", F.col("d") - F.count(F.lit(1)).over(pair) + among_repeated
    )
    return ranked.select(
        "a", "ngram", "x", "label", "n", "d",
        (F.col("rank") <= F.col("as_smaller")).alias("smaller"),
        (F.col("rank") <= F.col("as_larger")).alias("larger"),
    ).where("smaller or larger")


def _missed(compared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of different components that may link although not both of them link to their common leader."""
    rare = materialize(_rare_differences(compared, labels, percent), "rare-differences")
    # Sets of the component that has an n-gram most often needn't meet each other.
    common = rare.groupBy("a", "ngram", "label").agg(F.count(F.lit(1)).alias("sets"))
    common = common.groupBy("a", "ngram").agg(F.max(F.struct("sets", "label"))["label"].alias("common_label"), F.count(F.lit(1)).alias("labels"))
    others = rare.join(common.where("labels > 1").select("a", "ngram", "common_label"), ["a", "ngram"]).where("label <> common_label")
    others = others.select(
        "a", "ngram", F.col("x").alias("y"), F.col("label").alias("label_y"), F.col("n").alias("ny"), F.col("d").alias("dy"),
        F.col("smaller").alias("smaller_y"), F.col("larger").alias("larger_y"),
    )
    # Two sets differ in at least as many n-grams as their distances from the leader do.
    near = F.abs(F.col("d") - F.col("dy")) <= most_different(F.col("n") + F.col("ny"), percent) + 1e-6
    found = rare.join(others, ["a", "ngram"]).where(near).where(
        "label <> label_y and if(struct(d, x) < struct(dy, y), smaller and larger_y, larger and smaller_y)"
    )
    return found.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def set_links(
    groups: DataFrame, sketches: DataFrame, segments: Callable[[DataFrame], DataFrame], percent: int
) -> DataFrame:
    """``src`` and ``dst`` of linked sets, enough of them to connect all that links connect.

    ``groups`` comes from fragment_groups; ``sketches`` has ``key``, ``n`` and ``bits`` of each of its sets.
    ``segments`` returns ``key``, ``fragment`` and ``part``, the hashes in one or more fragments, of the sets
    in the pairs ``a``, ``b`` that it is given.
    """

    def linked(pairs: DataFrame) -> DataFrame:
        near = materialize(_near(pairs, sketches, percent), "near-pairs")
        compared = _compare(near, segments(near), percent).where("linked")
        return materialize(compared.select(F.col("a").alias("src"), F.col("b").alias("dst")), "linked")

    def links() -> DataFrame:
        found = linked(groups.where("a <> key").select("a", F.col("key").alias("b")).distinct())
        labels = connected_components(found)
        unsettled = materialize(_open_groups(groups, labels), "unsettled")
        if unsettled.isEmpty():
            return found
        missed = _pairs_between(unsettled.where(F.col("sets") <= SMALL_GROUP), sketches, percent)
        large = unsettled.where((F.col("sets") > SMALL_GROUP) & (F.col("key") != F.col("a")))
        large = materialize(large.select("a", F.col("key").alias("b")).distinct(), "large-groups")
        if not large.isEmpty():
            differing = materialize(_compare(large, segments(large), percent, differences=True), "differing")
            missed = missed.unionByName(_missed(differing, labels, percent)).distinct()
        return found.unionByName(linked(materialize(missed, "missed")))

    return settled(groups.sparkSession, "set-links", links)


def ngram_components(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """One row for each row of ``documents`` with its component of similar texts.

    Two texts link when 100 * common >= ``percent`` * union of their distinct n-grams of
    ``size`` words (a shorter text is one n-gram). Returns the id, ``n_shingles``,
    ``component_id``, the smallest id that links lead to, and ``class_id``, the smallest id
    with the same n-grams. A text without words, or null, links with nothing. Repeated
    rows give repeated results; null ids never become a component's id unless alone.
    """
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = settled(documents.sparkSession, "similar-texts", lambda: _components_of_texts(texts, size, percent))
    return found.withColumnRenamed("id", id_column)


def _components_of_texts(texts: DataFrame, size: int, percent: int) -> DataFrame:
    # The fragments take as much space as the texts, and only the search for candidates needs them.
    with passing_tables(texts.sparkSession) as keep:
        whole = materialize(
            texts.select("id", _profile(F.col("text"), size, percent).alias("p")).select("id", "p.*"), "set-profiles"
        )
        groups = keep(fragment_groups(whole), "fragment-groups")
        profile = keep(whole.select("id", "key", "n"), "set-sizes")
        members = broadcast_if_small(groups.select("key").distinct())
        sketches = whole.join(members, "key", "left_semi").groupBy("key").agg(
            F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits")
        )
        sketches = keep(sketches, "sketches")

    def segments(pairs: DataFrame) -> DataFrame:
        # Texts are read again only for one document of each set that has to be compared.
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct()
        chosen = broadcast_if_small(materialize(sketches.join(wanted, "key").select("id").distinct(), "chosen"))
        parts = texts.join(chosen, "id", "left_semi").select(_segments(F.col("text"), size).alias("s"))
        return materialize(
            parts.select("s.key", F.posexplode("s.parts").alias("fragment", "part")).dropDuplicates(["key", "fragment"]),
            "segments",
        )

    labels = connected_components(set_links(groups, sketches, segments, percent)).select(F.col("node").alias("key"), "label")

    classes = profile.where("n > 0").groupBy("key").agg(F.min("id").alias("class_id"))
    classes = materialize(
        classes.join(labels, "key", "left").withColumn("label", F.coalesce("label", "key")), "classes"
    )
    components = classes.groupBy("label").agg(F.min("class_id").alias("component_id"))
    classes = classes.join(components, "label").select("key", "class_id", "component_id")
    return profile.select("id", "key", F.col("n").alias("n_shingles")).join(classes, "key", "left").select(
        "id",
        "n_shingles",
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("class_id", "id").alias("class_id"),
    )
