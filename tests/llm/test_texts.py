"""Operators on texts against brute force, exact round trips and cases worked out by hand."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from prospecta.llm import (
    byte_pairs,
    chunks,
    exact_dedup,
    licenses,
    line_dedup,
    mixing,
    ngram_join,
    quality,
    token_files,
)
from prospecta.llm.chunks import ChunkEncoder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, id string, key string"
# Made-up texts: null, empty, white space only, no word breaks, many kinds of white space, special tokens.
ODD = [
    None, "", " \n\t ", "x" * 3000, "a  b c d\x1ce ", "<|endoftext|> end <|endoftext|>", "漢字 😀 é́", "one",
    "one", "One two", "\n\nline\n\nline\n",
]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def words(rng, n):
    return " ".join(rng.choice(["red", "blue", "sea", "tree", "stone", "wind", "and", "the"]) + str(rng.randint(0, 60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd texts, unrelated ones, exact copies, and a family of near copies around one text."""
    rng = random.Random(5)
    base = words(rng, 150).split(" ")
    family = []
    for i in range(40):
        copy = list(base)
        for _ in range(i % 8):
            copy[rng.randrange(len(copy))] = f"edit{rng.randint(0, 10**6)}"
        family.append(" ".join(copy))
    other = [words(rng, rng.randint(1, 80)) for _ in range(20)]
    return [*ODD, *family, *family[:3], *other, other[0].replace(" ", "  ")]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_own_encoding_equals_the_library(texts):
    library = Tokenizer.from_file(tokenizer_file())
    definition = byte_pairs.read_definition(tokenizer_file())
    table = byte_pairs.token_table(definition)
    packed = list(ChunkEncoder(byte_pairs.BytePairs(definition).encode).texts(texts))
    for text, ids in zip(texts, packed):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert byte_pairs.decode_ids(ids, table) == library.decode(want, skip_special_tokens=False) == (text or "")


def test_encode_and_decode_columns(documents, texts):
    encoded = documents.withColumn("token_ids", byte_pairs.encode("text", tokenizer_file()))
    decoded = encoded.withColumn("back", byte_pairs.decode("token_ids", tokenizer_file()))
    assert {r.doc_id: r.back for r in decoded.collect()} == {i: t or "" for i, t in enumerate(texts)}


@pytest.mark.parametrize("block", [4, 4096])
def test_exact_duplicates(documents, texts, block, monkeypatch):
    monkeypatch.setattr(exact_dedup.identities, "__defaults__", (block,))
    bare = [re.sub("[\x20\x09-\x0d]", "", t or "") for t in texts]
    got = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents).collect()}
    assert len(got) == len(texts)
    for i, b in enumerate(bare):
        same = [j for j, other in enumerate(bare) if other == b]
        keep = min(same, key=lambda j: (-len(texts[j] or ""), j))
        want = (keep, len(same), keep == i, hashlib.sha256(b.encode()).hexdigest())
        assert (got[i].keep_id, got[i].group_size, got[i].kept, got[i].text_sha256) == want


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (3, 80), (2, 60)])
def test_ngram_components_equal_brute_force(documents, texts, size, percent):
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        n = min(size, len(w))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if w else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: r for r in ngram_join.ngram_components(documents, size=size, percent=percent).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(label))
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(sets)}


def test_second_family_adds_pairs_in_proportion(spark, monkeypatch):
    """A family that resembles a larger one, without links to it, must not turn into all its pairs."""
    pairs = []

    def counted(*args):
        found = ngram_join.materialize(missed(*args), "counted")
        pairs.append(found.count())
        return found

    missed = ngram_join._missed
    monkeypatch.setattr(ngram_join, "_missed", counted)
    for members in (40, 80):
        rng = random.Random(3)
        larger = [f"w{i}" for i in range(300)]
        smaller = [*larger[:100], *(f"v{i}" for i in range(45)), *larger[145:]]
        rows = []
        for base, n in ((larger, 150), (smaller, members)):
            for _ in range(n):
                copy = list(base)
                copy[rng.randrange(300)] = f"edit{rng.randint(0, 10**7)}"
                rows.append((len(rows), " ".join(copy)))
        found = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string"))
        assert {r.component_id for r in found.collect()} == {0, 150}
    assert pairs[1] <= 2 * pairs[0] + members


def test_texts_with_a_common_passage_are_ruled_out_by_sketches(spark, monkeypatch):
    """Texts that share half their words are candidates, but their n-grams needn't be gathered."""
    compared = []

    def counted(pairs, *args, **options):
        compared.append(pairs.count())
        return compare(pairs, *args, **options)

    compare = ngram_join._compare
    monkeypatch.setattr(ngram_join, "_compare", counted)
    passage = " ".join(f"w{i}" for i in range(150))
    rows = [(i, f"{passage} {' '.join(f'own{i}x{k}' for k in range(150))}") for i in range(30)]
    found = ngram_join.ngram_components(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i for i in range(30)}
    assert sum(compared) == 0


def test_sketches_rule_out_no_link(spark):
    rng, rows, linked = np.random.default_rng(9), [], []
    for _ in range(600):
        base = rng.integers(0, 2**64, int(rng.integers(1, 300)), dtype=np.uint64)
        other = np.concatenate([base[int(rng.integers(0, len(base) // 6 + 1)) :], rng.integers(0, 2**64, int(rng.integers(0, len(base) // 6 + 2)), dtype=np.uint64)])
        common = len(np.intersect1d(base, other))
        linked.append(100 * common >= 80 * (len(base) + len(other) - common))
        rows.append((len(rows), *[v for x in (base, other) for v in (len(x), ngram_join.sketch(x).tolist())]))
    pairs = spark.createDataFrame(rows, "i long, n long, bits array<long>, m long, other array<long>")
    near = ngram_join.may_link(F.col("n"), F.col("bits"), F.col("m"), F.col("other"), 80)
    kept = {r.i for r in pairs.where(near).collect()}
    assert {i for i, link in enumerate(linked) if link} <= kept
    assert len(kept) < len(rows)


def test_license_places_and_labels(spark):
    rows = [
        (0, "Under the MIT license; under the mit-license."),
        (1, "Apache License, Version 2.0 and CC BY-NC"),
        (2, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
        (3, "the mit license under"),
        (4, None),
        (5, ""),
    ]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[0].n_words, got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (8, 2, 0, 4, "mit")
    assert (got[1].base_labels, got[1].n_base, got[1].score) == ("apache-2,cc-by-nc", 2, 1.0)
    assert (got[2].base_labels, got[2].labels, got[2].first_word) == ("", "mit", None)
    for i in (3, 4, 5):
        assert (got[i].n_base, got[i].labels, got[i].score) == (0, "", 0.0)


def test_quality_counts_and_outliers(spark):
    rng = random.Random(2)
    good = [(i, words(rng, 120), "en", "a") for i in range(200)]
    # made-up junk: symbols behind every word, too few words, one phrase over and over
    junk = [(200, " ".join(w + "###" for w in words(rng, 120).split()), "en", "a"), (201, "few words", "en", "a")]
    junk += [(202, "buy it now for less " * 30, None, None), (203, None, None, None)]
    rows = quality.quality_verdicts(spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string"))
    got = {r.doc_id: r for r in rows.collect()}
    assert all(got[i].kept for i in range(200))
    assert not any(got[i].kept for i in range(200, 204))
    assert [got[i].base_failed for i in range(200, 204)] == [False, True, True, True]
    assert (got[202].n_words, got[202].n_repeat_words, got[200].n_symbols) == (150, 150, 360)


def test_junk_of_small_sources(spark):
    rng = random.Random(6)
    good = [(i, words(rng, 120), "en", "a" if i < 200 else "b") for i in range(203)]
    # made-up junk: symbols behind every word, from sources and a language with few texts
    places = [("en", "b"), ("en", "b"), ("en", "c"), ("fr", "d")]
    junk = [(300 + i, " ".join(w + "###" for w in words(rng, 120).split()), *place) for i, place in enumerate(places)]
    rows = quality.quality_verdicts(spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string"))
    assert sorted(r.doc_id for r in rows.where("kept").collect()) == list(range(203))


def test_repeated_words_equal_brute_force():
    rng = random.Random(4)
    for _ in range(300):
        w = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 30))]
        runs = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        covered = {i + k for i in range(len(w) - 4) if runs[tuple(w[i : i + 5])] > 1 for k in range(5)}
        assert quality.repeated_words(w) == len(covered)


def test_mixture_gives_shortages_to_siblings_first(spark):
    rows = [(i, "w " * 10, d, s) for i, (d, s) in enumerate([("a", "x")] * 2 + [("a", "y")] * 40 + [("b", "z")] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    mixed = mixing.mix_sources(docs, levels, budget=400, epochs=2).collect()
    used = Counter()
    for r in mixed:
        used[r.source] += r.passes * r.n_tokens + r.rest
    # x has 20 words and may be used twice; what it lacks of its 100 goes to y, not to z.
    assert used == {"x": 40, "y": 160, "z": 200}
    again = mixing.mix_sources(docs.repartition(5), levels, budget=400, epochs=2).collect()
    assert sorted(mixed) == sorted(again)
    assert sorted(mixed) != sorted(mixing.mix_sources(docs, levels, budget=400, epochs=2, seed=1).collect())


def test_weight_zero_leaves_its_share_to_others(spark):
    rows = [(i, "w " * 10, d, s) for i, (d, s) in enumerate([("a", "x")] * 40 + [("a", "y")] * 2 + [("b", "z")] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, source string")
    levels = {"domain": F.col("domain"), "source": F.col("source")}
    used = Counter()
    for r in mixing.mix_sources(docs, levels, budget=400, weights={"a/x": 0.0}, epochs=2).collect():
        used[r.source] += r.passes * r.n_tokens + r.rest
    # y can give 40 words only, and x none, so z fills the rest.
    assert used == {"y": 40, "z": 360}


def test_similar_lines_stay_once(spark):
    line = "This notice about the use of our pages stands below every article that we have ever published here."
    rows = [
        (1, f"First text with words of its own, long enough to count.\n{line}"),
        (2, f"{line.replace('here.', 'there')}\nSecond text, which says something entirely different from others."),
        (3, line), (4, None), (5, ""), (6, "short\nshort\n--\n--\n7\n7"),
        (7, line.replace("ever", "once")),  # changed in two places: 67 of 115 shingles in common
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_duplicate_lines(docs).collect()}
    assert got == {
        1: (rows[0][1], 0), 2: (rows[1][1].split("\n")[1], 1), 3: ("", 1), 4: (None, 0), 5: ("", 0), 6: ("short\n--\n--\n7\n7", 1),
        7: (rows[6][1], 0),
    }


def test_short_lines_stay_once(spark):
    end = "All rights reserved by the authors here"  # 39 characters, and 40 with a full stop
    rows = [(1, f"Ja\n{end}\nRead more about our old town"), (2, f"{end}.\nRead more about our cold town\nJa\nJe"), (3, "*\nJa\n*")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.without_duplicate_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("Je", 3), 3: ("*\n*", 1)}


@pytest.mark.parametrize("small", [0, 100])
def test_similar_lines_in_the_middle_of_a_bucket(spark, monkeypatch, small):
    monkeypatch.setattr(line_dedup, "MOST_PAIRS", small**2)
    monkeypatch.setattr(line_dedup, "signature", lambda line: F.array(F.lit(1).cast("long")))
    rng = random.Random(8)
    lines = [words(rng, 20) for _ in range(30)]
    rows = [(i, line) for i, line in enumerate(lines)] + [(100 + i, f"{line}!") for i, line in enumerate(lines[:12])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.without_duplicate_lines(docs).where("n_removed > 0").collect()
    assert sorted(r.doc_id for r in got) == list(range(100, 112))


def test_many_near_copies_need_no_exact_search(spark, monkeypatch):
    def refuse(texts, percent):
        raise AssertionError("nearly all lines are one component after the first comparison")

    monkeypatch.setattr(line_dedup, "exact_links", refuse)
    monkeypatch.setattr(line_dedup, "signature", lambda line: F.array(F.lit(1).cast("long")))
    rng = random.Random(9)
    line, *others = [words(rng, 40) for _ in range(6)]
    rows = [(i, f"{line} {i}") for i in range(1100)]
    rows += [(2000 + i, other) for i, other in enumerate(others)] + [(3000 + i, f"{other}!") for i, other in enumerate(others)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = line_dedup.without_duplicate_lines(docs).where("n_removed = 0").collect()
    assert sorted(r.doc_id for r in got) == [0, *range(2000, 2005)]


def test_line_similarity_equals_that_of_sets():
    rng = random.Random(3)
    lines = [words(rng, rng.randint(8, 60)) + " é漢字" for _ in range(400)] + [words(rng, 30_000)]
    edited = []
    for line in lines:
        parts = line.split(" ")
        for _ in range(rng.randint(0, 3)):
            parts[rng.randrange(len(parts))] = "edited"
        edited.append(" ".join(parts))

    def runs(line):
        data = line.encode()
        return {data[i : i + 9] for i in range(len(data) - 8)}

    want = [100 * len(runs(a) & runs(b)) >= 80 * len(runs(a) | runs(b)) for a, b in zip(lines, edited)]
    a, b = pa.array(lines), pa.array(edited)
    assert line_dedup.jaccard_at_least(a, b, 80).tolist() == want
    shared = (line_dedup.band_hashes(a) == line_dedup.band_hashes(b)).any(axis=1)
    assert 0.2 < np.mean(want) < 0.95 and shared[want].mean() > 0.98


def test_boundaries_select():
    rng = np.random.default_rng(1)
    for n, high in [(1, 1), (5, 1), (300, 5), (1000, 4000), (50, 10**6)]:
        ends = np.cumsum(rng.integers(0, high, n))
        code = token_files.Boundaries.of(ends, int(ends[-1]))
        assert code.select(np.arange(n)).tolist() == ends.tolist()


def test_words_of_letters_need_no_search_for_words(monkeypatch):
    text = "plain words, día Übung łódź a\u0301 x² I'll don't ÷ ×a ßa 12ab under_score\nnext  漢字 " + "long" * 500
    cut = chunks._INNER_CUT
    seen = []
    monkeypatch.setattr(chunks, "_INNER_CUT", SimpleNamespace(split=lambda chunk: (seen.append(chunk), cut.split(chunk))[1]))
    with open(tokenizer_file(), encoding="utf-8") as file:
        definition = file.read()
    (ids,) = token_files.library_encoder(definition, 4).texts([text])
    assert np.frombuffer(ids, "<u4").tolist() == Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids
    assert "words," in seen and "Übung" not in seen


def test_token_files_round_trip(spark, documents, texts, scratch_dir):
    manifest = token_files.write_token_files(documents, scratch_dir, tokenizer_file(), end_id=0, file_ids=500)
    assert manifest.count() > 3
    got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in token_files.read_token_files(manifest, scratch_dir).collect()}
    library, start = Tokenizer.from_file(tokenizer_file()), 0
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert got[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_tables(empty, scratch_dir):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    assert exact_dedup.exact_duplicates(empty).count() == 0
    assert ngram_join.ngram_components(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert quality.quality_verdicts(empty).count() == 0
    assert mixing.mix_sources(empty, levels).count() == 0
    assert line_dedup.without_duplicate_lines(empty).count() == 0
    manifest = token_files.write_token_files(empty, scratch_dir, tokenizer_file())
    assert token_files.read_token_files(manifest, scratch_dir).count() == 0
