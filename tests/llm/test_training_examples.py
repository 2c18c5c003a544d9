"""SentencePiece ids, hard negatives and fill-in-the-middle examples against libraries and plain Python."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from prospecta.llm import fill_middle, hard_negatives, piece_pairs

TEXT_SCHEMA = "doc_id long, text string, lang string, output string, draw0 string"
# Made-up texts: null, empty, white space only, marks of the examples, runs of spaces, rare characters.
ODD = [None, "", " ", " \n\t ", "one", " one  two ", "a <P> b", "<S", "漢字 😀 é\x00\x1c▁ ▁x", "x" * 5000, "a b " * 4000, "=  " * 70]


def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    drawn = ["".join(rng.choice("etaoin shr\n,.;<P>12éß▁") for _ in range(rng.randint(1, 200))) for _ in range(400)]
    return [*ODD, *drawn, *drawn[:5]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, None, "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, TEXT_SCHEMA).repartition(3)


def test_piece_ids_equal_the_library(documents, texts):
    library = SentencePieceProcessor(model_file=model_file())
    ids = piece_pairs.encode("text", model_file(), begin=True, end=True)
    rows = documents.select("doc_id", ids.alias("ids")).withColumn("back", piece_pairs.decode("ids", model_file()))
    found = {r["doc_id"]: r for r in rows.collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i]["ids"], "<u4").tolist() == want
        assert found[i]["back"] == library.decode(want)


def test_tokens_of_any_pieces_side_by_side_equal_the_library():
    library = SentencePieceProcessor(model_file=model_file())
    with open(model_file(), "rb") as file:
        pieces = piece_pairs.PiecePairs(file.read())
    rng = random.Random(8)
    some = [library.id_to_piece(rng.randrange(259, 32000)).replace("▁", " ") for _ in range(6000)]
    joined = ["".join(some[i : i + 6]) for i in range(0, len(some), 3)]
    for text, ids in zip(joined, pieces.encode(joined)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text)
    for _ in range(2000):
        ids = [rng.choice([0, 1, 2, rng.randrange(3, 259), rng.randrange(32000)]) for _ in range(8)]
        assert pieces.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_frequent_words_stay_in_a_full_cache(monkeypatch):
    monkeypatch.setattr(piece_pairs, "CACHE_ENTRIES", 40)
    with open(model_file(), "rb") as file:
        pieces = piece_pairs.PiecePairs(file.read())
    library, learned, learn = SentencePieceProcessor(model_file=model_file()), [], pieces._learn
    monkeypatch.setattr(pieces, "_learn", lambda words: (learned.extend(words), learn(words)))
    texts = [f"x often {i}a {i}b {i}c" for i in range(50)]
    for text, ids in zip(texts, pieces.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text)
    assert learned.count("▁often") == 1


def test_longest_pieces_are_tried_first_and_once_for_all_tasks(monkeypatch):
    with open(model_file(), "rb") as file:
        model = file.read()
    library, pieces = SentencePieceProcessor(model_proto=model), piece_pairs.PiecePairs(model)
    checked, keeps = [], pieces._merge_keeps
    monkeypatch.setattr(pieces, "_merge_keeps", lambda left, right: (checked.append(right), keeps(left, right))[1])
    text = "international information " * 3 + "ሴabc漢ሴ" * 200 + "=-" * 500 + " " * 50
    for _ in range(2):
        (ids,) = pieces.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text)
    (ids,) = pieces.encode(["information"])
    assert len(ids) == 4 and "inform" not in checked
    assert piece_pairs.piece_encoder(model) is piece_pairs.piece_encoder(bytes(bytearray(model)))


def test_encoder_drops_what_it_learned_and_goes_on():
    with open(model_file(), "rb") as file:
        pieces = piece_pairs.PiecePairs(file.read())
    encoded = pieces.encode(["some words here", "some words there"])
    first = next(encoded)
    pieces.forget()
    assert not pieces._words and not pieces._older and not pieces._follows
    assert [first, *encoded] == list(pieces.encode(["some words here", "some words there"]))


def test_piece_ids_of_no_rows(spark):
    empty = spark.createDataFrame([], TEXT_SCHEMA)
    assert empty.select(piece_pairs.encode("text", model_file())).collect() == []


def plain_example(doc_id, text, seed=42, rate=50, suffix_first=80):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    spm = h[3] % 100 < suffix_first
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if spm else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("group_bytes", [100, 4_000_000])
def test_examples_equal_plain_python_and_restore_the_text(documents, texts, monkeypatch, group_bytes):
    monkeypatch.setattr(fill_middle, "GROUP_BYTES", group_bytes)
    made = fill_middle.fill_in_middle(documents, rate=70)
    rows = made.withColumn("restored", fill_middle.restore("output", "form")).collect()
    assert len(rows) == len(texts)
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = texts[row["doc_id"]]
        assert tuple(row)[1:6] == plain_example(row["doc_id"], text, rate=70)
        assert row["restored"] == (text or "")


def test_examples_without_ids_and_without_rows(spark):
    rows = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, None)], "doc_id long, text string")
    first, second, empty = sorted((tuple(r) for r in fill_middle.fill_in_middle(rows).collect()), key=lambda r: -r[1])
    assert first == second == (None, *plain_example(None, "a b c"))
    assert empty[2] == "plain" and empty[5] == ""
    assert fill_middle.fill_in_middle(rows.limit(0)).collect() == []


VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int, anchor string, score string, id string"


def plain_negatives(rows, positives=5, negatives=10, least=30, most=90):
    usable = {}
    for i, vector, label in rows:
        if None in (i, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        usable[i] = min(usable.get(i, row), row)
    found = set()
    for anchor, (label, vector) in usable.items():
        if anchor % 5:
            continue
        ranked = sorted(
            (-sum(a * b for a, b in zip(vector, v)), i, own)
            for i, (own, v) in usable.items() if i != anchor and len(v) == len(vector)
        )
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [r for r in ranked if r[2] != label and least * -score <= 100 * -r[0] <= most * -score]
            found |= {(anchor, positive, n, r[1], -score, -r[0]) for n, r in enumerate(inside[:negatives], 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_hard_negatives_equal_plain_python(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", 23)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", 7)
    rng = random.Random(4)

    def vector(size=4):
        return [float(np.float32(rng.choice([-1, 0, 1, 2, 0.5]) * scale + rng.choice([0, 0.1]))) for _ in range(size)]

    rows = [(i - 40, vector(), rng.randrange(3)) for i in range(160)]
    hot = vector()
    rows += [(i, hot, 1 + i % 2) for i in range(200, 260)]  # many equal scores
    rows += [(i, [0.0] * 4, i % 2) for i in range(300, 312)]  # scores of zero, smaller negatives first
    rows += [(i, vector(3), i % 2) for i in range(400, 420)]
    rows += [rows[3], (0, vector(), 0), (500, None, 1), (505, vector(), None), (None, vector(), 1), (510, [], 1), (515, [], 2)]
    rows += [(520, [1.0, None, 1.0, 1.0], 1), (525, [math.nan] * 4, 1), (530, [math.inf] * 4, 1), (535, vector(), 9)]
    table = spark.createDataFrame([(*r, "clash", "clash", "clash") for r in rows], VECTOR_SCHEMA).repartition(5)
    mined = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 5 == 0).collect()
    want = plain_negatives(rows)
    assert len(mined) == len(want) > 300
    assert {tuple(r) for r in mined} == want


def test_hard_negatives_of_no_rows(spark):
    empty = spark.createDataFrame([], VECTOR_SCHEMA)
    assert hard_negatives.mine_hard_negatives(empty, F.col("vec_id") % 5 == 0).collect() == []
