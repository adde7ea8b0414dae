"""Quality scores, target-like samples and hard negatives on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import re
import zlib

import numpy as np
import pytest

from tradeflow.llm import hard_negatives, quality, target_sampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEXTS = [None, "", " \n ", "one", "One TWO, two\x00three", "héllo 語 wörld x", "same words here " * 40, "same words here " * 40]


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def buckets_of(text):
    words = words_of(text)
    return [zlib.crc32(f.encode()) % 10000 for f in words + [" ".join(pair) for pair in zip(words, words[1:])]]


def made_up_texts(count):
    random = np.random.default_rng(8)
    return [" ".join(random.choice([*"abcdefgh"], size=random.integers(5, 90))) for _ in range(count)]


@pytest.mark.parametrize("block", [20, 1 << 22])
def test_scanned_features_equal_hashed_strings(monkeypatch, block):
    monkeypatch.setattr(target_sampling, "BLOCK", block)
    found = target_sampling.features(TEXTS)
    assert [(words, sorted(made.tolist())) for words, made in found] == [(len(words_of(t)), sorted(buckets_of(t))) for t in TEXTS]


def test_target_like_documents_are_drawn_first(spark):
    texts = [*TEXTS, *made_up_texts(150)]
    target = ["a b a b", None, "same words", "c d e"]
    made = [(i, text, "clash", 5) for i, text in enumerate(texts)]
    documents = spark.createDataFrame(made, "doc_id long, text string, weight string, place int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    corpus, asked = (np.bincount([b for t in part for b in buckets_of(t)], minlength=10000).tolist() for part in (texts, target))
    total, of_target = sum(corpus), sum(asked)
    gain = [math.floor(1000 * math.log((t + 1) * (total + 10000) / ((s + 1) * (of_target + 10000)))) for s, t in zip(corpus, asked)]
    expected = []
    for i, text in enumerate(texts):
        found = buckets_of(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        drawn = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None])
    order = sorted((row for row in expected if len(words_of(texts[row[0]])) >= 20), key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(order[: 25 * len(order) // 100], 1):
        row[4] = rank
    assert [list(row) for row in target_sampling.ranked(documents, wanted).orderBy("doc_id").collect()] == expected
    kept = target_sampling.resampled(documents, wanted)
    assert kept.columns == documents.columns
    assert {row.doc_id for row in kept.collect()} == {row[0] for row in expected if row[4]}
    assert target_sampling.ranked(documents.limit(0), wanted).count() == 0
    assert target_sampling.ranked(documents, wanted.limit(0)).count() == len(texts)


@pytest.mark.parametrize("size", [3, 300, 10**8])
def test_products_from_remainders_are_exact(monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "COLUMNS", 32)
    random = np.random.default_rng(size)
    rows, asked = random.integers(-size, size + 1, (40, 70)), random.integers(-size, size + 1, (9, 70))
    found = hard_negatives.ResidueMatrix(rows, hard_negatives.greatest(asked)).products(asked, 5, 40)
    assert (found == asked @ rows[5:].T).all()


def test_products_beyond_64_bits_are_an_error():
    with pytest.raises(ValueError, match="64 bits"):
        hard_negatives.ResidueMatrix(np.full((2, 4), 1 << 40), 1 << 40)


@pytest.mark.parametrize("block", [64, 1 << 15])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block):
    for name in ("BLOCK_ROWS", "ANCHOR_ROWS", "SLICE"):
        monkeypatch.setattr(hard_negatives, name, block)
    random = np.random.default_rng(9)
    vectors = np.round(random.normal(0.4, 0.3, (400, 6)), 1)
    vectors[100:220] = vectors[100]  # many ties
    labels = random.integers(0, 3, 400).tolist()
    odd = [(900, 1, None), (901, None, [1.0] * 6), (902, 1, [float("nan")] * 6), (903, 1, [None] * 6), (904, 9, [1.0] * 6)]
    made = [(i, labels[i], vector.tolist()) for i, vector in enumerate(vectors)] + odd
    frame = spark.createDataFrame(made, "vec_id long, label int, embedding array<double>")
    rows = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v in made if i < 400 or i == 904]
    expected = set()
    for anchor, label, vector in (row for row in rows if row[0] % 50 == 0):
        others = sorted((-int(v @ vector), i, other == label) for i, other, v in rows if i != anchor)
        for score, positive, _ in [row for row in others if row[2]][:5]:
            near = [(i, -s) for s, i, same in others if not same and -80 * score <= -100 * s <= -100 * score]
            expected |= {(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(near[:5], 1)}
    found = hard_negatives.mined(frame, frame.where("vec_id % 50 = 0 or vec_id > 899")).collect()
    assert len(found) == len(expected) and {tuple(row) for row in found} == expected
    assert hard_negatives.mined(frame.limit(0), frame.limit(0)).count() == 0


def test_quality_of_held_out_texts(spark):
    good = [(i, text.replace(" ", " and ", 3), 40.0, 1) for i, text in enumerate(made_up_texts(120))]
    bad = [(i + 500, text.upper().replace(" ", "!! "), None, 0) for i, text in enumerate(made_up_texts(120))]
    documents = spark.createDataFrame([*good, *bad, (999, None, None, None)], "doc_id long, text string, n_chars double, label int")
    labels = documents.where("doc_id % 3 != 0").select("doc_id", "label")
    machine = quality.fit(documents.drop("label"), labels, ("n_chars",))
    scored = documents.select("doc_id", "label", quality.quality(machine, documents.text, documents.n_chars).alias("score")).collect()
    tested = [row for row in scored if row.doc_id % 3 == 0 and row.label is not None]
    assert np.mean([(row.score >= 0.5) == row.label for row in tested]) > 0.95
    assert all(0 <= row.score <= 1 for row in scored)
    untaught = quality.fit(documents.drop("label"), labels.limit(0))
    assert untaught.probability(*quality.features("any text")) == 0.5


def test_pairs_are_scored_by_sums_of_squares():
    machine = quality.FactorisationMachine(50)
    machine.weights[:] = np.arange(50) / 100
    places, values = np.array([3, 8, 20]), np.array([0.5, 1.0, 2.0])
    pairs = sum(
        machine.factors[places[a]] @ machine.factors[places[b]] * values[a] * values[b] for a in range(3) for b in range(a + 1, 3)
    )
    margin = machine.weights[places] @ values + pairs
    assert machine.probability(places, values) == pytest.approx(1 / (1 + math.exp(-margin)))
