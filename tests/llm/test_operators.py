"""The training-data operators on small made-up rows, against brute force and exact round trips."""

from __future__ import annotations

import gc
import hashlib
import json
import os
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradeflow.llm import adaptive_scan, bit_sliced, language_id, licences, mixing, near_duplicates, pages, repeated_passages
from tradeflow.llm.bpe import WordBpe, encoded, round_trip_digests
from tradeflow.llm.shared import scratch, tokenizer, tokenizer_spec
from tradeflow.llm.token_files import WORDS, Shard, ShardWriter, id_width, pack, token_index, unpack, write_token_files
from tradeflow.llm.word_hashes import word_hashes

DOCUMENTS = "doc_id long, text string, lang string, source string, key string"
ODD_TEXTS = [None, "", " ", "Hello  World's 12 ½ñ\n", "ΣΑΣ İß <|endoftext|>x", "a" * 3000, "\x1c  \t end "]


@pytest.fixture(scope="module")
def words() -> list[str]:
    random = np.random.default_rng(5)
    return ["".join(random.choice([*"abcdefghijklmnop"], size=random.integers(3, 9))) for _ in range(3000)]


def rows(spark, texts, **columns):
    made = [(i, text, columns.get("lang", "en"), "s", "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(made, DOCUMENTS)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1003).astype(np.uint32)
    assert (unpack(pack(ids, width), width, len(ids)) == ids).all()
    assert id_width(1 << width) == width


def test_a_document_is_read_from_its_blocks():
    documents = [np.arange(n, dtype=np.uint32) % 5000 for n in (0, 70_000, 3, 200_000)]
    writer = ShardWriter(13)
    for doc_id, ids in enumerate(documents):
        writer.add(doc_id, ids)
    shard = Shard(writer.finish())
    assert all((shard.document(i) == ids).all() for i, ids in enumerate(documents))


def test_token_files_hold_what_the_library_encodes(spark):
    spec, path = tokenizer_spec("byte_bpe_50k.json"), scratch(spark, "test-files")
    write_token_files(rows(spark, ODD_TEXTS), path, spec, end_id=2, shard_ids=50)
    start = 0
    for row, text in zip(token_index(spark, path).orderBy("start").collect(), ODD_TEXTS, strict=True):
        ids = [*tokenizer(spec).encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_backtracking_gives_the_merges_of_the_library(spark):
    spec = tokenizer_spec("word_bpe_49k.json")
    library, own, random = tokenizer(spec), WordBpe(spec), np.random.default_rng(2)
    made = ["".join(random.choice([*"aehinorst' "], size=12)) for _ in range(2000)]
    for text in [text or "" for text in ODD_TEXTS] + made:
        ids = library.encode(text, add_special_tokens=False).ids
        found = own.encode(text)
        assert np.frombuffer(found, "<u4").tolist() == ids
        assert own.decode(found).decode() == library.decode(ids, skip_special_tokens=False)
    frame = rows(spark, ODD_TEXTS)
    assert frame.select(round_trip_digests(frame.text, spec).alias("x")).where("x.n_tokens = 0").count() == 3


def test_no_encoder_stays_after_its_tasks(spark):
    read = json.loads(tokenizer_spec("word_bpe_49k.json"))
    read["added_tokens"][-1]["content"] = "<|only here|>"
    frame = rows(spark, [*ODD_TEXTS, "<|only here|>"]).repartition(4)
    ids = [row.ids for row in frame.select(encoded(frame.text, json.dumps(read)).alias("ids")).collect()]
    assert [read["added_tokens"][-1]["id"]] in ids and len(ids) == 8

    @F.arrow_udf("boolean")
    def left(texts: pa.Array) -> pa.Array:
        found = any(type(one).__name__ == "WordBpe" and "<|only here|>" in one.special for one in gc.get_objects())
        return pa.array([found] * len(texts))

    assert frame.where(left("text")).count() == 0


def test_every_character_is_split_as_in_the_library():
    spec = tokenizer_spec("word_bpe_49k.json")
    library, own = tokenizer(spec), WordBpe(spec)
    texts = [f"a{chr(code)}b {chr(code)}1" for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    encoded = library.encode_batch(texts, add_special_tokens=False)
    wrong = [text for text, one in zip(texts, encoded, strict=True) if np.frombuffer(own.encode(text), "<u4").tolist() != one.ids]
    assert not wrong


def test_texts_with_rare_characters_are_split_as_fast_as_others():
    text = "Half of it (\u00bd) is here, the other half isn't. " * 4000

    def seconds(split) -> float:
        times = []
        for _ in range(5):
            start = time.process_time()
            split(text)
            times.append(time.process_time() - start)
        return min(times)

    assert WORDS.split(text) == WORDS.exact.findall(text)
    assert seconds(WORDS.split) < 0.85 * seconds(WORDS.exact.findall)


def test_vectors_of_all_sizes_are_searched_in_several_lists(spark, monkeypatch):
    monkeypatch.setattr(adaptive_scan, "LIST_ROWS", 250)
    monkeypatch.setattr(adaptive_scan, "BLOCK_ROWS", 100)
    random = np.random.default_rng(8)
    whole = random.normal(size=(30, 24))[random.integers(0, 30, 3000)] + random.normal(scale=0.4, size=(3000, 24))
    whole[::3, 16:] = 0
    made = [(i, v[:16].tolist() if i % 3 == 0 else v.tolist()) for i, v in enumerate(whole)]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    found = adaptive_scan.nearest_neighbours(frame, frame.where("vec_id % 50 = 0"), 10).collect()
    scores = whole[::50] @ whole.T
    scores[np.arange(60), np.arange(0, 3000, 50)] = -np.inf
    exact = {(50 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:10]}
    assert len(found) == len({(r.query_id, r.rank) for r in found}) == 600
    assert len({(r.query_id, r.vec_id) for r in found} & exact) >= 540
    assert all(r.score == pytest.approx(scores[r.query_id // 50, r.vec_id]) for r in found)


def test_highest_products_are_exact(spark):
    random = np.random.default_rng(4)
    vectors = np.round(random.normal(size=(300, 10)), 1)  # rounded, so that scores tie
    made = [(i, vector.tolist()) for i, vector in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 10), (902, [None] * 10)]
    frame = spark.createDataFrame(made, "vec_id long, embedding array<double>")
    got = {tuple(row) for row in bit_sliced.top_products(frame, frame.where("vec_id % 50 = 0"), 5).collect()}
    whole = np.floor(vectors * 256).astype(int)
    expected = set()
    for query in range(0, 300, 50):
        scores = whole @ whole[query]
        order = sorted((-scores[i], i) for i in range(300) if i != query)[:5]
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(order, 1)}
    assert got == expected


def test_most_nearest_neighbours_are_found(spark):
    vectors = np.random.default_rng(6).normal(size=(2000, 32))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, [0.0] * 32)], "vec_id long, embedding array<double>")
    found = adaptive_scan.nearest_neighbours(frame, frame.where("vec_id % 100 = 0"), 10).collect()
    exact = {(q, i) for q in range(0, 2000, 100) for i in [j for j in np.argsort(-(vectors @ vectors[q])) if j != q][:10]}
    assert len(found) == 200 and len({(r.query_id, r.vec_id) for r in found} & exact) >= 180
    assert adaptive_scan.nearest_neighbours(frame.limit(0), frame.limit(0), 10).count() == 0


def test_near_copies_share_a_class_and_others_do_not(spark, words):
    texts = [" ".join(words[i * 200 : i * 200 + 200]) for i in range(6)]
    near = texts[0].split()
    near[100] = "changed"
    made = [*texts, texts[1], " ".join(near), None, "", " ".join(words[:100] + words[2000:2300])]
    found = {row.doc_id: row.class_id for row in near_duplicates.duplicate_classes(rows(spark, made)).collect()}
    assert found == {**{i: i for i in range(11)}, 6: 1, 7: 0}
    assert near_duplicates.one_of_each(rows(spark, made)).count() == 9


def test_few_copies_below_the_limit_are_compared(spark, words):
    texts = []
    for at in range(30):
        copy = words[:150]
        copy[4 * at + 10], copy[(4 * at + 60) % 140], copy[(4 * at + 102) % 140] = words[1000 + 3 * at : 1003 + 3 * at]
        texts.append(" ".join(copy))
    runs = rows(spark, texts).select(F.col("doc_id").alias("node"), near_duplicates.word_runs("text").alias("runs"))
    left = near_duplicates.undecided(near_duplicates.rarest_groups(runs), runs.limit(0).select("node", F.col("node").alias("label")))
    assert left.select("node").distinct().count() == 30
    sketches = runs.select("node", near_duplicates.sketched("runs").alias("sketch"))
    assert near_duplicates.promising(left, left.select("node").distinct(), sketches).count() < 45


def test_only_runs_of_paired_texts_are_moved_and_kept(spark, words, monkeypatch):
    def recorded(df, name):
        made[name] = stored(df, name)
        return made[name]

    made, moved, stored, probably_in = {}, [], near_duplicates.stored, near_duplicates.probably_in
    monkeypatch.setattr(near_duplicates, "stored", recorded)
    monkeypatch.setattr(near_duplicates, "probably_in", lambda *both: moved.append(probably_in(*both)) or moved[-1])
    runs = rows(spark, [" ".join(words[20 * i : 20 * i + 100]) for i in range(100)])
    runs = runs.select(F.col("doc_id").alias("node"), near_duplicates.word_runs("text").alias("runs"))
    pairs = spark.createDataFrame([(1, 2), (3, 3)], "node long, hub long")
    assert [tuple(row) for row in near_duplicates.verified(pairs, runs).collect()] == [(3, 3)]
    assert [frame.count() for frame in moved] == [2, 2]

    # All texts share a band, and no two are similar, so some groups stay open.
    alike = F.struct(F.unhex(F.md5("text")).alias("words"), F.array(F.lit(1).cast("long")).alias("bands"))
    monkeypatch.setattr(near_duplicates, "signed", lambda _: alike)
    texts = [" ".join(words[:60] + words[100 * i : 100 * i + 60]) for i in range(1, 6)]
    assert near_duplicates.duplicate_classes(rows(spark, texts)).select("class_id").distinct().count() == 5
    kept = {name for name, frame in made.items() if any(os.path.exists(file.removeprefix("file:").replace("///", "/")) for file in frame.inputFiles())}
    assert "open-runs" in kept and not {"nodes", "runs"} & kept


def test_classes_join_by_one_link_each(spark, monkeypatch):
    followed = []
    components = near_duplicates.components
    monkeypatch.setattr(near_duplicates, "components", lambda links: followed.append(links.count()) or components(links))
    labels = spark.createDataFrame([(i, i // 10 * 10) for i in range(30)], "node long, label long")
    pairs = [(i, j, 10, 0) for i in range(10, 20) for j in range(10)] + [(40, 25, 40, 20)]
    found = spark.createDataFrame(pairs, "node long, hub long, label long, hub_label long")
    merged = {row.node: row.label for row in near_duplicates.merged(labels, found).collect()}
    assert merged == {i: 0 if i < 20 else 20 for i in [*range(30), 40]} and followed == [2]


def test_wanted_keys_are_all_found(spark):
    keys = spark.range(-3000, 3000).select((F.col("id") * 7_777_777_777).alias("key"), "id")
    found = [row.id for row in near_duplicates.probably_in(keys, keys.where("id % 10 = 0")).collect()]
    assert set(range(-3000, 3000, 10)) <= set(found) and len(found) < 700


def test_edges_of_common_passages_stay_whole_spans(spark, words, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TOGETHER", 0)
    passage = " ".join(words[:60])
    texts = [f"{' '.join(words[50 * i : 50 * i + 40])} {passage} {' '.join(words[50 * i + 2000 : 50 * i + 2040])}" for i in range(2, 12)]
    frame = rows(spark, texts).select(F.col("doc_id").alias("key"), "text")
    found = repeated_passages.repeated_windows(frame).where("end - first > 0").collect()
    assert sum(row.end - row.first for row in found) >= 10 * (len(passage) - 199) > 4 * len(found)


@pytest.mark.parametrize("together", [0, 2000])
def test_repeated_windows_are_removed_exactly(spark, words, monkeypatch, together):
    monkeypatch.setattr(repeated_passages, "TOGETHER", together)
    passage = " ".join(words[:60])
    texts = [f"{words[i]} {words[i + 9]} {passage} {' '.join(words[100 * i : 100 * i + 80])}é" for i in range(2, 7)]
    texts += [None, "", "x" * 450, passage[:199], texts[0]]
    counts = Counter(data[i : i + 200] for data in ((t or "").encode() for t in texts) for i in range(len(data) - 199))
    expected = []
    for at, data in enumerate((t or "").encode() for t in texts):
        gone = {i + k for i in range(len(data) - 199) if counts[data[i : i + 200]] > 1 for k in range(200)}
        left = bytes(byte for i, byte in enumerate(data) if i not in gone)
        expected.append((at, len(data), len(gone), hashlib.sha256(left).hexdigest()))
    marked = repeated_passages.with_removed(rows(spark, texts))
    found = marked.select("doc_id", repeated_passages.digests("text", "removed").alias("x")).select("doc_id", "x.*")
    assert sorted((r.doc_id, r.n_bytes, r.n_removed, r.kept_sha256) for r in found.collect()) == expected


def test_language_of_held_out_texts(spark):
    english = ["the cat sat with the other that thing was there", "this is what they thought with those"]
    german = ["der hund und die katze schlafen nicht auf dem dach", "ich weiß nicht was sie über das wetter schreibt"]
    made = [(i, t * (1 + i % 3), lang, "s", "") for i, (t, lang) in enumerate([(e, "en") for e in english * 9] + [(g, "de") for g in german * 9])]
    model = language_id.fit(spark.createDataFrame(made, DOCUMENTS))
    assert model.nearest("that was what the others thought")[0] == "en"
    assert model.nearest("das wetter und der hund")[0] == "de"
    assert model.nearest(None) == model.nearest("12 !") == ("und", 0.0, True)
    assert language_id.fit(spark.createDataFrame([], DOCUMENTS)).nearest("text")[0] == "und"


def test_raking_meets_all_targets(spark):
    cells = [(s, l, t, 1000) for s in "ab" for l in ("en", "fr") for t in ("x", "y")]
    frame = spark.createDataFrame(cells, "source string, lang string, topic string, tokens long")
    targets = {"source": {"a": 1500.0, "b": 500.0}, "lang": {"en": 1200.0, "fr": 800.0}, "topic": {"x": 1000.0, "y": 1000.0}}
    sampled = frame.withColumn("tokens", frame.tokens * mixing.probability(mixing.rake(frame, targets)))
    for margin, wanted in targets.items():
        got = {row[0]: row[1] for row in sampled.groupBy(margin).sum("tokens").collect()}
        assert got == pytest.approx(wanted, rel=0.01)
    assert mixing.mix(rows(spark, ODD_TEXTS).limit(0)).count() == 0


def test_main_text_without_what_surrounds_it():
    page = (
        "<title>no</title><script>'</p>'</script><nav><a href=/>Home</a></nav><article><h1>Fish &amp; chips</h1>"
        "<p>One <b>bold</b>\n word<p>Two<ul><li>a<li>b</ul><div class='comments'><p>no</div></article><footer>no</footer>"
    )
    found = pages.blocks(page)
    assert pages.main_text(found, ("article",)) == "Fish & chips\nOne bold word\nTwo\na\nb"
    assert pages.main_text(found, ("div.content",)) == pages.main_text(found, ("article",))
    assert pages.main_text(pages.blocks(""), ("article",)) == ""


def test_licence_notices_are_named_and_confirmed(words):
    plain = [" ".join(words[i : i + 1 + i % 12]) for i in range(400)]
    model = licences.fit(plain)
    text = "\n".join([" ".join(words[500:540]), "Released under the MIT License.", "Licensed under the Apache License, Version 9.1."])
    assert [(n[0], n[2]) for n in model.notices(text) if n[-1]] == [(1, "mit"), (2, "apache")]
    assert not model.notices("")


def test_precision_and_recall_of_unseen_notices(words):
    model = licences.fit([" ".join(words[i : i + 1 + i % 12]) for i in range(400)])
    notices = {
        "mit": ["Released under the MIT License.", "This project is licensed under the terms of the MIT license."],
        "apache": ["Licensed under the Apache License, Version 2.0.", "Apache 2.0, see the license file"],
        "gpl": ["This work is licensed under the GNU General Public License, version 3.", "GPLv3", "Licensed under GPL-2.0-or-later."],
        "cc": ["Licensed under CC BY-NC 4.0.", "CC0 1.0 Universal", "All photos are under a Creative Commons Attribution license."],
        "bsd": ["Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", "Released under the 3-clause BSD license"],
        "unknown": ["Boost Software License 1.0", "Licensed under the ISC License.", "Released under the zlib license."],
    }
    plain = ["Mit.", "This.", "By.", "mit mit mit", "He lost his fishing licence.", "The committee met on Monday.", "Is", " ".join(words[600:640])]
    made = [(text, family) for family, texts in notices.items() for text in texts]
    found = [(text, notice[2]) for text in [text for text, _ in made] + plain for notice in model.notices(text)]
    right = len(set(made) & set(found))
    assert right >= 0.9 * len(made) and right >= 0.9 * len(found)
    assert not {text for text, _ in found} & set(plain)


def test_licences_without_a_template_and_wrapped_notices_are_found(spark, words, monkeypatch):
    plain = [" ".join(words[i : i + 1 + i % 12]) for i in range(400)]
    monkeypatch.setattr(licences, "plain_paragraphs", lambda documents: plain)
    mozilla = (
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not"
        " distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the"
        " following conditions\nare met:"
    )
    prose = " ".join(words[500:540])
    texts = [f"{prose}.\n{mozilla}\n\n{prose}", f"{prose}\n\n{bsd}", "Licensed under the ISC License.", prose, f"{prose}\nReleased under the MIT License.\n{prose}"]
    monkeypatch.setattr(licences, "table", lambda *_: rows(spark, texts))
    found = {(r.doc_id, r.paragraph, r.notice, r.family, r.confirmed) for r in licences.document_licences(spark, "").collect()}
    assert {row for row in found if row[0] in (1, 3, 4)} == {(1, 2, bsd, "bsd", True), (4, 1, "Released under the MIT License.", "mit", True)}
    assert (0, 1, mozilla, "unknown") in {row[:4] for row in found}
    assert (2, 0, "Licensed under the ISC License.", "unknown") in {row[:4] for row in found}


def test_main_text_keeps_titles_leads_and_all_sections():
    long, longer = "Long text. " * 40, "Longer text. " * 80
    nested = f"<h1>Title</h1><p>Lead</p><section class=a><p>{long}</p><ul><li>One<li>Two</ul></section><section class=b><p>{longer}</p></section>"
    expected = ["Title", "Lead", long.strip(), "One", "Two", longer.strip()]
    menu = "<div><ul><li><a href=/>Home</a><li><a href=/a>About</a></ul></div>"
    for page in (f"<body>{menu}<article>{nested}</article>", f"<body>{menu}<div class=x>{nested}</div>"):
        found = pages.blocks(page)
        inner = (*pages.best_container(found), "section.b")
        for path in (pages.best_container(found), inner, ()):
            assert pages.main_text(found, path).split("\n") == expected
    teaser = pages.blocks(f"<body><div class=x>{nested}</div><article><p>Read on</p></article>")
    assert pages.main_text(teaser, ("body", "article")).split("\n")[:6] == expected


LONG = "Long text about fish. " * 30
ARTICLE = f"<h1>Title</h1><p>Lead</p><p>{LONG}</p><p>End</p>"


@pytest.mark.parametrize(
    "page",
    [
        f"<article><header class='entry-header'><h1>Title</h1></header><p>Lead</p><p>{LONG}</p><p>End</p></article>",
        f"<div class='content has-sidebar'>{ARTICLE}<div class=sidebar><p>no</div></div>",
        f"<div class='sidebar-content'>{ARTICLE}<div id=left-sidebar><p>no</div></div>",
        f"<form id=aspnetForm><div class=menu><a href=/>no</a></div><div>{ARTICLE}</div></form>",
        f"<article><h1>Title</h1><section class=related-work><p>Lead</p></section><p class=share-price>{LONG}</p><p>End</p></article>",
        f"<div id=page><h1>Title</h1><p>Lead</p><div class=text><p>{LONG}</p><p>End</p></div></div>",
        f"<div class=post>{ARTICLE}</div><div id=comments class=comments-area>{f'<article><p>{LONG}</article>' * 9}</div>",
        f"<main>{ARTICLE}</main><section class=related-posts>{f'<article><p>{LONG}</article>' * 9}</section><div class=ad>{LONG * 9}</div>",
        f"<article><h1>Title</h1><p>L<span class='token comment'>ea</span>d</p><p>{LONG}</p><p>End</p></article><form>no<input></form>",
    ],
)
def test_no_name_or_element_costs_an_article_its_text(page):
    found = pages.blocks(f"<html><body class='single comments'><header><h1>no</h1></header>{page}<footer>no</footer>")
    for path in ((), ("",), ("html", "body.comments.single", "div.page", "div.text"), ("html", "body.comments.single", "article")):
        assert pages.main_text(found, path).split("\n") == ["Title", "Lead", LONG.strip(), "End"]


def test_pages_of_a_host_agree_on_a_container(spark):
    whole = f"<body><div class=story><p>First</p><div class=more><p>{LONG}</p></div></div>"
    linked = f"<body><div class=story><p><a href=/>First</a></p><div class=more><p>{LONG}</p></div></div>"
    made = [("http://one.example/1", whole, "old"), ("http://one.example/2", whole, "old"), ("http://ONE.example/3", linked, "old")]
    made += [("http://two.example/", None, "old"), (None, "", "old"), (None, "<p>Text", None), ("http://one.example/4", "<nav>no</nav>", "")]
    frame = spark.createDataFrame(made, "url string, html string, site string")
    found = pages.extract(frame, "site")
    assert found.columns == frame.columns
    texts = Counter(row.site for row in found.collect())
    assert texts == {f"First\n{LONG.strip()}": 3, "": 3, "Text": 1}


@pytest.mark.parametrize("hubs", [1, 50])
def test_classes_meet_in_all_their_texts(spark, words, monkeypatch, hubs):
    def signed_alike(texts):
        return F.struct(F.unhex(F.md5(texts)).alias("words"), F.array(F.lit(1).cast("long")).alias("bands"))

    # Each text of the chain a-c-d-f-e-b is similar to the next one only; g shares a passage with them.
    text, chain = words[:200], {}
    for at, name in enumerate("acdfeb"):
        chain[name] = " ".join(text)
        text = [*text[: 30 * at + 10], *words[1000 + 3 * at : 1003 + 3 * at], *text[30 * at + 13 :]]
    texts = [chain[name] for name in "abcdef"] + [" ".join(words[100:200] + words[2000:2100])]
    monkeypatch.setattr(near_duplicates, "signed", signed_alike)
    monkeypatch.setattr(near_duplicates, "HUBS", hubs)
    found = {row.doc_id: row.class_id for row in near_duplicates.duplicate_classes(rows(spark, texts)).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 5: 0, 6: 6}


def test_classes_equal_those_of_all_pairs(spark, words, monkeypatch):
    random = np.random.default_rng(12)
    passage, texts = words[:60], []
    for original in range(8):
        start = words[200 * original + 100 : 200 * original + 220]
        for edits in range(12):
            copy = passage + start
            for at in random.integers(0, len(copy), edits):
                copy[at] = words[random.integers(0, 3000)]
            texts.append(" ".join(copy))
    monkeypatch.setattr(near_duplicates, "HUBS", 2)
    grams = [{tuple(text.split()[i : i + 5]) for i in range(176)} for text in texts]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(grams[i] & grams[j]) >= 0.8 * len(grams[i] | grams[j]):
                label = [label[j] if one == label[i] else one for one in label]
    found = {row.doc_id: row.class_id for row in near_duplicates.duplicate_classes(rows(spark, texts)).collect()}
    first = {one: label.index(one) for one in set(label)}
    assert [found[i] for i in range(len(texts))] == [first[one] for one in label]
    assert 8 < len(first) < len(texts)


def test_clean_short_texts_keep_their_language(spark):
    usual = ["the cat sat with the other that thing was there", "this is what they thought with those others"]
    texts = [f"{usual[i % 2]} {usual[i // 2 % 2]}" for i in range(20)] + ["zygotic quixotry", "what was there", "the cat"]
    model = language_id.fit(rows(spark, texts))
    assert not any(model.nearest(text)[2] for text in ["they sat", "quick cat", "was this there", *texts])
    few = language_id.fit(rows(spark, ["the cat sat with the other that thing was there", "this is what they thought with those"]))
    assert not few.nearest("they sat")[2]


def test_large_components_have_exact_products(spark):
    vectors = [[5000.0, 1.0], [-6000.5, 2.0], [0.5, 3.0], [7000.0, -1.0]]
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    whole = np.floor(np.array(vectors) * 256).astype(int)
    got = [(r.vec_id, r.score) for r in bit_sliced.top_products(frame, frame.where("vec_id = 0"), 3).orderBy("rank").collect()]
    assert got == sorted(((i, int(whole[i] @ whole[0])) for i in (1, 2, 3)), key=lambda pair: -pair[1])


def test_small_lists_still_give_all_neighbours(spark, monkeypatch):
    monkeypatch.setattr(adaptive_scan, "LIST_ROWS", 5)
    monkeypatch.setattr(adaptive_scan, "lists_to_probe", lambda *_: 1)
    vectors = np.repeat(np.eye(20), 5, axis=0) + np.random.default_rng(3).normal(scale=0.01, size=(100, 20))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = adaptive_scan.nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), 12)
    assert {row["count"] for row in found.groupBy("query_id").count().collect()} == {12}


def test_words_beyond_ascii_are_told_apart():
    assert len(word_hashes("我们今天去学校。他们　也去")[0]) == 11
    assert len(word_hashes("ไปไหน")[0]) == 5
    assert (word_hashes("«Été» – déjà…")[0] == word_hashes("été déjà")[0]).all()
    one = "".join(chr(0x4E00 + i * 7) for i in range(300))
    made = [near_duplicates.word_runs.func(pa.array([text]))[0].as_py() for text in (one, one[:150] + "新" + one[151:], one[150:])]
    runs = [np.frombuffer(found, np.uint64) for found in made]
    assert near_duplicates.alike(runs[0], runs[1]) and not near_duplicates.alike(runs[0], runs[2])
