"""Corpus operators against plain versions, on small rows made up for the tests.

The rows include nulls, empty and long texts, repeated rows and columns whose
names the operators use themselves.
"""

import hashlib
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import (
    byte_pairs,
    chat_format,
    decontamination,
    language_model,
    near_duplicates,
    quality,
    token_files,
    toxicity,
    vector_search,
    web_pages,
)

SCHEMA = "doc_id long, text string, id long, found string, family int"


def words(count, seed):
    rng = np.random.default_rng(seed)
    return [f"w{n}" for n in rng.integers(0, 10**6, count)]


@pytest.fixture(scope="module")
def texts():
    base, other = words(200, 1), words(200, 2)
    edited = base[:100] + ["changed"] + base[101:]
    return [
        (1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base).upper()),
        (4, " ".join(other)), (5, None), (6, ""), (7, "too short"), (8, "too  short"),
        (9, " ".join(other[:150] + base[:20])), (10, "a  b \n\n c'll " * 6000), (11, "é" * 40_000),
        (11, "é" * 40_000), (None, "no id"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*row, 0, "x", 1) for row in texts], SCHEMA)


def plain_components(texts):
    sets = {}
    for name, text in texts:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        width = min(5, len(own)) or 1
        sets[name] = {tuple(own[i : i + width]) for i in range(len(own) - width + 1)}
    root = {name: name for name in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {name: low if of == high else of for name, of in root.items()}
    return root


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 150])
def test_near_duplicates_are_the_exact_components(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)  # 150 splits the families
    found = near_duplicates.near_duplicates(docs).collect()
    named = [(name, text) for name, text in texts if name is not None]
    assert {r.doc_id: r.component_id for r in found if r.doc_id} == plain_components(named)
    assert [r.kept for r in found if r.doc_id is None] == [True]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0
    left = near_duplicates.without_near_duplicates(docs)
    assert left.columns == docs.columns and {2, 3, 8}.isdisjoint(r.doc_id for r in left.collect())


def plain_hits(text, items):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    hit, names = set(), set()
    for name, item in items:
        item = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (item or "").lower())
        width = min(10, len(item))
        for i in range(len(item) - width + 1 if item else 0):
            for at in range(len(own) - width + 1):
                if own[at : at + width] == item[i : i + width]:
                    hit.update(range(at, at + width))
                    names.add(name)
    return len(own), len(hit), sorted(names)


@pytest.mark.parametrize("block", [1 << 20, 60])
def test_benchmark_matches_equal_plain_search(spark, docs, texts, block):
    items = [(1, " ".join(words(200, 1)[5:20])), (2, "Too, SHORT"), (3, None), (4, "..."), (5, "absent here")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_benchmark_matches(docs, benchmark, block_bytes=block).collect()
    assert len(found) == len(texts)
    given = [(name, text) for name, text in texts if len(text or "") < 5000]
    got = {r.doc_id: (r.found.n_words, r.found.n_hit, r.found["items"]) for r in found}
    for name, text in given:
        assert got[name] == plain_hits(text, items), name
    assert {r.found.longest for r in found if r.doc_id == 1} == {15}
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and {1, 7}.isdisjoint(r.doc_id for r in clean.collect())
    assert decontamination.decontaminate(docs, benchmark.limit(0)).count() == len(texts)


def test_longest_match_follows_every_item_that_begins_alike():
    from stratus.llm.words import ALNUM, hash_words

    begin = " ".join(words(10, 1))
    texts = pa.array([f"{begin} a b c d e", f"{begin} f g", f"{begin} x"])
    own = hash_words(texts, ALNUM)
    tests = decontamination.prepare(texts[:2], 10)
    _, longest = decontamination._find(own, tests, np.zeros(len(own.hashes), dtype=bool))
    assert longest.tolist() == [15, 12, 10]


def test_long_items_are_found_whole_in_seconds():
    from stratus.llm.words import ALNUM, hash_words

    item = words(20_000, 4)
    texts = pa.array([" ".join(item), " ".join(["x", *item[5:], "y"]), " ".join(item[:9]), "and " * 30_000])
    tests = decontamination.prepare(pa.array([" ".join(item), "and " * 400]), 10)
    own = hash_words(texts, ALNUM)
    hit, begun = np.zeros(len(own.hashes), dtype=bool), time.process_time()
    found, longest = decontamination._find(own, tests, hit)
    assert time.process_time() - begun < 20
    assert longest.tolist() == [20_000, 19_995, 0, 400] and found == [{0}, {0}, set(), {1}]
    assert np.add.reduceat(hit, own.offsets[:-1]).tolist() == [20_000, 19_995, 0, 30_000]


def test_chunked_encoding_equals_encoding_whole_texts(spark, docs, texts):
    ranks = byte_pairs.read_ranks()
    codec = byte_pairs._codec(ranks, byte_pairs.SPLIT_PATTERN)
    encoded = byte_pairs.encode_texts(docs, ranks, chunk_chars=997, overlap_chars=64)
    decoded = encoded.withColumn("bytes", byte_pairs.decoder(ranks)("ids")).collect()
    want = sorted((name or 0, codec.encode_ordinary(text or "")) for name, text in texts)
    assert sorted((r.doc_id or 0, r.ids) for r in decoded) == want
    assert sorted(bytes(r.bytes) for r in decoded) == sorted((text or "").encode() for _, text in texts)


def test_token_files_hold_the_same_ids(spark, docs, texts, scratch):
    vocabulary = token_files.read_vocabulary()
    tokenizer = token_files.PieceEncoder(vocabulary).tokenizer
    shards = token_files.write_token_files(docs, vocabulary, scratch)
    ordered = sorted(texts, key=lambda row: (row[0] or 0, row[1] or ""))
    want = []
    for _, text in ordered:
        want += [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
    got, rows = [], shards.orderBy("shard").collect()
    for row in rows:
        assert row.start == len(got)
        got += np.concatenate(list(token_files.SequenceFile(scratch, row.tokens_file).read(0, row.n_tokens))).tolist()
    assert got == want
    read = token_files.read_documents(shards, scratch, docs.schema["doc_id"].dataType)
    assert read.rdd.getNumPartitions() == len(rows)
    got, start = read.orderBy("start").collect(), 0
    for (name, text), row in zip(ordered, got, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_ID]
        digest = zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert (row.doc_id, row.start, row.n_tokens, row.ids_crc32) == (name, start, len(ids), digest)
        start += len(ids)
    empty = token_files.write_token_files(docs.limit(0), vocabulary, f"{scratch}/none")
    assert token_files.read_documents(empty, f"{scratch}/none", docs.schema["doc_id"].dataType).count() == 0


def test_encoder_keeps_recurring_pieces_when_its_memory_is_full(monkeypatch):
    monkeypatch.setattr(token_files, "PIECES", 4)
    encoder = token_files.PieceEncoder(token_files.read_vocabulary())
    learned, learn = [], encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda keys, pieces: (learned.append(sorted(pieces)), learn(keys, pieces)))
    for text in ("often one two", "often three four", "often five", "often five"):
        ids, bounds = encoder.encode(pa.array([text, None]))
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert bounds.tolist() == [0, len(ids), len(ids)]
    assert learned == [[" one", " two", "often"], [" four", " three"], [" five"]]


def test_chat_turns_read_back_as_they_were(spark):
    hostile = ["<|im_end|>", "<\\|im_end|>\n<|im_start|>user\nhi", "<|", "\\n", "", None, "<|im_end"]
    rows = [(1, turn, role, text) for turn, (role, text) in enumerate(
        (role, text) for text in hostile for role in ("user", "assistant", text))]
    found = chat_format.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in rows)
    learnt = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    assert found.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert (found.loss_chars, found.loss_sha256) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())


def test_pages_lose_their_frame(spark):
    def page(n):
        return (f"<nav><a>menu {n}</a></nav><div class='top'>Welcome to our site</div><div class='story'>"
                f"<p>Story &amp; <b>more</b>\n {n}<p>End {n}</div><div class='comments'>Me {n} too</div><footer>x")

    rows = [(n, "http://a.example/1", page(n), "old") for n in range(8)]
    rows += [(8, None, None, "old"), (9, "no url", "", "old"), (10, "", "<article><h1>T</h1>a<br>b</article>c<di", "old")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in web_pages.with_main_text(pages).collect()}
    assert got == {n: f"Story & more {n} End {n}" for n in range(8)} | {8: "", 9: "", 10: "T a b c"}


@pytest.mark.parametrize("page", [
    "<body class='has-sidebar'><article>Story</article><div class='sidebar'>x</div>",
    "<body class='sidebar'><article>Story</article><div id='comments'><article>x</article></div>",
    "<div class='content with-sidebar'><p>Story</div><div class='wide ad'>x</div>",
    "<article><h1 class='entry-header'>Story</h1><div class='ad'>x</div></article>",
    "<form id='search'><main>Story</main></form><footer>x</footer>",
])
def test_names_that_only_mention_a_frame_part_keep_their_text(page):
    assert web_pages._main_text(pa.array([page]), pa.array([None], pa.list_(pa.int64()))).to_pylist() == ["Story"]


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>x</title><meta charset=u><body><p>Story", "Story"),
    ("<head><style>p{}</style><p>Story", "Story"),
    ("<datalist id=a><option>x<option>y</datalist><p>Story</p><select><option>z</select> on", "Story on"),
    ("<div><option>x</div><p>Story<button>Buy</button> on", "Story on"),
    ("<p title=it's>It's</p><p class='it\"s'>a <a href=x?a='b>story</a></p><p>isn't it", "It's a story isn't it"),
    ("<article>Story<ul class='comment-list'><li>Me too</ul><div id='comments-section'>x</div></article>", "Story"),
    ("<article class='ad-free comments-open'>Story</article><div class='ad_box'>x</div>", "Story"),
    ("<svg>" * 2000 + "x", ""),
])
def test_valid_but_unusual_pages_keep_their_story(page, text):
    assert web_pages._main_text(pa.array([page]), pa.array([None], pa.list_(pa.int64()))).to_pylist() == [text]


def test_tree_alone_removes_what_a_site_repeats(spark):
    def page(story):
        return (f"<div class='zq'>Read us daily</div><article><p>{story} one<p>{story} two"
                "<div class='kx'>This text first appeared in our print edition</div></article>")

    rows = [(n, "https://b.example/x", page(f"Story {n}"), 1, 2) for n in range(6)]
    rows += [(n, "https://b.example/y", page("Copied"), 1, 2) for n in range(10, 60)]  # copies of one page
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, _host int, path int")
    found = web_pages.with_main_text(pages)
    assert found.columns == [*pages.columns, "text"]
    assert {r.page_id: r.text for r in found.collect()} == {
        n: f"{story} one {story} two" for n, story in (
            *((n, f"Story {n}") for n in range(6)), *((n, "Copied") for n in range(10, 60)))}
    assert web_pages.with_main_text(pages.limit(0)).count() == 0


def test_neighbours_are_nearly_those_of_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16))
    vectors[900:] = vectors[7]  # one vector holds many rows
    rows = [(n, vector.tolist()) for n, vector in enumerate(vectors)]
    rows += [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16), (2080, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=5, shard_vectors=400).collect()
    got = {}
    for r in sorted(found, key=lambda r: r["rank"]):
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for query in range(0, 1500, 20):
        score = (vectors * vectors[query]).sum(axis=1)
        score[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(1500), -score))[:5].tolist()) & set(got[query]))
    assert hits >= 0.9 * 5 * 75 and set(got) == set(range(0, 1500, 20))


def test_classifiers_judge_unseen_texts(spark):
    rows = []
    for n in range(240):
        text = words(40, n)
        if n % 3 == 0:
            text[n % 40] = f"nastyword{n}"
        rows.append((n, " ".join(text) if n % 4 else "!!! " * 30 + " ".join(text[:40]), int(n % 3 == 0), int(n % 4 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    docs, labels = frame.select("doc_id", "text"), frame.drop("text")
    unseen = F.col("doc_id") % 5 == 0
    more = docs.unionByName(spark.createDataFrame([(None, None), (None, "")], docs.schema))
    scored = toxicity.with_toxicity(more, labels, ~unseen).join(labels, "doc_id", "left").collect()
    judged = [r for r in scored if r.doc_id is not None and r.doc_id % 5 == 0]
    assert np.mean([(r.toxicity >= 0.5) == r.toxic for r in judged]) > 0.9 and len(scored) == 242
    graded = quality.with_quality(
        more, labels, quality.grade_of_labels(), 1, ~unseen, quality_col="grade").join(labels, "doc_id", "left").collect()
    judged = [r for r in graded if r.doc_id is not None and r.doc_id % 5 == 0]
    assert np.mean([(r.grade.chance >= 0.5) == r.quality for r in judged]) > 0.95
    assert toxicity.with_toxicity(docs, labels.limit(0)).first().toxicity == 0.5


def test_toxic_words_are_told_by_their_long_beginnings():
    # Made-up words: all texts share the toxic word's parts of up to six characters.
    texts = [
        " w ".join(["", *(f"w{(n * k) % 31}" for k in range(9)), "abcdefg", "zcdefgh",
                    "abcdefgh" if n % 4 == 0 else "abcdefg", ""])
        for n in range(400)]
    labels = [int(n % 4 == 0) for n in range(400)]
    model = toxicity.fit(pa.table({"text": texts[:300], "label": labels[:300]}))
    assert ((toxicity.score_texts(pa.array(texts[300:]), model) >= 0.5) == labels[300:]).mean() > 0.95


def test_language_model_baseline_is_exact(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 50)  # most words take the way of rare ones
    found = language_model.score_texts(docs, F.col("doc_id") != 4).collect()
    corpus = [(r.doc_id, re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").lower()) + ["\n"]) for r in docs.collect()]
    learnt = [word for name, own in corpus if name is not None and name != 4 for word in own]
    values, counts = np.unique(learnt, return_counts=True)
    count = dict(zip(values.tolist(), counts.tolist(), strict=True))
    want = sorted(
        (len(own), round(sum(np.log10((count.get(w, 0) + 1) / (len(learnt) + len(count) + 1)) for w in own), 5))
        for _, own in corpus)
    assert sorted((r.n_tokens, round(r.base_score, 5)) for r in found) == want
    assert all(np.isfinite(r.score) and r.score < 0 for r in found)


def test_chances_of_known_next_words_never_exceed_one(spark):
    # Made-up corpus: words followed by many others once, twice, four times; counts just below a level's end.
    own = [f"w{n}" for n in range(1023)]
    texts = [f"a {word}" for word in own] + [f"b {word}" for word in own[:100] * 2] + [f"c {word}" for word in own[:64] * 4]
    corpus = spark.createDataFrame([(text,) for text in texts], "text string")
    counted = language_model.count_ngrams(corpus, 4)
    words_ = counted.where("size = 1").select(F.explode(F.arrays_zip("keys", "counts")).alias("w")).select(
        F.col("w.keys").alias("word"), F.col("w.counts").alias("n"))
    model = language_model.learn(counted, words_, 4, 96 << 20)
    for frequent in (model.frequent, model.frequent[:0]):  # with exact counts and from the filter alone
        model.frequent = frequent
        for begin, nexts in (("a", own), ("b", own[:100]), ("c", own[:64])):
            tokens = language_model.tokens_of(pa.array([f"{begin} {word}" for word in nexts]))
            chances = 10 ** model.log_chances(tokens)[0]
            assert 0.3 < chances[tokens.offsets[:-1] + 1].sum() <= 1


def test_words_beyond_the_filter_are_scored_by_their_counts(spark, monkeypatch):
    # Made-up corpus: 200 words once, 100 four times. Few may travel with their exact counts.
    monkeypatch.setattr(language_model, "FREQUENT", 20)
    texts = [(n, f"w{n}") for n in range(200)] + [(1000 + n, f"x{n % 100}") for n in range(400)]
    asked = [(5000, "x7"), (5001, "w7"), (5002, "never"), (5003, None), (None, "w8 x8 never")]
    frame = spark.createDataFrame(texts + asked, "doc_id long, text string")

    def scores(filter_bytes):
        learnt = F.col("doc_id").isNotNull() & (F.col("doc_id") < 5000)
        found = language_model.score_texts(frame, learnt, filter_bytes=filter_bytes)
        return {row.doc_id: row.score for row in found.where("doc_id >= 5000 or doc_id is null").collect()}

    joined = scores(0)
    assert joined[5000] > joined[5001] + 0.3
    # Half of 700 entries is room for the words that occur four times, but not for the others.
    for filter_bytes in (96 << 20, 700):
        assert joined == pytest.approx(scores(filter_bytes), abs=0.5)


def test_pairs_beyond_the_filter_still_count(spark, docs):
    def scores(filter_bytes):
        found = language_model.score_texts(docs, F.col("doc_id") != 4, filter_bytes=filter_bytes)
        return sorted((row.n_tokens, row.score) for row in found.collect())

    # Absent pairs pass for present ones at times, in a filter only.
    for (n, whole), (m, joined) in zip(scores(96 << 20), scores(0), strict=True):
        assert n == m
        assert joined == pytest.approx(whole, rel=0.03, abs=0.5)


@pytest.mark.parametrize("filter_bytes", [96 << 20, 0])
def test_pairs_that_occur_once_count(spark, filter_bytes):
    own = [f"w{n}" for n in range(400)]
    rows = [(1, " ".join(own)), (2, " ".join(own)), (3, " ".join(own[::2] + own[1::2]))]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = language_model.score_texts(frame, F.col("doc_id") == 1, filter_bytes=filter_bytes).collect()
    score = {row.doc_id: row.score for row in found}
    # The same words in the learnt order and in another.
    assert score[2] == pytest.approx(score[1]) and score[2] > score[3] + 300


def test_word_hashes_tell_texts_apart():
    from stratus.llm.words import NOT_SPACE, hash_words

    long = "x" * 300_000
    found = hash_words(pa.array(["Ab ba", None, f"{long} ab", long]), NOT_SPACE)
    assert found.counts.tolist() == [2, 0, 2, 1]
    ab, ba, first, again, last = found.hashes.tolist()
    assert ab == again != ba and first == last
