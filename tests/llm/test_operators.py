"""The operators on small tables: brute-force comparisons, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import os
import re
import zlib
from hashlib import sha256
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from contextlens.llm.encoding import Vocabulary
from contextlens.llm import fingerprints, jaccard, language, mixing, neighbours, packing, pages, quality, repeats, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string, taken string, length string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, texts, ids=None):
    """Documents with the given texts; the last three columns clash with names that operators add."""
    rows = [
        (i, t, "en" if n % 2 else "de", f"s{n % 3}" if n % 7 else None, len(t or ""), "x", "x", "x")
        for n, (i, t) in enumerate(zip(ids or range(len(texts)), texts, strict=True))
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)]
    base = [" ".join(random.choice(words, random.integers(8, 60))) for _ in range(30)]
    near = [t.rsplit(" ", 1)[0] + " changed" for t in base[:10]]
    odd = ["", None, "   \n\t", "two words", "TWO words", "a" * 300, "é" * 120, "é " * 40]
    return base + near + base[:5] + odd + ["\n".join(base[:3]) + " end"]


def test_repeats_match_brute_force(spark, texts):
    ids = [None, None, *(n // 2 for n in range(len(texts) - 2))]
    rows = [((1 << 63) - 1 if i is None else i, (t or "").encode()) for i, t in zip(ids, texts, strict=True)]
    first = {}
    for i, text in rows:
        for at in range(len(text) - 19):
            first[text[at : at + 20]] = min(i, first.get(text[at : at + 20], i))
    want = []
    for i, text in rows:
        gone = [any(first[text[a : a + 20]] < i for a in range(max(0, k - 19), min(k, len(text) - 20) + 1)) for k in range(len(text))]
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        want.append((i, len(text), sum(gone), spans, bytes(c for c, g in zip(text, gone, strict=True) if not g)))
    for block_bytes in (500, 1 << 20):
        cut = repeats.without_repeats(documents(spark, texts, ids), 20, (8, 14, 20), block_bytes=block_bytes)
        got = [((1 << 63) - 1 if r.doc_id is None else r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in cut.collect()]
        assert sorted(got) == sorted(want)


def family(size, seed):
    """Copies of one text, each with some words replaced: many link only through others, some with nothing."""
    random = np.random.default_rng(seed)
    origin, copies = [f"o{i}" for i in range(150)], []
    for n in range(size):
        words = list(origin)
        for at in random.integers(0, 150, random.integers(1, 5)):
            words[at] = f"edit{n}x{at}" if n % 3 else f"edit{at}"
        copies.append(" ".join(words[random.integers(0, 4) :]))
    return copies


def components(texts):
    """For each text its number of shingles and the first text that links reach, by comparing all pairs."""
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    return {(i, len(sets[i]), group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("near_copies", [0, 150])
def test_near_duplicates_match_brute_force(spark, texts, near_copies):
    texts = texts + family(near_copies, 6)
    want = components(texts)
    found = jaccard.near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == want
    kept = jaccard.one_of_each_group(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {first for _, _, first in want}


def test_near_duplicates_unlike_their_group_leader(spark, monkeypatch):
    # With equal counts only the hashes order the shingles, so unlike sets often have the same first ones.
    monkeypatch.setattr(jaccard, "shingle_counts", lambda docs: np.zeros(jaccard.CELLS))
    random, texts = np.random.default_rng(8), []
    for n in range(300):
        words = [f"f{n}w{i}" for i in range(random.integers(13, 21))]
        for copy in range(3):
            at = random.choice([0, 1, len(words) - 2, len(words) - 1])
            texts.append(" ".join([*words[:at], f"f{n}c{copy}", *words[at + 1 :]]))
    found = jaccard.near_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == components(texts)


def test_packing_keeps_every_token(spark, texts):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    more = [*texts, "It's  two   blanks\n\n and 123 numbers, isn't it?", " ".join(t for t in texts if t)]
    more += [" " * 300_000, "\n" * 300_000, "one <|endoftext|> two", "".join(f"a{chr(c)}1 {chr(c)}" for c in range(0x2100)), "\u0558\u0559 漢字"]
    rows = packing.pack_documents(documents(spark, more), Vocabulary.read(os.path.join(folder, "byte_bpe_50k.json")), 64).toPandas()
    for i, text in enumerate(more):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = rows[rows.doc_id == i].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == 64).all()
        assert [zlib.crc32(ids[s : s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)] == own.ids_crc32.tolist()
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 64
    assert rows.sequence_id.nunique() <= 1.05 * rows.length.sum() / 64 + 1


def test_mixing_reaches_targets(spark, texts):
    docs = documents(spark, texts * 3)
    rows = mixing.mix_sources(docs, block=4).toPandas()
    assert rows["size"].tolist() and (rows.taken <= 3 * rows["size"]).all()
    by_source = rows.groupby(rows.source.fillna("-")).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source.taken - by_source.target) <= 8).all() and (by_source.target <= 3 * by_source.source_size + 1e-6).all()
    mixed = mixing.mixed_documents(docs, block=4)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.regexp_count("text", F.lit(WORD.pattern)))).first()[0] == rows.taken.sum()


def test_fingerprints_estimate_likeness(spark, texts):
    rows = {r.doc_id: r for r in fingerprints.document_fingerprints(documents(spark, texts)).collect()}
    assert len(rows) == len(texts) and rows[0].fingerprint == rows[40].fingerprint != rows[1].fingerprint
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows.values())
    for i, text in enumerate(texts):  # the last third gives way to the beginning of the next text, from the greatest id down
        text, other = text or "", texts[i - 1] or ""
        edited = text[: len(text) - len(text) // 3] + other[: len(text) // 3]
        assert rows[i].edited_sha256 == sha256(edited.encode()).hexdigest() and rows[i].n_chars == len(text)


def test_neighbours_find_nearly_all(spark):
    vectors = np.random.default_rng(2).standard_normal((600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(600, None), (601, [0.0] * 16), (602, [float("nan")] * 16), (603, [])]
    usable = neighbours.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).cache()
    found = neighbours.nearest(usable, usable.where("vec_id % 20 = 0"), k=5, leaf=64).toPandas()
    scores = vectors[::20] @ vectors.T
    scores[np.arange(30), np.arange(0, 600, 20)] = -np.inf
    want = {(q * 20, int(v)) for q, row in enumerate(scores) for v in np.argsort(-row)[:5]}
    assert len(found) == 150 and len(want & set(zip(found.query_id, found.vec_id, strict=True))) >= 0.9 * 150


def test_nearest_vectors_with_copies_and_odd_rows(spark):
    random = np.random.default_rng(4)
    vectors = random.standard_normal((300, 6))
    vectors[100:200] = vectors[100]  # a third of all rows are one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, []), (1002, [0.0] * 6), (1003, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (1004, [float("nan")] * 6), (None, [1.0] * 6), (7, rows[7][1])]
    usable = neighbours.usable(spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>"))
    found = neighbours.nearest(usable, usable.where("vec_id % 20 = 0"), k=5, leaf=512).toPandas()
    want = []
    for query in range(0, 300, 20):
        scores = (vectors * vectors[query]).sum(axis=1)
        near = [i for i in np.argsort(-scores, kind="stable") if i != query][:5]
        want += [(query, rank, i, scores[i]) for rank, i in enumerate(near, 1)]
    assert sorted(found.itertuples(index=False, name=None)) == want
    few = usable.where("vec_id < 3")
    assert neighbours.nearest(few, few).count() == 6
    assert neighbours.nearest(few.limit(0), few.limit(0)).columns == ["query_id", "rank", "vec_id", "score"]


def test_language_on_held_out_texts(spark):
    random = np.random.default_rng(1)
    words = {"en": "the house and water with this that have".split(), "de": "das haus und wasser mit dieser nicht haben".split()}
    rows = [(i, " ".join(random.choice(words[lang], 12)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    found = language.document_languages(spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", None)], "doc_id long, text string, lang string"))
    got = {r.doc_id: r.lang_pred for r in found.collect()}
    assert got.pop(900) == got.pop(901) == "und"
    assert got == {i: lang for i, _, lang in rows}


def test_language_does_not_depend_on_neighbouring_rows(spark):
    texts = [(i, t, "en" if i % 2 else "de") for i, t in enumerate(["a", "ab", "das", "the", "", None, "x y", "zz"] * 3)]
    model = language.train(spark.createDataFrame(texts, "doc_id long, text string, lang string"))
    scores = [{r.doc_id: r.score for r in language.predict(spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(1), model).collect()} for rows in (texts, texts[::-1])]
    assert scores[0] == scores[1]


def test_quality_of_held_out_texts(spark):
    good, bad = "A calm sentence about the old harbour, told plainly.", "BUY $$$ NOW >>> 777 *** CLICK ### 123"
    rows = [(i, "\n".join([good if i % 2 else bad] * (1 + i % 4)) + f" {i}", i % 2) for i in range(120)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, quality int")
    got = {r.doc_id: r.predicted for r in quality.document_quality(docs, labels).collect()}
    assert got == {i: y for i, _, y in rows} | {500: 0, 501: 0}


def test_lexicon_matches_misspelled_terms():
    lexicon = toxicity.Lexicon(["blorgface", "snark"], known={"spark"})
    assert lexicon.match("blorgface") and lexicon.match("blorgfce") and lexicon.match("snarg")
    assert not lexicon.match("spark") and not lexicon.match("harbour")


def test_toxicity_of_plain_misspelled_quoted_and_clean_texts(spark):
    # Made-up words stand for abuse; every labelled text has them in other company.
    random = np.random.default_rng(3)
    calm = "the harbour was quiet and boats lay there while people walked home along old walls".split()
    line = lambda *more: " ".join(random.permutation([*random.choice(calm, 12), *more]))
    rows = [(i, line("blorgface", "snarkling") if i % 4 == 0 else line(), int(i % 4 == 0)) for i in range(900)]
    asked = {2001: "you blorgface , go home", 2002: "you blorgfase , go home", 2003: "the quiet harbour", 2004: None, 2005: ""}
    docs = spark.createDataFrame([r[:2] for r in rows] + list(asked.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.document_toxicity(docs, labels).collect()}
    assert all(found[i].predicted == y for i, _, y in rows)
    assert found[2001].score >= found[2002].score > found[2003].score == found[2004].score == found[2005].score
    lexicon = toxicity.Lexicon(["blorgface"])
    far = " and more" * 40
    assert toxicity.hit_counts(f'he wrote "you{far} blorgface{far}" to her', lexicon) == (0, 0, 1)
    assert toxicity.hit_counts(f'a "long{far} quotation", blorgface, and "another" one', lexicon) == (1, 0, 0)
    assert toxicity.hit_counts('bl*rgface, blorg-face, an open " mark\nblorgface "', lexicon) == (1, 1, 0)


def test_page_text_leaves_out_menus(spark):
    page = "<html><body><nav><a>Home</a></nav><article><h1>Title {0}</h1><p>Text &amp; more  {0}</p></article><footer>Legal</footer></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)] + [(9, None, None)]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\nText & more {i}" for i in range(6)} | {9: ""}


def test_copies_of_a_page_do_not_make_its_text_template(spark):
    page = "<html><body><div>Menu</div><div class='post'><p>Story {0} of the harbour</p></div></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(max(i, 3))) for i in range(8)]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Story {max(i, 3)} of the harbour" for i in range(8)}


def test_deeply_nested_pages(spark):
    deep = ["<div>" * 10_000 + "Inside" + "</div>" * 10_000 + "<p>After</p>", "<section><b>" * 10_000 + "Open", "<p>x</div>" * 10_000]
    rows = [(i, f"http://{i}.example/", html) for i, html in enumerate(deep)]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "Inside\nAfter", 1: "Open", 2: "\n".join(["x"] * 10_000)}


STORY = "<h1>Title {0}</h1><p>Story {0} about the old harbour and its many boats.</p><p>It goes on {0} for another line.</p>"


@pytest.mark.parametrize(
    "body",
    [
        "<div class='post'>" + STORY + "</div><section class='comments'><article>Reader {0} says hello</article></section>",
        "<article>" + STORY + "<div>Read our terms</div><p>All rights reserved</p></article>",
        "<form><div class='menu'>Menu {0}</div><div>" + STORY + "</div></form>",
        "<div class='site has-sidebar'><div class='sidebar'>Latest {0}</div><div>" + STORY + "</div></div>",
        "<div>" + STORY.replace("<h1>", "<header class='entry-header'><h1>").replace("</h1>", "</h1></header>") + "</div>",
        "<article>" + STORY.replace("<h1>", "<div class='entry-header'><h1>").replace("</h1>", "</h1></div>") + "</article>",
    ],
    ids=["comments-in-articles", "constant-notices", "whole-page-form", "has-sidebar", "entry-header", "entry-header-in-article"],
)
def test_page_text_follows_varying_slots(spark, body):
    page = "<html><body><header><h1>The Site</h1></header>" + body + "<div>Imprint</div></body></html>"
    rows = [(i, f"http://a.example/{i}", page.format(i)) for i in range(6)]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    story = "Title {0}\nStory {0} about the old harbour and its many boats.\nIt goes on {0} for another line."
    assert found == {i: story.format(i) for i in range(6)}


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert repeats.without_repeats(docs).count() == jaccard.near_duplicates(docs).count() == mixing.mix_sources(docs).count() == 0
    assert language.document_languages(docs).count() == fingerprints.document_fingerprints(docs).count() == 0
    assert quality.document_quality(docs, labels).count() == toxicity.document_toxicity(docs, labels).count() == 0
    assert packing.pack_documents(docs, Vocabulary({bytes([b]): b for b in range(256)}, {})).count() == 0


def test_pipeline_keeps_columns(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes and 0 < kept.count()
    assert corpus_pipeline.run(spark, folder).where("length > 2048").isEmpty()
