"""Whole symbols, frequent sets, collocates, trends and samples against SQL or brute force. All posts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations
from math import prod

import pytest
from pyspark.sql import functions as F
from contextlens.functions.tokens import whole_symbol_pattern
from contextlens.plans import samples, symbol_sets, whole_symbols
from contextlens.sources.lexicon import lexicon_from_pairs, symbol_set
from contextlens.sources.posts import POST_SCHEMA
from tests.conftest import HEARTS, LAUGH, PISTOL, SMILE, data_dir, post_row


def posts(spark, texts):
    return spark.createDataFrame([post_row(id=k, text=text) for k, text in enumerate(texts)], POST_SCHEMA)


FLAG, HALF_FLAG, FAMILY, SKIN, KEYCAP = "\U0001f1e9\U0001f1ea", "\U0001f1e9", "\U0001f468‍\U0001f469‍\U0001f467", "\U0001f44d\U0001f3fd", "1️⃣"
WHOLE = [FLAG, FAMILY, SKIN, KEYCAP, "\U0001f468", "\U0001f44d", SMILE, "❤", "❤️", "#️⃣"]
TOKENS = {
    f"{FLAG}{FLAG} {HALF_FLAG}x": [FLAG, FLAG, HALF_FLAG, "x"],
    f"word{KEYCAP} {KEYCAP} #tag #️⃣": ["word1", "️", "⃣", KEYCAP, "#tag", "#️⃣"],
    f"{FAMILY}\U0001f468‍ {SKIN}yes": [FAMILY, "\U0001f468", "‍", SKIN, "yes"],
    "❤️❤ 'tis @me 12 rock'n'roll -": ["❤️", "❤", "'tis", "@me", "12", "rock'n'roll", "-"],
    SMILE * 3: [SMILE] * 3,
    "": [],
}


def test_whole_symbol_search(spark):
    lexicon = lexicon_from_pairs(spark, [(s, f":{k}:") for k, s in enumerate(WHOLE)])
    table = posts(spark, [*TOKENS, None, SMILE * 3])
    found = table.select("text", whole_symbols.whole_tokens("text", lexicon).alias("tokens")).where("text is not null").collect()
    assert {r["text"]: r["tokens"] for r in found} == TOKENS
    hits, holding, sides = Counter(), Counter(), {"before": defaultdict(Counter), "after": defaultdict(Counter)}
    for tokens in [*TOKENS.values(), [SMILE] * 3]:
        holding.update(set(tokens) & set(WHOLE))
        for k, token in enumerate(tokens):
            if token in WHOLE:
                hits[token] += 1
                for side, beside in (("before", tokens[k - 1 : k] if k else []), ("after", tokens[k + 1 : k + 2])):
                    sides[side][token].update(set(beside) & set(WHOLE))
    top = lambda counts: min(counts, key=lambda s: (-counts[s], s), default=None)
    want = {(s, hits[s], holding[s], *(sides[side][s].total() for side in sides), *(top(sides[side][s]) for side in sides)) for s in hits}
    assert set(map(tuple, whole_symbols.symbol_contexts(table, lexicon).collect())) == want


def test_texts_are_split_into_whole_symbols_once(spark, fixture_lexicon, capsys):
    whole_symbols.symbol_contexts(posts(spark, [SMILE]), fixture_lexicon).explain("simple")
    assert capsys.readouterr().out.count("Generate explode") == 1


def test_whole_symbols_without_a_lexicon(spark):
    lexicon = lexicon_from_pairs(spark, [(SMILE, ":s:")]).limit(0)
    assert whole_symbols.symbol_contexts(posts(spark, [SMILE]), lexicon).count() == 0
    table = posts(spark, ["abc bab 'ab"]).select(F.regexp_extract_all("text", F.lit(whole_symbol_pattern(["ab", "a", "'"])), 0))
    assert table.first()[0] == ["ab", "c", "bab", "'", "ab"]


@pytest.mark.parametrize("rows", [600, 601])
def test_frequent_sets_match_brute_force(spark, rows):
    pick = random.Random(rows)
    signs = [chr(0x1F400 + k) for k in range(9)]
    texts = ["".join(pick.choices(signs, k=pick.randint(0, 5))) + " and words" for _ in range(rows - 40)] + ["".join(signs[:6])] * 38 + [None, ""]
    symbols = symbol_set(lexicon_from_pairs(spark, [(s, ":x:") for s in [*signs, PISTOL]]))
    sets = [frozenset(text or "") & set(signs) for text in texts]
    counts = Counter(c for own in sets for size in range(1, len(own) + 1) for c in combinations(sorted(own), size))
    want = {"".join(c): (len(c), n, n / rows / prod(counts[(s,)] / rows for s in c)) for c, n in counts.items() if len(c) > 1 and 200 * n >= rows}
    found = {r["symbols"]: (r["size"], r["posts"], r["lift"]) for r in symbol_sets.frequent_sets(posts(spark, texts), symbols).collect()}
    assert found.keys() == want.keys() and max(size for size, _, _ in found.values()) == 6
    assert all(found[s][:2] == want[s][:2] and found[s][2] == pytest.approx(want[s][2]) for s in want)


def test_frequent_sets_of_few_posts(spark, fixture_symbols):
    assert symbol_sets.frequent_sets(posts(spark, []), fixture_symbols).count() == 0
    assert symbol_sets.frequent_sets(posts(spark, ["no symbols", None]), fixture_symbols).count() == 0
    assert [tuple(r)[:3] for r in symbol_sets.frequent_sets(posts(spark, [SMILE + HEARTS, LAUGH]), fixture_symbols).collect()] == [(SMILE + HEARTS, 2, 1)]


def test_sample_does_not_depend_on_row_order(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.lit("en")).alias("lang"))
    draw = lambda table, seed=1: {(r["lang"], r["id"]) for r in samples.sample_per_group(table, "lang", "id", 40, seed).collect()}
    first = draw(rows)
    assert first == draw(rows.orderBy(F.desc("id")).repartition(5)) != draw(rows, 2)
    assert Counter(lang for lang, _ in first) == {"en": 40, None: 40}
    means = [sum(i for _, i in draw(rows, seed)) / 80 / 3000 for seed in range(6)]
    assert all(abs(mean - 0.5) < 4 / (12 * 80) ** 0.5 for mean in means)
    assert len(draw(rows.where("id < 30"))) == 30


def test_annotation_sample(spark):
    folder = data_dir("sf0.001")
    found = samples.annotation_sample(spark, folder, SMILE, 2).collect()
    assert len({r["id"] for r in found}) == len(found) and all(SMILE in r["text"] for r in found)
    assert not found or max(Counter(r["lang"] for r in found).values()) <= 2
