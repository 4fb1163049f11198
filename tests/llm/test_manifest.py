"""The dataset manifest against a tree that is built and proved on one list. All rows are made up for the test."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from contextlens.llm import manifest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, leaf string, at string, root string, size string"


def joined(parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, source, lang, n_chars, text):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return joined(values)


def root_and_proofs(nodes):
    """The root of a list of digests, and for each the sides of its siblings on the way up."""
    places, proofs = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, at in enumerate(places):
            first = at - at % 8
            proofs[k].append((nodes[first:at], nodes[at + 1 : first + 8]))
            places[k] = at // 8
        nodes = [joined(nodes[k : k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], proofs


def expected(rows, lower):
    trees = {}
    for doc_id, text, lang, source, n_chars in rows:
        changed = text and "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        own = leaf(doc_id, source, lang, n_chars, text)
        trees.setdefault(lang, []).append((doc_id is not None, doc_id or 0, own, leaf(doc_id, source, lang, n_chars, changed) if lower(doc_id) else own))
    names = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = []
    for name in names:
        trees[name].sort()
        subroots.append(root_and_proofs([n[2] for n in trees[name]])[0])
    root, above = root_and_proofs(subroots)
    found = []
    for name, subroot, further in zip(names, subroots, above, strict=True):
        _, proofs = root_and_proofs([n[2] for n in trees[name]])
        for (there, doc_id, own, other), proof in zip(trees[name], proofs, strict=True):
            path, folded = proof + further, other
            for left, right in path:
                folded = joined([*left, folded, *right])
            siblings = joined(s for left, right in path for s in left + right)
            found.append((doc_id if there else None, own, subroot, root, siblings, folded, folded == root))
    return sorted(found, key=str)


@pytest.mark.parametrize("large", [1, 7, 64, 1300])
def test_manifest_matches_one_list(spark, large):
    rows = [(k, f"Text {k}" if k % 5 else f"text {k}", "en", f"s{k % 3}", k) for k in range(large)]
    rows += [(9000 + k, "Text", f"l{k}", None, 4) for k in range(11 if large > 7 else 0)]
    rows += [(5000, None, None, None, None), (5001, "", None, "é", 0), (5001, "Same ID", None, "é", 0), (None, "No ID", "de", "s", 5), (5003, "É" * 9000, "de", "s", 9000)]
    docs = spark.createDataFrame([(*r, "x", "x", "x", "x") for r in rows], DOCS)
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found = manifest.verify(docs, F.coalesce(F.col("doc_id") % 2 == 0, F.lit(False)), lowered).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows, lambda k: k is not None and k % 2 == 0)


def test_new_versions_share_nodes():
    version = manifest.Version.build([str(k) for k in range(500)], 3)
    changed = version.changed(70, "other")
    assert sum(map(len, changed.levels)) == 4 and changed.top() != version.top() and version.node(0, 70) == "70"
    assert changed.changed(70, "70").top() == version.top()


def test_empty_table(spark):
    docs = spark.createDataFrame([], DOCS)
    assert manifest.verify(docs, F.lit(True), F.col("text")).count() == 0
