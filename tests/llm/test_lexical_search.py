"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from pitrating.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}


def plain_ranks(docs, items, k):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    counts = [(doc_id, found) for doc_id, found in counts if found]
    total = sum(found.total() for _, found in counts)
    held = Counter(term for _, found in counts for term in found)
    weight = lambda term: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[term] + 1)))
    wanted = {}
    for item_id, text in items:
        wanted.setdefault(item_id, set()).update(TERM.findall((text or "").translate(LOWER)))
    rows = []
    for item_id, terms in wanted.items():
        scored = []
        for doc_id, found in counts:
            length = 10 + 90 * found.total() * len(counts) // total
            score = sum(weight(t) * (10**9 * found[t] // (1000 * found[t] + 8 * length)) for t in terms if t in found)
            if score > 0:
                scored.append((-score, doc_id is not None, doc_id or 0))
        rows += [(item_id, n, i if known else None, -s) for n, (s, known, i) in enumerate(sorted(scored)[:k], 1)]
    return Counter(rows)


def corpus(seed=0, count=400):
    """Made-up texts over few words, so that many share terms and scores tie."""
    rng = np.random.default_rng(seed)
    draw = lambda low, high: " ".join(f"w{int(60 * x**3)}" for x in rng.random(rng.integers(low, high)))
    docs = [(n, draw(1, 60)) for n in range(count)]
    docs += [(900 + n, docs[7][1]) for n in range(70)] + [(5, docs[5][1])] * 3
    docs += [(None, "w1 w2 w59"), (1000, None), (1001, ""), (1002, "-- !"), (1003, "ÉTÉ Été ete_x5 \x00w58"), (1004, "w59 " * 5000)]
    items = [(n, draw(3, 12)) for n in range(20)]
    items += [(3, "w58 w57"), (None, "w59 ÉtÉ"), (50, None), (51, "absent words"), (52, "ete x5 Été")]
    return docs, items


@pytest.mark.parametrize(("leaf", "cells", "items"), [(48, 1 << 23, 256), (2, 6000, 7)])
def test_ranks_match_scoring_every_document(spark, monkeypatch, leaf, cells, items):
    monkeypatch.setattr(lexical_search, "LEAF", leaf)
    monkeypatch.setattr(lexical_search, "TREE_CELLS", cells)
    monkeypatch.setattr(lexical_search, "ITEMS", items)
    docs, asked = corpus()
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id bigint, text string, score int, item_id string")
    wanted = spark.createDataFrame([(i, t, 1) for i, t in asked], "item_id bigint, text string, rank int")
    got = lexical_search.search_documents(table, wanted, 10)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == plain_ranks(docs, asked, 10)


def test_empty_tables_give_no_ranks(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "b c")], "item_id bigint, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    assert [r.doc_id for r in lexical_search.search_documents(docs, items).collect()] == [1]


def test_documents_with_common_terms_share_a_path():
    paths = sorted(np.array(p, ">u4").tobytes() for p in [[0, 1, 2], [0, 1, 3], [0, 1, 3, 4], [0, 2]] * 30)
    root, *nodes = lexical_search.grow_tree(paths)
    assert (root.begin, root.end, len(root.children)) == (0, 120, 2)
    assert sorted((n.end - n.begin, n.depth) for n in nodes) == [(30, 2), (30, 3), (30, 4), (30, 4), (60, 3), (90, 2)]
    assert all(nodes[c - 1].begin >= n.begin and nodes[c - 1].end <= n.end for n in nodes for c in n.children)
