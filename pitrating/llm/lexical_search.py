"""Rank documents for search items by the terms they share, with a tree over the documents.

Only terms of the items matter, so each document is reduced to how often it holds each
of them. Its terms are put in order of frequency over all documents, which lets many
documents share the beginning of their list: they hang below one path of a prefix tree.
Every node knows the largest count of each term and the smallest length among the
documents below it. That bounds the score of all of them, so that a depth-first search for
an item leaves out every branch that cannot enter its list of best documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heappush, heappushpop

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitrating.llm.shared import materialised, text_or_empty

# Items that are searched for in one pass over the documents.
ITEMS = 256
# Documents below a node that is not divided further.
LEAF = 48
# Numbers in the table of term scores of one tree, which bounds its documents.
TREE_CELLS = 1 << 23

# Letters and digits stay, A-Z become lower case, everything else in ASCII separates terms.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()
NO_ID = -(2**63)


def terms(text: str) -> list[bytes]:
    """The terms of a text: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return text.encode("utf-8", "replace").translate(TERM_BYTES).split()


def term_score(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; grows with its count and falls with the length."""
    return (1_000_000_000 * counts) // (1000 * counts + 8 * length)


@dataclass
class Node:
    """Documents ``begin`` to ``end`` of a tree, which share their first ``depth`` terms."""

    begin: int
    end: int
    depth: int
    children: list[int] = field(default_factory=list)


def grow_tree(paths: list[bytes]) -> list[Node]:
    """Nodes of the prefix tree over sorted ``paths`` of four-byte steps, parents before children.

    Steps that all documents of a node share are one node. Nodes of few documents,
    and of documents with one path, stay whole.
    """
    nodes = [Node(0, len(paths), 0)]
    for node in nodes:
        low, high = paths[node.begin], paths[node.end - 1]
        if node.end - node.begin <= LEAF or low == high:
            continue
        step = node.depth
        while low[4 * step : 4 * step + 4] == high[4 * step : 4 * step + 4]:
            step += 1
        begin = node.begin
        for place in range(node.begin + 1, node.end + 1):
            if place == node.end or paths[place][4 * step : 4 * step + 4] != paths[begin][4 * step : 4 * step + 4]:
                node.children.append(len(nodes))
                nodes.append(Node(begin, place, step + 1))
                begin = place
    return nodes


class Search:
    """The best documents of each item so far, and the search for better ones in a tree."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, k: int) -> None:
        self.items, self.k = items, k
        self.weights = [weights[item] for item in items]
        self.by_term = np.zeros((len(weights), len(items)))
        for n, item in enumerate(items):
            self.by_term[item, n] = weights[item]
        self.best: list[list[tuple[int, int]]] = [[] for _ in items]

    def add(self, ids: list[int], lengths: np.ndarray, vectors: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Search a tree of documents, given by id, length measure, and term numbers with their counts."""
        paths = [path.astype(">u4").tobytes() for path, _ in vectors]
        order = sorted(range(len(ids)), key=paths.__getitem__)
        counts = np.zeros((len(ids), len(self.by_term)), np.int64)
        for row, n in enumerate(order):
            counts[row, vectors[n][0]] = vectors[n][1]
        lengths = lengths[order]
        nodes = grow_tree([paths[n] for n in order])
        most, least = np.empty((len(nodes), counts.shape[1]), np.int64), np.empty(len(nodes), np.int64)
        for n in range(len(nodes) - 1, -1, -1):
            node = nodes[n]
            most[n] = most[node.children].max(axis=0) if node.children else counts[node.begin : node.end].max(axis=0)
            least[n] = lengths[node.begin : node.end].min()
        # One unit more than the bound makes up for rounding in the product.
        bounds = term_score(most, least[:, None]) @ self.by_term * (1 + 1e-9) + 1
        scores = term_score(counts, lengths[:, None])
        ids = [ids[n] for n in order]
        for item, best in enumerate(self.best):
            self.descend(item, best, nodes, bounds[:, item].tolist(), scores, ids)

    def descend(self, item: int, best: list, nodes: list[Node], bounds: list[float], scores: np.ndarray, ids: list[int]) -> None:
        """Depth-first search for one item, the most promising branch first."""
        open_nodes = [0]
        while open_nodes:
            n = open_nodes.pop()
            node = nodes[n]
            if len(best) == self.k and bounds[n] < best[0][0]:
                continue
            if node.children:
                open_nodes += sorted(node.children, key=bounds.__getitem__)
                continue
            found = scores[node.begin : node.end, self.items[item]] @ self.weights[item]
            for row in np.flatnonzero(found >= (best[0][0] if len(best) == self.k else 1)).tolist():
                # Of equal scores the smaller id is the better one.
                entry = (int(found[row]), -ids[node.begin + row])
                heappush(best, entry) if len(best) < self.k else heappushpop(best, entry)


def counted_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms, and the terms that have a number with their counts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = terms(text)
                held = Counter(map(numbers.get, found))
                held.pop(None, None)
                pairs = np.array(sorted(held.items()), np.uint32).reshape(-1, 2)
                rows.append((len(found), pairs[:, 0].tobytes(), pairs[:, 1].tobytes()))
            counted = pd.DataFrame(rows, columns=["n", "terms", "counts"])
            yield counted.assign(doc_id=batch["doc_id"].to_numpy())

    texts = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("doc_id"), text_or_empty().alias("text"))
    return texts.mapInPandas(count, "n bigint, terms binary, counts binary, doc_id bigint").filter("n > 0")


def document_frequencies(counted: DataFrame, size: int) -> np.ndarray:
    """Number of documents that hold each term."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch["terms"]), np.uint32), minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(held), "held": held[held > 0]})

    rows = counted.select("terms").mapInPandas(add, "term bigint, held bigint").groupBy("term").agg(F.sum("held").alias("held")).toPandas()
    frequencies = np.zeros(size, np.int64)
    frequencies[rows["term"].to_numpy(int)] = rows["held"].to_numpy(int)
    return frequencies


def search_pass(docs: DataFrame, items: pd.DataFrame, k: int) -> DataFrame:
    """The ``k`` best documents of each task for each of a bounded number of items."""
    held = items.groupby("item_id", dropna=False)["text"].agg(lambda texts: sorted({t for text in texts for t in terms(text)}))
    numbers = {term: n for n, term in enumerate(sorted({t for found in held for t in found}))}
    counted = materialised(counted_terms(docs, numbers))
    size = counted.agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    frequencies = document_frequencies(counted, len(numbers))
    # The most frequent term comes first in every path.
    place = np.empty(len(numbers), np.int64)
    place[np.argsort(-frequencies, kind="stable")] = np.arange(len(numbers))
    weights = np.zeros(len(numbers), np.int64)
    weights[place] = [math.floor(1000 * math.log((2 * size.documents + 2) / (2 * int(df) + 1))) for df in frequencies]
    wanted = [np.sort(place[[numbers[t] for t in found]]) if found else np.zeros(0, np.int64) for found in held]
    names, documents, all_terms = list(held.index), size.documents, size.terms
    room = max(LEAF, TREE_CELLS // max(1, len(numbers)))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = Search(wanted, weights, k)
        for batch in batches:
            for begin in range(0, len(batch), room):
                some = batch.iloc[begin : begin + room]
                # Whole numbers of any size, as 90 * n * N can pass 64 bits in a very large corpus.
                lengths = np.array([10 + 90 * n * documents // all_terms for n in some["n"].tolist()], np.int64)
                vectors = []
                for found, counts in zip(some["terms"], some["counts"], strict=True):
                    path = place[np.frombuffer(found, np.uint32)]
                    order = np.argsort(path)
                    vectors.append((path[order], np.frombuffer(counts, np.uint32)[order]))
                state.add(some["doc_id"].tolist(), lengths, vectors)
        rows = [(item, -negative, score) for item, best in enumerate(state.best) for score, negative in best]
        yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])

    ids = docs.sparkSession.createDataFrame([(n, None if pd.isna(name) else name) for n, name in enumerate(names)], "item int, item_id string")
    # One row per item of this pass.
    return counted.mapInPandas(search, "item int, doc_id bigint, score bigint").join(F.broadcast(ids), "item").drop("item")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` holds doc_id and text, ``items`` item_id and text. A null text is empty.
    Items without a term that any document holds get no rows. Rows of one item_id are
    one item with the terms of all of them. Each row of ``docs`` is a document of its
    own, also when repeated. Equal scores go by ascending doc_id, null first. All
    items are searched for in one pass over the documents, or ``ITEMS`` at a time.
    """
    asked = items.select(F.col("item_id").cast("string"), text_or_empty().alias("text"))
    passes = -(-asked.select("item_id").distinct().count() // ITEMS)
    found = docs.sparkSession.createDataFrame([], "doc_id bigint, score bigint, item_id string")
    for number in range(passes):
        some = asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).toPandas()
        found = found.union(search_pass(docs, some, k)) if len(some) else found
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item_id").cast(items.schema["item_id"].dataType), "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
