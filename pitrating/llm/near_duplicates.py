"""Find all near-duplicate texts by their shared word shingles, with banded MinHash signatures.

A text is the set of its runs of five words. Its MinHash signature is cut into bands
of one length, the longest at which a pair at the similarity threshold still agrees
in some band with the wanted recall. Texts that agree in a band are
compared exactly. Equal texts are one text from the start, so their number does
not matter, and texts of a large band are compared in blocks that return counts and a few
links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import join_measured, materialised, text_or_empty

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9995
TREES = 16
LONGEST_PREFIX = 8
# Texts of a node that one task compares with as many others at a time.
BLOCK = 384
MULTIPLIERS = np.random.Generator(np.random.PCG64(5)).integers(1, 1 << 62, 2 * TREES * LONGEST_PREFIX, np.uint64) | np.uint64(1)

LINKS = "text_id string, other string, links bigint"


def prefix_length(similarity: float, recall: float, trees: int = TREES) -> int:
    """The longest prefix by which a pair of ``similarity`` still meets in some tree with chance ``recall``."""
    length = LONGEST_PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``words`` words; a shorter text is one run, an empty one none."""
    hashes = np.array([xxhash.xxh64_intdigest(word) for word in text.split()], np.uint64)
    if not len(hashes):
        return hashes
    runs = max(1, len(hashes) - words + 1)
    mixed = np.full(runs, len(hashes) if len(hashes) < words else words, np.uint64)
    for at in range(min(words, len(hashes))):
        mixed = (mixed ^ hashes[at : at + runs]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def node_ids(found: np.ndarray, length: int) -> list[int]:
    """The node that a set of shingles reaches in each tree at prefix ``length``."""
    count = TREES * length
    factors, terms = MULTIPLIERS[:count, None], MULTIPLIERS[-count:, None]
    least = np.full(count, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(found), 4096):
        np.minimum(least, (found[None, at : at + 4096] * factors + terms).min(axis=1), out=least)
    return [xxhash.xxh64_intdigest(label.tobytes()) - (1 << 63) for label in least.reshape(TREES, length)]


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each pair of sets has in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner, column = owner[times[column] > 1], column[times[column] > 1]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(column.max(initial=-1)) + 1, 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[a:b], column[a:b] - low] = 1
        common += held @ held.T
    return common


def compare_node(rows: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links among the texts of one block of a node, or between two blocks of it.

    A pair counts in the first tree where it meets, and nowhere else. Returns for
    each linked text the number of documents it is linked to here, and the smallest
    text that it is connected with.
    """
    rows = rows.sort_values("text_id")
    sets = [np.frombuffer(found, np.uint64) for found in rows["shingles"]]
    common, sizes = shared_shingles(sets), np.array([len(found) for found in sets])
    linked = common >= similarity * (sizes[:, None] + sizes[None, :] - common) - 1e-6
    paths, block = np.stack(rows["nodes"].to_numpy()), rows["block"].to_numpy()
    for earlier in range(rows["tree"].iloc[0]):
        linked &= paths[:, None, earlier] != paths[None, :, earlier]
    if rows["low"].iloc[0] != rows["high"].iloc[0]:
        linked &= block[:, None] != block[None, :]
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    while True:
        least = np.minimum(group, np.where(linked, group[None, :], len(rows)).min(axis=1))
        if (least == group).all():
            break
        group = least
    names, hits = rows["text_id"].to_numpy(), linked.any(axis=1)
    links = linked @ rows["copies"].to_numpy()
    return pd.DataFrame({"text_id": names[hits], "other": names[group[hits]], "links": links[hits]})


def connected(edges: DataFrame) -> DataFrame:
    """``text_id`` and ``label`` of every text in ``edges``: the smallest text of its connected component.

    Each round takes the smallest label among a text's neighbours and then that
    label's own label, so long chains shrink by half or more.
    """
    both = edges.select("text_id", "other").union(edges.select("other", "text_id")).distinct()
    both = materialised(both)
    labels = materialised(both.groupBy("text_id").agg(F.least("text_id", F.min("other")).alias("label")))
    while True:
        near = both.join(labels.withColumnRenamed("text_id", "other"), "other").groupBy("text_id").agg(F.min("label").alias("near"))
        step = labels.join(near, "text_id").select("text_id", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("text_id").alias("next"), F.col("label").alias("far"))
        moved = step.join(jump, "next").select("text_id", F.col("far").alias("label"), (F.col("far") != F.col("label")).alias("moved"))
        moved = materialised(moved)
        labels = moved.select("text_id", "label")
        if moved.filter("moved").isEmpty():
            return labels


def text_id() -> Column:
    return F.md5(text_or_empty()).alias("text_id")


def similar_texts(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per distinct text: its smallest doc_id, copies, class, links and whether it leads its class.

    See ``near_duplicate_classes`` for what links and classes are.
    """
    length = prefix_length(similarity, recall)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingles(text) for text in batch["text"]]
            yield batch[["text_id", "doc_id"]].assign(nodes=[node_ids(s, length) if len(s) else [] for s in found])

    signed = docs.select(text_id(), F.col("doc_id").cast("string"), text_or_empty().alias("text"))
    signed = signed.mapInPandas(sign, "text_id string, doc_id string, nodes array<bigint>")
    texts = signed.groupBy("text_id").agg(
        F.min(F.col("doc_id").cast("bigint")).alias("first"), F.count(F.lit(1)).alias("copies"), F.first("nodes").alias("nodes")
    )
    texts = materialised(texts)

    # Nodes where texts meet. Of nodes with the same texts only that of the first tree is compared.
    places = texts.select("text_id", F.posexplode("nodes").alias("tree", "node"))
    nodes = places.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("texts"), F.bit_xor(F.xxhash64("text_id")).alias("members"))
    nodes = nodes.filter("texts > 1").groupBy("members", "texts").agg(F.min(F.struct("tree", "node")).alias("n"))
    met = materialised(join_measured(places, nodes.select("n.*", "texts"), ["tree", "node"], "inner"))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"text_id": batch["text_id"], "shingles": [shingles(t).tobytes() for t in batch["text"]]})

    wanted = join_measured(docs.select(text_id(), text_or_empty().alias("text")), met.select("text_id").distinct(), ["text_id"], "left_semi")
    sets = wanted.mapInPandas(gather, "text_id string, shingles binary").dropDuplicates(["text_id"])
    sets = texts.select("text_id", "copies", "nodes").join(sets, "text_id")

    # A large node is cut into blocks, and each pair of blocks is compared in a group of its own.
    blocks = F.ceil(F.col("texts") / BLOCK).cast("int")
    placed = met.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int"))
    placed = placed.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.withColumn("low", F.least("block", "facing")).withColumn("high", F.greatest("block", "facing"))
    rows = placed.select("text_id", "tree", "node", "block", "low", "high").join(sets, "text_id")
    found = rows.groupBy("tree", "node", "low", "high").applyInPandas(lambda group: compare_node(group, similarity), LINKS)
    found = materialised(found)

    links = found.groupBy("text_id").agg(F.sum("links").alias("links"))
    linked = connected(found).join(links, "text_id")
    named = texts.drop("nodes").join(linked, "text_id", "left").withColumn("label", F.coalesce("label", "text_id"))
    head = F.min(F.struct(F.col("first").isNull(), "first", "text_id")).alias("head")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    named = named.join(named.groupBy("label").agg(head), "label")
    leads = F.col("text_id") == F.col("head.text_id")
    return named.select("text_id", "first", "copies", F.col("head.first").alias("class_id"), links.alias("links"), leads.alias("leads"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs``: doc_id, class_id and links.

    Two documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least ``similarity``, or if their texts are equal. ``links``
    counts the other documents that a document is linked to. Documents connected
    by links are a class, named by its smallest doc_id. Null and empty texts are
    equal; otherwise a text without words resembles nothing.
    """
    texts = similar_texts(docs, similarity, recall).select("text_id", "class_id", "links")
    return docs.select("doc_id", text_id()).join(texts, "text_id").select("doc_id", "class_id", "links")


def keep_one_per_class(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The documents of ``docs`` without those that resemble a kept one: of each class the smallest doc_id stays.

    Of rows that agree in doc_id and text one stays. All columns are kept.
    """
    # Texts with nothing like them need no decision, and most are of that kind.
    texts = similar_texts(docs, similarity, recall).filter("copies > 1 or not leads")
    texts = texts.select(F.col("text_id").alias("__text"), F.col("first").alias("__first"), F.col("leads").alias("__leads"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    decided = join_measured(docs.select(*columns, text_id().alias("__text")), texts, ["__text"], "left")
    copied = decided.filter("__leads and doc_id <=> __first").dropDuplicates(["__text"])
    return decided.filter("__leads is null").union(copied).select(*columns)
