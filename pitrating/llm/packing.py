"""Tokenise documents and pack them into training sequences with little padding.

A document longer than a sequence is cut into whole sequences and a rest. The
rests are packed by first-fit decreasing, independently in random groups of
documents. A tournament tree over the free space of the sequences finds the
first one that a piece fits into in logarithmic time.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import materialised, text_or_empty

SEQUENCE = 1024
GROUP_PIECES = 8192
END_ID = 0
# How byte-level BPE vocabularies of this family split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
PACKED = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class Ranks(NamedTuple):
    """Ids of a byte-level vocabulary: of its tokens, by their bytes, and of special tokens, by their text."""

    tokens: dict[bytes, int]
    special: dict[str, int]


def read_ranks(path: str) -> Ranks:
    """Tokens and ids of a byte-level BPE file of the ``tokenizers`` library.

    Its printable stand-ins for bytes are turned back. The merges must be in the
    order of the ids, as they are where training numbered them.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    special = {token["content"]: token["id"] for token in saved.get("added_tokens", ())}
    vocabulary = {token: number for token, number in saved["model"]["vocab"].items() if token not in special}
    merges = ["".join(m) if isinstance(m, list) else m.replace(" ", "", 1) for m in saved["model"]["merges"]]
    numbers = [vocabulary[token] for token in merges]
    if numbers != sorted(numbers):
        raise ValueError(f"{path}: the merges are not in the order of their ids")
    return Ranks({bytes(byte_of[c] for c in token): number for token, number in vocabulary.items()}, special)


@lru_cache(maxsize=2)
def _encoding(tokens: tuple[tuple[bytes, int], ...], special: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    return tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=dict(tokens), special_tokens=dict(special))


def token_pieces(docs: DataFrame, ranks: Ranks, sequence: int = SEQUENCE) -> DataFrame:
    """Each document's ids and an end id, cut into whole sequences and a rest: position, length and checksum.

    The name of a special token within a text gets that token's id, as the ``tokenizers`` library does it.
    """
    table = tuple(ranks.tokens.items()), tuple(ranks.special.items())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(*table)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.array([*encoding.encode(text, allowed_special="all"), END_ID], "<u4")
                for start in range(0, len(ids), sequence):
                    piece = ids[start : start + sequence]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            frame = pd.DataFrame(rows, columns=[field.split()[0] for field in PIECES.split(", ")], dtype=object)
            frame["doc_id"] = pd.to_numeric(frame["doc_id"]).astype("Int64")
            yield frame

    # Ids travel as text: a column of numbers with nulls would become floating point in pandas.
    return docs.select(F.col("doc_id").cast("string"), text_or_empty().alias("text")).mapInPandas(cut, PIECES)


class FirstFit:
    """Free space of numbered sequences in a tournament tree: every node holds the larger of its children."""

    def __init__(self, most: int, capacity: int):
        self.leaves = 1 << max(0, most - 1).bit_length()
        self.free = [capacity] * (2 * self.leaves)

    def put(self, length: int) -> tuple[int, int]:
        """Number of the first sequence with room for ``length``, and the free space it had."""
        free, node = self.free, 1
        while node < self.leaves:
            node *= 2
            if free[node] < length:
                node += 1
        had = free[node]
        free[node] = had - length
        number = node - self.leaves
        while node > 1:
            node //= 2
            larger = max(free[2 * node], free[2 * node + 1])
            if free[node] == larger:
                break
            free[node] = larger
        return number, had


def pack_lengths(lengths: np.ndarray, sequence: int = SEQUENCE) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, by first-fit decreasing; the earlier of equal pieces goes first."""
    order = np.argsort(-lengths, kind="stable")
    whole = int((lengths == sequence).sum())
    numbers, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    numbers[order[:whole]] = np.arange(whole)
    tree = FirstFit(len(lengths) - whole, sequence)
    for i in order[whole:]:
        number, had = tree.put(int(lengths[i]))
        numbers[i], offsets[i] = whole + number, sequence - had
    return numbers, offsets


def pack_documents(docs: DataFrame, ranks: Ranks, sequence: int = SEQUENCE) -> DataFrame:
    """One row per piece of every document: where it lies in the document and in which sequence.

    A null or empty text is the end id alone. Each id of each row lies in exactly
    one piece, also for rows that repeat. Sequences have no gaps; what is left
    free at the end of one is padding.
    """
    # Kept once: a piece's group must not change when a lost task runs again.
    pieces = token_pieces(docs, ranks, sequence).withColumn("place", F.monotonically_increasing_id())
    pieces = materialised(pieces)
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    grouped = pieces.withColumn("pack", F.pmod(F.xxhash64("place"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("place")
        number, offset = pack_lengths(group["length"].to_numpy(), sequence)
        # Groups number their sequences in steps, so that no two share one.
        group = group.assign(sequence_id=number * groups + group["pack"], offset=offset)
        group["doc_id"] = pd.to_numeric(group["doc_id"]).astype("Int64")
        return group[[field.split()[0] for field in PACKED.split(", ")]]

    texts = grouped.withColumn("doc_id", F.col("doc_id").cast("string"))
    return texts.groupBy("pack").applyInPandas(pack, PACKED)
