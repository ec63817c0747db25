"""Operators on documents, on small made-up texts with nulls, repeats, ties and clashing columns."""

from __future__ import annotations

import os
import time
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitrating.llm import line_dedup, mixing, near_duplicates, packing, quality, queries, token_counts

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, copy string"


def words(seed: int, count: int, of: int = 5000) -> list[str]:
    """Made-up words, the same ones for the same seed."""
    return [f"w{n}" for n in np.random.default_rng(seed).integers(0, of, count)]


def table(spark, texts):
    """Documents from (doc_id, text) pairs, with two columns that clash with names the operators use."""
    rows = [(i, t, "en", f"s{n % 3}" if n % 7 else None, len(t or ""), "x", "y") for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    base = words(1, 300)
    edited = [*base[:150], "changed", *base[151:]]
    return [
        (1, " ".join(base)), (2, " ".join(edited)), (3, " ".join(base)), (3, " ".join(base)), (None, " ".join(base)),
        (5, None), (6, ""), (7, "   "), (8, "one two"), (9, "one two"), (10, "one two three"), (11, " ".join(words(2, 40))),
        (12, " ".join([*words(3, 20_000, 10**9)])), (13, "ünï çødé \U0001f600 \x00 <|endoftext|>"), (7, "other text, same id"),
    ]


# -- near duplicates ---------------------------------------------------------------------


def plain_classes(texts, similarity=0.8):
    """Every pair of documents compared, with word tuples in place of hashes."""
    sets = []
    for _, text in texts:
        w = (text or "").split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, group = Counter(), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        union = len(sets[a] | sets[b])
        same = (texts[a][1] or "") == (texts[b][1] or "")
        if same or union and len(sets[a] & sets[b]) / union >= similarity:
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    ids = defaultdict(list)
    for n, g in enumerate(group):
        ids[g].append(texts[n][0])
    smallest = {g: min((i for i in found if i is not None), default=None) for g, found in ids.items()}
    return Counter((texts[n][0], smallest[g], links[n]) for n, g in enumerate(group))


def test_near_duplicates_match_a_comparison_of_all_pairs(spark):
    texts = odd_texts()
    # A chain: neighbours resemble each other, its ends do not.
    chain = words(4, 400)
    for step in range(6):
        chain = [f"new{step}"] * 3 + chain[:-3] if step % 2 else [*chain[:200], f"mid{step}", *chain[205:]]
        texts.append((100 + step, " ".join(chain)))
    got = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert Counter(map(tuple, got)) == plain_classes(texts)


def test_a_node_larger_than_a_block_loses_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = words(5, 200)
    texts = [(n, " ".join([*base[:n], f"x{n}", *base[n + 1 :]])) for n in range(0, 200, 8)]
    got = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert Counter(map(tuple, got)) == plain_classes(texts)


def test_one_document_of_each_class_stays(spark):
    docs = table(spark, odd_texts())
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 5, 7, 7, 8, 10, 11, 12, 13]
    assert near_duplicates.keep_one_per_class(docs.limit(0)).count() == 0
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_prefixes_are_as_long_as_the_recall_allows():
    for similarity, recall in ((0.8, 0.9995), (0.8, 0.9), (0.95, 0.99)):
        length = near_duplicates.prefix_length(similarity, recall)
        missed = lambda n: (1 - similarity**n) ** near_duplicates.TREES
        assert missed(length) <= 1 - recall
        assert length == near_duplicates.LONGEST_PREFIX or missed(length + 1) > 1 - recall


# -- repeated passages -------------------------------------------------------------------


def plain_deleted(texts, least):
    """Lines of each document that lie in a run of ``least`` words with an earlier copy, by trying every run."""
    docs = []
    for doc_id, text in dict.fromkeys(texts):
        lines = [(n, " ".join(line.split())) for n, line in enumerate((text or "").split("\n"))]
        docs.append((doc_id, text, [(n, line) for n, line in lines if line]))
    docs.sort(key=lambda d: (d[0] is not None, d[0] or 0))
    seen, deleted = set(), defaultdict(set)
    for doc_id, text, lines in docs:
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(line for _, line in lines[start:end])
                if sum(len(line.split()) for line in run) >= least:
                    if run in seen:
                        deleted[doc_id, text] |= {n for n in range(lines[start][0], lines[end - 1][0] + 1)}
                    seen.add(run)
    return deleted


def test_repeated_passages_match_a_search_of_all_runs(spark):
    line = lambda seed, n: " ".join(words(seed, n))
    passage = [line(20, 9), line(21, 30), "", line(22, 4), line(23, 15)]
    texts = [
        (1, "\n".join([line(30, 12), *passage, line(31, 12)])),
        (2, "\n".join([line(32, 12), *passage, line(33, 12)])),
        (3, "\n".join([line(34, 12), *passage[:2], line(35, 12)])),
        (4, "\n".join([line(36, 60), line(37, 3), line(36, 60)])),
        (5, "\n".join([line(30, 12), line(38, 70)])),
        (6, "\n".join(passage)), (6, "\n".join(passage)), (7, None), (8, ""), (None, line(39, 55)), (9, line(39, 55)),
    ]
    deleted = plain_deleted(texts, 50)
    assert deleted[2, texts[1][1]] and not deleted[3, texts[2][1]] and deleted[9, texts[-1][1]]
    expected = Counter()
    for doc_id, text in texts:
        gone = deleted[doc_id, text]
        kept = None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if n not in gone)
        expected[doc_id, kept, len(gone)] += 1
    docs = table(spark, texts)
    result = line_dedup.delete_repeated_runs(docs)
    assert result.columns == [*docs.columns, "deleted_lines"]
    assert Counter((r.doc_id, r.text, r.deleted_lines) for r in result.collect()) == expected
    assert line_dedup.delete_repeated_runs(docs.limit(0)).count() == 0


def plain_words_left(texts, least):
    """Words that stay of each text, by looking up every window of ``least`` words among the earlier ones."""
    seen, left = {}, []
    for doc, (_, text) in enumerate(texts):
        w, gone = text.split(), set()
        for at in range(len(w) - least + 1):
            origin = seen.setdefault(tuple(w[at : at + least]), (doc, at))
            if origin[0] < doc or origin[1] + least <= at:
                gone |= set(range(at, at + least))
        left.append([word for n, word in enumerate(w) if n not in gone])
    return left


def test_passages_that_begin_and_end_inside_lines_are_cut_out(spark):
    line = lambda seed, n: " ".join(words(seed, n))
    a, b = line(50, 60), line(51, 45)
    texts = [
        (1, f"{line(52, 9)} {a} {line(53, 9)}"), (2, f"  {line(54, 9)}  x {a} {line(55, 9)}\nend "), (3, f"{b} {line(56, 30)}"),
        (4, f"{line(57, 9)} {b}\n\n{line(56, 30)} tail"), (5, f"{line(58, 5)} {b} {line(59, 5)}"), (6, " ".join(["again"] * 180)),
        (7, f"{a[: a.rindex(' ')]} {a}"), (8, f"{line(60, 70)} {line(61, 3)} {line(60, 70)}"), (9, f"{line(62, 8)} {b} {line(59, 5)} z"),
    ]
    found = {r.doc_id: r for r in line_dedup.delete_repeated_runs(table(spark, texts)).collect()}
    assert [found[n].text.split() for n, _ in texts] == plain_words_left(texts, 50)
    assert found[2].text == f"  {line(54, 9)}  x {line(55, 9)}\nend " and found[2].deleted_lines == 1
    assert found[4].text == f"{line(57, 9)}\ntail" and found[4].deleted_lines == 3
    assert found[5].text == texts[4][1] and found[5].deleted_lines == 0


def test_fingerprints_of_one_long_text_take_no_longer_than_those_of_many_short_ones(spark):
    def seconds(texts):
        docs = table(spark, texts).select("doc_id", F.lit(0).alias("__text"), "text")
        line_dedup.fingerprints(docs, 50).agg(F.max("content"), F.max("mark")).collect()
        began = time.perf_counter()
        line_dedup.fingerprints(docs, 50).agg(F.max("content"), F.max("mark")).collect()
        return time.perf_counter() - began

    many = words(70, 150_000, 5_000)
    short = seconds([(n, " ".join(many[n * 500 : n * 500 + 500])) for n in range(300)])
    assert seconds([(0, " ".join(many))]) < 2 + 8 * short


@pytest.mark.parametrize("bits", [1, 16])
def test_a_join_that_shuffles_only_named_rows_gives_the_same_rows(spark, monkeypatch, bits):
    texts = [(None, "a"), (None, None), *((n, f"text {n}") for n in range(400)), (7, "text 7"), (7, "other")]
    docs = table(spark, texts).select("doc_id", "text", *line_dedup.document_key())
    side = docs.filter("doc_id is null or doc_id % 20 = 7").select(*line_dedup.KEY).distinct().withColumn("x", F.lit(1))
    rows = lambda how: Counter((r.doc_id, r.text, r.x) for r in line_dedup.join_named(docs, side, line_dedup.KEY, how).collect())
    expected = {how: rows(how) for how in ("inner", "left")}
    assert sum(expected["left"].values()) == len(texts) and sum(expected["inner"].values()) == 24
    monkeypatch.setattr(line_dedup, "is_small", lambda df: False)
    monkeypatch.setattr(line_dedup, "BITS_PER_KEY", bits)
    assert {how: rows(how) for how in expected} == expected


def test_the_result_can_be_filtered_by_text(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    result = line_dedup.delete_repeated_runs(docs)
    kept = result.filter("deleted_lines = 0 or text != ''").select("doc_id", F.length("text")).collect()
    assert 900 < len(kept) < 1000


# -- quality -----------------------------------------------------------------------------


@pytest.mark.parametrize(("documents", "labelled"), [(0, [0, 1]), (4, []), (4, [1, 1]), (4, [0])])
def test_quality_without_documents_or_labels_of_both_kinds_rejects_nothing(spark, scratch_dir, documents, labelled):
    docs = table(spark, [(n, " ".join(words(n, 20))) for n in range(4)]).limit(documents)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = spark.createDataFrame([(n, q) for n, q in enumerate(labelled)], "doc_id bigint, quality int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    found = queries.document_quality(spark, scratch_dir).collect()
    assert [(r.score, r.predicted) for r in found] == [(0.5, 1)] * documents
    assert corpus_pipeline.reject_junk(spark, docs, scratch_dir).count() == documents


def test_quality_is_learnt_from_labels_alone(spark):
    # Made-up junk: the same words with marks between them.
    good = [(n, " ".join(words(n, 80, 300))) for n in range(60)]
    junk = [(n + 100, " ### ".join(words(n, 80, 300))) for n in range(60)]
    docs = table(spark, [*good, *junk, (500, None), (501, ""), (None, "w1 w2 w3"), (3, good[3][1])])
    rows = [(n, 1, 0) for n, _ in good[:30]] + [(n, 0, 0) for n, _ in junk[:30]] + [(None, 1, 0), (7, None, 0), (5, 1, 0), (999, 0, 0)]
    labels = spark.createDataFrame(rows, "doc_id bigint, quality int, toxic int")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model, docs.columns).collect()
    assert len(scored) == docs.count() and all(0 <= r["score"] <= 1 for r in scored)
    for row in scored:
        if row.doc_id in (500, 501):
            assert row["score"] == 0.0 and row.predicted == 0
        elif row.doc_id is not None:
            assert row.predicted == (row.doc_id < 100)
    assert quality.score_quality(docs.limit(0), model, ["doc_id"]).count() == 0
    with pytest.raises(ValueError):
        quality.fit_quality(docs, labels.filter("quality = 1"))


def test_folds_follow_the_checksum_of_the_id(spark):
    rows = spark.range(50).select(F.col("id").alias("doc_id")).withColumn("held", quality.in_fold("doc_id", 1, 3)).collect()
    assert all(r.held == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)


# -- packing and token counts ------------------------------------------------------------


def test_packing_places_every_token_once(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    texts = [*odd_texts(), (30, "a <|endoftext|> b"), (31, "<|endoftext|><|endoftext|>"), (32, "<|endoftext")]
    rows = packing.pack_documents(table(spark, texts), packing.read_ranks(path)).collect()
    expected = Counter()
    for doc_id, text in texts:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for start in range(0, len(ids), 1024):
            piece = ids[start : start + 1024]
            expected[doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)] += 1
    assert Counter((r.doc_id, r.start, r.length, r.ids_crc32, r.doc_tokens) for r in rows) == expected
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 1024
    assert packing.pack_documents(table(spark, texts).limit(0), packing.read_ranks(path)).count() == 0


def test_first_fit_takes_the_first_sequence_with_room():
    lengths = np.random.default_rng(0).integers(1, 101, 500)
    numbers, offsets = packing.pack_lengths(lengths, 100)
    free, expected = [], {}
    for i in np.argsort(-lengths, kind="stable"):
        n = next((n for n, room in enumerate(free) if room >= lengths[i]), len(free))
        free += [100] * (n == len(free))
        expected[i] = n, 100 - free[n]
        free[n] -= lengths[i]
    assert all((numbers[i], offsets[i]) == place for i, place in expected.items())


def test_token_counts_match_the_tokenizer(spark):
    tokenizers = pytest.importorskip("tokenizers")
    pieces = token_counts.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    model = tokenizers.models.Unigram([("<unk>", min(s for _, s in pieces)), *pieces], 0, False)
    plain = tokenizers.Tokenizer(model)
    known = {piece for piece, _ in pieces}
    texts = [*odd_texts(), (20, "a  b   c\n\nd\te"), (21, "Übergrößenträger naïve 東京 — ok"), (22, "aaaaaaaabbbbbbbb" * 50)]
    rows = token_counts.count_tokens(table(spark, texts), pieces).collect()

    def expected(text):
        if not text:
            return 0
        found = plain.encode("▁" + text.replace(" ", "▁")).tokens
        return sum(1 if token in known else len(token.encode()) for token in found)

    assert Counter(map(tuple, rows)) == Counter((i, expected(t)) for i, t in texts)


def test_equal_scores_go_to_the_piece_that_starts_earlier():
    counter = token_counts.PieceCounter((("▁", 0.0), ("a", -1.0), ("aa", -2.0), ("b", -1.0), ("ab", -2.0), ("aab", -3.0)))
    assert counter.count("aab") == 2
    assert counter.count("aaé") == 4


# -- mixing ------------------------------------------------------------------------------


def test_mixing_reaches_the_target_weights(spark):
    rows = [(n, f"text {n}", "en", "big" if n % 10 else "small", 6, "x", "y") for n in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    mixed = mixing.mix_sources(docs, {"big": 0.5, "small": 0.5}, seed=3)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 500 and abs(counts["small"] - 10_000) < 500
    again = mixing.mix_sources(docs.repartition(7), {"big": 0.5, "small": 0.5}, seed=3)
    order = [(r.doc_id, r.copy) for r in mixed.collect()]
    assert Counter(order) == Counter((r.doc_id, r.copy) for r in again.collect())
    assert abs(np.corrcoef(np.arange(len(order)), [i for i, _ in order])[0, 1]) < 0.05
    copies = Counter(Counter(i for i, _ in order if i % 10 == 0).values())
    assert abs(copies[5] / 2000 - 0.1755) < 0.03  # the Poisson chance of five copies at a mean of five


def test_mixing_odd_documents(spark):
    docs = table(spark, odd_texts())
    assert mixing.mix_sources(docs).columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "copy"]
    assert mixing.mix_sources(docs, {"s1": 1.0}).filter("source is null or source != 's1'").count() == 0
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_copies_are_drawn_by_inverting_the_poisson_distribution(spark):
    draws = [1e-9, 0.01, 0.3, 0.5, 0.77, 0.999, 1 - 1e-9]
    for rate in (0.0, 0.02, 1.0, 7.5, 35.0, 2000.0):
        k = np.arange(int(rate * 2 + 60))
        logs = np.concatenate([[0.0], np.cumsum(np.log(k[1:]))])
        sums = np.cumsum(np.exp(k * np.log(rate) - rate - logs)) if rate else np.ones(1)
        rows = spark.createDataFrame([(rate, d) for d in draws], "rate double, draw double").coalesce(1)
        got = rows.select("draw", mixing.drawn_copies(mixing.poisson_chances(F.col("rate")), F.col("draw")).alias("n")).collect()
        assert {r.draw: r.n for r in got} == {d: int((sums < d).sum()) for d in draws}


def test_very_large_means_stay_near_the_mean(spark):
    row = spark.range(1).select(mixing.poisson_chances(F.lit(1e6)).alias("t")).select(F.size("t.chances").alias("n"), mixing.drawn_copies(F.col("t"), F.lit(0.5)).alias("c"))
    found = row.first()
    assert found.n < 25_000 and abs(found.c - 1_000_000) <= 1


# -- pipeline ----------------------------------------------------------------------------


def test_every_stage_of_the_pipeline_does_its_part(spark, medium_dir, scratch_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        before, ids = docs, {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, medium_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        counts[name] = docs.count()
        assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} <= ids
        if name != "packing":
            assert docs.columns == before.columns
            assert docs.filter(~F.col("n_chars").eqNullSafe(F.length("text"))).count() == 0
        if name == "quality classifier":
            labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
            right = labels.join(docs.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").filter(F.coalesce("kept", F.lit(0)) == F.col("quality"))
            assert right.count() >= 0.97 * labels.count()
        if name == "line dedup":
            assert line_dedup.repeated_runs(docs).count() == 0
        if name == "near duplicates":
            assert near_duplicates.near_duplicate_classes(docs).filter("links > 0").count() == 0
    assert 1000 > counts["quality classifier"] > counts["line dedup"] > counts["near duplicates"] > 700
    assert abs(counts["source mixing"] - counts["near duplicates"]) < 150
    assert docs.agg(F.sum("length")).first()[0] == docs.filter("start = 0").agg(F.sum("doc_tokens")).first()[0]
