"""Delete passages that an earlier document already has, found by winnowing over runs of words.

A passage is a run of at least ``min_words`` words, wherever in a line it begins
or ends. Each window of so many words has a fingerprint chosen by the hashes of its
words, so two copies of a passage always share one. The places of a fingerprint are
joined, and the match around it is extended both ways as far as the windows hold it:
first all windows at once, which settles the inside of long copies, and then window
by window where a copy begins or ends. All places of a fingerprint are compared at
once, by hashes of what the windows hold, so a passage with very many copies costs no
more than others. All work is done by DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitrating.llm.shared import KEY, document_key, is_small, join_measured, materialised, text_or_empty
from pitrating.session import new_output_dir

MIN_WORDS = 50
# Words of the short runs that serve as fingerprints. Longer ones are shared by chance less often.
SHORT_RUN = 19
# Bits of the set of keys that is sent to every executor, for each key and at most.
BITS_PER_KEY = 16
MOST_BITS = 1 << 26

PLACE = ["doc_id", "__text"]


def hashed_words(docs: DataFrame) -> DataFrame:
    """``docs`` with the hashes of the words of ``text`` in place of it."""
    text = F.col("text")
    for blank in "\t\n\x0b\f\r":
        text = F.replace(text, F.lit(blank), F.lit(" "))
    docs = docs.withColumn("text", F.array_remove(F.split(text, " "), ""))
    return docs.withColumn("hashes", F.transform("text", lambda word: F.xxhash64(word))).drop("text")


def fingerprints(docs: DataFrame, min_words: int) -> DataFrame:
    """Every window of ``min_words`` words with its fingerprint, neighbours that share one in a single row.

    The fingerprint of a window is the short run at the word with the smallest hash, the
    first of several. Columns: ``first`` and ``last`` window, ``mark`` (hash of the short
    run) and ``content`` (hash of all words of the windows).

    Each window is a row of its own until those that keep the fingerprint of the one before
    are dropped. Spark compiles that, but not a function over the elements of an array.
    """
    short = min(SHORT_RUN, min_words)
    reach = min_words - short
    windows = F.size("hashes") - (min_words - 1)
    rows = hashed_words(docs).withColumn("first", F.explode(F.when(windows > 0, F.sequence(F.lit(0), windows - 1))))
    run = lambda begin, length: F.slice("hashes", begin + 1, length)
    first, at = F.col("first"), F.col("at")
    if reach:
        # Either the smallest hash has just left the window, or a smaller one comes in.
        shared = F.array_min(run(first, reach))
        rows = rows.filter((first == 0) | (F.get("hashes", first - 1) <= shared) | (F.get("hashes", first + reach) < shared))
    rows = rows.withColumn("least", F.array_min(run(first, reach + 1)))
    rows = rows.withColumn("at", first + F.array_position(run(first, reach + 1), F.col("least")).cast("int") - 1)
    # From here on a row holds just the words of its windows.
    coming, words = run(first + reach + 1, at - first), run(first, min_words + reach)
    rows = rows.select(*PLACE, "first", "at", "least", coming.alias("coming"), words.alias("hashes"))
    # The fingerprint stays until a smaller hash comes in, its word leaves or the text ends.
    smaller = F.array_position(F.transform("coming", lambda h: h < F.col("least")), True).cast("int")
    rows = rows.withColumn("smaller", smaller)
    stays = F.when(F.col("smaller") > 0, F.col("smaller") - 1).otherwise(F.size("coming"))
    rows = rows.withColumn("last", first + F.least(stays, F.size("hashes") - min_words))
    mark, content = run(at - first, short), run(F.lit(0), F.col("last") - first + min_words)
    return rows.select(*PLACE, "first", "last", F.xxhash64(mark).alias("mark"), F.xxhash64(content).alias("content"))


def join_named(rows: DataFrame, side: DataFrame, on: list[str], how: str) -> DataFrame:
    """Join ``rows`` with ``side``, which names few of them; ``how`` is inner or left.

    A small ``side`` is broadcast. Otherwise a set of bits is, one for the hash of each
    key, and only rows whose bit is set are shuffled, so most others stay where they are.
    Too few bits let more rows through; the result is the same.
    """
    side = materialised(side)
    if is_small(side):
        return rows.join(F.broadcast(side), on, how)
    size = min(BITS_PER_KEY * side.count(), MOST_BITS)
    bit = F.pmod(F.xxhash64(*on), F.lit(size))
    number, mask = F.floor(bit / 64).alias("__number"), F.expr("shiftleft(1L, cast(__bit % 64 AS int))")
    bits = side.select(bit.alias("__bit"), number).groupBy("__number").agg(F.bit_or(mask).alias("__bits"))
    marked = rows.withColumn("__bit", bit).withColumn("__number", F.floor(F.col("__bit") / 64))
    marked = marked.join(F.broadcast(bits), "__number", how)
    named = F.coalesce(F.col("__bits").bitwiseAND(mask) != 0, F.lit(False))
    added = ["__bit", "__number", "__bits"]
    joined = marked.filter(named).drop(*added).join(side, on, how)
    if how == "inner":
        return joined
    return joined.unionByName(marked.filter(~named).drop(*added), allowMissingColumns=True)


def marked_copies(rows: DataFrame, min_words: int) -> DataFrame:
    """``rows`` with ``copy``: whether the same content stands at an earlier place that does not overlap."""
    place = F.struct(*PLACE, "first")
    places = rows.groupBy("content").agg(F.min(place).alias("origin"), F.max(place).alias("latest"))
    # Kept apart from the join, so that the copies of a very common passage need not end up in one task.
    repeated = places.filter("origin < latest").select("content", "origin")
    same = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("__text") == F.col("origin.__text"))
    copy = F.when(same, F.col("first") >= F.col("origin.first") + min_words).otherwise(place > F.col("origin"))
    joined = join_named(rows, repeated, ["content"], "left")
    return joined.withColumn("copy", F.col("origin").isNotNull() & copy).drop("origin")


def stored(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and keep them as Parquet, which takes far less room than a checkpoint of narrow rows."""
    path = new_output_dir(rows.sparkSession, "line_dedup")
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def with_shared_marks(rows: DataFrame) -> DataFrame:
    """The windows whose fingerprint stands at two places."""
    marks = rows.groupBy("mark").count().filter("count > 1").select("mark")
    return stored(join_measured(rows, marks, ["mark"], "left_semi"))


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Runs of words that stand earlier in the corpus: document key, first and last word of each run.

    Earlier means a smaller doc_id (null first), then a smaller text hash, then a
    smaller position, so a passage repeated within a document is a run as well.
    """
    texts = docs.select("doc_id", document_key()[1], text_or_empty().alias("text"))
    found = with_shared_marks(stored(fingerprints(texts, min_words)))
    found = stored(marked_copies(found, min_words))

    # An earliest window lies in a stretch that is no copy, so the others need not be looked at again.
    edges = with_shared_marks(found.filter("not copy"))
    edges = edges.groupBy(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__id"), "__text")
    edges = edges.agg(F.collect_set(F.struct("first", "last")).alias("edges"))
    rows = hashed_words(join_named(texts.withColumn("__id", document_key()[0]), edges, KEY, "inner"))
    rows = rows.select(*PLACE, "hashes", F.explode("edges").alias("edge"))
    rows = rows.select(*PLACE, "hashes", F.explode(F.sequence("edge.first", "edge.last")).alias("first"))
    windows = rows.select(*PLACE, "first", F.xxhash64(F.slice("hashes", F.col("first") + 1, min_words)).alias("content"))
    windows = marked_copies(stored(windows), min_words)

    copies = found.filter("copy").select(*PLACE, "first", "last")
    copies = copies.union(windows.filter("copy").select(*PLACE, "first", F.col("first").alias("last")))
    copies = copies.withColumn("last", F.col("last") + (min_words - 1))
    by = Window.partitionBy(*PLACE).orderBy("first", "last")
    before = F.max("last").over(by.rowsBetween(Window.unboundedPreceding, -1))
    runs = copies.withColumn("begins", F.coalesce(F.col("first") > before + 1, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("begins").over(by.rowsBetween(Window.unboundedPreceding, 0)))
    runs = runs.groupBy(*PLACE, "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__id"), "__text", "first", "last")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, also where Spark copies the whole expression, as into a filter."""
    return F.element_at(F.transform(F.array(value), use), 1)


def without_runs(words: Column, runs: Column) -> Column:
    """The text left of ``words`` without sorted ``runs``, and the number of ``lines`` that lost words."""
    text = lambda first, after: F.array_join(F.slice(words, first + 1, after - first), "")
    breaks = lambda x: F.length(x) - F.length(F.replace(x, F.lit("\n"), F.lit("")))
    trimmed = lambda x: F.regexp_replace(x, r"^\s+", "")

    def part(run: Column, n: Column) -> Column:
        after = F.when(n + 1 < F.size(runs), F.get(runs, n + 1)["first"]).otherwise(F.size(words))
        return F.struct(text(run["first"], run["last"] + 1).alias("cut"), text(run["last"] + 1, after).alias("rest"))

    def joined(parts: Column) -> Column:
        # A line break inside or before what is cut still parts the words around it.
        broken = lambda p: (breaks(p["cut"]) > 0) & (p["rest"] != "") & ~p["rest"].rlike(r"^\s*\n")
        rest = F.transform(parts, lambda p: F.when(broken(p), F.concat(F.lit("\n"), trimmed(p["rest"]))).otherwise(p["rest"]))
        head = text(F.lit(0), F.get(runs, 0)["first"])
        left = F.array_join(rest, "")
        # Runs that end and begin in one line share it.
        apart = lambda p, n: (n + 1 == F.size(parts)) | (breaks(p["rest"]) + breaks(F.regexp_extract(F.get(parts, n + 1)["cut"], r"^\s*", 0)) > 0)
        lines = F.transform(parts, lambda p, n: breaks(trimmed(p["cut"])) + apart(p, n).cast("int"))
        count = F.aggregate(lines, F.lit(0), lambda a, b: a + b)
        return F.struct(F.when(head == "", trimmed(left)).otherwise(F.concat(head, left)).alias("text"), count.alias("lines"))

    return bound(F.transform(runs, part), joined)


def delete_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with every later copy of a passage deleted from ``text``, and ``deleted_lines`` added.

    Just the copied words go. A line that held nothing else goes with them, and so
    do empty lines between them, and at the start of a text. ``deleted_lines`` counts the lines deleted in whole
    or in part. A null text stays null. Rows that agree in doc_id and text count as
    one document and get the same result. Shorter repeats, such as a shared greeting,
    stay. A document that held nothing else is left with an empty text. Further
    columns stay as they are; one named deleted_lines is replaced.
    """
    runs = repeated_runs(docs, min_words).groupBy(*KEY).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("__runs"))
    columns = [c for c in docs.columns if c != "deleted_lines"]
    rows = join_named(docs.select(*columns, *document_key()), runs, KEY, "left")
    # Each word with the blanks before it; blanks at the end come last.
    words = F.split("text", r"(?<=\S)(?=\s)")
    rows = rows.withColumn("__cut", F.when(F.col("__runs").isNotNull(), bound(words, lambda w: without_runs(w, F.col("__runs")))))
    text = F.when(F.col("__runs").isNull(), F.col("text")).otherwise(F.col("__cut.text")).alias("text")
    count = F.coalesce("__cut.lines", F.lit(0)).alias("deleted_lines")
    return rows.select(*(text if c == "text" else F.col(f"`{c}`") for c in columns), count)
