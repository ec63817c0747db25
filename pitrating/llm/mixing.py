"""Mix sources to target weights by Poisson replication.

Each source gets the mean repetition rate that turns its share of the documents
into its target weight. A document's number of copies is drawn from the Poisson
distribution of that mean by inverting it at a number hashed from the document
and a seed, so a rerun draws the same copies. All work is done by DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitrating.llm.shared import document_key, join_measured, materialised

# Without given weights, a source of n documents weighs n to this power.
TEMPER = 0.5


def uniform(*parts: Column) -> Column:
    """A number above 0 and below 1 that depends on the values of ``parts`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") + 0.5) / F.lit(float(1 << 53))


def log_factorial(k: Column) -> Column:
    """Natural logarithm of k!, by Stirling's series from where it is as exact as a double."""
    x = k.cast("double")
    series = x * F.log(x) - x + F.log(x * (2 * math.pi)) / 2 + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
    return F.when(k <= 20, F.log(F.factorial(F.least(k, F.lit(20))))).otherwise(series)


def poisson_chances(rate: Column) -> Column:
    """Chances of ``first``, first + 1, ... copies for a mean of ``rate``.

    Numbers of copies that are over twelve standard deviations from the mean are left
    out, so the array grows with the root of the mean.
    """
    spread = 12 * F.sqrt(rate) + 20
    first = F.greatest(F.lit(0), rate - spread).cast("int")
    chance = lambda k: F.exp(k * F.log(rate) - rate - log_factorial(k))
    chances = F.when(rate > 0, F.transform(F.sequence(first, (rate + spread).cast("int")), chance)).otherwise(F.array(F.lit(1.0)))
    return F.struct(first.alias("first"), chances.alias("chances"))


def drawn_copies(table: Column, draw: Column) -> Column:
    """Number of copies at which the summed chances of ``table`` reach ``draw``."""

    def step(done: Column, chance: Column) -> Column:
        total = done["total"] + chance
        return F.struct(total.alias("total"), (done["copies"] + (total < draw).cast("int")).alias("copies"))

    start = F.struct(F.lit(0.0).alias("total"), table["first"].alias("copies"))
    return F.aggregate(table["chances"], start, step)["copies"]


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, temper: float = TEMPER) -> DataFrame:
    """One row per source: documents, target weight and mean repetition rate.

    ``weights`` gives each source's part of the mix; sources it leaves out get
    none. Without it, larger sources are damped by ``temper``. On average the mix
    has as many documents as the input.
    """
    sizes = docs.groupBy(F.coalesce("source", F.lit("")).alias("__source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights:
        given = F.create_map(*(F.lit(x) for pair in weights.items() for x in pair))
        weight = F.coalesce(given[F.col("__source")], F.lit(0.0))
    else:
        weight = F.pow(F.col("documents").cast("double"), F.lit(temper))
    present = materialised(sizes.withColumn("weight", weight.cast("double")))
    documents, total = present.agg(F.sum("documents"), F.sum("weight")).first()
    rate = F.col("weight") * (documents / total if total else 0.0) / F.col("documents")
    return present.withColumn("rate", rate)


def mix_sources(
    docs: DataFrame,
    weights: dict[str, float] | None = None,
    seed: int = 17,
    temper: float = TEMPER,
) -> DataFrame:
    """``docs`` repeated towards the target weights and shuffled globally, with ``copy`` (from 0) added.

    Documents without a source form a source of their own, named by the empty
    string. Rows that agree in doc_id and text are repeated equally often. Further
    columns stay; one named copy is replaced.
    """
    rates = source_rates(docs, weights, temper).select("__source", poisson_chances(F.col("rate")).alias("__chances"))
    columns = [F.col(f"`{c}`") for c in docs.columns if c != "copy"]
    keyed = docs.select(*columns, F.coalesce("source", F.lit("")).alias("__source"), *document_key())
    keyed = join_measured(keyed, rates, ["__source"], "left")
    draw = uniform(F.col("__id"), F.col("__text"), F.lit(seed))
    drawn = keyed.withColumn("__copies", drawn_copies(F.col("__chances"), draw)).filter("__copies > 0")
    repeated = drawn.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    repeated = repeated.withColumn("__order", F.xxhash64("__id", "__text", "copy", F.lit(seed)))
    # A random partition and a random place within it: a random order over all rows.
    return repeated.repartition("__order").sortWithinPartitions("__order").select(*columns, "copy")
