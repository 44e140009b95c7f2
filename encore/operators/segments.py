"""Combinations of circumstances whose effect none of their parts explains."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.measures import INFLUENCE_FACTORS


def skip_segments(
    counted: DataFrame, factors=tuple(INFLUENCE_FACTORS), target: str = "is_skipped", weight: str = "n", min_support: int = 100
) -> DataFrame:
    """Segments of two or three factor levels beside the highest rate among their parts.

    `counted` holds events counted in `weight` per combination of factors and
    target.  A part fixes some, but not all, of the segment's levels.
    stands_out tells that the segment's rate exceeds the highest rate of its
    parts by more than three standard errors.  Sizes depend on the number of
    levels alone, not on that of events.
    """
    n, hit = F.col(weight), F.when(F.col(target), F.col(weight)).otherwise(0)
    cells = counted.where(F.col(target).isNotNull()).groupBy(*factors).agg(F.sum(n).alias("n"), F.sum(hit).alias("hits"))

    def level(i: int):
        # the text of a level starts with =, so that the empty text can stand for NULL, which equals nothing in a join
        text = F.coalesce(F.concat(F.lit("="), F.col(factors[i]).cast("string")), F.lit(""))
        return F.struct(F.lit(i).alias("factor"), text.alias("level"))

    chosen = [c for size in (1, 2, 3) for c in combinations(range(len(factors)), size)]
    listed = F.explode(F.array(*[F.array(*map(level, c)) for c in chosen])).alias("parts")
    groups = cells.select(listed, "n", "hits").groupBy("parts").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))

    segments = groups.where((F.size("parts") > 1) & (F.col("n") >= min_support)).withColumnRenamed("parts", "segment")
    singles = F.transform("segment", lambda p: F.array(p))
    # leaving out one level of three gives the pairs
    pairs = F.transform("segment", lambda out: F.filter("segment", lambda p: p["factor"] != out["factor"]))
    of_segment = F.when(F.size("segment") == 3, F.concat(singles, pairs)).otherwise(singles)
    rates = groups.select("parts", (F.col("hits") / F.col("n")).alias("part_rate"))
    judged = (
        segments.select("segment", "n", "hits", F.explode(of_segment).alias("parts"))
        .join(rates, "parts")
        .groupBy("segment", "n", "hits")
        .agg(F.max("part_rate").alias("parts_rate"))
        .withColumn("rate", F.col("hits") / F.col("n"))
    )

    def named(i: int):
        part, there = F.get("segment", F.lit(i)), F.size("segment") > i
        factor = F.when(there, F.element_at(F.array(*map(F.lit, factors)), part["factor"] + 1))
        text = F.when(there & (part["level"] != ""), F.substr(part["level"], F.lit(2)))
        return factor.alias(f"factor_{i + 1}"), text.alias(f"level_{i + 1}")

    p = F.col("parts_rate")
    return judged.select(
        *[column for i in range(3) for column in named(i)],
        F.col("n").cast("bigint").alias("streams"),
        "rate",
        "parts_rate",
        F.when(p != 0, F.col("rate") / p).alias("lift"),
        (F.col("rate") - p > 3 * F.sqrt(p * (1 - p) / F.col("n"))).alias("stands_out"),
    )
