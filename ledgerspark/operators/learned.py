"""Learning spending categories from the merchant names that keyword rules settle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.functions import merchant_key
from ledgerspark.functions.text import ustrip
from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.session import materialize

# Parts of the settled names; each part is judged by what the others teach.
FOLDS = 10
# Length in characters of the longest piece of a name that can speak for a category.
LONGEST = 3
# How much more a piece counts that is typical of one category than one that several share.
SHARPNESS = 6
# Names without a category are judged by all settled names.
_ALL = -1
# Votes are whole numbers, so that sums don't depend on the order of rows.
_UNIT = 10**12


def _pieces(name: Column) -> Column:
    """The distinct runs of one to ``LONGEST`` characters of a name, its beginning and end marked."""
    text = F.concat(F.lit("\x02"), F.lower(ustrip(name)), F.lit("\x03"))

    def runs(size: int) -> Column:
        starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda at: F.substring(text, at, size))

    return F.array_distinct(F.concat(*[runs(size) for size in range(1, LONGEST + 1)]))


def _with_folds(names: DataFrame) -> DataFrame:
    """All spellings of a name fall in one part: case, accents, width and outer white space don't count."""
    keyed = names.withColumn("_key", merchant_key(ustrip("counterparty")))
    parts = keyed.where("rule_cat IS NOT NULL").groupBy("_key").agg(F.min("counterparty").alias("_one"))
    parts = parts.select("_key", F.pmod(F.xxhash64("_one"), F.lit(FOLDS)).cast("int").alias("_fold"))
    settled = F.when(F.col("rule_cat").isNotNull(), F.col("_fold")).otherwise(_ALL)
    return keyed.join(parts, "_key", "left").select("counterparty", "rule_cat", settled.alias("fold"))


def _votes(taught: DataFrame, key: list[str]) -> DataFrame:
    """``(*key, fold, cat, vote)``: what names outside of ``fold`` say, from ``taught(*key, fold, cat)``.

    The counts of one key are at most one for each part and category, so they fit in one row.
    """
    counts = taught.groupBy(*key, "fold", "cat").agg(F.count(F.lit(1)).alias("n"))
    cells = counts.groupBy(*key).agg(F.collect_list(F.struct("fold", "cat", "n")).alias("cells"))
    judged = cells.select(*key, "cells", F.explode(F.array_distinct(F.concat(F.col("cells.fold"), F.array(F.lit(_ALL))))).alias("fold"))
    others = judged.select(*key, "fold", F.explode(F.filter("cells", lambda c: c["fold"] != F.col("fold"))).alias("cell"))
    told = others.groupBy(*key, "fold", F.col("cell.cat").alias("cat")).agg(F.sum("cell.n").alias("n"))
    share = F.col("n") / (F.sum("n").over(Window.partitionBy(*key, "fold")) + 1)
    return told.select(*key, "fold", "cat", F.floor(F.pow(share, F.lit(SHARPNESS)) * _UNIT).alias("vote"))


def _winner(votes: DataFrame, key: str) -> DataFrame:
    """The category with the most votes; ties go to the one that sorts first."""
    return votes.groupBy(key).agg(F.min_by("cat", F.struct(-F.col("vote"), F.col("cat"))).alias("cat"))


def learn_categories(names: DataFrame) -> DataFrame:
    """``names(counterparty, rule_cat)``, one row per name, with ``learned_cat``.

    Every piece of a name votes for the categories of the settled names that
    share it, the more the purer it is.  A settled name is judged only by
    names of other parts, so ``learned_cat`` against ``rule_cat`` measures how
    well unsettled names are judged.  Names that share no piece with others
    get the most frequent category; NULL comes out only where there is nothing
    to learn from.
    """
    names = materialize(_with_folds(names), "settled-names")
    pieces = names.select("counterparty", "fold", F.col("rule_cat").alias("cat"), F.explode(_pieces(F.col("counterparty"))).alias("piece"))
    model = materialize(_votes(pieces.where("cat IS NOT NULL").drop("counterparty"), ["piece"]), "name-pieces")
    heard = pieces.drop("cat").join(broadcast_if_small(model), ["piece", "fold"])
    best = _winner(heard.groupBy("counterparty", "cat").agg(F.sum("vote").alias("vote")), "counterparty")

    # One row for each part at most.  A part that holds no settled name is never asked for.
    settled = names.where("rule_cat IS NOT NULL").select(F.lit(0).alias("any"), "fold", F.col("rule_cat").alias("cat"))
    usual = _winner(_votes(settled, ["any"]), "fold").withColumnRenamed("cat", "usual")
    judged = names.join(best, "counterparty", "left").join(F.broadcast(usual), "fold", "left")
    return judged.select("counterparty", "rule_cat", F.coalesce("cat", "usual").alias("learned_cat"))
