"""Asking the model for rule sets: proposals over batches of merchant names,
then a review pass over each proposal.

Names are numbered in their order and cut into batches of ``batch_size``, so
no prompt holds more, and the same names always give the same prompts.  Replies come out in the shape of the
recorded rule replies: (reply_id, batch_id, stage, reply), and are written
once to the shared folder so a recomputed stage asks nothing again.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerspark.operators.keys import number_rows
from ledgerspark.operators.rules import unfence
from ledgerspark.schemas import DEFAULT_SUB_CAT, LABELS
from ledgerspark.session import materialize

# Functions of this module run inside Python tasks; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# What a review has to correct; a default that callers may replace.
REVIEW_PRINCIPLES = """People, friends and family belong to 转账.
Banks belong to 还款.
Wealth management belongs to 理财.
Supermarkets, convenience stores and fresh food belong to 购物.
Travel, guest houses and hotels belong to 住宿.
Games, software and subscriptions belong to 娱乐; hairdressers do not belong to 娱乐.
Use only the categories """ + ", ".join(LABELS) + """.
Use no keyword that is not in the merchant list."""

REPLY_SCHEMA = T.StructType(
    [
        T.StructField("reply_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("reply", T.StringType()),
    ]
)


def proposal_prompt(names: str) -> str:
    """Prompt asking for a rule object over the ten labels for some merchant names."""
    shape = {label: {"main_cat": label, "sub_cat": DEFAULT_SUB_CAT, "is_essential": 1, "keywords": []} for label in LABELS}
    return (
        "Group these merchant names into spending categories. Allowed are only these: "
        + ", ".join(LABELS)
        + ". Reply with one JSON object of this shape and nothing else, "
        "using only whole merchant names from the list as keywords:\n"
        + json.dumps(shape, ensure_ascii=False)
        + "\nMerchant names, one per line:\n"
        + names
    )


def review_prompt(proposal: str, guidance: str) -> str:
    """Prompt asking the model to correct a proposed rule object by written principles."""
    return (
        "Review this proposed category rule object and correct it by these principles:\n"
        + guidance
        + "\nReply with the corrected JSON object only.\n"
        + proposal
    )


def _ask(model: Callable[[str], str]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = []
            for prompt in batch["prompt"]:
                try:
                    reply = model(prompt)
                    replies.append(None if reply is None else str(reply))
                except Exception:
                    replies.append(None)
            out = batch.drop(columns=["prompt"])
            out["reply"] = replies
            yield out

    return run


def proposal_prompts(names: DataFrame, batch_size: int = 200, column: str = "name") -> DataFrame:
    """``(batch_id, names, prompt)``: the distinct names in batches of ``batch_size``, the last one smaller.

    Names are ordered by their bytes, so the order of the rows changes nothing.
    """
    distinct = names.select(F.col(column).alias("name")).where("name IS NOT NULL").distinct()
    numbered = number_rows(distinct, ["name"], "n", -1)
    batches = numbered.groupBy(F.floor(F.col("n") / batch_size).alias("batch_id")).agg(F.sort_array(F.collect_list("name")).alias("names"))
    return batches.select("batch_id", "names", F.concat(F.lit(proposal_prompt("")), F.array_join("names", "\n")).alias("prompt"))


def propose_rules(
    names: DataFrame,
    model: Callable[[str], str],
    batch_size: int = 200,
    column: str = "name",
) -> DataFrame:
    """One 'propose' reply per batch of ``proposal_prompts``."""
    prompts = proposal_prompts(names, batch_size, column).select(
        (F.col("batch_id") * 2 + 1).cast("bigint").alias("reply_id"), "batch_id", F.lit("propose").alias("stage"), "prompt"
    )
    tasks = names.sparkSession.sparkContext.defaultParallelism
    asked = prompts.repartition(tasks, "batch_id").mapInPandas(_ask(model), REPLY_SCHEMA)
    return materialize(asked, "proposals")


def review_prompts(replies: DataFrame, guidance: str = REVIEW_PRINCIPLES) -> DataFrame:
    """``(reply_id, batch_id, proposal, prompt)`` for every 'propose' reply: its body without the
    code fence, whether or not it parses, and the request to correct it."""
    proposals = replies.where(F.col("stage") == "propose").select("reply_id", "batch_id", unfence(F.col("reply")).alias("proposal"))
    return proposals.withColumn("prompt", F.concat(F.lit(review_prompt("", guidance)), F.coalesce("proposal", F.lit("{}"))))


def review_rules(proposals: DataFrame, model: Callable[[str], str], guidance: str) -> DataFrame:
    """One 'review' reply per proposal; a failed proposal call is reviewed as empty."""
    inputs = review_prompts(proposals, guidance).select(
        (F.col("reply_id") + 1).cast("bigint").alias("reply_id"), "batch_id", F.lit("review").alias("stage"), "prompt"
    )
    tasks = proposals.sparkSession.sparkContext.defaultParallelism
    spread = inputs.repartition(tasks, "batch_id")
    asked = spread.mapInPandas(_ask(model), REPLY_SCHEMA)
    return materialize(asked, "reviews")


def ask_for_rules(
    merchants: DataFrame, model: Callable[[str], str], guidance: str, batch_size: int = 200
) -> DataFrame:
    """Proposals and reviews for the distinct merchant names, as rule replies."""
    names = merchants.select(F.col("original_name").alias("name"))
    proposals = propose_rules(names, model, batch_size)
    return proposals.unionByName(review_rules(proposals, model, guidance))
