"""Assignment of rows to shards on a consistent-hash ring with bounded loads.

Every shard owns many points on a ring, its virtual nodes; a row belongs to the
next point clockwise from the hash of its key.  A shard takes rows only up to
its bound; what overflows continues clockwise to the next shard with room.

The walk around the ring needs only the number of rows before each point, a
table whose size is set by the ring and not by the data.  It gives, for every
arc, which stretch of its rows goes to which shard; each row then finds its
place from its rank within its arc.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import materialize
from ledgerspark.tables import read_table

VIRTUAL_NODES = 256
_RING = 1 << 32


def ring_points(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> list[tuple[int, int]]:
    """``(position, shard)`` of all virtual nodes, clockwise; a shard's points don't depend on the others."""
    return sorted(
        (int.from_bytes(hashlib.sha256(f"{shard}/{node}".encode()).digest()[:4], "big"), shard)
        for shard in range(shards)
        for node in range(virtual_nodes)
    )


def walk_ring(owners: list[int], counts: list[int], bounds: list[int]) -> list[tuple[int, int, int, int, int]]:
    """``(arc, first rank, end rank, shard, first slot)``: where the rows of each arc go.

    ``owners`` has each point's shard clockwise, ``counts`` the rows that hash
    to the arc before it.  Rows that their shard has no room for wait and go on
    to the next point, behind them those of the next arc.
    """
    used, plan = [0] * len(bounds), []
    waiting: list[tuple[int, int, int]] = []
    for turn in range(2):
        for arc, shard in enumerate(owners):
            if not turn and counts[arc]:
                waiting.append((arc, 0, counts[arc]))
            room, rest = bounds[shard] - used[shard], []
            for at, first, end in waiting:
                taken = min(room, end - first)
                if taken:
                    plan.append((at, first, first + taken, shard, used[shard]))
                    used[shard] += taken
                    room -= taken
                if first + taken < end:
                    rest.append((at, first + taken, end))
            waiting = rest
    if waiting:
        raise ValueError("the shards' bounds are smaller than the number of rows")
    return plan


def assign_shards(
    frame: DataFrame, key_col: str, shards: int, slack: float = 0.0, virtual_nodes: int = VIRTUAL_NODES
) -> DataFrame:
    """``frame`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    No shard takes more than its share of rows times ``1 + slack``.  With no
    slack the counts differ by one at most; with more, fewer rows move when the
    number of shards changes.  A null key is a key like any other; rows with
    equal keys follow each other on the ring, so a very frequent key fills
    several shards.  Columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    names = [c for c in frame.columns if c.lower() not in ("shard", "slot")]
    points = ring_points(shards, virtual_nodes)
    positions = np.array([p for p, _ in points])

    @F.pandas_udf("int")
    def arc(at: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, at) % len(positions))

    # The caller's columns travel in one struct, so their names cannot clash with those used here.
    rows = frame.select(F.struct(*names).alias("row"), F.pmod(F.xxhash64(F.col(key_col)), F.lit(_RING)).alias("_at"))
    rows = materialize(rows.withColumn("_arc", arc("_at")), "ring")
    # Rows of an arc are numbered in parts, so that a frequent key is not one task's work.
    part = F.pmod(F.xxhash64("row"), F.lit(64)).cast("int")
    rows = rows.withColumn("_part", part)
    sizes = sorted(map(tuple, rows.groupBy("_arc", "_part").count().collect()))  # 64 for each point at most
    counts, before = [0] * len(points), []
    for arc, p, n in sizes:
        before.append((arc, p, counts[arc]))
        counts[arc] += n
    total = sum(counts)
    share, more = divmod(total, shards)
    bounds = [int((share + (s < more)) * (1 + slack)) for s in range(shards)]
    plan = walk_ring([s for _, s in points], counts, bounds)
    spark = frame.sparkSession
    offsets = spark.createDataFrame(before or [(0, 0, 0)], "_arc int, _part int, _before long")
    routes = spark.createDataFrame(plan or [(0, 0, 0, 0, 0)], "_arc int, _first long, _end long, shard int, _slot long")
    routes = routes.groupBy("_arc").agg(F.collect_list(F.struct("_first", "_end", "shard", "_slot")).alias("_routes"))
    rank = F.row_number().over(Window.partitionBy("_arc", "_part").orderBy("_at", F.xxhash64("row"))) - 1
    ranked = rows.withColumn("_rank", rank).join(F.broadcast(offsets), ["_arc", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))
    route = F.element_at(F.filter("_routes", lambda r: (r["_first"] <= F.col("_rank")) & (F.col("_rank") < r["_end"])), 1)
    placed = ranked.join(F.broadcast(routes), "_arc").withColumn("_route", route)
    return placed.select("row.*", F.col("_route.shard").alias("shard"), (F.col("_route._slot") + F.col("_rank") - F.col("_route._first")).alias("slot"))


def sharded_documents(spark, sf_dir: str, shards: int = 16) -> DataFrame:
    """The shard and slot of every document, with counts at most one apart."""
    text = F.col("text")
    sized = read_table(spark, sf_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32")
    )
    placed = assign_shards(sized, "doc_id", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
