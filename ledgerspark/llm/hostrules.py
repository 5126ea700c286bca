"""Quality rules for texts, judged by themselves and by the host they come from.

Every text is measured by a few counts and fails when it is too short or
mostly repeats itself.  Failures are then added up by host.  A host with few
texts says little, so its failure rate is drawn towards the rate of all hosts
by a beta prior whose two parameters come from the hosts themselves.  Hosts
that still fail too often lose all their texts.

All work is done by Spark's own functions; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.operators.sizing import broadcast_if_small
from ledgerspark.session import materialize
from ledgerspark.tables import read_table

WHITE = " \t\n\x0b\f\r"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 3
LEAST_WORDS = 50
# Per cent of a text's words that repeated windows may cover.
MOST_REPEATED = 50
# A host whose shrunk failure rate is higher loses all its texts.
MOST_FAILURES = 0.5


def _repeated_windows(words: str, hashes: str, mask: str) -> Column:
    """The first positions of all ``WINDOW``-word windows that occur more than once, ascending.

    Each window becomes one number: its hash above, its position in the bits
    of ``mask`` below.  Sorting them brings equal windows together, and
    neighbours with equal hashes are compared word by word.
    """
    low = F.col(mask)

    def window(first: Column, k: Column) -> Column:
        hashed = F.xxhash64(first, *(F.get(hashes, k + j) for j in range(1, WINDOW)))
        return hashed.bitwiseAND(F.bitwise_not(low)).bitwiseOR(k.cast("long"))

    def at(place: Column) -> Column:
        return F.slice(words, place.bitwiseAND(low).cast("int") + 1, F.lit(WINDOW))

    def equal(x: Column, y: Column) -> Column:
        return F.when(x.bitwiseXOR(y).between(0, low), at(x) == at(y)).otherwise(False)

    def again(windows: Column) -> Column:
        found = F.filter(windows, lambda x, k: equal(x, F.get(windows, k - 1)) | equal(x, F.get(windows, k + 1)))
        return F.sort_array(F.transform(found, lambda x: x.bitwiseAND(low)))

    starts = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0)))
    # A list of one, so that the sorted windows are computed once and have a name.
    return F.get(F.transform(F.array(F.sort_array(F.transform(starts, window))), again), F.lit(0))


def text_counts(docs: DataFrame, text_col: str, *columns: Column) -> DataFrame:
    """``columns`` of every row with the counts that the rules use; a null text counts as empty.

    ``n_words`` and ``word_chars`` (characters in words); ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line; and
    ``n_repeat_words``, words under a window that occurs again in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.ltrim(line, F.lit(WHITE)) != "")
    split = docs.select(
        F.struct(*columns).alias("own"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        lines.alias("lines"),
        F.array_remove(F.split(text, f"[{WHITE}]"), "").alias("words"),
    )
    # As many low bits as a position needs.
    mask = F.expr("shiftleft(1L, length(bin(size(words)))) - 1")
    split = split.withColumns({"mask": mask, "hashes": F.transform("words", lambda word: F.xxhash64(word))})
    found = split.select(
        "own",
        F.size("words").alias("n_words"),
        F.char_length(F.array_join("words", "")).alias("word_chars"),
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _repeated_windows("words", "hashes", "mask").alias("repeated"),
    )
    # Each repeated window adds the words up to the next one, at most its own.
    added = F.transform("repeated", lambda x, k: F.least(F.lit(WINDOW), F.get("repeated", k + 1) - x))
    covered = F.aggregate(added, F.lit(0).cast("long"), lambda total, n: total + n)
    counts = [F.col(c).cast("long").alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines")]
    return found.select("own.*", *counts, covered.alias("n_repeat_words"))


def host_rates(judged: DataFrame) -> DataFrame:
    """``(host, n, failed, rate)`` from ``judged(host, base_failed)``: failure rates shrunk by a beta prior.

    The prior has the mean of all texts and the spread of the hosts' rates
    beyond what chance explains (method of moments).  Where hosts differ no
    more than by chance, all of them get the common rate.
    """
    hosts = judged.where("host IS NOT NULL").groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.count_if("base_failed").alias("failed"))
    total, failed, squares, count = hosts.agg(F.sum("n"), F.sum("failed"), F.sum(F.col("failed") * F.col("failed") / F.col("n")), F.count(F.lit(1))).first()
    mean = failed / total if total else 0.0
    chance = mean * (1 - mean)
    # Weighted squares of the rates around the mean; chance alone gives ``chance`` for each host but one.
    spread = ((squares or 0.0) - (total or 0) * mean**2 - (count - 1) * chance) / max(total or 0, 1)
    weight = max(chance / spread - 1, 0.0) if spread > 0 else float(total or 0)
    return hosts.withColumn("rate", (F.col("failed") + weight * mean) / (F.col("n") + weight))


def judged_texts(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    host: Column | None = None,
    most_failures: float = MOST_FAILURES,
) -> DataFrame:
    """``id_col``, the counts of ``text_counts``, ``base_failed`` and ``kept`` for every row of ``docs``.

    ``host`` names the host of a row (``source`` unless given; for web pages
    ``parse_url(url, 'HOST')``).  A text fails with fewer than ``LEAST_WORDS``
    words or with more than ``MOST_REPEATED`` per cent of them under repeated
    windows.  It is kept if neither it nor its host fails.

    Null, empty and blank texts have no words and fail.  Rows without a host
    are judged alone.  Repeated rows and rows that share an id each count.
    Further columns are not read.
    """
    host = F.col("source") if host is None else host
    counts = text_counts(docs, text_col, F.col(id_col).alias("id"), host.cast("string").alias("host"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MOST_REPEATED)
    judged = materialize(counts.withColumn("base_failed", failed), "text-rules")
    rejected = host_rates(judged).where(F.col("rate") > most_failures).select("host", F.lit(True).alias("host_failed"))
    found = judged.join(broadcast_if_small(rejected), "host", "left")
    kept = ~F.col("base_failed") & F.col("host_failed").isNull()
    return found.withColumn("kept", kept).drop("host", "host_failed").withColumnRenamed("id", id_col)


def ruled_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality rules over all documents, with their source as the host."""
    return judged_texts(read_table(spark, sf_dir, "documents"))
