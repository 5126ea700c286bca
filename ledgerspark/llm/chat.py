"""Chat conversations as training text, with shared beginnings stored once.

Conversations sorted by their turns form a prefix tree in depth-first order.  A
pack is a stretch of that order: one text in which every turn that several of
its conversations begin with stands once.  Each turn has the position of its
first character within its own conversation, and the stretches of the pack that it may attend to
besides itself: its ancestors.  A pack has a bounded size, so conversations that
many share are spread over packs, each of which starts with the turns it needs.

A turn is ``<|role|>text<|end|>``.  In roles and texts a backslash and a bar
get a backslash in front, so no text can pass for a mark, and it can be undone.
Positions count characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
# A pack is closed when it has this many characters or conversations.
PACK_CHARS, PACK_CONVERSATIONS = 1 << 16, 1024

_SPAN = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_TURN = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("position", pa.int64()), ("loss", _SPAN), ("attends", pa.list_(_SPAN))])
_MEMBER = pa.struct([("conv_id", pa.int64()), ("turn", pa.int64())])
_PACK = pa.schema([("text", pa.string()), ("turns", pa.list_(_TURN)), ("conversations", pa.list_(_MEMBER))])
PACK_SCHEMA = (
    "text string, turns array<struct<start: long, stop: long, position: long, loss: struct<start: long, stop: long>,"
    " attends: array<struct<start: long, stop: long>>>>, conversations array<struct<conv_id: long, turn: long>>"
)
_MARKED = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>((?:[^\\|]|\\.)*)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return text.replace("\\", "\\\\").replace("|", "\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def parse_turns(text: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    return [(unescape(role), unescape(said)) for role, said in _MARKED.findall(text)]


class _Pack:
    """One pack under construction; ``path`` is the branch of the latest conversation."""

    def __init__(self):
        self.parts, self.turns, self.members, self.size = [], [], [], 0
        self.path: list[tuple[tuple[str, str], int]] = []

    def add(self, conv_id: int | None, said: list[tuple[str, str]], trained: str) -> None:
        shared = 0
        while shared < min(len(said), len(self.path)) and self.path[shared][0] == said[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in said[shared:]:
            head, body = f"<|{escape(role)}|>", escape(text)
            start, stop = self.size, self.size + len(head) + len(body) + len(END)
            position, attends = 0, []
            if self.path:
                parent = self.turns[self.path[-1][1]]
                position = parent["position"] + parent["stop"] - parent["start"]
                attends = [*parent["attends"], {"start": parent["start"], "stop": parent["stop"]}]
                if len(attends) > 1 and attends[-2]["stop"] == attends[-1]["start"]:
                    attends[-2:] = [{"start": attends[-2]["start"], "stop": attends[-1]["stop"]}]
            loss = {"start": start + len(head), "stop": start + len(head) + len(body)} if role == trained else None
            self.path.append(((role, text), len(self.turns)))
            self.turns.append({"start": start, "stop": stop, "position": position, "loss": loss, "attends": attends})
            self.parts += [head, body, END]
            self.size = stop
        self.members.append({"conv_id": conv_id, "turn": self.path[-1][1]})

    def row(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"text": "".join(self.parts), "turns": self.turns, "conversations": self.members}], _PACK)


def packed_conversations(rows: DataFrame, trained: str = "assistant") -> DataFrame:
    """Packs of all conversations in ``rows(conv_id, turn, role, text)``; only turns of role ``trained`` bear loss.

    Turns are ordered by ``turn``, then role and text; null roles and texts
    count as empty; repeated rows are turns of their own.  Rows without a
    conversation id form one conversation.  Equal conversations share all turns.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("said"))
    whole = whole.withColumn("path", F.transform("said", lambda t: F.xxhash64(t["role"], t["text"])))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = _Pack()
        for batch in batches:
            for k in range(batch.num_rows):
                turns = [(t["role"], t["text"]) for t in batch.column(1)[k].as_py()]
                current.add(batch.column(0)[k].as_py(), turns, trained)
                if current.size >= PACK_CHARS or len(current.members) >= PACK_CONVERSATIONS:
                    yield current.row()
                    current = _Pack()
        if current.members:
            yield current.row()

    return ordered.select("conv_id", "said").mapInArrow(pack, PACK_SCHEMA)


def unpacked_conversations(packs: DataFrame) -> DataFrame:
    """``(conv_id, text, loss)``: every conversation as its last turn sees it, and its stretches that bear loss."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.string(), pa.list_(_SPAN)]
        for batch in batches:
            for text, turns, members in zip(*(column.to_pylist() for column in batch.columns)):
                starts = [t["start"] for t in turns]
                order = {start: n for n, start in enumerate(starts)}
                out = []
                for member in members:
                    last = turns[member["turn"]]
                    seen = [*last["attends"], {"start": last["start"], "stop": last["stop"]}]
                    loss = []
                    for span in seen:
                        at = span["start"]
                        while at < span["stop"]:
                            turn = turns[order[at]]
                            if turn["loss"]:
                                shift = turn["position"] - turn["start"]
                                loss.append({key: value + shift for key, value in turn["loss"].items()})
                            at = turn["stop"]
                    out.append((member["conv_id"], "".join(text[s["start"] : s["stop"]] for s in seen), loss))
                yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out), kinds)], ["conv_id", "text", "loss"])

    return packs.mapInArrow(unpack, "conv_id long, text string, loss array<struct<start: long, stop: long>>")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Packs all conversations, reads them back and gives digests of their turns and of what bears loss."""

    @F.udf("array<struct<role: string, text: string>>", useArrow=True)
    def turns(text):
        return parse_turns(text)

    plain = lambda text: F.regexp_replace(text, r"(?s)\\(.)", "$1")
    back = unpacked_conversations(packed_conversations(rows))
    masked = F.array_join(F.transform("loss", lambda s: plain(F.substring("text", s["start"].cast("int") + 1, (s["stop"] - s["start"]).cast("int")))), "")
    back = back.select("conv_id", turns("text").alias("turns"), masked.alias("masked"), F.char_length("text").cast("long").alias("formatted_chars"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.char_length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
