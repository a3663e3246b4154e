"""Renders conversations from each participant's point of view, as training dialogues.

For every participant the dialogue is written with that speaker as the assistant
and all others as named users; system turns are context for everyone. The mask
lists the stretches of text to train on: the contents of the assistant's turns.

A dialogue of more than ``TURNS`` turns continues in further parts of that many
turns, so a conversation of any length is spread over tasks. System turns of the
first part stand at the head of all others too. Turns are ordered by number, speaker
and text, and repeated rows are kept. A NULL role is the speaker ``unknown``, a NULL
text is empty, turns without a number come first, and rows without a conversation
form one together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestrata.operators.sequence import with_running_total

TURNS = 64
SYSTEM = "system"


def _parts(turns: DataFrame, size: int) -> DataFrame:
    """``turns`` with ``part``, by the place of each in its conversation, and the first part's system turns in every part.

    Only conversations of more than ``size`` turns are numbered. Equal turns are counted first, and the numbers
    are running totals over ranges of turns, so neither a very long conversation nor a turn repeated very often meets in one task.
    """
    long = turns.groupBy(F.col("conv_id").alias("of")).agg(F.count("*").alias("n")).where(F.col("n") > size).select("of")
    same = F.col("conv_id").eqNullSafe(F.col("of"))
    short = turns.join(long, same, "left_anti").withColumn("part", F.lit(0).cast("bigint"))
    row = F.struct("turn", "name", "content").alias("row")
    counted = turns.join(long, same, "left_semi").groupBy("conv_id", row).agg(F.count("*").alias("n"))
    numbered = with_running_total(counted, "conv_id", "row", "n", "end")
    first, last = F.col("end") - F.col("n"), F.col("end") - 1
    numbered = numbered.select("conv_id", "row", first.alias("first"), last.alias("last"), F.explode(F.sequence(F.floor(first / size), F.floor(last / size))).alias("part"))
    copies = F.sequence(F.greatest("first", F.col("part") * size), F.least("last", F.col("part") * size + size - 1))
    numbered = numbered.select("conv_id", "row.*", "part", F.explode(copies).alias("place")).drop("place")
    lead = numbered.where((F.col("part") == 0) & (F.col("name") == SYSTEM)).drop("part")
    later = numbered.where("part > 0").select(F.col("conv_id").alias("of"), "part").distinct()
    return short.unionByName(numbered).unionByName(lead.join(later, same).drop("of"))


def perspectives(turns: DataFrame, turns_per_part: int = TURNS) -> DataFrame:
    """``conv_id``, ``speaker``, ``part``, ``messages``, ``text`` and ``mask`` for each participant and part.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``messages`` are
    structs of ``role``, ``name``, ``content`` and ``train``; ``mask`` has the
    ``start`` and ``end`` characters of what is trained on in ``text``.
    """
    turns = turns.select(
        "conv_id",
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("name"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    speakers = turns.where(F.col("name") != SYSTEM).select(F.col("conv_id").alias("of"), F.col("name").alias("speaker")).distinct()
    parts = _parts(turns, turns_per_part).groupBy("conv_id", "part").agg(F.sort_array(F.collect_list(F.struct("turn", "name", "content"))).alias("turns"))
    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of")))

    def message(turn):
        own = turn["name"] == F.col("speaker")
        role = F.when(own, "assistant").when(turn["name"] == SYSTEM, SYSTEM).otherwise("user")
        return F.struct(role.alias("role"), turn["name"].alias("name"), turn["content"].alias("content"), own.alias("train"))

    def head(m):
        return F.concat(F.lit("<|"), m["role"], F.when(m["role"] == "user", F.concat(F.lit(" "), m["name"])).otherwise(""), F.lit("|>\n"))

    def advance(at, m):
        start = at["end"] + F.char_length(head(m))
        end = start + F.char_length(m["content"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("end"), F.when(m["train"], F.array_append(at["mask"], span)).otherwise(at["mask"]).alias("mask"))

    none = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("mask"))
    seen = seen.withColumn("messages", F.transform("turns", message))
    text = F.array_join(F.transform("messages", lambda m: F.concat(head(m), m["content"], F.lit("\n"))), "")
    return seen.select("conv_id", "speaker", "part", "messages", text.alias("text"), F.aggregate("messages", none, advance)["mask"].alias("mask"))
