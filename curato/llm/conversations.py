"""Repair the structure of conversations with the cheapest edits.

A repaired conversation has at most one system turn, then turns of user and
assistant that alternate and end with the assistant; it may also be empty.  Blank
and repeated turns have to go.  Turns can be deleted, given another role, or
inserted without text (see ``curato.llm.auction`` for the costs and the search).

Texts stay out of the search: it sees two characters for each turn.  Conversations
are cut into parts of bounded length.  Where there are several, each part first
works out what it costs to cross it from one role to another, and a search over
these few numbers picks the roles at its edges.  So a conversation that holds a
third of all turns is repaired by many tasks, with the same result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from curato.llm import auction
from curato.llm.storage import stored

# Turns that one search takes in: two to this power.
PART_BITS = 12
WHITE = " \t\n\x0b\f\r"


def _ordered_turns(turns: DataFrame) -> DataFrame:
    """Every turn without its text, with its place in the table's order and its first fault."""
    visible = F.rtrim("text", F.lit(WHITE))
    narrow = turns.select(
        "conv_id", "turn", "role", "said", F.substring("role", 1, 1).alias("initial"), (visible == "").alias("blank"),
        (~F.right(visible, F.lit(1)).isin(".", "!", "?")).alias("truncated"), F.monotonically_increasing_id().alias("row"))
    # The row number lets a message that is repeated very often spread over tasks as well.
    ordered = stored(narrow.orderBy("conv_id", "turn", "role", "said", "row").drop("row")
                     .withColumn("place", F.monotonically_increasing_id()), "ordered-turns")
    repeated = stored(ordered.groupBy("conv_id", "said").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-turns")
    fault = F.when(F.col("blank"), "b").when(F.col("place") > F.col("first"), "d").when(F.col("truncated"), "t")
    return ordered.join(repeated, ["conv_id", "said"], "left").select(
        "conv_id", "turn", "said", "place", F.shiftright("place", PART_BITS).alias("part"),
        F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("?").alias("initial"),
        F.coalesce(fault, F.lit("-")).alias("fault"))


def _illegal(before: Column, after: Column) -> Column:
    """Whether two neighbouring roles don't belong together."""
    return (~F.concat(before, after).isin("su", "ua", "au")).cast("long")


def _repaired_parts(turns: DataFrame, ends: DataFrame) -> DataFrame:
    """Each part of a conversation with its turns, what becomes of each, the cost, and illegal neighbours."""
    crossings = F.udf(auction.crossings, "array<array<struct<label:int,cost:long,behind:int>>>", useArrow=True)
    route = F.udf(auction.route, "array<struct<ahead:int,behind:int>>", useArrow=True)
    repair = F.udf(auction.repair, "struct<cost:long,outcomes:array<string>>", useArrow=True)

    code = F.array_join(F.transform("turns", lambda t: F.concat(t["initial"], t["fault"])), "")
    parts = stored(turns.groupBy("conv_id", "part").agg(
        F.array_sort(F.collect_list(F.struct("place", "said", "initial", "fault"))).alias("turns"))
        .join(ends, "conv_id").withColumn(
            "code", F.concat(code, F.when(F.col("part") == F.col("last_part"), auction.END).otherwise(""))), "conversation-parts")

    in_order = Window.partitionBy("conv_id").orderBy("part")
    first, last = F.substring("code", 1, 1), F.element_at("turns", -1)["initial"]
    routes = parts.where("first_part < last_part").select(
        "conv_id", "part", crossings("code").alias("ways"), first.alias("first"), last.alias("last")) \
        .withColumn("seam", F.coalesce(_illegal(F.lag("last").over(in_order), F.col("first")), F.lit(0))) \
        .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "ways", "seam"))).alias("parts")) \
        .withColumn("route", route("parts.ways")) \
        .select("conv_id", F.inline(F.arrays_zip("parts.part", "parts.seam", "route"))) \
        .select("conv_id", "part", "seam", "route.*")

    initials = F.transform("turns", lambda t: t["initial"])
    within = F.aggregate(
        F.zip_with(F.slice(initials, F.lit(1), F.size("turns") - 1), F.slice(initials, F.lit(2), F.size("turns")), _illegal),
        F.lit(0).cast("long"), lambda n, one: n + one)
    whole = F.lit(auction.START)
    return stored(parts.join(routes, ["conv_id", "part"], "left").select(
        "conv_id", "part", "turns", (within + F.coalesce("seam", F.lit(0))).alias("illegal"),
        repair("code", F.coalesce("ahead", whole), F.coalesce("behind", whole)).alias("repair")), "repaired-parts")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns follow each other by number, null first; those with the same number by
    role, then in a fixed order of their own.  Null roles and texts count as one space.  A turn is
    blank without a visible character, repeated if its role and text were there
    earlier, and truncated if it doesn't end with a full stop, exclamation or question
    mark; the first of these counts.  Rows without a conversation are left out, other
    columns ignored.

    Returns two tables.  The first has a row for each conversation: ``gaps`` (missing
    numbers between the lowest and highest), ``blank``, ``duplicate``, ``truncated``,
    ``illegal`` (neighbours whose roles don't belong together), ``cost`` and ``audit`` (the
    initials of the edits: keep, rerole, delete, insert).  The second has the repaired
    turns: ``conv_id``, ``position`` (a list of numbers to sort by), ``role`` and ``text``.
    """
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    turns = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.unhex(F.sha2(F.concat_ws("\0", role, text), 256)).alias("said"))
    ordered = _ordered_turns(turns)
    faults = [F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")]
    counts = stored(ordered.groupBy("conv_id").agg(
        F.min("part").alias("first_part"), F.max("part").alias("last_part"), *faults,
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps")),
        "conversation-faults")
    parts = _repaired_parts(ordered, counts.select("conv_id", "first_part", "last_part"))

    audits = parts.groupBy("conv_id").agg(
        F.sum("illegal").alias("illegal"), F.sum("repair.cost").alias("cost"),
        F.array_sort(F.collect_list(F.struct("part", F.array_join("repair.outcomes", "").alias("edits")))).alias("parts"))
    report = counts.join(audits, "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost",
        F.translate(F.array_join("parts.edits", ""), "uaUA", "IIRR").alias("audit"))

    # The end of a conversation has an outcome too, but no turn.
    outcomes = parts.select("conv_id", "part", F.posexplode(F.arrays_zip("turns", "repair.outcomes"))) \
        .select("conv_id", "part", "pos", F.col("col.turns.said").alias("said"),
                F.posexplode(F.split("col.outcomes", "")).alias("step", "outcome")).where("outcome NOT IN ('D', '')")
    # Repeated turns are deleted, so what was said names a kept turn within its conversation.
    texts = turns.groupBy("conv_id", "said").agg(F.any_value("role").alias("role"), F.any_value("text").alias("text"))
    position = F.array("part", F.col("pos").cast("long"), F.col("step").cast("long")).alias("position")
    given = F.when(F.upper("outcome") == "U", "user").when(F.upper("outcome") == "A", "assistant")
    inserted = outcomes.where("outcome IN ('u', 'a')").select("conv_id", position, given.alias("role"), F.lit("").alias("text"))
    kept = outcomes.where("outcome NOT IN ('u', 'a')").join(texts, ["conv_id", "said"]).select(
        "conv_id", position, F.coalesce(given, "role").alias("role"), "text")
    return report, kept.unionByName(inserted)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns, written ``role:text`` and joined by line ends.

    Turns are read in order and never held together, however long a conversation is.
    """
    id_type = turns.schema["conv_id"].dataType

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finished(ids: list, digests: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(ids, type=to_arrow_type(id_type)), pa.array(digests, type=pa.string())],
                                              names=["conv_id", "sha256"])

        current, state = None, None
        for batch in batches:
            ids, digests = [], []
            for conversation, role, text in zip(*(batch[i].to_pylist() for i in range(3))):
                line = f"{role}:{text}".encode()
                if state is not None and conversation == current:
                    state.update(b"\n" + line)
                    continue
                if state is not None:
                    ids.append(current)
                    digests.append(state.hexdigest())
                current, state = conversation, hashlib.sha256(line)
            yield finished(ids, digests)
        if state is not None:
            yield finished([current], [state.hexdigest()])

    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "position").select("conv_id", "role", "text") \
        .mapInArrow(digest, f"conv_id {id_type.simpleString()}, sha256 string")
