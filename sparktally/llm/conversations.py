"""Repair the turn structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn and then user and assistant turns in pairs, or
no turn at all.  Turns are kept, get the other role, are deleted, or are inserted empty.  What the
rest of a conversation costs depends only on the last role so far, so a Viterbi pass from the end
finds the cheapest edits.

A conversation may be longer than one task should handle.  Its turns are therefore cut into chunks, and
all chunks are worked on at once from speculative costs at their ends.  Passes then
repeat the chunks whose costs differ from those of the chunk behind by more than a constant, until
none is left; differences mostly vanish within a few turns.  The edits are traced from the start in the same way.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparktally.llm.tables import written
from sparktally.llm.text_batches import bound_batches

#: Turns that one chunk holds at most, as a power of two.
CHUNK_BITS = 16
#: ASCII white space.
BLANKS = " \t\n\x0b\x0c\r"

#: Roles so far: none, a system turn, and last a user or an assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
RERUN, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: The role that may follow other than by a system turn.
FOLLOWS = (USER, USER, ASSISTANT, USER)
#: Cost of what is still to be inserted after the last turn.
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: What a turn counts as: its role's initial, in capitals if the text is truncated, or none of the three.
#: A turn that must go is ``-``.
MUST_GO = "-"


def _kept(state: int, kind: str) -> int | None:
    """The state after keeping a turn as it is, if that is allowed."""
    role = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(kind)
    return role if role == FOLLOWS[state] or role == SYSTEM and state == START else None


@lru_cache(maxsize=None)
def _turn_costs(turn: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from a turn to the end for every state before it, given those after it."""
    cut = TRUNCATED * turn.isupper()
    plain = []
    for state in range(4):
        kept = _kept(state, turn.lower())
        plain.append(min(DELETE + after[state], RERUN + cut + after[FOLLOWS[state]],
                         *([] if kept is None else [cut + after[kept]])))
    once = [min(cost, INSERT + plain[FOLLOWS[state]]) for state, cost in enumerate(plain)]
    return tuple(min(cost, INSERT + once[FOLLOWS[state]]) for state, cost in enumerate(once))


def _level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """Costs less their minimum, which is the same for all that differ by a constant."""
    return tuple(cost - min(costs) for cost in costs)


def backward_costs(turns: str, after: tuple[int, ...]) -> list[tuple[int, ...]]:
    """Levelled costs before every turn and, last, after all of them."""
    costs = [_level(after)]
    for turn in reversed(turns):
        costs.append(costs[-1] if turn == MUST_GO else _level(_turn_costs(turn, costs[-1])))
    return costs[::-1]


@lru_cache(maxsize=None)
def _turn_edits(turn: str, rest: tuple[int, ...], state: int) -> tuple[list[tuple[str, str | None]], int, int]:
    """The least of the cheapest edits at one turn in ASCII order, each with the role it gives.

    Also returns the state after them and their cost.
    """
    if turn == MUST_GO:
        return [("D", None)], state, DELETE
    costs, edits, first = _turn_costs(turn, rest), [], state
    while costs[state] != DELETE + rest[state]:
        follows = FOLLOWS[state]
        if costs[state] != INSERT + costs[follows]:
            kept = _kept(state, turn.lower())
            keeps = kept is not None and costs[state] == TRUNCATED * turn.isupper() + rest[kept]
            state = kept if keeps else follows
            edits.append(("K", None) if keeps else ("R", ROLES[follows]))
            break
        edits.append(("I", ROLES[follows]))
        state = follows
    else:
        edits.append(("D", None))
    return edits, state, costs[first] - rest[state]


def trace_edits(turns: str, after: tuple[int, ...], state: int,
                last: bool = False) -> tuple[list[tuple[int, str, str | None]], int, int]:
    """The cheapest edits from a state on, as ``(turn, edit, role)``, the state after them and their cost.

    ``last`` also inserts what a conversation that ends here lacks.
    """
    edits, total = [], 0
    for at, (turn, rest) in enumerate(zip(turns, backward_costs(turns, after)[1:])):
        found, state, cost = _turn_edits(turn, rest, state)
        edits += [(at, *edit) for edit in found]
        total += cost
    while last and AT_END[state]:
        state = FOLLOWS[state]
        edits.append((len(turns), "I", ROLES[state]))
        total += INSERT
    return edits, state, total


def _ordered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Stored turns with their faults; ``place`` orders them and has no holes within a range.

    Ranges end anywhere, so that a very long conversation is spread over tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    end = F.rtrim(text, F.lit(BLANKS))
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), text.alias("text"),
        F.when(end == "", "blank").when(~F.right(end, F.lit(1)).isin(".", "!", "?"), "truncated").alias("fault"),
        F.sha2(text, 256).alias("digest"), F.monotonically_increasing_id().alias("row"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", F.left("text", F.lit(100)), "digest", "row"]
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("place", F.monotonically_increasing_id()).drop("row"), "turns")
    said = (rows.where("fault is null or fault != 'blank'").groupBy("conv_id", "role", "digest")
            .agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    repeated = F.col("place") > F.col("first")
    return written(rows.join(written(said, "said"), ["conv_id", "role", "digest"], "left")
                   .withColumn("fault", F.when(repeated, "duplicate").otherwise(F.col("fault")))
                   .drop("first", "digest"), "faults")


def _chunks(rows: DataFrame, bits: int) -> DataFrame:
    """Turns of a conversation that lie in one range and chunk, as strings with one character for each.

    ``previous`` and ``next`` are the neighbouring chunks of the conversation.
    """
    initial = F.left(F.concat("role", F.lit("?")), F.lit(1))
    kind = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    kind = (F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO)
            .when(F.col("fault") == "truncated", F.upper(kind)).otherwise(kind))
    listed = F.array_sort(F.collect_list(F.struct("place", initial.alias("initial"), kind.alias("kind"))))
    chunks = written(rows.groupBy("conv_id", F.shiftright("place", bits).alias("chunk"))
                     .agg(F.min("place").alias("place"), listed.alias("listed"))
                     .select("conv_id", "chunk", "place", F.array_join("listed.initial", "").alias("initials"),
                             F.array_join("listed.kind", "").alias("turns")), "chunks")
    order = Window.partitionBy("conv_id").orderBy("chunk")
    beside = chunks.select("conv_id", "chunk", F.lag("chunk").over(order).alias("previous"),
                           F.lead("chunk").over(order).alias("next"),
                           F.lag(F.right("initials", F.lit(1)), 1, "").over(order).alias("before"))
    return written(chunks.join(beside, ["conv_id", "chunk"]), "chunks")


def _settled(chunks: DataFrame, beside: str, known: Column, start: Column, step: Column) -> DataFrame:
    """Add ``given`` and ``made``, where ``step`` makes one from the other and each chunk is given what the
    chunk in column ``beside`` made.

    ``known`` is given to the chunks without such a neighbour; the others begin with the guess ``start``.  Passes
    rerun the chunks that were given something else than their neighbour made.  There are as many as there are
    chunks in a row that hand on a difference, mostly one or two.
    """
    found = chunks.withColumn("given", F.when(F.col(beside).isNull(), known).otherwise(start))
    found = written(found.withColumn("made", step), "settled")
    while True:
        made = found.select("conv_id", F.col("chunk").alias(beside), F.col("made").alias("_given"))
        wrong = written(found.where(F.col(beside).isNotNull()).join(made, ["conv_id", beside])
                        .where("_given != given").select("conv_id", "chunk", "_given"), "unsettled")
        if wrong.isEmpty():
            return found
        both = found.join(wrong, ["conv_id", "chunk"], "left")
        again = (both.where("_given is not null").withColumn("given", F.col("_given")).withColumn("made", step))
        found = written(both.where("_given is null").unionByName(again).drop("_given"), "settled")


def _with_edits(chunks: DataFrame) -> DataFrame:
    """Add ``edits``, an array of ``(at, edit, role)``, and their ``cost`` to every chunk."""
    costs = F.udf(lambda turns, after: list(backward_costs(turns, tuple(after))[0]), "array<int>")
    state = F.udf(lambda turns, after, state: trace_edits(turns, tuple(after), state)[1], "int")
    trace = F.udf(lambda turns, after, state, last: trace_edits(turns, tuple(after), state, last),
                  "edits array<struct<at: int, edit: string, role: string>>, state int, cost long")
    at_end = F.array(*map(F.lit, AT_END))
    chunks = (_settled(chunks, "next", at_end, at_end, costs("turns", "given"))
              .drop("made").withColumnRenamed("given", "after"))
    # A chunk begins after an assistant's turn more often than not.
    chunks = _settled(chunks, "previous", F.lit(START), F.lit(ASSISTANT), state("turns", "after", "given"))
    return written(chunks.withColumn("traced", trace("turns", "after", "given", F.col("next").isNull()))
                   .select("conv_id", "chunk", "place", "before", "initials", "traced.edits", "traced.cost"), "edits")


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", chunk_bits: int = CHUNK_BITS) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations and repair them with the cheapest edits.

    The turns of a conversation go by ``turn``, nulls first, and equal ones by role and text.  A turn is blank, or a
    duplicate if its role and text occurred before, or truncated if it does not end in a full stop, an exclamation
    or a question mark.  Blank turns and duplicates must go.  Keeping a turn costs nothing, another role 2, deleting
    it 3, an inserted turn 2, and a truncated turn that stays 1.  Of equally cheap repairs the one whose edits come
    first in ASCII order is taken.

    Returns the repaired turns, ``(conv_id, chunk, at, edit, role, text)``, ordered by ``chunk`` and ``at``, and made by
    the edits K, R or I.  The second table has one row per conversation: ``(conv_id, gaps, blank, duplicate,
    truncated, illegal, cost, audit)``.  ``gaps`` are the turn numbers missing between the least and the greatest,
    ``illegal`` counts neighbours whose roles do not follow each other, and ``audit`` has all edits in order.

    Null roles and texts count as empty, and rows without a conversation take no part.
    """
    bound_batches(turns.sparkSession)
    rows = _ordered(turns, id_col, turn_col, role_col, text_col)
    chunks = _with_edits(_chunks(rows, chunk_bits))

    edits = chunks.select("conv_id", "chunk", "place", F.posexplode("edits").alias("at", "step")).select(
        "conv_id", "chunk", "at", F.col("step.edit").alias("edit"), F.col("step.role").alias("given"),
        (F.col("place") + F.col("step.at")).alias("place"))
    stay = edits.where("edit in ('K', 'R')").join(rows.select("place", "role", "text"), "place").select(
        "conv_id", "chunk", "at", "edit", F.coalesce("given", "role").alias("role"), "text")
    repaired = stay.unionAll(edits.where("edit = 'I'").select(
        "conv_id", "chunk", "at", "edit", F.col("given").alias("role"), F.lit("").alias("text")))

    faults = ("blank", "duplicate", "truncated")
    counts = (rows.groupBy("conv_id", "turn").agg(*[F.count_if(F.col("fault") == f).alias(f) for f in faults])
              .groupBy("conv_id").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
                                      .cast("long").alias("gaps"), *[F.sum(f).alias(f) for f in faults]))
    joined = F.concat("before", "initials")
    illegal = F.length(joined) - 1 - F.regexp_count(joined, F.lit("(?=su|ua|au)"))
    audit = F.array_sort(F.collect_list(F.struct("chunk", F.array_join("edits.edit", "").alias("edits"))))
    plans = chunks.groupBy("conv_id").agg(F.sum(illegal).alias("illegal"), F.sum("cost").alias("cost"),
                                          F.array_join(audit["edits"], "").alias("audit"))
    return repaired, counts.join(plans, "conv_id")


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``(conv_id, repaired_sha256)`` of the lines ``role:text`` of each repaired conversation.

    A digest takes the lines one after the other, so those of one conversation pass through one task,
    which holds a single batch of them.
    """
    lines = (repaired.select("conv_id", "chunk", "at", F.concat("role", F.lit(":"), "text").alias("line"))
             .repartition("conv_id").sortWithinPartitions("conv_id", "chunk", "at").select("conv_id", "line"))

    def run(batches):
        open_id = digest = None
        for batch in batches:
            done = []
            for conversation, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or conversation != open_id:
                    if digest is not None:
                        done.append((open_id, digest.hexdigest()))
                    open_id, digest = conversation, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield made(done)
        if digest is not None:
            yield made([(open_id, digest.hexdigest())])

    kind = lines.schema["conv_id"].dataType

    def made(rows):
        from pyspark.sql.pandas.types import to_arrow_type

        ids, digests = zip(*rows) if rows else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, to_arrow_type(kind)), pa.array(digests, pa.string())],
                                          names=["conv_id", "repaired_sha256"])

    return lines.mapInArrow(run, f"conv_id {kind.simpleString()}, repaired_sha256 string")
