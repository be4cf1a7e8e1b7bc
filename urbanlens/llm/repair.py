"""Repair the order of speakers in conversations with the cheapest edits.

A sound conversation is an optional system turn followed by pairs of a user's and an assistant's turn.
Which turns to keep, give to another speaker, delete or add is found by divide and conquer: costs per
state, run forward to the middle of the conversation and backward from its end, show in which state the
cheapest repairs pass the middle, and both halves are then solved alone. This takes memory in
proportion to the conversation's turns only, and of these it needs one letter each; texts stay in Spark.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from urbanlens.llm.staging import staged

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

# States: nothing said yet, and the last speaker's initial.
START, SYSTEM, USER, ASSISTANT = range(4)
NEVER = 1 << 60
# Who may speak in a state besides the system, and the state that follows.
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
# The cost of inserting what is missing after the last turn.
END_COSTS = (0, 2 * INSERT_COST, INSERT_COST, 0)
SOUND_PAIRS = ("su", "ua", "au")

# One letter per turn: its role's initial, in upper case if its text is truncated, or this if it must go.
MUST_GO = "x"
PLANNED_EDITS = 100_000  # in one batch
WRITTEN = r"[^\x20\x09-\x0D]"


def _kept_state(state: int, initial: str) -> int | None:
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == ROLES[NEXT[state]][0] else None


@lru_cache(maxsize=None)
def _moves(kind: str) -> tuple[tuple[int, int, int, str], ...]:
    """The cheapest way (from, to, cost, edits) past a turn between any two states, inserts before it included."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    for start in range(4):
        state, inserts = start, 0
        while inserts < 3:
            ways = [(state, DELETE_COST, DELETE)]
            if kind != MUST_GO:
                extra = TRUNCATED_COST if kind.isupper() else 0
                ways.append((NEXT[state], REROLE_COST + extra, REROLE))
                if (kept := _kept_state(state, kind.lower())) is not None:
                    ways.append((kept, extra, KEEP))
            for to, cost, edit in ways:
                way = (cost + inserts * INSERT_COST, INSERT * inserts + edit)
                best[start, to] = min(best.get((start, to), way), way)
            state, inserts = NEXT[state], inserts + 1
    return tuple((*ends, *way) for ends, way in best.items())


def _forward(kinds: str, start: int) -> tuple[list[int], list[int]]:
    """Per state the cost of reaching it from ``start``, and the rank of its edits among all states' edits.

    All edit strings hold one edit for each turn and end with one, so none begins with another, and
    their order stays the same whatever follows.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for kind in kinds:
        best = [(NEVER, 0, "")] * 4
        for p, q, cost, edits in _moves(kind):
            if costs[p] < NEVER:
                best[q] = min(best[q], (costs[p] + cost, ranks[p], edits))
        costs = [b[0] for b in best]
        order = sorted(b[1:] for b in best)
        ranks = [order.index(b[1:]) for b in best]
    return costs, ranks


def _backward(kinds: str, ends: tuple[int, ...]) -> list[int]:
    """Per state the cost of going on to the end."""
    costs = list(ends)
    for kind in reversed(kinds):
        before = [NEVER] * 4
        for p, q, cost, _ in _moves(kind):
            before[p] = min(before[p], cost + costs[q])
        costs = before
    return costs


def _edits(kinds: str, start: int, ends: tuple[int, ...]) -> tuple[str, int]:
    """The first in order of the cheapest edits from ``start`` past all turns, and the state they lead to."""
    if len(kinds) == 1:
        ways = [(cost + ends[q], edits, q) for p, q, cost, edits in _moves(kinds) if p == start]
        return min(ways)[1:]
    middle = len(kinds) // 2
    costs, ranks = _forward(kinds[:middle], start)
    rest = _backward(kinds[middle:], ends)
    crossing = min(range(4), key=lambda q: (min(NEVER, costs[q] + rest[q]), ranks[q]))
    only = tuple(0 if q == crossing else NEVER for q in range(4))
    left, _ = _edits(kinds[:middle], start, only)
    right, last = _edits(kinds[middle:], crossing, ends)
    return left + right, last


@lru_cache(maxsize=50_000)
def _short_repair(kinds: str) -> tuple[int, str, tuple[str | None, ...]]:
    return _repair(kinds)


def _repair(kinds: str) -> tuple[int, str, tuple[str | None, ...]]:
    audit, last = _edits(kinds, START, END_COSTS) if kinds else ("", START)
    audit += INSERT * (END_COSTS[last] // INSERT_COST)
    cost, state, roles, turns = 0, START, [], iter(kinds)
    for edit in audit:
        kind = next(turns) if edit != INSERT else ""
        cost += {KEEP: 0, REROLE: REROLE_COST, DELETE: DELETE_COST, INSERT: INSERT_COST}[edit]
        cost += TRUNCATED_COST if edit != DELETE and kind.isupper() else 0
        if edit != DELETE:
            state = _kept_state(state, kind.lower()) if edit == KEEP else NEXT[state]
        roles.append(ROLES[state] if edit in (REROLE, INSERT) else None)
    return cost, audit, tuple(roles)


def cheapest_repair(kinds: str) -> tuple[int, str, tuple[str | None, ...]]:
    """Cost, edits and new roles for a conversation given as one letter per turn.

    There is one letter for every edit, in order: K(eep), R(erole), D(elete) or I(nsert). Of equally
    cheap repairs the one whose letters come first in ASCII order is returned. The roles are those of
    changed and inserted turns, else None.
    """
    return _short_repair(kinds) if len(kinds) <= 12 else _repair(kinds)


def number_turns(conversations: DataFrame) -> DataFrame:
    """Order each conversation's rows by turn, NULL first, and find their faults.

    Returns conv_id, turn, role and text, NULL ones as one space, ``n`` (the place from 0), ``fault``
    (``blank``, ``duplicate`` for a role and text that came before, ``truncated`` for a text that ends
    without a full stop, exclamation or question mark, or NULL) and ``illegal``, whether its speaker may
    not follow the one before.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = conversations.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    numbered = rows.select("*", (F.row_number().over(order) - 1).alias("n"), F.lag("role").over(order).alias("before"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", F.sha2("text", 256)).orderBy("n")) > 1
    fault = (
        F.when(~F.col("text").rlike(WRITTEN), "blank")
        .when(again, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    pair = F.concat(F.left("before", F.lit(1)), F.left("role", F.lit(1)))
    return numbered.select(
        "conv_id", "turn", "role", "text", "n", fault.alias("fault"),
        F.coalesce(~pair.isin(*SOUND_PAIRS), F.lit(False)).alias("illegal"),
    )


def _kind() -> Column:
    initial = F.left("role", F.lit(1))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    return F.when(F.col("fault") == "truncated", F.upper(known)).when(F.col("fault").isNotNull(), MUST_GO).otherwise(known)


EDIT_TYPE = "array<struct<edit:string,at:int,role:string>>"


def _planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plan every conversation of a stream that has their turns one after the other."""
    rows = (r for b in batches for r in zip(b["conv"], b["kind"].to_pylist()))
    plans, size = [], 0
    for conv, own in groupby(rows, lambda r: r[0]):
        cost, audit, roles = cheapest_repair("".join(kind for _, kind in own))
        at = accumulate((edit != INSERT for edit in audit), initial=0)
        edits = [{"edit": e, "at": n, "role": r} for e, n, r in zip(audit, at, roles)]
        plans.append({"conv": conv.as_py(), "cost": cost, "audit": audit, "edits": edits})
        size += len(edits)
        if size > PLANNED_EDITS:
            yield pa.RecordBatch.from_pylist(plans, _plan_schema(conv.type))
            plans, size = [], 0
    if plans:
        yield pa.RecordBatch.from_pylist(plans, _plan_schema(conv.type))


def _plan_schema(conv_type: pa.DataType) -> pa.Schema:
    edit = pa.struct([("edit", pa.string()), ("at", pa.int32()), ("role", pa.string())])
    return pa.schema([("conv", conv_type), ("cost", pa.int64()), ("audit", pa.string()), ("edits", pa.list_(edit))])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns``, as made by ``number_turns``.

    Returns conv_id, ``cost``, ``audit`` (the edits' letters) and ``edits``: the letter, the number of the
    turn that it is about (for an insert, the next one), and the new role, NULL if unchanged.
    """
    kinds = turns.select(F.col("conv_id").alias("conv"), "n", _kind().alias("kind"))
    ordered = kinds.repartition("conv").sortWithinPartitions("conv", "n").drop("n")
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    planned = ordered.mapInArrow(_planned, f"conv {conv_type}, cost long, audit string, edits {EDIT_TYPE}")
    return planned.withColumnRenamed("conv", "conv_id")


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, ``place`` (rising, with gaps), role, text and ``edit``."""
    steps = plans.select("conv_id", F.posexplode("edits").alias("place", "e")).select("conv_id", "place", "e.*")
    left, own = steps.where(F.col("edit") != DELETE).alias("s"), turns.alias("t")
    same = F.col("s.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("s.at") == F.col("t.n"))
    return left.join(own, same & (F.col("s.edit") != INSERT), "left").select(
        "s.conv_id", "s.place", F.coalesce("s.role", "t.role").alias("role"),
        F.coalesce("t.text", F.lit("")).alias("text"), "s.edit",
    )


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repair all of ``conversations`` (conv_id, turn, role, text; other columns are ignored).

    Returns the numbered turns with their faults, one repair plan per conversation, and the repaired
    turns. Blank and duplicate turns always go. NULL roles and texts count as one space, repeated rows
    are duplicates, and rows with a NULL conv_id are one conversation. An empty table gives empty ones.
    """
    turns = staged(number_turns(conversations), "numbered_turns")
    plans = staged(plan_repairs(turns), "repair_plans")
    return turns, plans, apply_repairs(turns, plans)


def count_faults(turns: DataFrame) -> DataFrame:
    """Per conversation, the turn numbers left out, the turns with each fault and the unsound pairs of speakers."""
    count = {name: F.count_if(F.col("fault") == name) for name in ("blank", "duplicate", "truncated")}
    return turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[n.alias(name) for name, n in count.items()], F.count_if("illegal").alias("illegal"),
    )


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (r for b in batches for r in zip(b["conv"], b["line"]))
    for conv, own in groupby(rows, lambda r: r[0]):
        digest = hashlib.sha256(next(own)[1].as_py().encode())
        for _, line in own:
            digest.update(b"\n" + line.as_py().encode())
        yield pa.RecordBatch.from_arrays([pa.array([conv.as_py()], conv.type), pa.array([digest.hexdigest()])], ["conv", "sha256"])


def conversation_hashes(turns: DataFrame) -> DataFrame:
    """conv_id and ``sha256`` of each conversation's ``role:text`` lines, read one by one in order."""
    lines = turns.select(F.col("conv_id").alias("conv"), "place", F.concat_ws(":", "role", "text").alias("line"))
    ordered = lines.repartition("conv").sortWithinPartitions("conv", "place").drop("place")
    conv_type = turns.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(_hashed, f"conv {conv_type}, sha256 string").withColumnRenamed("conv", "conv_id")
