"""Repair the structure of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn. Rows are kept, given another role or deleted, and
empty turns inserted. The cheapest repair is a lightest derivation: items say
"the first i steps are repaired and end in this state", a step's edits lead from
item to item, and an agenda pops items by (cost, audit) until every wanted item
is final. Ties go to the audit (the initials of the edits) that sorts first.

Long conversations are cut into parts by turn number. Each part is solved from
every state it may start in; the parts' solutions are then the steps of the same
agenda for the whole conversation. No task holds more than a part's texts.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketlens.llm.tasks import as_batches, runs, stored

PART = 512  # turn numbers in one part of a conversation
KEEP, REROLE, DELETE, INSERT, CUT = 0, 2, 3, 2, 1  # costs of the edits, and of leaving a truncated row
PARTS = """conv_id long, part long, rows array<struct<role: string, text: string>>,
    edges array<struct<source: int, target: int, cost: long, audit: string>>, turns long, low long, high long,
    blank long, duplicate long, truncated long, illegal long, opens string, ends string"""
CONVERSATIONS = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
    chosen array<struct<part: long, state: int, audit: string>>"""
REPAIRED = "conv_id long, part long, turns array<struct<edit: string, role: string, text: string>>"

START, SYSTEM, USER, ASSISTANT = range(4)  # state: what the repaired conversation ends with
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
ROLES = {START: "user", SYSTEM: "user", ASSISTANT: "user", USER: "assistant"}  # role that can follow each state
SPACE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")

Edge = tuple[int, int, int, str]  # from state, to state, cost, audit


def lightest(steps: Sequence[Sequence[Edge]], start: int, inserts: Sequence[Edge] = ()) -> dict[tuple[int, int], tuple]:
    """Final items (steps done, state) with their cost, audit and the state before the last step.

    Each item is popped once, by its lowest (cost, audit). Adding an edit never
    lowers either, and equal costs of one item mean audits of which neither starts
    the other, so what is popped first stays best.
    """
    agenda, final = [(0, "", 0, start, start)], {}
    while agenda:
        cost, audit, done, state, before = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final[done, state] = cost, audit, before
        for source, target, more, edit in steps[done] if done < len(steps) else ():
            if source == state and (done + 1, target) not in final:
                heapq.heappush(agenda, (cost + more, audit + edit, done + 1, target, state))
        for source, target, more, edit in inserts:
            if source == state and (done, target) not in final:
                heapq.heappush(agenda, (cost + more, audit + edit, done, target, before))
    return final


INSERTS = [(state, NEXT[state, role[0]], INSERT, "I") for state, role in ROLES.items()]


def edges(role: str, fault: str | None) -> list[Edge]:
    """What can be done with one row."""
    found = [(state, state, DELETE, "D") for state in ROLES]
    if fault not in ("blank", "duplicate"):
        extra = CUT if fault else 0
        found += [(state, target, KEEP + extra, "K") for (state, initial), target in NEXT.items() if role[:1] == initial]
        found += [(state, NEXT[state, new[0]], REROLE + extra, "R") for state, new in ROLES.items()]
    return found


def fault_of(role: str, text: str, seen: bool) -> str | None:
    """The first fault of a row: blank, duplicate or truncated."""
    said = text.rstrip(SPACE)
    if not said:
        return "blank"
    return "duplicate" if seen else None if said[-1] in ".!?" else "truncated"


def apply(rows: Sequence[tuple[str, str]], audit: str, state: int) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each row of the repaired conversation."""
    left = iter(rows)
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(left)
        if edit != "D":
            role = role if edit == "K" else ROLES[state]
            state = NEXT[state, role[0]]
            yield edit, role, text


def solved_parts(rows: DataFrame) -> DataFrame:
    """One row for each part of a conversation: its turns, faults, and solutions from every state."""
    plain = rows.select(
        F.col("conv_id").cast("long"), F.coalesce(F.floor(F.col("turn") / PART), F.lit(-2**63)).cast("long").alias("part"),
        F.col("turn").cast("long"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    same = ["conv_id", "role", F.md5("text").alias("digest")]
    known = stored(plain.groupBy(*same).agg(F.min("part").alias("first"), F.max("part").alias("last"))
                   .where("first < last").drop("last")).alias("known")  # texts said again in a later part
    again = (F.col("rows.conv_id").eqNullSafe(F.col("known.conv_id")) & (F.col("rows.role") == F.col("known.role"))
             & (F.md5("rows.text") == F.col("digest")) & (F.col("part") > F.col("first")))
    marked = plain.alias("rows").join(known, again, "left").select("rows.*", F.col("first").isNotNull().alias("again"))
    arrow = to_arrow_schema(StructType.fromDDL(PARTS))

    def solve(key: tuple, rows: Iterator[tuple]) -> list:
        part, seen, steps, faults = list(rows), set(), [], []
        for _, role, text, said_before in part:
            faults.append(fault_of(role, text, said_before or (role, text) in seen))
            steps.append(edges(role, faults[-1]))
            seen.add((role, text))
        found = [{"source": start, "target": state, "cost": cost, "audit": audit} for start in ROLES
                 for (done, state), (cost, audit, _) in lightest(steps, start, INSERTS).items() if done == len(part)]
        turns = {turn for turn, *_ in part} - {None}
        initials = "".join(role[:1] or " " for _, role, *_ in part)
        return [*key, [{"role": role, "text": text} for _, role, text, _ in part], found, len(turns),
                min(turns, default=None), max(turns, default=None), *map(faults.count, FAULTS), illegal(initials),
                initials[0], initials[-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return as_batches((solve(*part) for part in runs(batches, 2)), arrow)

    return (marked.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "role", "text")
            .mapInArrow(run, PARTS))


def illegal(initials: str) -> int:
    """Neighbouring rows that can't follow each other."""
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))


def chosen_parts(parts: DataFrame) -> DataFrame:
    """One row for each conversation: counts, cost, and for each part the state it starts in and its audit."""
    arrow = to_arrow_schema(StructType.fromDDL(CONVERSATIONS))

    def choose(key: tuple, parts: Iterator[tuple]) -> list:
        numbers, solutions, turns, lows, highs, *faults, broken, opens, ends = zip(*parts)
        steps = [[(e["source"], e["target"], e["cost"], e["audit"]) for e in part] for part in solutions]
        final = lightest(steps, START)
        state = min((s for s in (START, ASSISTANT) if (len(steps), s) in final), key=lambda s: final[len(steps), s])
        cost, audit, _ = final[len(steps), state]
        chosen = []
        for at in range(len(steps), 0, -1):
            before = final[at, state][2]
            said = next(a for source, target, _, a in steps[at - 1] if (source, target) == (before, state))
            chosen.append({"part": numbers[at - 1], "state": before, "audit": said})
            state = before
        lows, highs = ([turn for turn in some if turn is not None] for some in (lows, highs))
        gaps = max(highs) - min(lows) + 1 - sum(turns) if lows else 0
        between = sum(illegal(a + b) for a, b in zip(ends, opens[1:]))
        return [*key, gaps, *map(sum, faults), sum(broken) + between, cost, audit, chosen[::-1]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return as_batches((choose(*conversation) for conversation in runs(batches, 1)), arrow)

    return (parts.select("conv_id", "part", "edges", "turns", "low", "high", *FAULTS, "illegal", "opens", "ends")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(run, CONVERSATIONS))


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``rows`` (conv_id, turn, role, text).

    The first result has a row for each conversation: conv_id, gaps (missing turn
    numbers), blank, duplicate, truncated and illegal (faults found), cost and
    audit (initials of Keep, Rerole, Delete and Insert in order). The second has
    the repaired turns by part: conv_id, part and ``turns`` (edit, role, text).

    Rows follow by turn, null turns first, then by role and text. A null role or
    text counts as one space. Rows without a conv_id form one conversation.
    Repeated rows are duplicates, and blank if they hold no text. Other columns
    are not read. An empty table gives empty results. Only rows that share one
    turn number, or have none, are never parted.
    """
    parts = stored(solved_parts(rows))
    conversations = stored(chosen_parts(parts))
    picked = conversations.select(F.col("conv_id").alias("_id"), F.explode("chosen").alias("_pick"))
    arrow = to_arrow_schema(StructType.fromDDL(REPAIRED))

    def edited(conv_id: int | None, part: int, rows: list[dict], pick: dict) -> tuple:
        turns = apply([(row["role"], row["text"]) for row in rows], pick["audit"], pick["state"])
        return conv_id, part, [{"edit": edit, "role": role, "text": text} for edit, role, text in turns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return as_batches((edited(*key) for key, _ in runs(batches, 4)), arrow)

    same = F.col("conv_id").eqNullSafe(F.col("_id")) & (F.col("part") == F.col("_pick.part"))
    repaired = parts.join(picked, same).select("conv_id", "part", "rows", "_pick").mapInArrow(run, REPAIRED)
    return conversations.drop("chosen"), repaired
