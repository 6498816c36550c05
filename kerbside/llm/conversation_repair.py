"""Repair of damaged conversations with the fewest and lightest edits.

A repaired conversation may begin with a system turn; after that, user and assistant turns
alternate, beginning with a user and ending with an assistant.  The edits are: keep a turn
(K), keep it under another role (R), delete it (D), and insert an empty turn (I).

The edits are found by a depth-first branch-and-bound with a stack of its own.  What the
rest of a conversation costs at least, from each turn and each role before it, bounds every
branch.  Of the branches at a turn the one with the lowest bound is followed first, of equal
ones that whose letter comes first.  The best complete repair so far, the incumbent, cuts off
all branches that can't beat it, and a table of the cheapest way to each node cuts off worse
prefixes.  When the stack is empty, the incumbent is proved to be the best.

A conversation passes through its task twice as a stream, first without its texts to find
the edits, then with them to write the result.  So memory doesn't grow with the texts, only
by some ten bytes for each turn of the conversation at hand.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
# Roles by their initials; OTHER also stands for the time before the first turn.
OTHER, SYSTEM, USER, ASSISTANT = range(4)
_INITIALS = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_GOOD_PAIRS = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
# The steps in which a conversation passes through its task.
MENTIONED, OUTLINE, TEXTS = range(3)
_SPACES = " \t\n\x0b\x0c\r"


def spoken_next(last: int) -> int:
    """Who speaks after ``last``, if it isn't the system."""
    return ASSISTANT if last == USER else USER


def _branches(role: int, fault: int, last: int) -> list[tuple[str, int, int]]:
    """(edit, cost, role after it) of the edits that use up a turn after ``last``."""
    found = [("D", DELETE_COST, last)]
    if fault in (SOUND, TRUNCATED):
        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        if role == spoken_next(last) or (role, last) == (SYSTEM, OTHER):
            found.append(("K", extra, role))
        found.append(("R", REROLE_COST + extra, spoken_next(last)))
    return found


_BRANCHES = [[_branches(code >> 2, code & 3, last) for last in range(4)] for code in range(16)]


def _least_rest(turns: bytes) -> array:
    """For each turn and each role before it, the least cost of repairing it and all later turns."""
    bounds = array("q", bytes(32 * (len(turns) + 1)))
    after = [0, 2 * INSERT_COST, INSERT_COST, 0]
    bounds[4 * len(turns) :] = array("q", after)
    for at in range(len(turns) - 1, -1, -1):
        here = [min(cost + after[to] for _, cost, to in _BRANCHES[turns[at]][last]) for last in range(4)]
        for _ in range(3):  # an inserted turn leads to the next role; the fourth would lead back to one already tried
            here = [min(here[last], INSERT_COST + here[spoken_next(last)]) for last in range(4)]
        bounds[4 * at : 4 * at + 4] = array("q", here)
        after = here
    return bounds


def cheapest_edits(turns: bytes) -> tuple[int, str]:
    """(cost, audit): the cheapest edits, as letters in order; of equally cheap ones the first in ASCII order.

    Each turn is given as 4 * its role + its fault.
    """
    bounds = _least_rest(turns)
    incumbent: tuple[int, str] | None = None
    reached: dict[int, int] = {}
    edits = bytearray()
    stack = [(0, OTHER, 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        node = 4 * at + last
        if (incumbent and cost + bounds[node] >= incumbent[0]) or reached.get(node, cost + 1) <= cost:
            continue
        reached[node] = cost
        del edits[depth:]
        edits += letter.encode()
        if at == len(turns) and last in (OTHER, ASSISTANT):
            incumbent = cost, edits.decode()
            continue
        open_now = [("I", INSERT_COST, spoken_next(last), at)]
        if at < len(turns):
            open_now += [(*branch, at + 1) for branch in _BRANCHES[turns[at]][last]]
        ranked = sorted(((cost + price + bounds[4 * then + to], edit, price, to, then) for edit, price, to, then in open_now), reverse=True)
        stack += [(then, to, cost + price, len(edits), edit) for _, edit, price, to, then in ranked]
    return incumbent


def _outline(rows: Iterable[tuple]) -> tuple[bytes, dict[str, int]]:
    """The turns of a conversation as codes, and what is wrong with them."""
    turns, seen = bytearray(), set()
    before, first, latest, illegal, distinct = None, 0, None, 0, 0
    for turn, role, blank, ended, digest in rows:
        initial = _INITIALS.get((role or "")[:1], OTHER)
        fault = BLANK if blank else DUPLICATE if digest in seen else SOUND if ended else TRUNCATED
        seen.add(digest)
        turns.append(4 * initial + fault)
        illegal += before is not None and (before, initial) not in _GOOD_PAIRS
        before = initial
        if turn is not None and turn != latest:
            first = turn if latest is None else first
            latest = turn
            distinct += 1
    faults = [t & 3 for t in turns]
    return bytes(turns), {
        "gaps": latest - first + 1 - distinct if distinct else 0,
        "blank": faults.count(BLANK),
        "duplicate": faults.count(DUPLICATE),
        "truncated": faults.count(TRUNCATED),
        "illegal": illegal,
    }


def repaired_turns(audit: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) pairs that the edits make of those given."""
    turns, last = iter(turns), OTHER
    names = {USER: "user", ASSISTANT: "assistant"}
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "K":
            last = _INITIALS[role[0]]
            yield role, text
        elif edit != "D":
            last = spoken_next(last)
            yield names[last], text


def _reports(rows: Iterator[tuple]) -> Iterator[tuple]:
    """One report for each conversation of a stream of rows (id, step, turn, role, text, blank, ended, digest)."""
    for key, steps in groupby(rows, itemgetter(0)):
        found, audit, cost, digest = _outline(())[1], "", 0, hashlib.sha256()
        for step, part in groupby(steps, itemgetter(1)):
            if step == OUTLINE:
                turns, found = _outline((turn, role, blank, ended, same) for _, _, turn, role, _, blank, ended, same in part)
                cost, audit = cheapest_edits(turns)
            elif step == TEXTS:
                for number, (role, text) in enumerate(repaired_turns(audit, ((r[3], r[4]) for r in part))):
                    digest.update(f"{chr(10) * (number > 0)}{role}:{text}".encode())
        yield key, *found.values(), cost, audit, digest.hexdigest()


def repair_conversations(turns: DataFrame, key: str = "conv_id", conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits that repair it, their cost and the result's digest.

    ``turns`` has the columns ``key``, turn, role and text; others aren't read.  Turns are taken in
    order of ``turn`` (nulls first), those with equal numbers by role and the first 64 characters of their text.  A role counts by its first
    letter: s, u or a.  Any other role, an empty and a null one too, must be changed or its turn deleted.

    * gaps: numbers that are missing between the first turn and the last.
    * blank, duplicate, truncated: turns whose first fault this is: nothing but white space (null texts
      too), role and text both seen before, or no ``.``, ``!`` or ``?`` at the end.  Blank turns and duplicates
      must be deleted; a truncated turn that stays costs extra.
    * illegal: neighbouring turns whose roles can't follow one another.
    * cost, audit: the cheapest edits (see the module's text); repaired_sha256: of the repaired
      ``role:text`` lines.

    Conversations that are only listed in ``conversations`` (a table with ``key``) have no turn: no
    faults, no edits and the digest of an empty text.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    core = F.rtrim(text, F.lit(_SPACES))
    order = [F.substring(text, 1, 64).alias("start"), F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("digest")]
    said = turns.select(F.col(key).alias("id"), F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"), (core == "").alias("blank"), F.right(core, F.lit(1)).isin(".", "!", "?").alias("ended"), *order)
    rows = said.select("*", F.explode(F.array(F.lit(OUTLINE), F.lit(TEXTS))).alias("step")).withColumn("text", F.when(F.col("step") == TEXTS, F.col("text")))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(key).alias("id"), F.lit(MENTIONED).alias("step")), allowMissingColumns=True)
    columns = ["id", "step", "turn", "role", "text", "blank", "ended", "digest"]
    stream = rows.repartition("id").sortWithinPartitions("id", "step", F.asc_nulls_first("turn"), "role", "start", "digest").select(*columns)
    kind = stream.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reports = _reports(row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        while some := list(islice(reports, 1000)):
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in some], schema)

    faults = ["gaps", "blank", "duplicate", "truncated", "illegal"]
    names = [key, *faults, "cost", "audit", "repaired_sha256"]
    result = StructType.fromDDL(f"`{key}` {kind}, {' long, '.join(faults)} long, cost long, audit string, repaired_sha256 string")
    schema = to_arrow_schema(result)
    return stream.mapInArrow(run, result)
