import hashlib
import heapq
import random
import re

from kerbside.llm.conversation_repair import repair_conversations


def least_edits(turns):
    """(cost, audit, repaired turns) by trying all edits in order of cost and audit; turns are (role, text, fault)."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, audit, at, roles, made = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, made
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role[0], (*made, (role, ""))))
        if at < len(turns):
            role, text, fault = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles, made))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault == "truncated" else 0
                heapq.heappush(heap, (cost + more, audit + "K", at + 1, roles + (role or " ")[0], (*made, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, roles + new[0], (*made, (new, text))))


def report(rows):
    rows = sorted(((t is not None, t or 0, r or "", x or "") for t, r, x in rows))
    numbers = [t for known, t, _, _ in rows if known]
    turns, seen = [], set()
    for _, _, role, text in rows:
        core = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not core else "duplicate" if (role, text) in seen else "" if core[-1] in ".!?" else "truncated"
        seen.add((role, text))
        turns.append((role, text, fault))
    cost, audit, made = least_edits(turns)
    pairs = [(a[0] or " ")[0] + (b[0] or " ")[0] for a, b in zip(turns, turns[1:])]
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *(sum(t[2] == fault for t in turns) for fault in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest(),
    )


def test_repairs_equal_brute_force(spark):
    """Conversations made up at random, with gaps, nulls, repeated numbers and roles that don't exist."""
    rng = random.Random(11)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", "é.\n", " \t\x0b", "", None, "a" * 70 + "b.", "a" * 70 + "c."]
    rows = {n: [(rng.choice([None, 0, 1, 2, 3, 5, 9]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 6))] for n in range(150)}
    rows[None] = [(0, "user", "Hello."), (1, "assistant", "Hello. " * 10000 + "Bye")]
    table = spark.createDataFrame([(n, *r, "extra") for n, turns in rows.items() for r in turns], "conv_id long, turn int, role string, text string, id string")
    listed = spark.createDataFrame([(1,), (777,), (777,)], "conv_id long")
    got = repair_conversations(table, conversations=listed).collect()
    expected = {n: report(r) for n, r in (rows | {777: []}).items()}
    assert len(got) == len(expected)
    assert {r["conv_id"]: tuple(r)[1:] for r in got} == expected


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
