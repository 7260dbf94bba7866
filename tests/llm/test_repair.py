"""Conversation repair against a search over all edits, on small made-up conversations."""

import hashlib
import itertools
import random
import re

import pytest

from logosift.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, source string"
ROLES = ["user", "assistant", "system", "tool", None, "user", "assistant"]
TEXTS = ["Fine.", "Good?", "cut", "", " \n", None, "Yes!", "Sure. ", "No.", "Right.", "and then", "Maybe."]


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        kept = text.rstrip(" \t\n\x0b\x0c\r")
        found.append("blank" if not kept else "duplicate" if (role, text) in seen
                     else "truncated" if kept[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows):
    """(cost, edits, repaired lines) by trying every way to treat the rows and every inserted message."""
    best = None
    ways = []
    for (_, role, text), fault in zip(rows, faults(rows)):
        late = 5 if fault == "truncated" else 0
        own = [("D", 2, None, "")]
        if fault not in ("blank", "duplicate"):
            own += [("K", late, role, text), ("R", late + 1, "user", text), ("R", late + 1, "assistant", text)]
        ways.append([("", 0, None, ""), ("I", 5, "user", ""), ("I", 5, "assistant", "")])
        ways.append(own)
    ways.append([("", 0, None, ""), ("I", 5, "user", ""), ("I", 5, "assistant", "")])
    for chosen in itertools.product(*ways):
        stays = [(c[2], c[3]) for c in chosen if c[2] is not None]
        cost, edits = sum(c[1] for c in chosen), "".join(c[0] for c in chosen)
        if best and (cost, edits) >= best[:2]:
            continue
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in stays)):
            best = cost, edits, "\n".join(f"{role}:{text}" for role, text in stays)
    return best


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    found = faults(rows)
    turns = {t for t, _, _ in rows if t is not None}
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    cost, edits, lines = cheapest(rows)
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(found.count(k) for k in ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, edits, hashlib.sha256(lines.encode()).hexdigest())


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(3)
    chats = {i: [(rng.choice([0, 1, 2, 3, 3, 5, None]), rng.choice(ROLES), rng.choice(TEXTS)) for _ in range(rng.randint(1, 4))]
             for i in range(70)}
    rows = [(i, *row, "made up") for i, own in chats.items() for row in own]
    rng.shuffle(rows)
    found = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: expected(own) for i, own in chats.items()}


def plain_search(rows):
    """(cost, edits) with complete edit strings for every state."""
    best = {repair.START: (0, "")}
    for role, fault in rows:
        new = {}
        for state, (cost, edits) in best.items():
            steps = ([(state, 2, "D")] if fault == "blank"
                     else repair._STEPS[state, role[:1], repair.TRUNCATED if fault == "truncated" else 0])
            for to, price, made in steps:
                new[to] = min(new.get(to, (1 << 60, "")), (cost + price, edits + made))
        best = new
    return min((c + 5 * len(repair._MISSING[s]), e + repair._MISSING[s]) for s, (c, e) in best.items())


@pytest.mark.parametrize("roles", [["user"], ["user", "assistant"], ["system", "user", "assistant", ""]])
def test_long_conversations_hold_only_open_rows(roles):
    rng = random.Random(8)
    rows = [(rng.choice(roles), rng.choice(["", "", "", "truncated", "blank"])) for _ in range(400)]
    one, edits, cost, most = repair.Repair(), "", 0, 0
    found = []
    for i, (role, fault) in enumerate(rows):
        found += one.drop() if fault == "blank" else one.add(i, role, "x", fault == "truncated")
        most = max(most, len(one.pending))
    found += one.end()
    assert (sum(f[1] for f in found), "".join(f[0] for f in found)) == plain_search(rows)
    assert len(roles) == 1 or most < 120


def test_all_rows_may_go(spark):
    blank = spark.createDataFrame([(7, None, None, None, None), (7, 1, "user", "", None),
                                   (None, 1, "user", "Hi.", None), (None, 2, "assistant", "Yes.", None)], SCHEMA)
    row, = repair.repair_report(blank).collect()
    assert (row.conv_id, row.blank, row.cost, row.audit) == (7, 2, 4, "DD")
    assert row.repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert not repair.repair_report(blank.limit(0)).count()
    assert [r.role for r in repair.repair(blank.where("conv_id is null")).collect()] == ["user", "assistant"]
