"""Repair of the structure of conversations with the cheapest edits, by a survivor Viterbi search.

A sound conversation is empty, or has an optional system message and then pairs
of a user and an assistant message.  Its states are the role of the last message that
stayed.  Each row is kept, given another role or deleted, and messages without text may
be inserted; the cheapest edits that end in a sound conversation win.

Rows are read as a stream.  For each state one survivor remains, as a leaf of a tree of
back pointers with reference counts.  Survivors are held in the order of their complete
unresolved edits, so ties are settled on all of them.  Once all survivors share an
ancestor, the edits up to it are final and leave the tree.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logosift.llm.batches import pieces
from logosift.session import ship_package

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; keeping a row is free, unless it is truncated
#: A survivor that costs more than this above the cheapest can't win: two inserted messages and
#: a deletion turn any state into any other.
SLACK = 2 * INSERT + DELETE
_SPACE = " \t\n\x0b\x0c\r"

START, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_MISSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}  # what completes a conversation that ends there


def _steps(state: int, initial: str, late: int) -> list[tuple[int, int, str]]:
    """(state, cost, edits) for each way to treat a row; messages are inserted right before the row they serve."""
    found = [(state, DELETE, "D")]
    if state == START and initial == "s":
        found.append((SYSTEM, late, "K"))
    for inserted in range(2):
        state = _NEXT[state]
        fits = _ROLES[state][0] == initial
        found.append((state, inserted * INSERT + late + (0 if fits else REROLE), "I" * inserted + ("K" if fits else "R")))
    return found


_STEPS = {(state, initial, late): _steps(state, initial, late)
          for state in range(4) for initial in ("s", "u", "a", "") for late in (0, TRUNCATED)}


class _Node:
    __slots__ = ("parent", "edits", "children", "layer")

    def __init__(self, parent, edits: str, layer: set) -> None:
        self.parent, self.edits, self.children, self.layer = parent, edits, 0, layer
        layer.add(self)


class Repair:
    """The repair of one conversation, row by row.

    Each method returns the messages that became final, as (edits, cost, role, text, turn):
    ``edits`` are the initials of the edits since the message before, this one's included.  A
    role of None marks edits that belong to no message.
    """

    def __init__(self) -> None:
        self.survivors = [(START, 0, _Node(None, "", set()))]
        self.pending: deque = deque()  # [nodes, row, late, rows deleted after it], one for each undecided row
        self.state, self.edits, self.cost = START, [], 0

    def add(self, turn, role: str, text: str, truncated: bool) -> list[tuple]:
        """Take a row that may stay."""
        late = TRUNCATED if truncated else 0
        initial = role[:1] if role[:1] in ("s", "u", "a") else ""
        best: dict[int, tuple] = {}
        for place, (state, cost, _) in enumerate(self.survivors):
            for new, price, edits in _STEPS[state, initial, late]:
                offer = cost + price, place, edits
                if new not in best or offer < best[new]:
                    best[new] = offer
        least = min(offer[0] for offer in best.values())
        layer: set[_Node] = set()
        survivors = []
        for new, (cost, place, edits) in sorted(best.items(), key=lambda b: b[1][1:]):
            if cost <= least + SLACK:
                parent = self.survivors[place][2]
                parent.children += 1
                survivors.append((new, cost - least, _Node(parent, edits, layer)))
        old, self.survivors = self.survivors, survivors
        for _, _, node in old:
            self._release(node)
        self.pending.append([layer, (turn, role, text), late, 0])
        return self._settle()

    def drop(self) -> list[tuple]:
        """Take a row that has to go: it changes no survivor's standing."""
        if self.pending:
            self.pending[-1][3] += 1
            return []
        return self._deleted(1)

    def end(self) -> list[tuple]:
        """Close the conversation."""
        offers = [(cost + INSERT * len(_MISSING[state]), place) for place, (state, cost, _) in enumerate(self.survivors)]
        chosen = min(offers)[1]
        state, _, winner = self.survivors[chosen]
        for place, (_, _, node) in enumerate(self.survivors):
            if place != chosen:
                self._release(node)
        self.survivors = [(state, 0, winner)]
        found = self._settle()
        for _ in _MISSING[state]:
            found.append(self._insert())
        if self.edits:
            found.append(self._message(None, None, None))
        return found

    @staticmethod
    def _release(node: _Node) -> None:
        while node.parent is not None and not node.children:
            node.layer.discard(node)
            node = node.parent
            node.children -= 1

    def _settle(self) -> list[tuple]:
        """Emit the rows on which all survivors agree."""
        found = []
        while self.pending and len(self.pending[0][0]) == 1:
            (node,), (turn, role, text), late, after = self.pending.popleft()
            node.parent = None
            for edit in node.edits[:-1]:
                found.append(self._insert())
            edit = node.edits[-1]
            if edit == "D":
                found += self._deleted(1)
            else:
                opening = edit == "K" and role[:1] == "s"
                self.state = SYSTEM if opening else _NEXT[self.state]
                self.edits.append(edit)
                self.cost += late + (REROLE if edit == "R" else 0)
                found.append(self._message(role if edit == "K" else _ROLES[self.state], text, turn))
            found += self._deleted(after)
        return found

    def _insert(self) -> tuple:
        self.state = _NEXT[self.state]
        self.edits.append("I")
        self.cost += INSERT
        return self._message(_ROLES[self.state], "", None)

    def _deleted(self, times: int) -> list[tuple]:
        if times:
            self.edits.append("D" * times)
            self.cost += DELETE * times
        return [self._message(None, None, None)] if len(self.edits) > 10_000 else []

    def _message(self, role, text, turn) -> tuple:
        found = "".join(self.edits), self.cost, role, text, turn
        self.edits, self.cost = [], 0
        return found


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("fault")]


def find_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text) with ``fault``: the first of blank, duplicate and truncated, or empty.

    A duplicate has the role and text of an earlier row of its conversation.  A text is truncated
    when it doesn't end in ``.``, ``!`` or ``?``, white space aside.  Null roles and texts become
    empty.  The rows of a conversation are in one partition.
    """
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    said = F.rtrim("text", F.lit(_SPACE))
    same = Window.partitionBy("conv_id", "role", F.xxhash64("text"), F.xxhash64(F.lit(1), "text")).orderBy(
        F.col("turn").asc_nulls_first())
    return rows.withColumn("fault", F.when(said == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
                           .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise(""))


def count_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, gaps, blank, duplicate, truncated, illegal) for each conversation of ``turns``.

    ``gaps`` counts the numbers missing between the first and the last turn, and ``illegal``
    the neighbours whose roles can't follow each other.
    """
    order = Window.partitionBy("conv_id").orderBy(*_order())
    pair = F.concat(F.left(F.lag("role").over(order), F.lit(1)), F.left("role", F.lit(1)))
    step = F.col("turn") - F.lag("turn").over(order)
    marked = find_faults(turns).select("conv_id", "fault", F.greatest(step - 1, F.lit(0)).alias("gap"),
                                       (~pair.isin("su", "ua", "au")).alias("illegal"))
    kinds = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    return marked.groupBy("conv_id").agg(F.coalesce(F.sum("gap"), F.lit(0)).alias("gaps"), *kinds,
                                         F.count_if("illegal").alias("illegal"))


_MESSAGES = "conv_id long, edits string, cost long, role string, text string, turn long"


def repair(turns: DataFrame) -> DataFrame:
    """The repaired messages of each conversation of ``turns`` (conv_id, turn, role, text), in order.

    Returns (conv_id, edits, cost, role, text, turn).  ``edits`` holds the initials of the edits since the
    message before (Keep, Rerole, Delete, Insert) and this one's own, and ``cost`` their cost.  Rows with a
    null role hold edits alone.  The messages of a conversation follow each other within a partition.

    Blank and duplicate rows are always deleted.  Of equally cheap repairs, the one whose initials sort
    first is taken.  Rows are ordered by turn (null first), then role and text.  Null roles and texts count as
    empty, rows without a conv_id as one conversation, and other columns are ignored.

    A conversation is read as a stream by one task, which holds only the rows that survivors still disagree on.
    """
    ship_package(turns.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, conversation = None, None
        for batch in pieces(batches, "text"):
            out: list[tuple] = []
            for conv_id, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if conversation is None or conv_id != current:
                    if conversation:
                        out += [(current, *m) for m in conversation.end()]
                    current, conversation = conv_id, Repair()
                found = (conversation.drop() if fault in ("blank", "duplicate")
                         else conversation.add(turn, role, text, fault == "truncated"))
                out += [(conv_id, *m) for m in found]
            yield _batch(out)
        if conversation:
            yield _batch([(current, *m) for m in conversation.end()])

    rows = find_faults(turns).select(F.col("conv_id").cast("long").alias("conv_id"), "turn", "role", "text", "fault")
    return rows.sortWithinPartitions("conv_id", *_order()).mapInArrow(run, _MESSAGES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [("conv_id", pa.int64()), ("edits", pa.string()), ("cost", pa.int64()), ("role", pa.string()),
             ("text", pa.string()), ("turn", pa.int64())]
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, kinds)], [n for n, _ in kinds])


def summarize(messages: DataFrame) -> DataFrame:
    """(conv_id, cost, audit, repaired_sha256) for each conversation of a :func:`repair` result.

    ``audit`` is the whole sequence of edit initials, and the digest covers the repaired messages as
    ``role:text`` lines.  Texts are hashed as they pass, never joined.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def closed() -> pa.RecordBatch:
            cost, edits, digest, _ = state
            return pa.RecordBatch.from_arrays(
                [pa.array([current], pa.int64()), pa.array([cost], pa.int64()), pa.array(["".join(edits)], pa.string()),
                 pa.array([digest.hexdigest()], pa.string())], ["conv_id", "cost", "audit", "repaired_sha256"])
        for batch in batches:
            done = []
            for conv_id, edits, cost, role, text, _ in zip(*(c.to_pylist() for c in batch.columns)):
                if state is None or conv_id != current:
                    if state:
                        done.append(closed())
                    current, state = conv_id, [0, [], sha256(), False]
                state[0] += cost
                state[1].append(edits)
                if role is not None:
                    state[2].update((("\n" if state[3] else "") + role + ":" + text).encode("utf-8", "surrogatepass"))
                    state[3] = True
            if done:
                yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
        if state:
            yield closed()
    return messages.mapInArrow(run, "conv_id long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """The faults of each conversation of ``turns`` beside the cost, edits and digest of its repair.

    Rows without a conv_id have no part in it.
    """
    known = turns.where(F.col("conv_id").isNotNull())
    return count_faults(known).join(summarize(repair(known)), "conv_id")
