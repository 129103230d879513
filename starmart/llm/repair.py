"""Repairing the structure of conversations with the cheapest edits.

A sound conversation may open with a system turn; then user and assistant take
turns, and the assistant has the last word. Each turn can be kept, given
another role or deleted, and empty turns can be inserted. The cheapest edits
come out of a dynamic programme over the turns, which keeps the best string of
edits for each role a conversation can stand at.

Those strings share their beginnings as linked nodes. A node knows its
ancestors at distances of powers of two and a rolling hash of all edits up to
it. Among equally cheap strings the first in ASCII order wins, and a search
over the ancestors finds the place where two of them part. Equal hashes are
only trusted after a look at the edits themselves.

Turns are read once, in order, and never held: each string carries a running
hash of the conversation it leads to.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from hashlib import blake2b, sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type as to_arrow

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"

# Where a conversation stands: nothing yet, or after a turn of the system, the user or the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Where the turns that may follow lead, by the initial of their role.
FOLLOWING = ({"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER})
# The user or the assistant: whoever may speak next.
NEXT_SPEAKER = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_PAIRS = {"su", "ua", "au"}
# From any standing, two insertions and a deletion make up for having chosen another.
MOST_TO_CATCH_UP = 2 * INSERT_COST + DELETE_COST

_PRIME, _BASE = 2**61 - 1, 1_000_003


class Edits:
    """Strings of edits that share their beginnings. Node 0 is the empty string; every other is its parent and one edit."""

    def __init__(self) -> None:
        self.edit, self.depth, self.hash = bytearray(1), array("q", [0]), array("q", [0])
        # Ancestors at distances 1, 2, 4 ... as far as the distance divides the depth: two for a node on average.
        self.first, self.ancestors = array("q", [0]), array("q")

    def add(self, parent: int, edit: str) -> int:
        code, depth = ord(edit), self.depth[parent] + 1
        self.edit.append(code)
        self.depth.append(depth)
        self.hash.append((self.hash[parent] * _BASE + code) % _PRIME)
        self.first.append(len(self.ancestors))
        self.ancestors.append(parent)
        k, ancestor = 1, parent
        while depth % (1 << k) == 0:
            ancestor = self.ancestors[self.first[ancestor] + k - 1]
            self.ancestors.append(ancestor)
            k += 1
        return len(self.edit) - 1

    def _furthest(self, depth: int) -> int:
        return (depth & -depth).bit_length() - 1

    def lift(self, node: int, depth: int) -> int:
        """The ancestor of ``node`` at ``depth``."""
        while (own := self.depth[node]) > depth:
            k = min(self._furthest(own), (own - depth).bit_length() - 1)
            node = self.ancestors[self.first[node] + k]
        return node

    def alike(self, a: int, b: int) -> bool:
        """Whether two nodes of equal hash and depth spell the same edits."""
        while a != b:
            if self.edit[a] != self.edit[b]:
                return False
            a, b = self.ancestors[self.first[a]], self.ancestors[self.first[b]]
        return True

    def spell(self, node: int) -> str:
        found = bytearray()
        while node:
            found.append(self.edit[node])
            node = self.ancestors[self.first[node]]
        return found[::-1].decode()

    def before(self, a: int, b: int) -> bool:
        """Whether ``a`` comes before ``b``; neither begins with the other."""
        depth = min(self.depth[a], self.depth[b])
        x, y = self.lift(a, depth), self.lift(b, depth)
        k = self._furthest(self.depth[x])
        while k >= 0:
            up, over = self.ancestors[self.first[x] + k], self.ancestors[self.first[y] + k]
            if self.hash[up] != self.hash[over]:
                x, y = up, over
                k = self._furthest(self.depth[x])
            else:
                k -= 1
        if self.alike(up, over) and self.edit[x] != self.edit[y]:
            return self.edit[x] < self.edit[y]
        return self.spell(a) < self.spell(b)  # two different strings had one hash


class Best(NamedTuple):
    """The cheapest edits that lead somewhere, and a running hash of the conversation they make."""

    cost: int
    edits: int
    text: object


class Audit:
    """Faults and cheapest repair of one conversation, whose turns come one by one in order."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.nodes, self.seen = conv_id, Edits(), set()
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.initial = 0, None
        self.best = {NOTHING: Best(0, 0, sha256())}
        self._insert()

    def _offer(self, found: dict[int, Best], start: int, to: int, cost: int, edit: str, turn: str | None) -> None:
        """Let the best edits up to ``start`` and one more compete for ``to``; ``turn`` is what it adds to the conversation."""
        own, rival = self.best[start], found.get(to)
        cost += own.cost
        if rival and rival.cost < cost:
            return
        node = self.nodes.add(own.edits, edit)
        if rival and rival.cost == cost and self.nodes.before(rival.edits, node):
            return
        text = own.text
        if turn is not None:
            text = text.copy()
            text.update((turn if start == NOTHING else f"\n{turn}").encode("utf-8", "surrogatepass"))
        found[to] = Best(cost, node, text)

    def _insert(self) -> None:
        waiting = set(self.best)
        while waiting:
            # The cheapest is final: every insertion costs something.
            start = min(waiting, key=lambda s: self.best[s].cost)
            waiting.remove(start)
            to, old = NEXT_SPEAKER[start], self.best.get(NEXT_SPEAKER[start])
            self._offer(self.best, start, to, INSERT_COST, INSERT, f"{ROLES[to]}:")
            if self.best[to] is not old:
                waiting.add(to)
        worst = min(b.cost for b in self.best.values()) + MOST_TO_CATCH_UP
        self.best = {s: b for s, b in self.best.items() if b.cost <= worst}

    def _fault(self, role: str, text: str) -> str | None:
        end = text.rstrip(WHITE_SPACE)[-1:]
        if not end:
            return "blank"
        digest = blake2b(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass"), digest_size=16).digest()
        if digest in self.seen:
            return "duplicate"
        self.seen.add(digest)
        return None if end in SENTENCE_ENDS else "truncated"

    def add(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.last_turn:
            self.turns += 1
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn = turn
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in SOUND_PAIRS
        self.initial = initial
        if fault := self._fault(role, text):
            self.faults[fault] += 1
        found, extra = {}, TRUNCATED_COST if fault == "truncated" else 0
        for start in self.best:
            self._offer(found, start, start, DELETE_COST, DELETE, None)
            if fault in ("blank", "duplicate"):
                continue
            if to := FOLLOWING[start].get(initial):
                self._offer(found, start, to, extra, KEEP, f"{role}:{text}")
            to = NEXT_SPEAKER[start]
            self._offer(found, start, to, REROLE_COST + extra, REROLE, f"{ROLES[to]}:{text}")
        self.best = found
        self._insert()

    def result(self) -> dict:
        ends = [self.best[s] for s in (NOTHING, ASSISTANT) if s in self.best]
        least = min(ends, key=lambda b: b.cost)
        if len(ends) == 2 and ends[0].cost == ends[1].cost:
            least = ends[0] if self.nodes.before(ends[0].edits, ends[1].edits) else ends[1]
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return {
            "conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal,
            "cost": least.cost, "audit": self.nodes.spell(least.edits), "repaired_sha256": least.text.hexdigest(),
        }


_AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
_ORDER = (F.asc_nulls_first, "turn"), (F.asc_nulls_first, "role"), (F.asc_nulls_first, "text")


def _in_order(turns: DataFrame, *first: str) -> DataFrame:
    """Whole conversations side by side, their turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", *first, *[order(c) for order, c in _ORDER])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) and its cheapest repair.

    Turns count in order of ``turn``, nulls first; those with the same number
    in order of role and text. ``gaps`` counts missing turn numbers. A turn's
    first fault counts: ``blank`` without anything but white space,
    ``duplicate`` if role and text stood earlier, ``truncated`` if it does not
    end in a sentence mark. ``illegal`` counts neighbours whose roles do not
    follow each other.

    ``audit`` has a letter per edit: K keeps a turn, R gives it the role that
    is due (costs 2), D deletes it (3; blank and duplicate turns must go), I
    inserts an empty turn (2). A truncated turn that stays costs 1. Of the
    cheapest audits the first in ASCII order is taken. ``repaired_sha256`` is
    the hash of the repaired ``role:text`` lines, see :func:`repair_conversations`.

    Null roles and texts count as empty, and an empty role as one that is
    never due. An empty table has no conversations.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, done = None, []

        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_pylist(done, schema)
            done.clear()
            return found

        for batch in batches:
            for conv_id, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is None or audit.conv_id != conv_id:
                    if audit is not None:
                        done.append(audit.result())
                    audit = Audit(conv_id)
                audit.add(turn, role or "", text or "")
            if done:
                yield flush()
        if audit is not None:
            done.append(audit.result())
            yield flush()

    id_type = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow(id_type)), *[(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in _AUDIT.split(", ")]])
    return _in_order(turns.select("conv_id", "turn", "role", "text")).mapInArrow(run, f"conv_id {id_type.simpleString()}, {_AUDIT}")


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The repaired conversations: ``(conv_id, place, turn, role, text)`` after the edits of :func:`audit_conversations`.

    ``place`` counts from 0. Inserted turns have no ``turn`` number and an
    empty text. Conversations without an audit are left out.
    """
    # The audit of a conversation comes before its turns.
    first = audits.select("conv_id", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.lit(None).cast("string").alias("role"), F.lit(None).cast("string").alias("text"), "audit")
    rows = first.unionByName(turns.select("conv_id", "turn", "role", "text", F.lit(None).cast("string").alias("audit")))
    rows = rows.withColumn("is_turn", F.col("audit").isNull())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, place, stands = None, None, 0, 0, NOTHING
        for batch in batches:
            made: list[dict] = []

            def put(turn: int | None, role: str | None, text: str) -> None:
                nonlocal place, stands
                stands = NEXT_SPEAKER[stands] if role is None else FOLLOWING[stands][role[:1]]
                made.append({"conv_id": conv_id, "place": place, "turn": turn, "role": role or ROLES[stands], "text": text})
                place += 1

            def insert() -> None:
                nonlocal at
                while edits[at : at + 1] == INSERT:
                    put(None, None, "")
                    at += 1

            for own, turn, role, text, audit in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "audit")), strict=True):
                if audit is not None:
                    conv_id, edits, at, place, stands = own, audit, 0, 0, NOTHING
                elif edits is None or own != conv_id:
                    continue
                else:
                    if edits[at] != DELETE:
                        put(turn, role if edits[at] == KEEP else None, text)
                    at += 1
                insert()
            yield pa.RecordBatch.from_pylist(made, schema)

    id_type, turn_type = turns.schema["conv_id"].dataType, turns.schema["turn"].dataType
    schema = pa.schema([("conv_id", to_arrow(id_type)), ("place", pa.int64()), ("turn", to_arrow(turn_type)), ("role", pa.string()), ("text", pa.string())])
    return _in_order(rows, "is_turn").mapInArrow(run, f"conv_id {id_type.simpleString()}, place long, turn {turn_type.simpleString()}, role string, text string")
