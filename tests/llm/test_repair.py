"""Conversation audits against a search over all strings of edits."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise

import pytest

from starmart.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, audit string, place string"
SOUND = re.compile(r"(s?(ua)+)?")


def plain_audit(rows):
    """Cheapest audit of ``(role, text)`` rows, first in ASCII order, by taking partial audits in order of cost and letters."""
    seen, kinds = set(), []
    for row in rows:
        body = re.sub(r"[\x20\x09-\x0D]+$", "", row[1])
        kinds.append("blank" if not body else "duplicate" if row in seen else "" if body[-1] in ".!?" else "truncated")
        seen.add(row)
    heap, done = [(0, "", 0, ())], set()
    while heap:
        cost, audit, at, made = heappop(heap)
        roles = "".join(r[:1] or "-" for r, _ in made)
        if at == len(rows) and SOUND.fullmatch(roles):
            return kinds, cost, audit, made
        if not SOUND.fullmatch(roles) and not SOUND.fullmatch(roles + "a") and not SOUND.fullmatch(roles + "ua"):
            continue
        if (at, roles[-1:], len(roles) == 0) in done:
            continue
        done.add((at, roles[-1:], len(roles) == 0))
        for role in ("user", "assistant"):
            heappush(heap, (cost + 2, audit + "I", at, (*made, (role, ""))))
        if at < len(rows):
            heappush(heap, (cost + 3, audit + "D", at + 1, made))
            if kinds[at] in ("", "truncated"):
                extra = kinds[at] == "truncated"
                heappush(heap, (cost + extra, audit + "K", at + 1, (*made, rows[at])))
                for role in ("user", "assistant"):
                    heappush(heap, (cost + 2 + extra, audit + "R", at + 1, (*made, (role, rows[at][1]))))


def made_up_conversations(n, longest):
    """Made-up turns of few roles and texts, so that faults and ties are common."""
    random.seed(8)
    roles, texts = ["user", "assistant", "system", "tool", ""], ["Yes.", "No", "Ends here! ", " \n", "", "Who?", "éh.", "A.", "B!", "C.", "D?"]
    return {i: [(random.choice(roles), random.choice(texts)) for _ in range(random.randint(1, longest))] for i in range(n)}


def table(spark, conversations):
    return spark.createDataFrame([(i, k, role, text, "x", "y") for i, rows in conversations.items() for k, (role, text) in enumerate(rows)], SCHEMA).repartition(3)


def test_audits_are_the_cheapest_and_first(spark):
    conversations = made_up_conversations(400, 9)
    for r in repair.audit_conversations(table(spark, conversations)).collect():
        kinds, cost, audit, made = plain_audit(conversations[r["conv_id"]])
        assert (r["cost"], r["audit"]) == (cost, audit)
        assert r["repaired_sha256"] == sha256("\n".join(f"{a}:{b}" for a, b in made).encode()).hexdigest()
        assert [r[k] for k in ("blank", "duplicate", "truncated")] == [kinds.count(k) for k in ("blank", "duplicate", "truncated")]
        initials = [role[:1] for role, _ in conversations[r["conv_id"]]]
        assert r["illegal"] == sum(a + b not in ("su", "ua", "au") for a, b in pairwise(initials))


def test_repaired_turns_have_the_hash_of_the_audit(spark):
    turns = table(spark, made_up_conversations(100, 30))
    audits = repair.audit_conversations(turns)
    repaired = defaultdict(list)
    for r in repair.repair_conversations(turns, audits).collect():
        repaired[r["conv_id"]].append((r["place"], f"{r['role']}:{r['text']}"))
    for r in audits.collect():
        rows = sorted(repaired[r["conv_id"]])
        assert [p for p, _ in rows] == list(range(len(rows)))
        assert SOUND.fullmatch("".join(text[0] for _, text in rows))
        assert sha256("\n".join(text for _, text in rows).encode()).hexdigest() == r["repaired_sha256"]


def test_turn_numbers_nulls_and_repeated_rows(spark):
    rows = [(1, 9, "assistant", "Well."), (1, 5, "user", "Hello?"), (1, 5, "user", "Hello?"), (1, None, "system", "Be kind."), (2, None, None, None), (2, None, "user", "Hi.")]
    found = {r["conv_id"]: r for r in repair.audit_conversations(spark.createDataFrame([(*r, "", "") for r in rows], SCHEMA)).collect()}
    assert [found[1][c] for c in ("gaps", "duplicate", "illegal", "cost", "audit")] == [3, 1, 1, 3, "KKDK"]
    assert [found[2][c] for c in ("gaps", "blank", "cost", "audit")] == [0, 1, 5, "DKI"]


def test_no_turns_no_conversations(spark):
    turns = table(spark, made_up_conversations(2, 2)).limit(0)
    audits = repair.audit_conversations(turns)
    assert audits.count() == 0
    assert repair.repair_conversations(turns, audits).count() == 0


def test_long_conversation_of_unknown_roles():
    """Every turn needs another role, so equally cheap strings of edits part at the very first one."""
    audit = repair.Audit(1)
    for k in range(20_001):
        audit.add(k, "x", f"Turn {k}.")
    assert audit.result()["audit"] == "D" + "R" * 20_000


@pytest.mark.parametrize("prime", [repair._PRIME, 7])
def test_order_of_strings_of_edits(monkeypatch, prime):
    monkeypatch.setattr(repair, "_PRIME", prime)  # with the small one, many hashes are equal by chance
    random.seed(2)
    nodes, spelled = repair.Edits(), {0: ""}
    for _ in range(600):
        parent = random.choice([max(spelled), random.choice(list(spelled))])
        edit = random.choice("KRDI")
        spelled[nodes.add(parent, edit)] = spelled[parent] + edit
    for _ in range(5000):
        a, b = random.sample(list(spelled), 2)
        if not spelled[a].startswith(spelled[b]) and not spelled[b].startswith(spelled[a]):
            assert nodes.before(a, b) == (spelled[a] < spelled[b])
        assert nodes.spell(a) == spelled[a]
