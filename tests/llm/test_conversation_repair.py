"""Conversation repair against a search over all edits.  All chat turns here are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from shelfmark.llm import conversation_repair as repair

GOOD = re.compile(r"(s?(ua)+)?\Z")


def by_brute_force(rows):
    """Least (cost, audit) and the repaired rows over every choice of edits with up to three insertions."""
    best, seen, choices = None, set(), []
    for role, text in rows:
        must_go = not text.strip(" \t\n\v\f\r") or (role, text) in seen
        seen.add((role, text))
        extra = 0 if text.rstrip(" \t\n\v\f\r")[-1:] in (".", "!", "?") else 5
        edits = [(2, "D", None)]
        if not must_go:
            edits += [(extra, "K", role), (extra + 1, "R", "user"), (extra + 1, "R", "assistant")]
        choices.append([(cost, letter, None if new is None else (new, text)) for cost, letter, new in edits])
    for edits in product(*choices):
        for places in product(range(4), repeat=len(rows) + 1):
            if sum(places) > 3:
                continue
            slots = [[(5, "I", None)] * places[0]] + [[e, *[(5, "I", None)] * n] for e, n in zip(edits, places[1:], strict=True)]
            flat = [e for slot in slots for e in slot]
            out = []
            for _, letter, row in flat:
                if letter == "I":
                    row = ("assistant" if out and out[-1][0][:1] == "u" else "user", "")
                if row:
                    out.append(row)
            found = sum(e[0] for e in flat), "".join(e[1] for e in flat), out
            if GOOD.match("".join(role[:1] or "?" for role, _ in out)) and (best is None or found[:2] < best[:2]):
                best = found
    return best


def test_repairs_are_the_cheapest(spark):
    rng = random.Random(7)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Hi.", "Well", "Yes!", " \n", "Why? "]
    chats = [[(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for _ in range(60)]
    turns = spark.createDataFrame([(i, t, *row) for i, chat in enumerate(chats) for t, row in enumerate(chat)],
                                  "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in repair.repair_reports(turns).collect()}
    for i, chat in enumerate(chats):
        cost, audit, out = by_brute_force(chat)
        wanted = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest()
        assert (got[i].cost, got[i].audit, got[i].repaired_sha256) == (cost, audit, wanted), chat


def test_faults_gaps_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hello.", "x"), (1, 0, "user", "Hello.", "x"), (1, 3, "assistant", None, "x"), (1, 4, None, "Cut", "x"),
            (None, None, "user", "Hi!", "x"), (None, None, "assistant", "Hi!", "x"), (2, None, "user", "", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_plans(turns).collect()}
    assert got[1] == (2, 1, 1, 1, 2, 8, "DDDD")
    assert got[2] == (0, 1, 0, 0, 0, 2, "D")
    assert got[None][:4] == (0, 0, 0, 0)
    assert repair.repair_reports(turns.limit(0)).count() == 0


def test_long_conversations_over_many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [(i % 2, i // 2, "user" if i // 2 % 2 == 0 else "assistant", f"Text {i}.") for i in range(20_000)]
    got = repair.repair_reports(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for r in got:
        own = "\n".join(f"{role}:{text}" for i, _, role, text in rows if i == r.conv_id)
        assert (r.cost, r.audit, r.repaired_sha256) == (0, "K" * 10_000, hashlib.sha256(own.encode()).hexdigest())
