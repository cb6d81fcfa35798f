"""Repaired conversations against a search that keeps every state's least edits from the start on."""

import hashlib
import random

import pytest

from fleetlens.llm.chat_repair import repair_conversations, report_repairs

SCHEMA = "conv_id bigint, turn int, role string, text string, cost string"
AFTER = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def cheapest(turns):
    """Cost, edits and result of the cheapest repair; of equal ones the least edits."""
    best, seen = {"": (0, "", ())}, set()

    def with_inserts(best):
        for _ in range(2):
            for state, (cost, edits, lines) in list(best.items()):
                role = AFTER[state]
                way = (cost + 3, edits + "I", (*lines, f"{role}:"))
                best[role[0]] = min(way, best.get(role[0], way), key=lambda w: w[:2])
        return best

    for role, text in turns:
        new = {}
        for state, (cost, edits, lines) in with_inserts(best).items():
            ways = [(state, (cost + 4, edits + "D", lines))]
            if text.strip() and (role, text) not in seen:
                more = 0 if text.strip()[-1] in ".!?" else 3
                other = AFTER[state]
                ways.append((other[0], (cost + 3 + more, edits + "R", (*lines, f"{other}:{text}"))))
                if role[:1] == other[0] or role[:1] == "s" and state == "":
                    ways.append((role[0], (cost + more, edits + "K", (*lines, f"{role}:{text}"))))
            for end, way in ways:
                new[end] = min(way, new.get(end, way), key=lambda w: w[:2])
        seen.add((role, text))
        best = new
    return min((w for state, w in with_inserts(best).items() if state in ("", "a")), key=lambda w: w[:2])


@pytest.mark.parametrize("chunk_rows", [2, 1 << 16])
def test_repairs_are_cheapest(spark, chunk_rows):
    # Turns made up for the test, many of them faulty.
    pick = random.Random(3)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No!", "cut off", " ", "", "Why?", "So. "]
    conversations = {c: [(pick.choices(roles, (1, 5, 5, 1, 1))[0], f"{pick.choice(texts)}{pick.choice(['', k])}")
                         for k in range(pick.choice([1, 2, 5, 30]))] for c in range(60)}
    rows = [(c, k, role, text, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    pick.shuffle(rows)
    got = report_repairs(repair_conversations(spark.createDataFrame(rows, SCHEMA), chunk_rows)).collect()
    assert len(got) == len(conversations)
    for row in got:
        cost, edits, lines = cheapest(conversations[row.conv_id])
        assert (row.cost, row.audit) == (cost, edits)
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_faults_and_edits_of_odd_rows(spark):
    rows = [(1, None, None, None, ""), (1, 2, "user", "Hi.", ""), (1, 5, "user", "Hi.", ""), (1, 6, "assistant", "well", ""),
            (None, 1, "user", "No conversation.", ""), (2, 1, "system", "Be brief.", "")]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    got = [(r.conv_id, r.edit, r.role, r.text, r.fault) for r in edits.orderBy("conv_id", "place", "step").collect()]
    assert got == [(1, "D", None, "", "blank"), (1, "K", "user", "Hi.", None), (1, "D", None, "Hi.", "duplicate"),
                   (1, "K", "assistant", "well", "truncated"), (2, "D", None, "Be brief.", None)]
    report = {r.conv_id: r for r in report_repairs(edits).collect()}
    assert (report[1].gaps, report[1].blank, report[1].duplicate, report[1].truncated, report[1].illegal) == (2, 1, 1, 1, 2)
    assert (report[2].cost, report[2].repaired_sha256) == (4, hashlib.sha256(b"").hexdigest())


def test_no_turns(spark):
    assert report_repairs(repair_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
