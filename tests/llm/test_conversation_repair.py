"""Conversation repair against trying every edit; all conversations are made up."""

import hashlib
import re
from itertools import product

import numpy as np

from rentforge.llm import conversation_repair as repair

ROLES = ["system", "user", "assistant", "tool", " "]
TEXTS = ["Fine.", "Is it?", "cut off", "", " \t\n", "Größe 東京!", "cut off "]


def tried(turns):
    """Cheapest repair among all edits with up to two insertions between rows."""
    best = None
    inserts = [""] + ["u", "a", "ua", "au"]
    options = []
    for turn in turns:
        rows = [(3, "D", "")]
        if turn.fault not in ("blank", "duplicate"):
            extra = int(turn.fault == "truncated")
            rows += [(extra, "K", turn.role[:1]), (2 + extra, "R", "u"), (2 + extra, "R", "a")]
        options.append([(2 * len(i) + c, "I" * len(i) + e, i, r) for i in inserts for c, e, r in rows])
    for choice in product(*options, [(2 * len(i), "I" * len(i), i, "") for i in inserts]):
        initials = "".join(i + (r or "") for _, _, i, r in choice)
        if re.fullmatch("(s?(ua)+)?", initials):
            key = (sum(c for c, *_ in choice), "".join(e for _, e, _, _ in choice))
            best = min(best or key, key)
    return best


def conversation(rng, n):
    seen, turns = set(), []
    for _ in range(n):
        row = (ROLES[rng.integers(5)], TEXTS[rng.integers(7)])
        turns.append(repair.Turn(*row, repair.fault_of(row[1], row in seen)))
        seen.add(row)
    return turns


def test_repairs_equal_the_best_of_all_edits(monkeypatch):
    rng = np.random.default_rng(0)
    for n in [0, 1, 2, 2, 3, 3, 3] * 12 + [4] * 4:
        turns = conversation(rng, n)
        for block in (1, 2, 1000):
            monkeypatch.setattr(repair, "BLOCK_ROWS", block)
            known = repair.Conversation()
            for i, turn in enumerate(turns):
                known.add(i, turn)
            report = known.report()
            assert (report["cost"], report["audit"]) == tried(turns)
            rows = list(repair.repaired(turns, report["audit"], ""))
            assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in rows))
            assert report["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in rows).encode()).hexdigest()


def test_faults_gaps_and_lost_rows(spark):
    rows = [(1, 4, "assistant", "Yes.", False), (1, 1, "user", "Is it?", False), (1, 1, "user", "Is it?", False),
            (1, None, "system", "Be brief.", False), (1, 9, None, None, False), (2, 1, "user", "Gone.", True), (None, 3, "user", "cut", False)]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, gone boolean, c string")
    got = {r["conv_id"]: r for r in repair.repair_conversations(frame, lost=frame["gone"]).collect()}
    one = got[1]
    assert (one["gaps"], one["blank"], one["duplicate"], one["truncated"], one["illegal"]) == (6, 1, 1, 0, 2)
    assert (one["cost"], one["audit"]) == (6, "KKDKD")
    assert one["repaired_sha256"] == hashlib.sha256(b"system:Be brief.\nuser:Is it?\nassistant:Yes.").hexdigest()
    assert tuple(got[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (got[None]["cost"], got[None]["audit"]) == (3, "D")
    assert repair.repair_conversations(frame.limit(0)).count() == 0


def test_a_very_long_conversation(spark):
    frame = spark.range(40_001).selectExpr("7 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role",
                                           "concat('Row ', id, '.') AS text")
    report, = repair.repair_conversations(frame).collect()
    # The last user turn has no answer: an inserted one is cheaper than deleting the turn.
    assert (report["cost"], report["audit"]) == (2, "K" * 40_001 + "I")
