"""Conversation repair against a search through all edits, and on small odd tables."""

from __future__ import annotations

import hashlib
import heapq
import random
from itertools import product

from urbanlens.llm import queries, repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string, place int"


def searched_repair(kinds: str) -> tuple[int, str]:
    """The cheapest edits by trying them all in order of cost, then of their letters."""
    tried, open_ways = set(), [(0, "", 0, "")]
    while True:
        cost, audit, at, last = heapq.heappop(open_ways)
        if (at, last) in tried:
            continue
        tried.add((at, last))
        if at == len(kinds) and last in ("", "a"):
            return cost, audit
        speaker = "a" if last == "u" else "u"
        ways = [(2, "I", at, speaker)]
        if at < len(kinds):
            kind = kinds[at]
            ways.append((3, "D", at + 1, last))
            if kind != "x":
                ways.append((2 + kind.isupper(), "R", at + 1, speaker))
                if kind.lower() == speaker or kind.lower() == "s" and not last:
                    ways.append((int(kind.isupper()), "K", at + 1, kind.lower()))
        for more, edit, to, role in ways:
            heapq.heappush(open_ways, (cost + more, audit + edit, to, role))


def test_repairs_are_the_cheapest_and_first_in_order():
    rng = random.Random(1)
    short = [k for n in range(4) for k in product("suaoSUAOx", repeat=n)]
    for kinds in short + [rng.choices("suaoSUAOx", k=rng.randrange(4, 40)) for _ in range(500)]:
        cost, audit, roles = repair.cheapest_repair("".join(kinds))
        assert (cost, audit) == searched_repair("".join(kinds))
        assert len(roles) == len(audit) and all((r is not None) == (e in "RI") for r, e in zip(roles, audit))


def test_report_of_odd_conversations(spark):
    # Made-up turns with every kind of fault.
    rows = [
        (1, 0, "system", "Rules."), (1, 1, "user", "Hi?"), (1, 4, "assistant", "Yes. "), (1, 4, "assistant", "Yes. "),
        (2, None, "user", "First"), (2, 0, None, "Then."), (2, 2, "user", None),
        (3, 5, "assistant", " \n"), (None, 1, "user", "No id!"), (None, 2, "assistant", "None."),
    ]
    table = spark.createDataFrame([(*r, "extra", 9) for r in rows], SCHEMA)
    found = {r.conv_id: tuple(r)[1:] for r in queries.repair_report(table).collect()}

    def sha(*lines: str) -> str:
        return hashlib.sha256("\n".join(lines).encode()).hexdigest()

    assert found == {
        1: (2, 0, 1, 0, 1, 3, "KKKD", sha("system:Rules.", "user:Hi?", "assistant:Yes. ")),
        2: (1, 1, 0, 1, 2, 6, "KRD", sha("user:First", "assistant:Then.")),
        3: (0, 1, 0, 0, 0, 3, "D", sha()),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No id!", "assistant:None.")),
    }
    assert queries.repair_report(table.limit(0)).count() == 0
