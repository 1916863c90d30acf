"""Repair of conversations against a search through all edits, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import defaultdict

import pytest

from dexlake.llm import repair

PATTERN = re.compile("(s?(ua)+)?")


def by_trying_all(sequence: str) -> tuple[int, str]:
    """Cost and edits of the cheapest repair, from every way to edit each turn and to insert up to two around it."""
    inserts = [[(2 * n, "I" * n, roles) for roles in map("".join, itertools.product("ua", repeat=n))] for n in range(3)]
    places = [list(itertools.chain(*inserts))]
    for symbol in sequence:
        ways = [(3, "D", "")]
        if symbol != "x":
            cut = symbol.isupper()
            ways += [(cut, "K", symbol.lower()), (2 + cut, "R", "u"), (2 + cut, "R", "a")]
        places += [ways, places[0]]
    found = {"": {(0, "")}}
    for ways in places:
        more = defaultdict(set)
        for roles, own in found.items():
            for cost, edits, add in ways:
                if re.fullmatch("s?(ua)*u?", roles + add):
                    more[roles + add] |= {(c + cost, e + edits) for c, e in own}
        found = {roles: {w for w in own if w[0] == min(own)[0]} for roles, own in more.items()}
    return min(w for roles, own in found.items() if PATTERN.fullmatch(roles) for w in own)


def test_cheapest_edits():
    draw, grammar = random.Random(3), repair.Grammar()
    for pair in ("ua", "\ue000\ue000", "sx", "Uo", "u\ue001", "au"):
        grammar.add(pair)
    fixed = ["", "s", "x", "u", "a", "o", "S", "uaua", "uauaua", "aaaa", "ssss", "uuuuu", "suaxua", "sxuaua"]
    for sequence in fixed + ["".join(draw.choices("suaoxSUAO", k=draw.randint(1, 6))) for _ in range(150)]:
        assert grammar.repair(sequence) == by_trying_all(sequence), sequence
    cost, audit = grammar.repair("ua" * 50_000 + "u")
    assert (cost, audit) == (2, "K" * 100_001 + "I")


def plain(turns: list[tuple]) -> tuple:
    """Faults, repair and digest of one conversation."""
    counts, symbols, seen = dict.fromkeys(("blank", "duplicate", "truncated"), 0), "", set()
    for _, role, text in turns:
        end = (text or "").rstrip(repair.SPACES)
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        symbol = "x" if fault in ("blank", "duplicate") else role[0] if (role or "?")[0] in "sua" else "o"
        symbols += symbol.upper() if fault == "truncated" else symbol
    roles = [(role or "")[:1] for _, role, _ in turns]
    numbers = {t for t, *_ in turns if t is not None}
    cost, audit = by_trying_all(symbols)
    out, rest = [], iter(turns)
    for edit in audit:
        after = "assistant" if out and out[-1].startswith("user:") else "user"
        _, role, text = (None, None, "") if edit == "I" else next(rest)
        if edit != "D":
            out.append(f"{role if edit == 'K' else after}:{text}")
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *counts.values(),
        sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(roles)), cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest() if out else None,
    )


def test_whole_conversations(spark):
    draw = random.Random(5)
    turns = {}
    for conv in range(300):
        own, turn = [], draw.choice([0, 0, 0, 3])
        for _ in range(draw.randint(1, 6)):
            own.append((turn, draw.choice(["system", "user", "user", "assistant", "assistant", "tool"]), draw.choice(["Yes.", "No!  \n", "é", "", " \t", "Why? ", f"It is {draw.random()}."])))
            turn += draw.choice([1, 1, 1, 2])
        turns[conv] = own
    turns |= {None: [(0, "user", "Hi.")], 900: [(None, None, None)], 901: [(None, "user", "Hi."), (5, "assistant", "Ho."), (5, "assistant", "Ho.")]}
    rows = [(conv, *t, 1, "K") for conv, own in turns.items() for t in own]
    df = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, cost int, audit string").repartition(4)
    found = repair.diagnose(df)
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair.digests(repair.repair(df, found)).collect()}
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    got = {r["conv_id"]: (*[r[n] for n in names], digests.get(r["conv_id"])) for r in found.collect()}
    assert got == {conv: plain(own) for conv, own in turns.items()}


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    found = repair.diagnose(df)
    assert found.count() == repair.digests(repair.repair(df, found)).count() == 0


@pytest.mark.parametrize("sequence", ["ua" * 3000, "x" * 5000])
def test_grammar_shortens_long_conversations(spark, sequence):
    grammar = repair.learn_grammar(spark.createDataFrame([(sequence,)], "sequence string"))
    assert len(grammar.compress(sequence)) * 20 < len(sequence)
