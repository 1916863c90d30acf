"""Conversations with missing, repeated, cut or misnamed turns, and their cheapest repair.

A conversation is well-formed when an optional system turn is followed by pairs
of a user's and an assistant's turn.  Each turn becomes one symbol for its role
and fault, so a conversation is a short string over ten symbols.  Frequent
neighbours are replaced by new symbols, again and again, which gives a grammar
that all conversations share.  For each symbol one matrix tells the least cost
of getting from each state of the pattern to each other, and by which edits; the
matrix of a rule is the min-plus product of those of its two parts.  The repair
of a conversation then takes one step for each symbol of its compressed string.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from dexlake.llm.scratch import Scratch

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = [".", "!", "?"]
LEGAL = {"su", "ua", "au"}

# States of the pattern: at the beginning, and after a system, a user's and an assistant's turn.
BEGIN, SYSTEM, USER, ASSISTANT = STATES = range(4)
KEPT = {(BEGIN, "s"): SYSTEM, (BEGIN, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
# The only user's or assistant's turn that may come next.
NEXT = {BEGIN: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Inserts that complete the pattern at the end.
ENDS = {BEGIN: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

KEEP, RENAME, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, RENAME: 2, DELETE: 3, INSERT: 2}
CUT_COST = 1
# A turn that has to go, and one with a role that the pattern lacks; upper case marks a text that was cut.
GONE, OTHER = "x", "o"

# Rounds of replacing neighbours, pairs replaced in each, and the first of the new symbols.
ROUNDS, PAIRS = 6, 32
FIRST_RULE = 0xE000

Entry = tuple[int, int, object]  # cost, place among the entries of the row in the order of their edits, and edits as a rope
Matrix = list[dict[int, Entry]]  # for each state, what leads to the states that can be reached


def symbol_matrix(symbol: str) -> Matrix:
    """Edits of one turn, with inserts before it."""
    rows = []
    for begin in STATES:
        ways = []
        state = begin
        for inserts in range(3):
            steps = [(DELETE, state)]
            if symbol != GONE:
                steps.append((RENAME, NEXT[state]))
                if (state, symbol.lower()) in KEPT:
                    steps.append((KEEP, KEPT[state, symbol.lower()]))
            for edit, end in steps:
                cut = CUT_COST if symbol.isupper() and edit != DELETE else 0
                ways.append((inserts * COST[INSERT] + COST[edit] + cut, INSERT * inserts + edit, end))
            state = NEXT[state]
        best = {end: min(w for w in ways if w[2] == end) for *_, end in ways}
        order = sorted(edits for _, edits, _ in best.values())
        rows.append({end: (cost, order.index(edits), edits) for end, (cost, edits, _) in best.items()})
    return rows


def step(row: dict[int, Entry], matrix: Matrix) -> dict[int, Entry]:
    """The best ways on from those of ``row``.

    Ways over the same turns have as many letters besides inserts, one of them
    last, so none begins another.  Their order therefore stays the same whatever
    follows, and comparing places is comparing the edits as text.
    """
    best = {}
    for middle, (cost, place, edits) in row.items():
        for end, (more, later, rest) in matrix[middle].items():
            way = (cost + more, place, later, edits, rest)
            if end not in best or way[:2] < best[end][:2]:
                best[end] = way
    order = sorted(way[1:3] for way in best.values())
    return {end: (cost, order.index((place, later)), (edits, rest)) for end, (cost, place, later, edits, rest) in best.items()}


def written(rope: object) -> str:
    out, todo = [], [rope]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            out.append(part)
        else:
            todo += part
    return "".join(reversed(out))


class Grammar:
    """Rules that replace neighbouring symbols by one, and a matrix for each symbol."""

    def __init__(self):
        self.rules: list[tuple[str, str]] = []
        self.matrices = {s: symbol_matrix(s) for s in [GONE, *"suao", *"SUAO"]}

    def add(self, pair: str) -> None:
        symbol = chr(FIRST_RULE + len(self.rules))
        self.rules.append((pair, symbol))
        self.matrices[symbol] = [step(row, self.matrices[pair[1]]) for row in self.matrices[pair[0]]]

    def compress(self, sequence: str) -> str:
        for pair, symbol in self.rules:
            sequence = sequence.replace(pair, symbol)
        return sequence

    def repair(self, sequence: str) -> tuple[int, str]:
        """Least cost of a well-formed conversation, and the first in text order of the edits that cost so much."""
        row: dict[int, Entry] = {BEGIN: (0, 0, "")}
        for symbol in self.compress(sequence):
            row = step(row, self.matrices[symbol])
        cost, _, edits, missing = min((cost + ENDS[s] * COST[INSERT], place, edits, ENDS[s]) for s, (cost, place, edits) in row.items())
        return cost, written(edits) + INSERT * missing


def learn_grammar(sequences: DataFrame) -> Grammar:
    """Rules for the most frequent neighbours in ``sequence``, counted over all rows in each round.

    The rules decide how much work conversations share, never how they are repaired.
    """
    shapes = Scratch(sequences.sparkSession, "grammar").save(sequences.groupBy("sequence").agg(F.count("*").alias("n")), "shapes")
    grammar = Grammar()
    for _ in range(ROUNDS):

        def counted(batches: Iterator[pa.RecordBatch], rules: Grammar = grammar) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = Counter()
                for sequence, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                    packed = rules.compress(sequence)
                    for pair, times in Counter(map(str.__add__, packed, packed[1:])).items():
                        pairs[pair] += n * times
                yield pa.RecordBatch.from_arrays([pa.array(pairs.keys(), pa.string()), pa.array(pairs.values(), pa.int64())], ["pair", "n"])

        pairs = shapes.mapInArrow(counted, "pair string, n bigint").groupBy("pair").agg(F.sum("n").alias("n"))
        found = pairs.where("n > 1").orderBy(F.desc("n"), "pair").limit(PAIRS).collect()
        if not found:
            break
        for pair, _ in found:
            grammar.add(pair)
    return grammar


def _rows(turns: DataFrame) -> DataFrame:
    """The turns with the ``head`` of the text and a digest ``said`` of role and text, which order those of the same number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    return turns.select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), role.alias("role"), F.left(text, F.lit(20)).alias("head"), said.alias("said"), text.alias("text")
    )


ORDER = ["turn", "role", "head", "said"]
FOUND = "sequence string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint"


def _sequences(rows: DataFrame) -> DataFrame:
    """One row for each conversation: its symbols and faults.  Of the texts only digests are moved."""
    end = F.rtrim("text", F.lit(SPACES))
    rows = rows.select(
        "conv_id", *ORDER, (end == "").alias("blank"), (~F.right(end, F.lit(1)).isin(ENDINGS)).alias("cut")
    ).repartition("conv_id")
    copy = F.row_number().over(Window.partitionBy("conv_id", "said").orderBy("turn")) > 1
    rows = rows.select("conv_id", *ORDER, "blank", copy.alias("copy"), "cut").sortWithinPartitions("conv_id", *ORDER)
    kind = to_arrow_type(rows.schema["conv_id"].dataType)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, symbols, turns, before, first, last, faults = None, [], 0, "", None, None, Counter()

        def line() -> tuple:
            gaps = last - first + 1 - turns if turns else 0
            return now, "".join(symbols), gaps, faults["blank"], faults["copy"], faults["cut"], faults["illegal"]

        def packed(lines: list[tuple]) -> pa.RecordBatch:
            kinds = [kind, pa.string(), *[pa.int64()] * 5]
            columns = zip(*lines, strict=True) if lines else [[]] * len(kinds)
            names = ["conv_id", "sequence", "gaps", "blank", "duplicate", "truncated", "illegal"]
            return pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], names)

        for batch in batches:
            lines = []
            for conv, turn, role, _, _, blank, copy, cut in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if symbols and conv != now:
                    lines.append(line())
                    symbols, turns, before, first, last, faults = [], 0, "", None, None, Counter()
                now = conv
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
                faults["illegal"] += bool(symbols) and before + role[:1] not in LEGAL
                before = role[:1]
                fault = "blank" if blank else "copy" if copy else "cut" if cut else None
                faults[fault] += 1
                symbol = GONE if blank or copy else before if before and before in "sua" else OTHER
                symbols.append(symbol.upper() if fault == "cut" else symbol)
            yield packed(lines)
        yield packed([line()] if symbols else [])

    return rows.mapInArrow(read, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, {FOUND}")


def diagnose(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation that has turns.

    ``turns`` has ``conv_id, turn, role, text``.  ``gaps`` counts numbers missing
    between the first and the last turn, ``illegal`` neighbours that the pattern
    doesn't allow; ``blank``, ``duplicate`` and ``truncated`` count turns by
    their first fault.  ``audit`` has a letter for each edit: keep, rename,
    delete or insert.  Turns without a number come first, equal numbers in the
    order of role, the text's first 20 letters and a digest of it; null roles and texts count
    as empty, and a null ``conv_id`` is one conversation.
    """
    found = Scratch(turns.sparkSession, "repair").save(_sequences(_rows(turns)), "sequences")
    grammar = learn_grammar(found)

    @F.udf("cost bigint, audit string", useArrow=True)
    def repaired(sequence: str) -> tuple[int, str]:
        return grammar.repair(sequence)

    return found.withColumn("repair", repaired("sequence")).select("*", "repair.*").drop("sequence", "repair")


def repair(turns: DataFrame, diagnosis: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    The rows of a conversation stand together and in order.  They are read as a
    stream, so a long one takes the memory of its audit only.
    """
    rows = _rows(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), *ORDER, "text")
    audits = diagnosis.select("conv_id", "audit", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in [*ORDER, "text"]])
    both = rows.unionByName(audits).repartition("conv_id")
    both = both.sortWithinPartitions("conv_id", F.col("audit").isNull(), *ORDER)
    kind = to_arrow_type(rows.schema["conv_id"].dataType)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, place, state = "", 0, 0, BEGIN
        for batch in batches:
            out = []

            def add(conv: object, role: str, text: str, out: list = out) -> None:
                nonlocal place
                out.append((conv, place, role, text))
                place += 1

            def insert(conv: object) -> None:
                nonlocal at, state
                while edits[at : at + 1] == INSERT:
                    at, state = at + 1, NEXT[state]
                    add(conv, NAMES[state], "")

            for conv, audit, _, role, _, _, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if audit is not None:
                    edits, at, place, state = audit, 0, 0, BEGIN
                    insert(conv)
                    continue
                edit, at = edits[at], at + 1
                if edit == KEEP:
                    state = KEPT[state, role[0]]
                    add(conv, role, text)
                elif edit == RENAME:
                    state = NEXT[state]
                    add(conv, NAMES[state], text)
                insert(conv)
            kinds = [kind, pa.int64(), pa.string(), pa.string()]
            columns = zip(*out, strict=True) if out else [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds, strict=True)], ["conv_id", "place", "role", "text"])

    return both.mapInArrow(edited, f"conv_id {rows.schema['conv_id'].dataType.simpleString()}, place bigint, role string, text string")


def digests(repaired: DataFrame) -> DataFrame:
    """A digest of the ``role:text`` lines of each conversation, over rows as :func:`repair` leaves them."""
    kind = to_arrow_type(repaired.schema["conv_id"].dataType)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sha = None, None
        for batch in batches:
            done = []
            for conv, place, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if place == 0:
                    if sha:
                        done.append((now, sha.hexdigest()))
                    now, sha = conv, hashlib.sha256()
                sha.update(f"{chr(10) if place else ''}{role}:{text}".encode("utf-8", "surrogatepass"))
            yield _digested(done, kind)
        yield _digested([(now, sha.hexdigest())] if sha else [], kind)

    return repaired.mapInArrow(read, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string")


def _digested(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], pa.string())], ["conv_id", "repaired_sha256"])
