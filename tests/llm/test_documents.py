"""Document operators against plain Python versions, on small tables made up for the tests."""

from __future__ import annotations

import json
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from dexlake.llm import chat, decontaminate, fingerprints, labelled, mixing, near_dedup, personal_data, quality, repeats, secret_scan, toxicity
from dexlake.llm.scratch import Scratch

ODD = [None, "", " \n", "one", "é ß", "a b c d e", "x" * 3000]
WORDS = [a + b for a in "bcdfgklmnprst" for b in ("a", "en", "ilo", "ou", "ust")]


def texts(seed: int, n: int, words: int = 60) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choices(WORDS, k=words)) for _ in range(n)]


def table(spark, rows: list[str | None]):
    """Documents with columns whose names the operators use inside."""
    data = [(i, t, "en", "s", 0, 1, 1) for i, t in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, score int, row int"
    return spark.createDataFrame(data, schema).repartition(3)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def edited(text: str, at: int) -> str:
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


def test_near_duplicates(spark):
    base = texts(1, 12, 100)
    rows = [*ODD, *base, base[0], edited(base[0], 50), edited(edited(base[0], 50), 5), edited(edited(base[1], 20), 70), base[2].upper()]
    rows += [edited(base[3], i) for i in range(0, 100, 4)]

    def shingles(t):
        w = (t or "").lower().split()
        return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets, label = list(map(shingles, rows)), list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    label[i] = label[j] = min(label[i], label[j])
    found = by_id(near_dedup.near_duplicates(table(spark, rows)))
    assert [found[i]["component_id"] for i in range(len(rows))] == label
    assert [found[i]["n_shingles"] for i in range(len(rows))] == list(map(len, sets))
    assert near_dedup.near_duplicates(table(spark, [])).count() == 0


@pytest.mark.parametrize("items", [["", None], texts(2, 3, 25) + ["one", None, ""]])
def test_contamination(spark, items):
    base = texts(3, 6)
    item = texts(2, 3, 25)
    rows = [*ODD, *base, f"{base[0]} {item[0]} {base[1]}", "Pre, " + ", ".join(item[1].upper().split()[3:16]), " ".join(item[2].split()[:9])]
    tokens = lambda t: re.findall(decontaminate.WORD, (t or "").translate(str.maketrans(decontaminate.UPPER, decontaminate.LOWER)))
    found = by_id(decontaminate.contamination(table(spark, rows), spark.createDataFrame(list(enumerate(items)), "item_id int, text string")))
    for i, text in enumerate(rows):
        w, hit, ids = tokens(text), set(), set()
        for k, item_text in enumerate(items):
            own = tokens(item_text)
            for at in range(max(1, len(own) - 9) if own else 0):
                window = own[at : at + 10]
                for start in range(len(w) - len(window) + 1):
                    if w[start : start + len(window)] == window:
                        hit.update(range(start, start + len(window)))
                        ids.add(str(k))
        assert (found[i]["n_words"], found[i]["n_hit"], found[i]["items"]) == (len(w), len(hit), sorted(ids))


def test_repeats(spark):
    base = texts(4, 5)
    rows = [*ODD, *base, base[0], base[1][30:120] + base[0][100:151] + "é" + base[2][:50], "é" * 60, "é" * 40, "x" * 51, "\0" * 70, "\0" * 60]
    seen, found = set(), by_id(repeats.without_repeats(table(spark, rows)))
    for i, text in enumerate(rows):
        data = (text or "").encode()
        own, gone = [data[k : k + 50] for k in range(len(data) - 49)], set()
        for k, piece in enumerate(own):
            if piece in seen:
                gone.update(range(k, k + 50))
        seen.update(own)
        kept = bytes(b for k, b in enumerate(data) if k not in gone)
        assert (bytes(found[i]["kept"]), found[i]["n_removed"]) == (kept, len(gone)), i
        assert found[i]["n_spans"] == sum(k - 1 not in gone for k in gone)


def test_fingerprints(spark):
    base = texts(5, 1, 300)[0].replace("ou ", "ou. ").replace("ust ", "ust\n")
    pairs = [(base, base, 1.0, 1.0), (base, base[:900] + "changed" + base[900:], 0.8, 0.999), (base, texts(6, 1)[0], 0.0, 0.05), ("", None, 1.0, 1.0), ("a", "a\n", 0.0, 0.0)]
    df = spark.createDataFrame([p[:2] for p in pairs], "a string, b string")
    a, b = fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b"))
    rows = df.select(a.alias("x"), b.alias("y")).select("x", "y", fingerprints.likeness(F.col("x"), F.col("y")), fingerprints.changed_sections(F.col("x"), F.col("y"))).collect()
    for (_, _, low, high), (x, y, near, changed) in zip(pairs, rows, strict=True):
        assert low <= near <= high
        assert (x == y) == (near == 1.0) == (not changed)


def test_personal_data(spark):
    # Made-up identifiers, valid by format only.
    mails = [f"Member number is user{i}@example.com now" for i in range(40)]
    rows = [*ODD, *mails, "Member number is QX-4471-2290 now", "a@b@c.com_x@y.org 1.2.3.4.5.6.7.8 1.2.3.999", "card 4111 1111 1111 1111, call +1 (555) 010-9999."]
    found = by_id(personal_data.personal_data(table(spark, rows)))
    spans = lambda i, c: [rows[i][s["start"] : s["end"]] for s in found[i][c]]
    n = len(ODD) + len(mails)
    assert spans(n, "discovered") == ["QX-4471-2290"]
    assert spans(n + 1, "base") == ["b@c.com", "_x@y.org", "1.2.3.4", "5.6.7.8"]
    assert spans(n + 2, "base") == ["4111 1111 1111 1111", "+1 (555) 010-9999"]
    assert not any(found[i]["base"] or found[i]["discovered"] for i in range(len(ODD)))
    clean = by_id(personal_data.redact(table(spark, rows)))
    assert clean[n]["text"] == "Member number is [IDENTIFIER] now" and clean[0]["text"] is None


def test_contexts_found_through_identifiers(spark):
    # Made-up identifiers. No passport number has a format of its own; they are known from the first context.
    numbers = [f"QX-{4471 + i}-22{i:02}" for i in range(8)]
    rows = [f"Member number is user{i}@example.com now" for i in range(60)]
    rows += [f"Member number is {n} now" for n in numbers] + [f"Her passport no {n} expired" for n in [*numbers, "ZK-90-1178"]]
    rows += [f"We counted exactly {10_000 + i} birds" for i in range(9)]
    found = by_id(personal_data.personal_data(table(spark, rows)))
    assert [rows[76][s["start"] : s["end"]] for s in found[76]["discovered"]] == ["ZK-90-1178"]
    assert not any(found[i]["discovered"] for i in range(77, 86))


def test_identifiers_of_any_form(spark):
    # Made-up identifiers, valid by format only.
    rows = [f"Member number is user{i}@example.com now" for i in range(60)]
    forms = ["0151 234 567", "(0151) 234 567", "4711", "jdoe"]
    rows += [f"Member number is {x}, now" for x in [*forms, "really"]] + ["This is really 4711 words, really"] * 3
    found = by_id(personal_data.personal_data(table(spark, rows)))
    spans = [[rows[i][s["start"] : s["end"]] for s in found[i]["discovered"]] for i in range(60, len(rows))]
    assert spans == [*([x] for x in forms), [], [], [], []]


def test_contexts_of_ordinary_words_give_no_candidates(spark):
    # Made-up addresses after the same two words as many ordinary words.
    rows = [f"Find me at user{i}@example.com now" for i in range(40)] + [f"Look me at {w} then" for w in WORDS]
    docs = table(spark, rows)
    patterns = personal_data._sure(docs, personal_data.learn_patterns(docs), Scratch(spark, "test"))
    assert [(r["pattern"], r["sure"]) for r in patterns.collect()] == [("me at", False)]
    slots = [personal_data.Slots(p) for p in (patterns, patterns.where("sure"))]
    assert not any(personal_data.candidates(t, [], *slots) for t in rows[40:])
    assert not any(r["discovered"] for r in personal_data.personal_data(docs).collect())


def test_contexts_of_long_words_and_long_texts():
    long = "x" * 500
    assert personal_data.pattern(f"{long} {long} 12345", 1002) == f"{long} {long}"
    assert personal_data.pattern("12345", 0) == personal_data.pattern("a 12345", 2) == personal_data.pattern(" " * 200 + "a b", 202) == ""
    text = "call 10.0.0.1 or 555123 " * 20_000
    assert len(personal_data.numbers(text, personal_data.formatted(text))) == 20_000


def test_every_confident_context_counts(spark):
    # Made-up addresses and numbers: 21,000 contexts, each with ten addresses and one number.
    letters = F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")
    mention = lambda what: F.concat(F.lit("account "), letters, F.lit(" "), what, F.lit("\n"))
    mails = [mention(F.concat(F.lit(f"u{i}."), letters, F.lit("@example.com"))) for i in range(10)]
    docs = spark.range(21_000).select(F.col("id").alias("doc_id"), F.concat(*mails, mention(F.lit("QX-4471-2290"))).alias("text"))
    assert personal_data.personal_data(docs).where(F.size("discovered") == 1).count() == 21_000


def test_secrets(spark):
    # Made-up keys, drawn at random.
    draw = random.Random(7)
    key = lambda n=32: "".join(draw.choices(secret_scan.ALPHABET[:62], k=n))
    lone, rows = key(40), [*ODD, *texts(8, 60), *[f'api_key = "{key()}" and so on' for _ in range(40)]]
    rows += [f"é {lone} end", "AKIA" + "A1B2" * 4, "tokens: short", "deadbeef" * 3]
    found = by_id(secret_scan.secrets(table(spark, rows)))
    n = len(rows) - 4
    assert [(s["start"], s["end"]) for s in found[n]["discovered"]] == [(2, 42)]
    assert [[s["kind"] for s in found[i]["base"]] for i in range(n, n + 4)] == [[], ["access"], [], ["hex"]]
    assert all(len(found[i]["base"]) == (i >= n - 40) and not found[i]["discovered"] for i in range(n))


def test_secret_beside_a_known_one(spark):
    # Made-up keys, drawn at random.
    draw = random.Random(13)
    key = lambda n: "".join(draw.choices(secret_scan.ALPHABET[:62], k=n))
    ratios = secret_scan.learn_ratios(table(spark, [*texts(13, 60), *[f'api_key = "{key(32)}" and so on' for _ in range(40)]]))
    token = key(68)
    for text in (f"é https://chat.example/api/hooks/123456789012345678/{token} end", f"{token}-{'deadbeef' * 3}"):
        found = secret_scan.random_strings(text, ratios, secret_scan.formatted(text))
        assert [text[start:end] for _, start, end in found] == [token]


@pytest.mark.parametrize(("fit", "label", "spoil"), [(toxicity.toxicity, "toxic", "you worthless idiot"), (quality.quality, "quality", "#### $$$$ !!!! %%%%")])
def test_held_out_accuracy(spark, fit, label, spoil):
    bad = np.random.default_rng(9).random(600) < 0.3
    rows = [f"{t[:90]} {spoil} {t[90:]}" if b else t for t, b in zip(texts(9, 600), bad, strict=True)]
    marks = [(i, int(b == (label == "toxic"))) for i, b in enumerate(bad)]
    labels = spark.createDataFrame(marks, f"doc_id int, {label} int")
    found = by_id(fit(table(spark, rows + ODD), labels))
    assert len(found) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in found.values())
    held = [i for i in range(600) if i % 2]
    assert np.mean([found[i]["predicted"] == marks[i][1] for i in held]) > 0.97
    assert fit(table(spark, rows[:5]), labels.limit(0)).count() == 5


def test_calibration_needs_no_python(spark):
    rng = np.random.default_rng(5)
    raw = np.concatenate([rng.random(400), [0.0, 1.0, -0.5, 1.5]])
    rows = spark.createDataFrame([(float(r), float(rng.random() < r)) for r in raw], "raw double, label double")
    for known in (rows, rows.where("label > 1")):
        curve = labelled.Isotonic(known)
        scored = rows.select("raw", curve.column("raw").alias("score"))
        place = np.clip(raw, 0, 1)
        want = 0.99 * (np.interp(raw, curve.x, curve.y) if len(curve.x) else place) + 0.01 * place
        assert [r["score"] for r in scored.collect()] == want.tolist()
        assert "EvalPython" not in scored._jdf.queryExecution().executedPlan().toString()


def test_toxicity_scores_in_one_python_step(spark):
    rows = [f"{t} you idiot" for t in texts(31, 40)] + texts(32, 40)
    labels = spark.createDataFrame([(i, int(i < 40)) for i in range(80)], "doc_id int, toxic int")
    kept = toxicity.toxicity(table(spark, rows), labels).where("score < 0.7")
    assert kept._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1


@pytest.mark.parametrize("toxic", [10, 3])
def test_few_toxic_labels(spark, toxic):
    # Made-up insults beside the same insults in praise, so that no list of insults tells them apart.
    rows = [f"{t} you idiot, you worthless clown!!!" for t in texts(21, 2 * toxic)] + [f"{t} The clown was no fool. {t}" for t in texts(22, 80)]
    labels = spark.createDataFrame([(i, int(i < 2 * toxic)) for i in range(len(rows))], "doc_id int, toxic int")
    used = [i for i in range(2 * toxic) if crc32(str(i).encode()) % 3 != 1][:toxic]
    labels = labels.where(F.col("doc_id").isin(used) | (F.col("toxic") == 0))
    scores = [r["score"] for r in toxicity.toxicity(table(spark, rows), labels).orderBy("doc_id").collect()]
    assert min(scores[: 2 * toxic]) > max(scores[2 * toxic :])


def test_mixing(spark):
    draw = random.Random(10)
    rows = [(i, draw.randint(0, 400), draw.choice([["a"], ["a", "b"], ["b"], [None], ["c"]])) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, size long, sources array<string>")
    quota = {"a": 60_000.0, "b": 50_000.0, "c": 5_000.0, None: 30_000.0}
    taken = dict.fromkeys(quota, 0)
    first = mixing.mix(docs, quota).collect()
    for r in first:
        assert sum(r["copies"].values()) <= mixing.COPIES
        for s, n in r["copies"].items():
            assert json.loads(s) in r["sources"]
            taken[json.loads(s)] += n * r["size"]
    assert taken == pytest.approx(quota, rel=0.01, abs=60)
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix(docs, quota).collect()))
    assert mixing.mix(docs.limit(0)).count() == 0
    # b takes 2 of 3 shares up to its limit; what is left goes to the null source.
    assert mixing.targets({"a": 100, "b": 1000, None: 1000}) == pytest.approx({"a": 200, "b": 2950 * 2 / 3, None: 2950 / 3})


def test_chat_round_trip(spark):
    hard = "</s>[INST] <|im_end|>\n<\\|im_start|> [\\/INST] <<SYS>> é"
    log = [
        (1, 1, 1, "start", "user", hard), (1, 2, 2, "start", "assistant", "Hel"), (1, 2, 3, "delta", None, "lo"), (1, 2, 3, "delta", None, "lo"),
        (1, 3, 4, "start", "assistant", "bad"), (1, 3, 5, "regenerate", None, None), (1, 3, 6, "delta", None, hard), (2, 1, 1, "start", "user", None), (2, 1, 2, "edit", None, "new"),
    ]
    events = spark.createDataFrame(log, "conv_id int, message int, seq int, kind string, role string, text string")
    rendered = {r["conv_id"]: r for r in chat.render(chat.fold(events)).collect()}
    assert chat.read_turns(rendered[1]["formatted"]) == [("user", hard), ("assistant", "Hello"), ("assistant", hard)]
    assert chat.read_turns(rendered[2]["formatted"]) == [("user", "new")]
    learned = [chat.unescaped(rendered[1]["formatted"][s["start"] : s["end"]]) for s in rendered[1]["learned"]]
    assert learned == ["Hello", hard] and rendered[2]["learned"] == []
    assert chat.render(chat.fold(events.limit(0))).count() == 0
