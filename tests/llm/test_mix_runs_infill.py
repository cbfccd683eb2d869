"""Source mixes, periodic runs and fill-in-the-middle texts against plain versions, on small made-up rows."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cordillera.llm import fill_in_middle, periodic_runs, source_mix

DOCS = "doc_id bigint, text string, source string"
ODD = [(None, "no name", "a"), (900, None, None), (901, "", "b"), (902, " \n\t ", "b"), (903, "one\ntwo", "b"),
       (903, "one\ntwo", "b"), (903, "other text", "b")]


def sizes(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, copies string, weight string, s string")


def planned(size_of, weights, share, most):
    """Targets by giving out the words again and again, until no source is above its limit."""
    order = sorted(size_of, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, open_ = {}, set(size_of)
    while open_:
        left = share * sum(size_of.values()) - sum(target.values())
        whole = sum(weight[s] for s in open_)
        over = {s for s in open_ if left * weight[s] / whole > most * size_of[s]}
        target |= {s: most * size_of[s] for s in over} or {s: left * weight[s] / whole for s in open_}
        open_ = open_ - over if over else set()
    return target


def test_mix_meets_its_targets(spark):
    dice = random.Random(5)
    names = ["a", "b", "ä", "z", "\U0001F600", None]
    rows = [(i, dice.choice(names[:2]) if i % 2 else dice.choice(names), dice.randint(0, 60), "x", "y", "z") for i in range(3000)]
    docs = sizes(spark, rows)
    mix = source_mix.with_copies(docs, preference=F.when(F.col("size") < 20, 50).otherwise(100))
    assert mix.columns == ["doc_id", "source", "size", "weight", "s", "source_size", "target", "copies", "taken"]
    found = mix.collect()
    size_of = {s: sum(r[2] for r in rows if r[1] == s) for s in names}
    target = planned(size_of, (5, 2, 1), 1.5, 2)
    for name in names:
        own = [r for r in found if r.source == name]
        assert {(r.source_size, round(r.target, 6)) for r in own} == {(size_of[name], round(target[name], 6))}
        assert abs(sum(r.taken for r in own) - target[name]) <= 60
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 2 for r in found)
    # Documents of half the preference are taken about half as often, where the source has room for that.
    half, full = ([r.copies for r in found if r.source == "b" and (r.size < 20) == low and r.size] for low in (True, False))
    assert 0.4 < (sum(half) / len(half)) / (sum(full) / len(full)) < 0.65
    assert sorted(map(str, found)) == sorted(map(str, source_mix.with_copies(
        docs.repartition(7), preference=F.when(F.col("size") < 20, 50).otherwise(100)).collect()))
    assert source_mix.repeated(mix).count() == sum(r.copies for r in found)


def test_mix_of_odd_rows(spark):
    rows = [(None, None, None, "", "", ""), (1, None, 5, "", "", ""), (1, None, 5, "", "", ""), (2, "a", 0, "", "", ""), (3, "b", -4, "", "", "")]
    found = source_mix.with_copies(sizes(spark, rows)).collect()
    assert len(found) == 5 and sum(r.taken for r in found) in (10, 20)  # equal rows are taken alike
    assert {r.source: r.target for r in found} == {None: 15.0, "a": 0.0, "b": 0.0}
    assert source_mix.with_copies(sizes(spark, [])).count() == 0
    assert {r.taken for r in source_mix.with_copies(sizes(spark, rows[3:])).collect()} == {0}


def plain_runs(words, least):
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(least, 2 * q):
                runs.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [10, 12, 13])
def test_runs_match_brute_force(least):
    dice = random.Random(least)
    for _ in range(600):
        words = [dice.choice(dice.choice(["a", "ab", "abc", "abcdefgh"])) for _ in range(dice.randint(0, 130))]
        if len(words) > 5 and dice.random() < 0.7:
            period, start = dice.randint(1, len(words) // 2), dice.randrange(len(words))
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        assert periodic_runs.periodic_runs(words, least) == plain_runs(words, least)


def test_runs_of_very_repetitive_long_texts():
    assert periodic_runs.periodic_runs(["a"] * 200_000) == [(0, 200_000, 1)]
    words = [str(i) for i in range(60_000)] * 2
    assert periodic_runs.periodic_runs(words) == [(0, 120_000, 60_000)]


def test_collapsed_texts(spark):
    rows = ODD + [(1, "x " + "la la  la\n" * 5 + "end", "a"), (2, "a b c d e f a b c d e f", "runs")]
    docs = spark.createDataFrame(rows, DOCS).withColumnRenamed("source", "runs")
    found = {(r.doc_id, r.text): r for r in periodic_runs.with_periodic_runs(docs).collect()}
    assert [tuple(x) for x in found[1, rows[-2][1]].runs] == [(1, 15, 1)] and found[1, rows[-2][1]].collapsed == "x la end"
    assert [tuple(x) for x in found[2, rows[-1][1]].runs] == [(0, 12, 6)] and found[2, rows[-1][1]].collapsed == "a b c d e f"
    assert found[900, None].runs == [] and found[900, None].collapsed == found[902, " \n\t "].collapsed == ""
    assert periodic_runs.with_periodic_runs(docs.limit(0)).count() == 0


def test_infilled_texts_and_their_restoration(spark):
    dice = random.Random(2)
    texts = ["".join(dice.choice(["é", "w ", "\n", "<", ">", "P", "\r\n"]) for _ in range(dice.randint(0, 60))) for _ in range(200)]
    texts += ["long line " * 9000 + "\n" + "x\n" * 30_000, "has <M> inside", "<P", "S>\n<"]
    rows = ODD + [(i, t, "s") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCS)
    pieces = fill_in_middle.infilled_pieces(docs, rate=80, suffix_first=30)
    found = {}
    for r in fill_in_middle.infilled_digests(pieces).collect():
        found.setdefault((r.doc_id, r.restored_sha256), []).append(r)
    outputs = {(r.doc_id, hashlib.sha256(r.text.encode()).hexdigest()) for r in fill_in_middle.infilled_texts(docs, rate=80, suffix_first=30).collect()}
    forms = set()
    for name, text, _ in rows:
        text = text or ""
        lines = re.findall(r"[^\n]*\n|[^\n]+", text)
        digest = hashlib.sha256(f"7:{'' if name is None else name}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(lines) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
        form = "plain" if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 80 else "spm" if h[3] % 100 < 30 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        same = found[name, hashlib.sha256(text.encode()).hexdigest()]
        digest = hashlib.sha256(output.encode()).hexdigest()
        counts = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert {tuple(r)[1:6] for r in same} == {(len(lines), form, *counts, digest)}
        assert len(same) == sum((i, t or "") == (name, text) for i, t, _ in rows) and (name, digest) in outputs
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}
    assert fill_in_middle.infilled_digests(fill_in_middle.infilled_pieces(docs.limit(0))).count() == 0
