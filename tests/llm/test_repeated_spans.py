"""Repeated passages against a version that looks at every pair of spans, on small made-up texts."""

import random

from cordillera.llm import repeated_spans


def plainly(rows):
    """Texts by (doc_id, text) without the pieces of all but the first occurrence of any span."""
    docs = sorted({(i is not None, i or 0, t) for i, t in rows if t is not None})
    found, removed = {}, {d: set() for d in docs}
    for doc in docs:
        for at, n, span in repeated_spans.spans(doc[2]):
            found.setdefault(span, []).append((doc, at, n))
    for places in found.values():
        first, start, size = min(places)
        for doc, at, n in places:
            if doc != first or at >= start + size:
                removed[doc] |= set(range(at, at + n))
    return {(d[1] if d[0] else None, d[2]): "".join(p for i, p in enumerate(repeated_spans.pieces(d[2])) if i not in removed[d])
            for d in docs}


def test_matches_brute_force(spark, monkeypatch):
    dice = random.Random(4)
    words = ["".join(dice.choices("abcdeéf", k=dice.randint(2, 8))) for _ in range(500)]
    passages = [" ".join(dice.choices(words, k=60)) for _ in range(8)]
    rows = []
    for i in range(120):
        parts = [dice.choice(passages) if dice.random() < 0.3 else " ".join(dice.choices(words, k=dice.randint(1, 40))) + dice.choice([".", "", "\n"])
                 for _ in range(dice.randint(0, 6))]
        rows.append((i or None, " ".join(parts)))
    rows += [(500, passages[0] * 4), (501, "la la " * 200), rows[5], (900, None), (901, "")]
    monkeypatch.setattr(repeated_spans, "SPANS_AT_ONCE", 300)
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 5000)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id bigint, text string, n_removed string, runs int").repartition(5)
    found = repeated_spans.without_repeated_spans(docs)
    assert found.columns == ["doc_id", "text", "runs", "n_removed"]
    expected = plainly(rows)
    assert sorted((str(r.doc_id), r.text or "") for r in found.collect()) == sorted((str(i), expected.get((i, t), "")) for i, t in rows)
    assert repeated_spans.without_repeated_spans(docs.limit(0)).count() == 0


def test_rows_compared_follow_the_text_only(spark, monkeypatch):
    dice = random.Random(5)
    passage = ". ".join(" ".join("".join(dice.choices("abcdefgh", k=6)) for _ in range(12)) for _ in range(40))
    docs = spark.createDataFrame([(i, passage) for i in range(20)], "doc_id bigint, text string").coalesce(1)
    counts = []
    for size in (1 << 20, 1 << 10):  # few buckets, many buckets
        monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", size)
        counts.append(repeated_spans.later_runs(docs).count())
    assert counts[0] == counts[1] == 19 * len(repeated_spans.spans(passage))
