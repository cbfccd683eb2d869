"""Language labels of long unspaced texts, signs that are no letters, and tables with clashing column names."""

import random
import sys
import time

import corpus_pipeline
from cordillera.llm import language_id

DICE = random.Random(3)


def made_up(letters, words):
    return " ".join("".join(DICE.choices(letters, k=DICE.randint(3, 8))) for _ in range(words))


def test_whole_texts_count(spark):
    rows = [(i, made_up("abcdefgh" if i % 2 else "mnopqrst", 60), "ab" if i % 2 else "mn") for i in range(60)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    mixed = "".join(DICE.choices("abcdefgh", k=40)) + "".join(DICE.choices("mnopqrst", k=2000))
    texts = [(0, mixed, 1, "x"), (1, "½ ² ³ ①②", 1, "x"), (2, None, 1, "x"), (3, "12 _ !", 1, "x"), (4, made_up("abcdefgh", 9), 1, "x")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string, score int, certainty string")
    found = {r.doc_id: r for r in language_id.with_language(docs, model).collect()}
    assert [found[i].lang_pred for i in range(5)] == ["mn", "und", "und", "und", "ab"]
    assert found[0].score > 0.9 and found[1].score == 0


def test_stages_keep_columns_of_any_name(spark):
    passage = made_up("abcdefgh", 60)
    rows = [(i, f"{made_up('abcdefgh', 40)} {passage} {made_up('abcdefgh', 30)}", "ab", "s", 5, i, "c", 7, "a") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, score int, "
                                       "certainty string, n_removed int, _at string")
    for stage in (corpus_pipeline.known_language, corpus_pipeline.one_of_each, corpus_pipeline.passages_once):
        docs = stage(spark, docs, "")
        assert docs.columns[5:] == ["score", "certainty", "n_removed", "_at"]
    left = docs.collect()
    assert [(r.score, r.n_removed, r._at) for r in sorted(left, key=lambda r: r.doc_id)] == [(i, 7, "a") for i in range(12)]
    assert sum(passage in r.text for r in left) == 1 and all(r.n_chars in (5, len(r.text)) for r in left)


def test_words_are_runs_of_letters():
    signs = "".join(map(chr, range(sys.maxunicode + 1)))
    assert "".join(language_id.words_in(signs)) == "".join(c for c in signs if c.isalpha())
    assert language_id.words_in(f"ab½cd e_f 7g {'x' * 40}y² ñu") == ["ab", "cd", "e", "f", "g", "x" * 40, "y", "ñu"]


def test_finding_words_is_quick():
    text = made_up("abcdefghñé", 50_000)
    started = time.process_time()
    for _ in range(10):
        text.split(), text.lower(), text.isalpha(), list(text)  # a measure of this machine
    plain = time.process_time() - started
    started = time.process_time()
    language_id.words_in(text)
    assert time.process_time() - started < plain
