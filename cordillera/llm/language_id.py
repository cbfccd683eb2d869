"""Language identification by a linear-chain conditional random field over the words of a text.

Each word has affix, letter n-gram and lexicon features; transitions between the languages of neighbouring
words are learned with them. Forward-backward gives every word's language probabilities, also where a text
switches language, and a document takes the language with the largest share of its words.
"""

from __future__ import annotations

import re
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cordillera.llm.shared import small_side, written
from cordillera.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = re.compile(r"[^\W\d_]+")  # also takes numerals such as fractions and circled numbers, which `words_in` leaves out
WORD_LETTERS = 40  # writing without spaces is cut at this length, so that all of it is labelled
CHAIN = 32  # words labelled together
SLOTS = 1 << 17  # hashed features
SAMPLE_DOCS = 400  # training documents per language, at most
SAMPLE_WORDS = 96  # consecutive words taken from each
CACHED_WORDS = 300_000
UNKNOWN = "und"


def words_in(text: str) -> list[str]:
    """The runs of letters in `text`, longer ones in parts of WORD_LETTERS."""
    out = []
    for run in LETTERS.findall(text):
        if len(run) <= WORD_LETTERS and run.isalpha():
            out.append(run)
            continue
        for part in "".join(c if c.isalpha() else " " for c in run).split():
            out += [part[i:i + WORD_LETTERS] for i in range(0, len(part), WORD_LETTERS)]
    return out


def features(word: str) -> list[int]:
    """Hashed slots of a word's features: itself, first and last letters, and letter pairs and triples."""
    w = word.lower()
    marked = f"^{w}$"
    names = [f"w{w}", f"p{w[:2]}", f"p{w[:3]}", f"s{w[-2:]}", f"s{w[-3:]}"]
    names += {marked[i:i + 2] for i in range(len(marked) - 1)} | {marked[i:i + 3] for i in range(len(marked) - 2)}
    return [zlib.crc32(n.encode("utf-8", "replace")) % SLOTS for n in names]


def marginals(scores: np.ndarray, valid: np.ndarray, moves: np.ndarray, learning: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over chains: word probabilities (chain, word, language) and summed transitions.

    `scores` are the words' scores, `valid` marks words (each chain starts with its valid ones), `moves`
    are the transition scores. Only `learning` needs the summed transitions; without it they stay zero.
    """
    emit = np.exp(scores - scores.max(axis=2, keepdims=True))
    step = np.exp(moves - moves.max())
    chains, length, labels = emit.shape
    forward, backward = np.empty_like(emit), np.ones_like(emit)
    forward[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, length):
        now = (forward[:, t - 1] @ step) * emit[:, t]
        forward[:, t] = np.where(valid[:, t, None], now / now.sum(axis=1, keepdims=True), forward[:, t - 1])
    moved = np.zeros((labels, labels))
    for t in range(length - 2, -1, -1):
        ahead = emit[:, t + 1] * backward[:, t + 1]
        now = ahead @ step.T
        if learning:
            weight = np.where(valid[:, t + 1], 1 / np.maximum((forward[:, t] * now).sum(axis=1), 1e-30), 0)
            moved += step * ((forward[:, t] * weight[:, None]).T @ ahead)
        backward[:, t] = np.where(valid[:, t + 1, None], now / now.sum(axis=1, keepdims=True), 1)
    both = forward * backward
    return both / both.sum(axis=2, keepdims=True), moved


def train(samples: list[tuple[str, list[str]]], rounds: int = 40) -> dict | None:
    """Learn weights from (language, words) samples; None without any.

    Half of the chains are spliced from two samples, so the words of one chain change language and the
    transitions have something to learn from.
    """
    samples = sorted((lang, words) for lang, words in samples if words)
    if not samples:
        return None
    names = sorted({lang for lang, _ in samples})
    number = {lang: i for i, lang in enumerate(names)}
    dice = np.random.default_rng(7)
    parts = [(number[lang], words[i:i + CHAIN]) for lang, words in samples for i in range(0, len(words), CHAIN)]
    chains = []
    for k, (lang, words) in enumerate(parts):
        labelled = [(w, lang) for w in words]
        if k % 2:
            other, more = parts[int(dice.integers(len(parts)))]
            cut = int(dice.integers(1, CHAIN))
            labelled = (labelled[:cut] + [(w, other) for w in more])[:CHAIN]
        chains.append(labelled)
    vocabulary = {w: i for i, w in enumerate(sorted({w for c in chains for w, _ in c}))}
    slots = [features(w) for w in vocabulary]
    counts = np.array([len(s) for s in slots])
    flat, owner = np.concatenate([np.array(s) for s in slots]), np.repeat(np.arange(len(slots)), counts)
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    word, label = np.zeros((len(chains), CHAIN), int), np.full((len(chains), CHAIN), -1)
    for i, c in enumerate(chains):
        word[i, :len(c)], label[i, :len(c)] = [vocabulary[w] for w, _ in c], [y for _, y in c]
    valid, size = label >= 0, len(names)
    truth = np.eye(size)[np.maximum(label, 0)] * valid[..., None]
    seen = np.zeros((size, size))
    np.add.at(seen, (label[:, :-1][valid[:, 1:]], label[:, 1:][valid[:, 1:]]), 1)
    weights, moves = np.zeros((SLOTS, size)), np.zeros((size, size))
    past_w, past_m = np.full((SLOTS, size), 1e-6), np.full((size, size), 1e-6)
    for _ in range(rounds):
        table = np.add.reduceat(weights[flat], starts, axis=0)
        found, moved = marginals(table[word], valid, moves)
        gap = (truth - found * valid[..., None])
        by_word = np.stack([np.bincount(word.ravel(), gap[..., y].ravel(), len(slots)) for y in range(size)], axis=1)
        slope = np.stack([np.bincount(flat, by_word[owner, y], SLOTS) for y in range(size)], axis=1) - 0.01 * weights
        past_w += slope ** 2
        weights += 0.3 * slope / np.sqrt(past_w)
        turn = seen - moved - 0.01 * moves
        past_m += turn ** 2
        moves += 0.3 * turn / np.sqrt(past_m)
    return {"names": names, "weights": weights.astype(np.float32), "moves": moves}


def fit(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> dict | None:
    """Train on documents (text, lang). At most `sample_docs` per language, picked by a hash of the text,
    and SAMPLE_WORDS consecutive words of each reach the driver; rows without text or lang are left out."""
    usable = labelled.filter("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", F.xxhash64("text").alias("key"))
    # Only hashes are ranked; then the chosen texts are fetched, equal ones once.
    ranked = usable.select("lang", "key").distinct().withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("key")))
    chosen = small_side(written(ranked.filter(F.col("n") <= sample_docs).drop("n"), "sample"))
    words = F.regexp_extract_all("text", F.lit(r"\p{L}{1,40}"), F.lit(0))
    picked = usable.join(chosen, ["lang", "key"]).select("lang", "key", words.alias("words")).select("lang", "key", F.slice(
        "words", F.pmod("key", F.greatest(F.size("words") - SAMPLE_WORDS, F.lit(1))).cast("int") + 1, SAMPLE_WORDS).alias("words"))
    return train([(r["lang"], r["words"]) for r in picked.dropDuplicates(["lang", "key"]).collect()])


def _predict(texts: list[str | None], model: dict, table: dict[str, int], scores: list[np.ndarray]) -> list[tuple[str, float, float]]:
    """Language, score and certainty of each text; `table` and `scores` keep what is known of words seen before."""
    size = len(model["names"])
    split = [words_in(t) if t else [] for t in texts]
    new = [w for w in {w for words in split for w in words} if w not in table]
    if new:
        slots = [features(w) for w in new]
        starts = np.cumsum([0] + [len(s) for s in slots[:-1]])
        fresh = np.add.reduceat(model["weights"][np.concatenate([np.array(s) for s in slots])], starts, axis=0)
        table.update(zip(new, range(len(scores[0]), len(scores[0]) + len(new))))
        scores[0] = np.concatenate([scores[0], fresh])
    lengths = np.array([len(w) for w in split])
    chains = -(-lengths // CHAIN)
    if not chains.sum():
        return [(UNKNOWN, 0.0, 0.0)] * len(texts)
    flat = np.zeros(chains.sum() * CHAIN, int)
    valid = np.zeros(len(flat), bool)
    starts = np.concatenate([[0], np.cumsum(chains)[:-1]]) * CHAIN
    for at, words in zip(starts, split):
        flat[at:at + len(words)] = [table[w] for w in words]
        valid[at:at + len(words)] = True
    shaped = valid.reshape(-1, CHAIN)
    found, _ = marginals(scores[0][flat].reshape(-1, CHAIN, size), shaped, model["moves"], learning=False)
    by_chain = (found * shaped[..., None]).sum(axis=1)
    totals = np.zeros((len(texts), size))
    np.add.at(totals, np.repeat(np.arange(len(texts)), chains), by_chain)
    best = totals.argmax(axis=1)
    tops = np.bincount(np.repeat(np.arange(len(texts)), chains), (found.max(axis=2) * shaped).sum(axis=1), len(texts))
    sure = (tops / np.maximum(lengths, 1) * size - 1) / (size - 1) if size > 1 else np.ones(len(texts))
    return [(model["names"][b], float(min(1.0, totals[i, b] / lengths[i])), float(np.clip(sure[i], 0, 1))) if lengths[i] else (UNKNOWN, 0.0, 0.0)
            for i, b in enumerate(best)]


def _labeller(shared):
    def label(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = shared.value
        table: dict[str, int] = {}
        scores = [np.zeros((0, len(model["names"])), np.float32)]
        for texts in batches:
            rows: list[tuple[str, float, float]] = []
            for i in range(0, len(texts), 50):  # only so many texts are Python strings at a time
                if len(table) > CACHED_WORDS:
                    table, scores = {}, [scores[0][:0].copy()]
                rows += _predict(texts.slice(i, 50).to_pylist(), model, table, scores)
            lang, score, certainty = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(certainty, pa.float64())],
                                             ["lang_pred", "score", "certainty"])
    return label


def with_language(docs: DataFrame, model: dict | None) -> DataFrame:
    """Add lang_pred, score (the share of words in that language, 0 to 1) and certainty from the whole `text`.

    Certainty is the mean over the words of their likeliest language's probability, from 0 (all languages equally
    likely) to 1. It is high where a text mixes learned languages, and low in a language that was not learned.
    NULL texts and texts without letters get `und` and 0, and so does every text without a model. Columns of `docs`
    named like an added one are replaced.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "certainty")]
    if model is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("certainty"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    label = F.arrow_udf(_labeller(shared), "lang_pred string, score double, certainty double")
    found = docs.select(*kept, label(F.col("text")).alias("_found"))
    return found.select("*", "_found.lang_pred", "_found.score", "_found.certainty").drop("_found")


def document_languages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole `documents` table. A quarter of the documents, chosen by a checksum of the
    id, is held out of the training to measure accuracy."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2).alias("held_out"))
    model = fit(docs.filter("NOT coalesce(held_out, false)"))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text", "certainty")
