"""The text operators against brute-force versions and exact round trips, on small made-up rows."""

import io
import itertools
import os
import random
import re
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cordillera.llm import (
    decontamination, fingerprints, language_id, near_duplicates, packing, repeated_spans, token_files, tokens, url_rules, web_archives,
)
from cordillera.session import scratch_path

DOCS = "doc_id bigint, text string, lang string, words string, shingles string"


def prose(seed, words):
    dice = random.Random(seed)
    return " ".join("".join(dice.choice(["ka", "lo", "mi", "ter", "san", "Ö", "é"]) for _ in range(dice.randint(2, 4)))
                    + dice.choice(["", "", "", "."]) for _ in range(words))


def frame(spark, texts):
    """Rows with NULL ids and texts, repeated rows, and extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", "w", "s") for i, t in texts], DOCS)


ODD = [(None, "no name"), (900, None), (901, ""), (902, "  \n\t "), (903, "one"), (903, "one"), (904, "!?.")]


def word_sets(texts):
    out = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        out[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    return out


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, 120).split()
    texts = [(i, prose(100 + i, 80)) for i in range(30)]
    for i in range(40):  # copies with ever more changed words, so that some links only hold through others
        copy = list(base)
        for k in range(i // 5):
            copy[(k * 17 + i) % 120] = f"new{i}x{k}"
        texts.append((100 + i, " ".join(copy)))
    texts += [(200 + i, texts[0][1]) for i in range(5)] + [(300, "two words"), (301, "two words"), (302, None), (303, "")]
    sets, group = word_sets(texts), {i: i for i, _ in texts}

    def root(a):
        while group[a] != a:
            a = group[a]
        return a
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and both * 100 >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    found = near_duplicates.near_duplicates(frame(spark, texts), percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def test_near_duplicates_of_odd_rows(spark):
    assert near_duplicates.near_duplicates(frame(spark, ODD)).count() == len(ODD)
    kept = near_duplicates.without_near_duplicates(frame(spark, ODD))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 900, 901, 902, 903, 904]
    assert near_duplicates.near_duplicates(frame(spark, [])).count() == 0


@pytest.mark.parametrize("percent, words, cut", [(85, 222, 32), (80, 210, 41)])
def test_a_shortened_copy_near_the_threshold_is_linked(spark, percent, words, cut):
    text = prose(12, words).split()
    rows = frame(spark, [(1, " ".join(text)), (2, " ".join(text[:-cut])), (3, prose(13, words))])
    found = near_duplicates.near_duplicates(rows, percent=percent).collect()
    assert {r.doc_id: r.component_id for r in found} == {1: 1, 2: 1, 3: 3}


def test_contamination_matches_brute_force(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 13)), (3, "Short ONE here"), (4, None), (5, "..."), (6, prose(1, 30))]
    texts = [(i, prose(50 + i, 60)) for i in range(10)]
    texts += [(20, prose(7, 40) + " " + items[0][1].upper().replace("É", "é") + " " + prose(8, 40)), (21, "a short one HERE b"), (22, items[1][1])] + ODD[1:5]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    windows = {(i, tuple(w[j:j + 13])) for i, t in items for w in [word.findall((t or "").translate(small))] if w
               for j in range(max(1, len(w) - 12))}
    want = {}
    for d, t in texts:
        w, hit, ids = word.findall((t or "").translate(small)), set(), set()
        for i, window in windows:
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j:j + len(window)]) == window:
                    hit |= set(range(j, j + len(window)))
                    ids.add(i)
        want[d] = (len(w), len(hit), len(ids), bool(hit) and 20 * len(hit) >= len(w))
    table = spark.createDataFrame(items, "item_id bigint, text string")
    found = decontamination.contamination(frame(spark, texts), table).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.contaminated) for r in found} == want
    assert sum(w[3] for w in want.values()) >= 3
    assert decontamination.contamination(frame(spark, texts), table.limit(0)).filter("contaminated").count() == 0
    assert decontamination.contamination(frame(spark, []), table).count() == 0


def test_a_contaminated_document_takes_no_other_along(spark):
    items = spark.createDataFrame([(1, prose(1, 30))], "item_id bigint, text string")
    texts = [(None, prose(1, 30)), (None, prose(2, 30)), (7, prose(1, 30)), (7, prose(3, 30)), (8, None)]
    kept = decontamination.without_contaminated(frame(spark, texts), items).collect()
    assert {(r.doc_id, r.text) for r in kept} == {texts[1], texts[3], texts[4]}


def test_only_texts_in_no_learned_language_go(spark):
    # Made-up words of two learned languages and of one that no labelled document has.
    dice = random.Random(4)
    make = lambda letters, n: " ".join("".join(dice.choice(letters) for _ in range(5)) for _ in range(n))
    rows = [(i, make(s, 60), x) for i, (x, s) in enumerate([("aa", "abcde"), ("zz", "vwxyz")] * 20)]
    rows += [(100, make("abcde", 30) + " " + make("vwxyz", 30), None), (101, make("αβγδε", 60), None), (102, "12 !", None), (103, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = lambda d: {r.doc_id for r in corpus_pipeline.known_language(spark, d, "").collect()}
    assert kept(docs) == {*range(40), 100}
    assert kept(docs.withColumn("lang", F.lit(None).cast("string"))) == {*range(40), 100, 101}


def test_repeated_passages_stay_once(spark):
    passage = ". ".join(prose(i, 12).replace(".", "") for i in range(6)) + ". "
    texts = [(1, "First own text here. " + passage + "End of one."), (2, "Second one. " + passage + "End of two."),
             (3, passage), (4, "Clean. Short. Clean. Short."), *ODD]
    found = {(r.doc_id, r.text): r for r in repeated_spans.without_repeated_spans(frame(spark, texts)).collect()}
    by_id = {i: t for i, t in found}
    assert by_id[1] == texts[0][1] and by_id[2] == "Second one. End of two." and by_id[3] == ""
    assert by_id[4] == texts[3][1] and by_id[900] is None and by_id[901] == ""
    assert repeated_spans.without_repeated_spans(frame(spark, [])).count() == 0


def test_repeated_passages_of_short_sentences(spark):
    shouted = " ".join(w.upper() + "!!" for w in prose(5, 60).replace(".", "").split())
    rows = frame(spark, [(1, f"Starts here. {shouted}\nEnds here."), (2, f"Opens so. {shouted} Closes so."), (3, "No. Yes. No. Yes.")])
    found = {r.doc_id: r.text for r in repeated_spans.without_repeated_spans(rows).collect()}
    assert found == {1: f"Starts here. {shouted}\nEnds here.", 2: "Opens so. Closes so.", 3: "No. Yes. No. Yes."}


def test_repeated_passages_inside_sentences(spark):
    plain = lambda seed, n: prose(seed, n).replace(".", "")
    for seed in range(300):  # every passage of 51 words shares a span, wherever its sentences begin and end
        passage = plain(seed, 51)
        a, b = (repeated_spans.spans(f"{plain(1000 + seed + k, 3 + seed % 20)} {passage} {plain(3000 + seed + k, seed % 17)}") for k in (0, 500))
        assert {s for *_, s in a} & {s for *_, s in b}, seed
    passage = plain(1, 80)
    texts = [(1, f"{plain(2, 20)} {passage} {plain(3, 20)}."), (2, f"{plain(4, 9)} {passage} {plain(5, 30)}."), (3, "again " * 300)]
    found = {r.doc_id: r.text for r in repeated_spans.without_repeated_spans(frame(spark, texts)).collect()}
    assert found[1] == texts[0][1] and 100 <= len(found[3]) < 200
    assert found[2].startswith(plain(4, 9)) and found[2].endswith(plain(5, 30) + ".") and len(found[2].split()) <= 39 + 16


def test_fingerprints_follow_order_and_repeats(spark):
    parts = [prose(i, 100) for i in range(3)]
    rows = frame(spark, [(1, " ".join(parts)), (2, " ".join(parts)), (3, " ".join([parts[0], parts[1], prose(9, 100)])),
                         (4, prose(10, 300)), (5, "word " * 500), (6, "word " * 20), (7, None), (8, "")])
    found = {r.doc_id: r.fingerprint for r in fingerprints.with_fingerprints(rows).collect()}
    assert found[1] == found[2] and found[7] == found[8] == [] and found[5] != found[6]
    pairs = spark.createDataFrame([(found[1], found[3], found[4])], "a array<int>, b array<int>, c array<int>")
    near, far, none = pairs.select(fingerprints.likeness(F.col("a"), F.col("b")), fingerprints.likeness(F.col("a"), F.col("c")),
                                   fingerprints.likeness(F.array(), F.array())).first()
    assert near > 0.3 > 0.05 > far and none == 1


def test_languages_of_switched_text():
    # Made-up words of two languages that differ in their letters.
    dice = random.Random(4)
    make = {x: lambda s=s: "".join(dice.choice(s) for _ in range(5)) for x, s in (("aa", "abcde"), ("zz", "vwxyz"))}
    model = language_id.train([(x, [make[x]() for _ in range(64)]) for x in make for _ in range(20)])
    texts = [" ".join(make["aa"]() for _ in range(50)), " ".join(make["zz"]() for _ in range(50)),
             " ".join([make["aa"]() for _ in range(10)] + [make["zz"]() for _ in range(40)]), None, "123 !"]
    found = language_id._predict(texts, model, {}, [np.zeros((0, 2), np.float32)])
    assert [f[0] for f in found] == ["aa", "zz", "zz", "und", "und"]
    assert found[0][1] > 0.95 and 0.7 < found[2][1] < 0.9 and found[3][1] == 0
    assert language_id.train([]) is None


def test_marginals_match_all_paths():
    dice = np.random.default_rng(1)
    scores, moves = dice.normal(size=(1, 4, 2)), dice.normal(size=(2, 2))
    valid = np.array([[True, True, True, False]])
    total = np.zeros((3, 2))
    for path in np.ndindex(2, 2, 2):
        weight = np.exp(sum(scores[0, t, y] for t, y in enumerate(path)) + moves[path[0], path[1]] + moves[path[1], path[2]])
        for t, y in enumerate(path):
            total[t, y] += weight
    found, moved = language_id.marginals(scores, valid, moves)
    assert np.allclose(found[0, :3], total / total.sum(axis=1, keepdims=True)) and np.isclose(moved.sum(), 2)


def test_packing_keeps_every_token(spark):
    rows = spark.createDataFrame([(i, n) for i, n in enumerate([5, 70, 100, 250, 1, 33, 64, 64, 0, None])], "doc_id bigint, n int")
    found = packing.pack_documents(rows, "n", (32, 64, 100)).collect()
    assert sum(r.length for r in found) == 587
    for s in {r.sequence_id for r in found}:
        inside = sorted((r.offset, r.length) for r in found if r.sequence_id == s)
        used = sum(n for _, n in inside)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))]
        assert {r.capacity for r in found if r.sequence_id == s} == {min(c for c in (32, 64, 100) if c >= used)}
    assert packing.pack_documents(rows.limit(0), "n").count() == 0


def test_each_length_is_opened_where_it_is_filled_best():
    sizes = [5000] * 4 + [3900] * 4 + [2000] * 8
    def capacities(lengths):
        used = {}
        for size, (sequence, _) in zip(sizes, packing.best_fit(sizes, lengths)):
            used[sequence] = used.get(sequence, 0) + size
        return sorted(min(c for c in packing.LENGTHS if c >= n) for n in used.values())
    assert capacities(packing.LENGTHS) == [2048] * 4 + [4096] * 4 + [8192] * 4
    # One length alone needs as many positions here, but more attention.
    assert sum(capacities(packing.LENGTHS)) == sum(capacities((8192,)))
    assert sum(c * c for c in capacities(packing.LENGTHS)) < sum(c * c for c in capacities((8192,)))


def test_packed_lengths_are_those_of_the_tokenizer(spark):
    texts = [(1, prose(1, 300)), (2, "x" * 5000), (3, "中文" * 6000), (4, ""), (5, None)]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, found = tokens.TextEncoder(file).tokenizer, {}
    for r in packing.packed_sequences(frame(spark, texts), file).collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + r.length
    assert found == {i: len(library.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}


def test_url_rules(spark):
    urls = ["http://A.Example.NET/en/1?x", "http://a.example.net/de/1", "https://example.com/de/", "http://x.org/fr/2#t", "http://spam.info/a/3",
            "http://spam.info/b/4", "http://good.info/a/5", None, "no url", "http://example.net"]
    urls += [f"http://{host}.info/c/{i}" for i in range(12) for host in ("spam", "good")]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([(4, 0, 0), (5, 1, 1), (6, 1, 0), (7, None, None)] + [(10 + i, i % 2, 0) for i in range(24)], "doc_id bigint, quality int, toxic int")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge(pages, labels).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[1][2:] == ("net/", "block")
    assert found[2][2:] == ("example.com/de/", "block") and found[3][2:] == ("org/fr/", "allow")
    assert found[4][2:] == found[5][2:] == (None, "block") and found[7] == found[8] == ("", "", None, "allow")
    assert url_rules.judge(pages, labels.limit(0)).count() == len(urls)


def test_url_rules_rest_on_a_number_of_bad_pages(spark):
    pages = spark.range(20_000).selectExpr("id AS page_id", """CASE WHEN id < 15 THEN concat('http://spam.info/a/', id)
        WHEN id = 15 THEN 'http://once.info/b/1' ELSE concat('http://good', id % 7, '.info/a/', id) END AS url""")
    labels = pages.selectExpr("page_id AS doc_id", "int(page_id > 15) AS quality", "0 AS toxic")
    blocked = lambda n: {r.page_id for r in url_rules.judge(pages.filter(f"page_id >= {n}"), labels).filter("verdict = 'block'").collect()}
    assert blocked(0) == set(range(15))
    assert blocked(15) == set()


def test_url_rules_of_long_paths_are_one_item(spark):
    """Twenty bad pages share a path of 40 parts. A page with only one of them matches as well."""
    deep = "/".join(f"part{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(40))
    urls = [f"http://a.info/{deep}/{i}" for i in range(20)] + [f"http://b.info/fine/{i}" for i in range(80)] + ["http://c.info/x/partcb/1", "http://c.info/x/partzz/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([(i, int(i >= 20), 0) for i in range(100)], "doc_id bigint, quality int, toxic int")
    blocked = url_rules.judge(pages, labels).filter("verdict = 'block'").collect()
    assert {r.page_id for r in blocked} == {*range(20), 100}


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(name):
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    whole = lambda t: encoder.tokenizer.encode(t, add_special_tokens=False).ids
    dice = random.Random(2)
    parts = ["a", "B", "é", " ", "  ", "\n", ".", ",", "'s", "1", "\x1c", "\xa0", "́", "<|endoftext|>", "İ", "中", "-"]
    for _ in range(2000):
        text = "".join(dice.choice(parts) for _ in range(12))
        assert encoder.encode(text) == encoder._packed(whole(text)), text
    for text in (prose(3, 4000), "a" * 9000 + " b c d e f g" * 50, "x\n\n  y " * 2000):
        assert encoder.encode_huge(text, 1000, 50) == whole(text)
    # Random texts of one script without spaces, of lines of one word, and of marks that never splice.
    for letters in ("中文字符語言的是不人有", "กขคงจ", "abcdeé", "abcde\n", "aé's中", "=-1", "a", "\u1100\u1161\u11a8"):
        for _ in range(20):
            text = "".join(dice.choice(letters) for _ in range(2500))
            assert encoder.encode_huge(text, 300, 30) == whole(text), text


def test_huge_texts_without_spaces_take_linear_time():
    """Chunks of a text in a script without spaces are encoded about once each."""
    encoder = tokens.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    dice, read, plain = random.Random(3), [], encoder._tokens
    encoder._tokens = lambda text, start, end: read.append(end - start) or plain(text, start, end)
    text = "".join(chr(dice.randrange(0x4E00, 0x5E00)) for _ in range(200_000))
    assert encoder.encode_huge(text) == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sum(read) < 1.5 * len(text)
    read.clear()
    encoder.encode_huge("=" * 200_000)
    assert sum(read) < 8 * 200_000


def test_token_files_round_trip(spark):
    texts = [(i, prose(i, 200)) for i in range(40)] + ODD[1:4]
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    manifest = token_files.write_token_files(frame(spark, texts), scratch_path(spark, "tokens"), file, 2)
    found, at, encoder = {r.doc_id: r for r in token_files.read_token_files(manifest).collect()}, 0, tokens.TextEncoder(file)
    for i, t in texts:
        ids = encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    empty = token_files.write_token_files(frame(spark, []), scratch_path(spark, "tokens"), file, 2)
    assert token_files.read_token_files(empty).count() == 0


def test_archives_round_trip(spark):
    long = "<html>é " + "x" * 200
    rows = [(5, "http://a/", long), (2, "http://b/\r\nc", long), (7, None, long), (1, "u", "short"), (3, "u", "short"), (4, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = web_archives.read_archives(web_archives.write_archives(pages, scratch_path(spark, "archives"))).collect()
    by_id = {r.page_id: r for r in found}
    assert len(found) == 7 and bytes(by_id[2].payload).decode() == long and by_id[4].payload_bytes == 0
    assert {i: by_id[i].refers_to for i in by_id} == {5: 2, 2: None, 7: 2, 1: None, 3: None, 4: None, None: 2}
    assert {r.payload_bytes for r in found if r.record_type == "revisit"} == {len(long.encode())}
    assert web_archives.read_archives(web_archives.write_archives(pages.limit(0), scratch_path(spark, "archives"))).count() == 0


def test_zip_directories(monkeypatch):
    for limit in (zipfile.ZIP64_LIMIT, 100):  # the lower limit makes the writer use ZIP64 fields for small members
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
            z.writestr("a/é.txt", b"A" * 150)
            z.writestr("b.txt", b"second", zipfile.ZIP_DEFLATED)
            z.writestr("c.txt", b"third")
        found = web_archives.members(out, len(out.getvalue()))
        assert [web_archives.read_range(out, m.offset, m.size) for m in found.values() if m.stored] == [b"A" * 150, b"third"]
    with pytest.raises(ValueError):
        web_archives.members(io.BytesIO(b"no archive"), 10)


def test_chain_probabilities_equal_sums_over_all_paths():
    dice = np.random.default_rng(3)
    scores, moves = dice.normal(size=(2, 4, 3)), dice.normal(size=(3, 3))
    valid = np.array([[True] * 4, [True, True, False, False]])
    found, moved = language_id.marginals(scores, valid, moves)
    expected, steps = np.zeros((2, 4, 3)), np.zeros((3, 3))
    for c, length in enumerate(valid.sum(axis=1)):
        paths = list(itertools.product(range(3), repeat=int(length)))
        weights = np.array([np.exp(sum(scores[c, t, y] for t, y in enumerate(p)) + sum(moves[a, b] for a, b in zip(p, p[1:])))
                            for p in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            for t, y in enumerate(path):
                expected[c, t, y] += weight
            for a, b in zip(path, path[1:]):
                steps[a, b] += weight
    assert np.allclose(found[valid], expected[valid]) and np.allclose(moved, steps)
    assert np.allclose(language_id.marginals(scores, valid, moves, learning=False)[0][valid], expected[valid])
