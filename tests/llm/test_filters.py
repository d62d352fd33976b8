"""Quality rules, toxicity, licences, web archives and the pipeline on made-up rows."""

import hashlib
import math
import random
import re
import textwrap
import zlib
from collections import Counter, defaultdict

import corpus_pipeline
from towerlake.llm import licenses, quality, toxicity, warc


def _counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered),
            len(words) < 10 or 100 * len(covered) > 20 * len(words))


def _articles(spark, count=400):
    """Plain sentences; every fifth document is symbol noise, every seventh insults."""
    rng, rows, labels = random.Random(5), [], []
    for i in range(count):
        words = [rng.choice("river stone cloud maple winter garden") + str(rng.randrange(50))
                 for _ in range(60)]
        noisy, rude = i % 5 == 0, i % 7 == 3
        if noisy:
            words = [w + " %%% ||" for w in words]
        if rude:
            for k in range(0, 60, 9):
                words[k] = rng.choice(["grobnik", "plomsel"])
        rows.append((i, " ".join(words), "en", "made-up", 1))
        labels.append((i, int(not noisy), int(rude)))
    return (spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))


def test_counts_equal_plain_python(odd_documents, rows, labels):
    extra = [(i, f"a b c d e f\n{i % 3} x\na b c d e f\n\n" + "k l m n o p q r s t u v" * (i % 4))
             for i in range(20, 40)]
    frame = odd_documents.sparkSession.createDataFrame(extra, "doc_id long, text string")
    both = odd_documents.select("doc_id", "text").unionByName(frame)
    got = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words,
            r.base_failed) for r in quality.judge(both, labels).collect()]
    assert sorted(got, key=str) == sorted(((i, *_counts(t)) for i, t in rows + extra), key=str)
    assert quality.judge(odd_documents, labels).count() == len(rows)


def test_noise_is_rejected_and_plain_text_kept(spark):
    documents, labels = _articles(spark)
    for row in quality.judge(documents, labels).collect():
        assert row.kept == (row.doc_id % 5 != 0)


def test_many_rare_ngrams_are_told_apart(spark):
    """Made-up words, far more than fit a small table: half only in good texts, half in others."""
    rows = [(i, " ".join(f"{'good' if i % 2 else 'junk'}{'abcdefghij'[i // 2 % 10]}"
                         f"{chr(97 + k % 26)}{chr(97 + k // 26 % 26)}{chr(97 + i // 20)}"
                         for k in range(600))) for i in range(400)]
    documents = spark.createDataFrame(rows + [(i + 400, t) for i, t in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    counts = quality.gram_counts(documents, quality.trusted_ids(labels), quality.counter_count(0))
    totals = counts.selectExpr("sum(total)", "sum(good)", "count_if(total > 0)").first()
    assert tuple(totals)[:2] == (800 * 1199, 200 * 1199) and totals[2] > 250_000
    assert all(r.kept == bool(r.doc_id % 2) for r in quality.judge(documents, labels).collect())


def test_scores_and_verdicts_follow_exact_counts(spark):
    """With fewer n-grams than counters, hashing hardly shows."""
    documents, labels = _articles(spark)
    good = {r.doc_id for r in labels.collect() if r.quality}
    grams = {r.doc_id: Counter(w := r.text.split()) + Counter(zip(w, w[1:]))
             for r in documents.collect()}
    total, trusted = Counter(), Counter()
    for doc_id, own in grams.items():
        total.update(own)
        trusted.update(own if doc_id in good else {})
    share = sum(trusted.values()) / sum(total.values())
    for row in quality.judge(documents, labels).collect():
        own = grams[row.doc_id]
        exact = sum(n * math.log((trusted[g] + 1) / (total[g] * share + 1))
                    for g, n in own.items()) / sum(own.values())
        assert abs(row.score - exact) < 0.5 / quality.STEPS
        assert row.kept == (exact >= quality.THRESHOLD and not row.base_failed)


def test_many_trusted_ids_are_joined_by_a_shuffle(spark, monkeypatch):
    documents, labels = _articles(spark)
    want = sorted(map(tuple, quality.judge(documents, labels).collect()))
    monkeypatch.setattr(quality, "BROADCAST_IDS", 0)
    assert sorted(map(tuple, quality.judge(documents, labels).collect())) == want


def test_counters_grow_with_the_corpus():
    sizes = [quality.counter_count(10 ** n) for n in (0, 8, 9, 10, 14)]
    assert sizes == [1 << 19, 1 << 19, 1 << 22, 1 << 26, 1 << 26]


def test_all_good_documents_are_trusted(spark):
    labels = spark.range(30_000).selectExpr("id as doc_id", "1 as quality")
    assert quality.trusted_ids(labels).count() == 30_000


def test_insults_are_learnt_for_held_out_documents(spark, odd_documents, labels, rows):
    documents, marks = _articles(spark)
    found = toxicity.score(documents, marks).where("held_out").collect()
    assert found and all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in found)
    assert sum(r.predicted == (r.doc_id % 7 == 3) for r in found) >= 0.95 * len(found)
    odd = toxicity.score(odd_documents, labels).collect()
    assert len(odd) == len(rows) and all(0 <= r.score <= 1 for r in odd)


def test_licence_statements(spark, odd_documents):
    known = licenses.TEMPLATES[3][1]
    rows = [(1, "Some text.\nreleased under the MIT license!\nMore."), (2, None),
            (3, known.replace(" of ", "\nof ")), (4, "A licence to walk the river at night.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.line, r.license) for r in found.collect()} == {(1, 2, "MIT"), (3, 0, "MIT")}
    assert licenses.find_licenses(odd_documents).count() == 0


def test_wrapped_and_embedded_licences(spark):
    full = dict(licenses.full_texts())
    notice = next(t for n, t in licenses.TEMPLATES if n == "GPL-3.0" and "free software" in t)
    prose = "".join(f"The river{i} met stone{i} and garden{i} near maple{i}.\n" for i in range(900))
    rows = [(number, text) for number, text in enumerate(full.values())]
    rows += [(100 + number, prose + text + prose) for number, text in rows]
    rows += [(200, prose + textwrap.fill(notice, 40) + "\n" + prose),
             (201, prose + "It is released under the MIT License. " + "It rained all day. " * 9),
             (202, prose + full["MIT"] + prose + full["ISC"])]
    found = defaultdict(set)
    for r in licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect():
        found[r.doc_id].add((r.line, r.license))
    for number, name in enumerate(full):
        assert (0, name) in found[number]
        assert any(901 <= line <= 906 and licence == name for line, licence in found[100 + number])
    assert found[200] == {(901, "GPL-3.0")} and found[201] == {(901, "MIT")}
    assert {licence for _, licence in found[202]} == {"MIT", "ISC"}


def test_the_most_alike_stretch_is_found():
    rng = random.Random(4)
    for _ in range(60):
        name, text = rng.choice(licenses.TEMPLATES[:3])
        words = text.lower().strip(".").split()
        for _ in range(rng.randrange(3)):
            words.insert(rng.randrange(len(words)), rng.choice(["the", "river", "license"]))
        words = ["the", "stone"] * rng.randrange(3) + words + ["under", "the", "river"]
        matcher = licenses.Matcher([(name, text)])
        known = matcher.known[0][0]
        best = max(2 * len(p & known) / (len(p) + len(known))
                   for a in range(len(words)) for b in range(a + 2, len(words) + 1)
                   for p in [licenses.pairs(" ".join(words[a:b]))])
        found = [dice for _, dice, *_ in matcher._stretches(list(zip(words, words[1:])), known)]
        assert max(found, default=0) == (best if best >= licenses.LEAST else 0)
        assert bool(matcher.passages(words)) == bool(found)


def test_size_bounds_lose_no_match():
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.5)
    rng = random.Random(2)
    for _ in range(300):
        words = rng.choice(licenses.TEMPLATES)[1].split()
        text = " ".join(words[rng.randrange(5):] + ["word"] * rng.randrange(6))
        found = licenses.pairs(text)
        dice = max((2 * len(found & k) / (len(found) + len(k)) for k, _ in matcher.known),
                   default=0)
        match = matcher.best(text)
        assert (match[1] if match else None) == (dice if dice >= 0.5 else None)


def test_archives_round_trip(spark, odd_documents, tmp_path):
    pages = [(1, "http://a/é?x=1\r\ny", "p" * 2000), (2, None, "p" * 2000), (3, "http://b", None),
             (4, "http://c", "short"), (5, "http://d", "short"),
             (6, "http://e", "\r\n\r\nWARC/1.1\r\n 0\r\n\r\n é" * 9000), (7, "", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_archives(frame, f"{tmp_path}/warc")
    got = {r.record_id: r for r in warc.read_archives(spark, f"{tmp_path}/warc").collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        row, payload = got[warc.ID % page_id], (html or "").encode()
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == hashlib.sha1(payload).hexdigest()
        if page_id == 1:
            assert (row.record_type, row.refers_to, row.payload) == ("revisit", warc.ID % 2, None)
        else:
            assert row.record_type == "response" and bytes(row.payload) == payload
    warc.write_archives(frame.limit(0), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0


def test_empty_tables(no_documents, labels):
    none = labels.limit(0)
    assert quality.judge(no_documents, none).count() == 0
    assert toxicity.score(no_documents, none).count() == 0


def test_pipeline_stages_take_effect(spark, tmp_path):
    documents, labels = _articles(spark, 200)
    copies = documents.selectExpr("doc_id + 1000 as doc_id", "text", "lang", "source", "n_chars")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    documents.unionByName(copies).write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    clean = {i for i in range(200) if i % 5 and i % 7 != 3}
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        ids = {r[0] for r in docs.select("doc_id").collect()}
        assert (docs.columns == columns) == (number < 4)
        assert {i % 1000 for i in ids} >= clean
        if number >= 2:
            assert ids == clean
