"""Repeated passages, similar groups and fingerprints against plain Python."""

import random
import re

import numpy as np

from towerlake.llm import repeated_passages, similar_groups, winnowing
from towerlake.llm.fm_index import FMIndex

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _corpus():
    """Made-up texts with copies, edited copies and passages that several share."""
    rng = random.Random(7)
    word = lambda: rng.choice("abcdefghij") + str(rng.randrange(40))
    text = lambda n: [word() for _ in range(n)]
    shared, out = text(45), []
    for i in range(120):
        words = text(rng.choice([3, 15, 60, 200]))
        if i % 3 == 0:
            at = rng.randrange(len(words))
            words[at:at] = shared[:rng.choice([19, 20, 30, 45])]
        if i % 4 == 1:
            words = list(rng.choice(out))
            for _ in range(rng.choice([0, 1, 2, 5])):
                words[rng.randrange(len(words))] = word()
        out.append(words)
    return [(i * 3, " ".join(words)) for i, words in enumerate(out)]


def _kept(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows)):
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 19):
            window = tuple(words[at:at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        out[doc_id] = " ".join(w for i, w in enumerate(words) if i not in gone)
    return out


def _components(rows, size=4, percent=85):
    sets = {}
    for doc_id, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        size_ = min(size, len(words))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(len(words) - size_ + 1)} \
            if words else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, one in sets.items():
            for b, other in sets.items():
                common = len(one & other)
                if label[b] < label[a] and common and 100 * common >= percent * len(one | other):
                    label[a], changed = label[b], True
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_repeats_equal_a_plain_search(spark, odd_documents, rows):
    corpus = _corpus()
    found = repeated_passages.remove_repeats(spark.createDataFrame(corpus, "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == _kept(corpus)
    named = [(i, t) for i, t in rows if i is not None]
    odd = repeated_passages.remove_repeats(odd_documents).collect()
    assert len(odd) == len(named)
    assert {r.doc_id: r.kept for r in odd} == _kept(named)


def test_a_phrase_in_many_contexts_does_not_fill_an_index(spark, monkeypatch):
    """Made-up texts around one phrase, each in two versions that differ further on."""
    rng = random.Random(11)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    phrase, corpus = text(19), _corpus()
    for i in range(150):
        before, after = text(12), text(3)
        corpus += [(1000 + 2 * i + k, " ".join(before + phrase + after + text(9))) for k in (0, 1)]
    sizes, contents = [], repeated_passages._contents

    def measured(*args):
        pieces = contents(*args)
        sizes.append(max((r["count"] for r in pieces.groupBy("route").count().collect()), default=0))
        return pieces

    monkeypatch.setattr(repeated_passages, "_contents", measured)
    monkeypatch.setattr(repeated_passages, "SHARD_PASSAGES", 40)
    found = repeated_passages.remove_repeats(spark.createDataFrame(corpus, "doc_id long, text string"))
    assert {r.doc_id: r.kept for r in found.collect()} == _kept(corpus)
    assert 0 < max(sizes) <= 40


def test_groups_equal_a_comparison_of_all_pairs(spark, odd_documents, rows):
    corpus = _corpus()
    found = similar_groups.similar_groups(spark.createDataFrame(corpus, "doc_id long, text string"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == _components(corpus)
    named = [(i, t) for i, t in rows if i is not None]
    odd = similar_groups.similar_groups(odd_documents).collect()
    assert len(odd) == len(named)
    assert {r[0]: tuple(r[1:]) for r in odd} == _components(named)


def test_empty_table(no_documents):
    assert repeated_passages.remove_repeats(no_documents).count() == 0
    assert similar_groups.similar_groups(no_documents).count() == 0


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 5, 400), 0)
    index = FMIndex(text, 5, 4)
    patterns = np.lib.stride_tricks.sliding_window_view(text[:-1], 4)
    low, high = index.search(patterns)
    for i, pattern in enumerate(patterns):
        places = [k for k in range(397) if (text[k:k + 4] == pattern).all()]
        assert sorted(index.places[low[i]:high[i]]) == places
        assert index.earliest(low, high)[i] == places[0]


def test_shared_passages_share_a_fingerprint():
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    for _ in range(50):
        passage = letters(winnowing.GRAM + winnowing.WINDOW - 1)
        one, other = (winnowing.winnow(letters(80) + passage + letters(90))[0] for _ in range(2))
        assert set(one) & set(other)
    hashes, places = winnowing.winnow(letters(500))
    again = winnowing.unpacked(winnowing.packed(hashes, places))
    assert again[0].tolist() == hashes.tolist() and again[1].tolist() == places.tolist()


def test_fingerprints_of_odd_texts(odd_documents):
    found = winnowing.fingerprint_texts(odd_documents, "text", {"other": "tokens"}).collect()
    assert len(found) == 12
    assert len({r.fingerprint for r in found if r.doc_id in {5, 6}}) == 1
    assert all(0 <= r.near_other <= 1 for r in found)
