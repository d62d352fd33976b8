"""Token alignment against plain loops over every pair of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from towerlake.llm import token_alignment
from towerlake.llm.vocabulary import printable_bytes


@pytest.fixture(scope="module")
def files(tokenizers):
    return [os.path.join(tokenizers, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def _spans(tokens):
    at, found = 0, []
    for number, data in tokens:
        found.append((number, at, at + len(data)))
        at += len(data)
    return found


def _plain(rows, files):
    """All rows of the result, from both libraries and a loop over all token pairs."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = printable_bytes()

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:-1], 16)]) if second.is_byte(i) else text.replace("▁", " ").encode()

    links, out = [], []
    for _, text in rows:
        text = text or ""
        ids = first.encode(" " + text, add_special_tokens=False).ids if text else []
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in ids]
        b = [(i, piece(i)) for i in second.encode(text)]
        whole = (" " + text).encode() if text else b""
        if not b"".join(d for _, d in a) == b"".join(d for _, d in b) == whole:
            a = b = []
        a, b = _spans(a), _spans(b)
        links.append([(i, j) for i, s, e in a for j, t, f in b if s < f and t < e])
        ends = sorted({e for *_, e in a} & {e for *_, e in b})
        groups = [(",".join(str(i) for i, _, e in a if low < e <= high),
                   ",".join(str(i) for i, _, e in b if low < e <= high))
                  for low, high in zip([0] + ends, ends)]
        digest = hashlib.sha256(";".join(map("|".join, groups)).encode()).hexdigest() if a else ""
        out.append([len(a), len(b), len(ends), len(links[-1]), digest])
    counts = Counter(pair for own in links for pair in set(own))
    most = defaultdict(int)
    for (i, _), n in counts.items():
        most[i] = max(most[i], n)
    return [(doc_id, *row[:4], sum(counts[p] == most[p[0]] for p in own),
             sum(counts[p] for p in own), row[4])
            for (doc_id, _), row, own in zip(rows, out, links)]


def test_alignment_equals_plain_loops(spark, files, monkeypatch):
    draw = random.Random(3)
    words = ["the", "Überraschung", "naïve", "cat's", "12345", "中文字", "é", "x" * 40, "<s>",
             "<|endoftext|>", "\n\n", "\t", " ", "   ", "\U0001f600", "antidisestablishmentarianism"]
    rows = [(i, draw.choice(["", " "]).join(draw.choices(words, k=draw.randint(1, 25))))
            for i in range(60)]
    rows += [(70, None), (71, ""), (72, " "), (73, "a ▁ sign"), (1, rows[1][1]), (None, "no id")]
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                  "doc_id long, text string, a string, row int").repartition(3)
    want = sorted(_plain(rows, files), key=str)
    assert sorted(map(tuple, token_alignment.align(table, *files).collect()), key=str) == want
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", 0)
    assert sorted(map(tuple, token_alignment.align(table, *files).collect()), key=str) == want


def test_windows_are_forgotten_without_changing_results(files, monkeypatch):
    monkeypatch.setattr(token_alignment, "KNOWN_IDS", 3)
    aligner = token_alignment.WindowAligner(*files)
    first, again = ([r[:3] for r in aligner.align(aligner.encode(["some words here", "", "some"]))]
                    for _ in range(2))
    assert first == again and first[1] == (0, 0, "")


def test_known_windows_are_not_encoded_again(files, monkeypatch):
    aligner = token_alignment.WindowAligner(*files)
    want = [r[:3] for r in aligner.align(aligner.encode(["some words here", "here some"]))]
    monkeypatch.setattr(aligner, "_bytes", None)
    assert [r[:3] for r in aligner.align(aligner.encode(["some words here", "here some"]))] == want
    assert len(aligner.encode(["words here some words"])[0])


def test_white_space_of_all_kinds_around_blanks(spark, files):
    draw = random.Random(4)
    parts = ["a", "b's", "'s", "12", "é", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "\u3000"]
    rows = [(i, "".join(draw.choices(parts, k=draw.randint(1, 12)))) for i in range(300)]
    got = token_alignment.align(spark.createDataFrame(rows, "doc_id long, text string"), *files)
    assert sorted(map(tuple, got.collect())) == sorted(_plain(rows, files))


def test_odd_rows(odd_documents, no_documents, files, rows):
    got = token_alignment.align(odd_documents, *files)
    assert got.count() == len(rows)
    assert got.where("n_links < greatest(n_a, n_b) or n_groups > least(n_a, n_b)").count() == 0
    assert token_alignment.align(no_documents, *files).count() == 0
