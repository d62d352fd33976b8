"""Merge rounds against the sentencepiece library."""

import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from towerlake.llm import piece_bpe


@pytest.fixture(scope="module")
def model(tokenizers):
    return os.path.join(tokenizers, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


def _strings(library, alphabet, seed):
    draw = random.Random(seed)
    return ["".join(draw.choice(alphabet) for _ in range(draw.randint(1, 30)))
            for _ in range(2000)]


def test_ids_equal_those_of_the_library(library, model):
    pieces = [library.id_to_piece(i) for i in range(259, library.get_piece_size())]
    texts = ["", " ", "a  b", " " * 16, " " * 17 + "x", " " * 40 + "\t", "x" * 5000, "=-" * 900,
             "<s></s><unk><0x0A>", "中文字" * 99, "▁a▁ ▁", "\x00\n\xa0 \U0001f600é́", "bild" * 70]
    for seed, alphabet in enumerate([pieces, [p.strip("▁") for p in pieces], "abelnrst ▁",
                                     "a \n\té中\U0001f600=-"]):
        texts += _strings(library, alphabet, seed)
    found = piece_bpe.PieceEncoder(model).encode(texts)
    assert [ids.tolist() for ids in found] == library.encode(texts)


def test_known_words_are_forgotten_without_changing_ids(library, model, monkeypatch):
    monkeypatch.setattr(piece_bpe, "KNOWN_TOKENS", 5)
    encoder = piece_bpe.PieceEncoder(model)
    for text in ["one two three four five six", "two seven", "one eight"]:
        assert encoder.encode([text])[0].tolist() == library.encode(text)


@pytest.mark.parametrize("ids", [[231, 187], [231, 187, 300, 400], [1, 2], [35, 300], [1, 260, 2], []])
def test_decoding_equals_the_library(library, model, ids):
    assert piece_bpe.piece_vocabulary(model).decode(ids) == library.decode(ids)


def test_round_trip_digests(odd_documents, no_documents, rows, library, model):
    got = sorted(map(tuple, piece_bpe.round_trip(odd_documents, model).collect()), key=str)
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        want.append((doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids).encode()).hexdigest()))
    assert got == sorted(want, key=str)
    assert piece_bpe.round_trip(no_documents, model).count() == 0
