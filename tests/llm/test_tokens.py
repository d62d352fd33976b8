"""Encoding, packing and token files against the tokenizers library."""

import hashlib
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from towerlake.llm import packing, streaming_bpe, token_files


def _ids(path, text, end=()):
    return np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
                    + list(end), dtype="<u4")


@pytest.mark.parametrize("text", ["=-" * 2500, "a" * 9000, " " * 5000 + "x", "'" * 4000 + "s",
                                  "中文字" * 2000, "a<|endoftext|>b " * 300, "tab\there 's " * 400])
@pytest.mark.parametrize("piece", [700, 1 << 16])
def test_streamed_ids_equal_those_of_the_whole_text(tokenizers, text, piece):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    parts = streaming_bpe.encode_stream(path, [text[:99], text[99:]], piece)
    assert np.concatenate(list(parts)).tolist() == _ids(path, text).tolist()


def test_lookahead_follows_chains_of_merges():
    merges = [(b"a", b"b"), (b"c", b"ab"), (b"d", b"cab")]
    assert streaming_bpe.sufficient_lookahead(merges) == 3
    assert streaming_bpe.sufficient_lookahead([]) == 0


def test_round_trip_digests(odd_documents, rows, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    got = sorted(map(tuple, streaming_bpe.round_trip(odd_documents, path).collect()), key=str)
    want = []
    for doc_id, text in rows:
        ids = _ids(path, text or "").tolist()
        back = Tokenizer.from_file(path).decode(ids, skip_special_tokens=False)
        want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                     hashlib.sha256(back.encode()).hexdigest()))
    assert got == sorted(want, key=str)


def test_every_id_is_packed_once(odd_documents, rows, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    pieces = packing.pack(odd_documents.where("doc_id != 6"), path, pool=3).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    for members in sequences.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= members[0].context <= 1024
        assert at == members[0].context or members[0].context == 1024
    texts = {i: t or "" for i, t in rows if i not in {None, 6}}
    assert documents.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = _ids(path, text, [0]), 0
        for p in sorted(documents[doc_id], key=lambda p: p.start):
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)


def test_token_files_round_trip(odd_documents, rows, tokenizers, tmp_path, spark, monkeypatch):
    monkeypatch.setattr(token_files, "DOCUMENTS_PER_FILE", 3)
    path, folder = os.path.join(tokenizers, "word_bpe_49k.json"), f"{tmp_path}/files"
    token_files.write_token_files(odd_documents, path, folder)
    got = sorted((r.doc_id, r.start, bytes(r.ids))
                 for r in token_files.read_token_files(spark, folder).collect())
    want, start = [], 0
    for doc_id, text in sorted((i, t or "") for i, t in rows if i is not None):
        ids = _ids(path, text, [2])
        want.append((doc_id, start, ids.tobytes()))
        start += len(ids)
    assert got == want


def test_empty_table(no_documents, tokenizers, tmp_path, spark):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    assert streaming_bpe.round_trip(no_documents, path).count() == 0
    assert packing.pack(no_documents, path).count() == 0
    folder = f"{tmp_path}/files"
    token_files.write_token_files(
        no_documents, os.path.join(tokenizers, "word_bpe_49k.json"), folder)
    assert token_files.read_token_files(spark, folder).count() == 0
