"""Token ids and decoded texts equal the tokenizers library's."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from carepoints.llm import bpe

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def merges() -> bpe.MergeList:
    with open(FILE, encoding="utf-8") as f:
        return bpe.MergeList.from_json(f.read())


def test_ids_equal_the_library(merges):
    library, encoder, decoder = Tokenizer.from_file(FILE), bpe.Encoder(merges), bpe.Decoder(merges)
    rng = random.Random(2)
    texts = ["", "Don't stop!! 1234 ñandú 日本", "a\x1cb \x85 <|endoftext|>x<|STARTOFTEXT|>", "ΑΣ. İ ﬁ ½ª"]
    texts += [chr(c) + "a" + chr(c) for c in range(1, 0x500)]
    # Words far longer than the buffer, made of few letters so that merges compete.
    texts += ["".join(rng.choices(letters, k=n)) for letters in ("ab", "thein", "!?.", "aé") for n in (7, 1100, 5000)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        ids = encoder.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == want, text[:40]
        assert decoder.surface(ids).decode() == library.decode(want, skip_special_tokens=False)


def test_lookahead_follows_chains_of_merges():
    # Whether "a" stays alone depends on "b", and on the "c" that may take the "b" first, and so on.
    assert bpe.sufficient_lookahead([("b", "c"), ("a", "b")]) == 2
    assert bpe.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3


def test_decoding_waits_for_whole_characters(merges):
    ids = np.frombuffer(bpe.Encoder(merges).encode("日本 né <|endoftext|>"), "<u4").tolist()
    decoder = bpe.Decoder(merges)
    for step in (1, 2, 4096):
        assert "".join(decoder.text(ids, step)) == "日本 né <|endoftext|>"
    cut = next(i for i in ids if decoder.raw[i].decode(errors="replace").endswith("�"))
    assert list(decoder.text([cut], 1)) == ["", "�"]


def test_odd_documents(odd_documents):
    rows = {r.doc_id: r for r in bpe.token_digests(odd_documents, FILE).collect()}
    assert len(rows) == 12 and rows[0].n_tokens == rows[1].n_tokens == rows[2].n_tokens == 0
    assert rows[0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows[9].n_tokens % 50_000 == 0 < rows[9].n_tokens
    assert bpe.encode_documents(odd_documents.where("false"), FILE).count() == 0
