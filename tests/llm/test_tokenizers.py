"""Encoding, decoding and counting agree with the libraries that the
vocabulary files belong to."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest

from epiweek.llm.sentence_pieces import PieceModel, digests, encode_and_decode
from epiweek.llm.token_counts import WordCounter, count_tokens

ODD = ["", None, " ", "  a  b ", "\n\n", "a\x00b", "▁x ▁", "<s>hi</s> <unk> <0x41>", "a" * 300, "日本語 😀😀 é\r\n\t\tx",
       "==" * 50, " " * 37, "\n a", " \n", "x" + " " * 100 + "y", "a<|endoftext|>b <|startoftext|><|endoftext|>",
       "ΣΑΣ ΟΔΟΣ İI", "é ̈x", "a\x1cb\x1fc", "x　y z​q\x85r", "123 4５", "it's we'll I'M '''s"]


def vocabulary(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def mixed(rng, letters, n):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(1, 250))) for _ in range(n)]


def test_pieces_equal_the_library(rng):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        model = PieceModel(f.read())
    texts = ODD + mixed(rng, "ab  thein\n▁é😀=-", 600) + mixed(rng, "theinr ", 200)
    encoded = model.encode(texts)
    for text, ids, back in zip(texts, encoded, model.decode(encoded), strict=True):
        expected = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert back == library.decode(expected)


def test_any_ids_decode_as_in_the_library(rng):
    import sentencepiece

    path = vocabulary("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        model = PieceModel(f.read())
    for _ in range(300):
        ids = [rng.randrange(3, 400) for _ in range(rng.randint(0, 12))]
        assert model.decode([np.array(ids, "<u4").tobytes()]) == [library.decode(ids)]


def test_counts_equal_the_library(rng):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        counter = WordCounter(f.read())
    texts = ODD + mixed(rng, "ab  thein\n'sé😀=-Σİ́\x1e\xa0<|>", 600)
    assert counter.count(texts) == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]


def test_columns(spark, documents):
    docs = documents(list(enumerate(ODD)))
    pieces, words = vocabulary("piece_bpe_32k.model"), vocabulary("word_bpe_49k.json")
    rows = docs.select("text", encode_and_decode(docs.text, pieces).alias("r"), digests(docs.text, pieces).alias("d"),
                       count_tokens(docs.text, words).alias("n")).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.r.decoded == (row.text or "").replace("▁", " ")
        assert row.d.ids_sha256 == hashlib.sha256(row.r.ids).hexdigest()
        assert row.d.n_tokens == len(row.r.ids) // 4
