"""The byte-pair encoder against the tokenizers library and against its own decoder."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tabscope.llm import word_bpe
from tabscope.llm.word_bpe import Encoder, decode, encode, load_vocabulary

#: Made-up texts with odd characters, special tokens, repeated symbols and forms that lower-casing changes.
ODD = ["", " ", "\n\t ", "x", "aaaaaaaaa aaaa aaa", "İstanbul ΣΑΣ ΌΣΟΣ Σ", "é é Å Å ﬁ", "don't we'll I'VE it's'",
       "<|startoftext|>Hi<|endoftext|> <|endoftext|", "<|STARTOFTEXT|> <|endoftext|><|endoftext|>", "12345 ٣٤ ⅷ x²", "日本語のテキスト 한국어",
       "🙂🙃 a🙂b \U0001f468‍\U0001f469", "\x00\x01\x7f\x85  a​b", "!!!???... --- ___", "﻿bom �"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def noise(seed, n=200):
    """Made-up strings of letters, marks and signs from many scripts."""
    rng = random.Random(seed)
    signs = [*"abcdeABCDE'st  \n.,!19", *"éßΣσςİıǺ̧ 　ǅﬀЖжका가각"]
    return ["".join(rng.choice(signs) for _ in range(rng.randrange(40))) for _ in range(n)]


def test_ids_equal_the_library(library):
    texts = ODD + noise(1)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    got = [x.tolist() for x in Encoder(load_vocabulary()).encode(texts)]
    assert [(t, a) for t, a in zip(texts, got)] == list(zip(texts, want))


def test_documents_encode_and_decode_as_in_the_library(spark, data_dir, library):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    vocabulary = load_vocabulary()
    rows = decode(encode(docs, vocabulary), vocabulary).select("text", "token_ids", "decoded").collect()
    want = [e.ids for e in library.encode_batch([r.text or "" for r in rows], add_special_tokens=False)]
    assert len(rows) == docs.count() and [r.token_ids for r in rows] == want
    assert [r.decoded for r in rows] == [library.decode(ids, skip_special_tokens=False) for ids in want]


def test_odd_rows_and_clashing_columns(spark, library):
    rows = [(t, [i], "kept") for i, t in enumerate([None, *ODD, *ODD])]
    df = spark.createDataFrame(rows, "text string, token_ids array<int>, decoded string")
    vocabulary = load_vocabulary()
    got = decode(encode(df, vocabulary), vocabulary).collect()
    want = [library.encode(t or "", add_special_tokens=False).ids for t, *_ in rows]
    assert [(r.token_ids, r.decoded) for r in got] == [(w, library.decode(w, skip_special_tokens=False)) for w in want]
    assert encode(df.limit(0), vocabulary).count() == 0


def test_long_texts_are_encoded_whole(spark, library, monkeypatch):
    """Texts are cut into many parts here, and come out as if they were not."""
    monkeypatch.setattr(word_bpe, "GROUP_CHARS", 7)
    texts = [*noise(2, 50), "word " * 100, "x" * 300, "a  <|endoftext|>  é" * 20, *ODD]
    parts = [(n, p) for group in word_bpe._groups(texts) for n, p in group]
    ids = Encoder(load_vocabulary()).encode([p for _, p in parts])
    for number, text in enumerate(texts):
        got = [i for (n, _), part in zip(parts, ids, strict=True) if n == number for i in part.tolist()]
        assert (text, got) == (text, library.encode(text, add_special_tokens=False).ids)
