"""Token alignment against a brute-force version that compares all tokens by their byte ranges."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import sentencepiece
from tokenizers import Tokenizer

from tabscope.llm import token_alignment
from tabscope.llm.token_alignment import align_tokens, common_ends, load_files, score_links
from tabscope.llm.word_bpe import byte_letters

#: Made-up texts: odd spaces, special tokens as text, signs of many scripts, and one that the second model cannot spell.
ODD = [None, "", " ", "x", "a  b\n\n c ", "<|endoftext|> </s> <s>", "the cat sat on the mat", "the cat sat on the mat", "日本語 текст 🙂 é",
       "low ▁ line", "Unbelievably antidisestablishmentarian", "\x00\x01 \x7f", "don't   we'll\t\tgo"]


def brute(texts):
    """Tokens, groups and links of each text, then counts over all texts."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    letters = {c: b for b, c in enumerate(byte_letters())}

    def spans(parts):
        at = np.cumsum([0, *map(len, parts)]).tolist()
        return list(zip(at, at[1:]))

    rows, holders = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        parts = ([bytes(letters[c] for c in first.id_to_token(i)) for i in a],
                 [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b])
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            rows.append(([], [], [], []))
            continue
        sa, sb = map(spans, parts)
        cuts = {e for _, e in sa} & {e for _, e in sb}
        first_cuts, second_cuts = ([0, *(i + 1 for i, (_, e) in enumerate(side) if e in cuts)] for side in (sa, sb))
        groups = [(a[p:q], b[r:s]) for p, q, r, s in zip(first_cuts, first_cuts[1:], second_cuts, second_cuts[1:])]
        links, k = [], 0
        for i, (start, end) in zip(a, sa):
            while sb[k][1] <= start:
                k += 1
            m = k
            while m < len(sb) and sb[m][0] < end:
                links.append((i, b[m]))
                m += 1
        rows.append((a, b, groups, links))
        holders.update(set(links))
    best = defaultdict(int)
    for (i, _), n in holders.items():
        best[i] = max(best[i], n)
    out = []
    for a, b, groups, links in rows:
        written = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        out.append((len(a), len(b), len(groups), len(links), hashlib.sha256(written.encode()).hexdigest() if a else "",
                    sum(holders[x] == best[x[0]] for x in links), sum(holders[x] for x in links)))
    return rows, out


def test_common_ends_are_those_of_the_intersection():
    rng = np.random.default_rng(3)
    for size in [1, 2, 3, 10, 1000] * 20:
        first, second = (np.unique(np.append(rng.integers(0, 3 * size, rng.integers(1, size + 1)), 3 * size)) for _ in range(2))
        assert first[common_ends(first, second)].tolist() == np.intersect1d(first, second).tolist()
    assert len(common_ends(np.zeros(0), np.zeros(0))) == 0


def test_odd_texts_equal_brute_force(spark):
    """The columns groups and rows stand for columns that a table already has."""
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice([*"abcdeAB st  \n.,19", *"éß日🙂 "]) for _ in range(rng.randrange(60))) for _ in range(60)]
    df = spark.createDataFrame([(i, t, "old", {"a": i}) for i, t in enumerate(texts)], "rows long, text string, groups string, block map<string,int>")
    rows, want = brute(texts)
    got = sorted(score_links(df, load_files()).collect(), key=lambda r: r.rows)
    assert [(r.text, r.block) for r in got] == [(t, {"a": i}) for i, t in enumerate(texts)]
    assert [(r.first_tokens, r.second_tokens, r.groups, r.links, r.groups_sha256, r.best_links, r.link_docs) for r in got] == want
    for r, (a, b, groups, _) in zip(align_tokens(df, load_files()).sort("rows").collect(), rows, strict=True):
        assert (r.first_ids, r.second_ids) == (a, b)
        assert r.first_ends == np.cumsum([len(x) for x, _ in groups]).tolist()
        assert r.second_ends == np.cumsum([len(y) for _, y in groups]).tolist()


def test_documents_equal_brute_force(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = score_links(docs, load_files()).collect()
    want = brute([r.text for r in rows])[1]
    assert len(rows) == docs.count()
    assert [(r.first_tokens, r.second_tokens, r.groups, r.links, r.groups_sha256, r.best_links, r.link_docs) for r in rows] == want


def test_no_rows(spark):
    df = spark.createDataFrame([], "text string, links long")
    assert score_links(df, load_files()).count() == align_tokens(df, load_files()).count() == 0


def test_blocks_hold_all_rows(monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_BYTES", 10)
    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "", "x" * 30, "de", "f" * 8, "g"]})
    blocks = [b.column(0).to_pylist() for b in token_alignment._blocks(batch)]
    assert sum(blocks, []) == batch.column(0).to_pylist() and len(blocks) > 2
