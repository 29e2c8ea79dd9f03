"""Near duplicates and repeated passages against brute force."""

import hashlib
import random
import re

import numpy as np

from tabscope.llm import near_duplicates as near
from tabscope.llm.repeated_text import remove_repeated, without_repeats
from tabscope.llm.suffix_array import two_stage_suffix_array

SCHEMA = "doc_id long, text string, key string, content string, runs string"


def words(n, seed):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def table(spark, texts):
    """Made-up texts with extra columns whose names also occur inside the operators."""
    return spark.createDataFrame([(i, t, "k", "c", "r") for i, t in texts], SCHEMA)


def copies():
    base, out = words(200, 1), []
    for k in range(30):  # each differs from the first in one place, so some pairs are below 0.8
        out.append((100 + k, " ".join(base[:6 * k] + [f"x{k}"] + base[6 * k + 1:])))
    out += [(7, " ".join(base)), (8, " ".join(base).upper()), (9, " ".join(words(200, 2)))]
    out += [(1, None), (2, ""), (3, " \n "), (4, "one two"), (5, "One  TWO"), (6, "one"), (9, out[-1][1])]
    return out


def brute_groups(texts, size, percent):
    sets = {}
    for i, t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.setdefault(i, set()).update(tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))) if w else sets.setdefault(i, set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return group


def test_near_duplicate_groups_equal_all_pairs(spark):
    texts = copies()
    rows = near.near_duplicates(table(spark, texts), shingle_words=4).collect()
    assert len(rows) == len(texts)
    expected = brute_groups(texts, 4, 80)
    assert {r.doc_id: r.component_id for r in rows} == expected
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_of_each_group_stays_with_all_columns(spark):
    left = near.drop_near_duplicates(table(spark, copies()))
    assert left.columns == ["doc_id", "text", "key", "content", "runs"]
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 6, 7, 9]


def test_empty_tables(spark):
    none = table(spark, []).where("false")
    assert near.near_duplicates(none).count() == 0
    assert remove_repeated(none).count() == 0


def test_sketch_limit_keeps_similar_sets():
    rng = np.random.default_rng(0)
    limit = near.sketch_limit(0.8)
    for _ in range(50):
        x = rng.integers(0, 2**63, 900, dtype=np.uint64)
        a, b = near.minhash(x[:800]), near.minhash(np.concatenate([x[:712], x[800:888]]))
        differ = near.parity_bitmap(near.mix(a + near._SALTS), 8) ^ near.parity_bitmap(near.mix(b + near._SALTS), 8)
        assert sum(int(v).bit_count() for v in differ.view(np.uint64)) <= limit


def test_bitmaps_of_different_size_keep_true_pairs_and_rule_out_loose_ones(spark):
    base = words(290, 4)  # shingles on both sides of 256, where the bitmap doubles
    texts = [(k, " ".join(base[:290 - 4 * k])) for k in range(20)]
    texts += [(50 + k, " ".join(w if (i + k) % 40 else f"y{k}" for i, w in enumerate(base))) for k in range(20)]
    signed = near.signatures(table(spark, texts), "doc_id", "text", 4).drop("s1", "s2", "bands")
    assert {len(r.parity) for r in signed.collect()} == {8, 16}
    sides = [signed.toDF(*(f"{c}_{x}" for c in signed.columns)) for x in "ab"]
    may = {(r.id_a, r.id_b) for r in sides[0].join(sides[1], near.may_link(80)).collect()}
    sets = {i: {tuple(w[k:k + 4]) for k in range(len(w) - 3)} for i, w in ((i, t.split()) for i, t in texts)}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in sets for b in sets}
    assert {p for p, j in alike.items() if j >= 0.8} <= may
    assert not {p for p, j in alike.items() if j < 0.7} & may
    assert min(alike.values()) < 0.7


def test_two_stage_suffix_array():
    rng = random.Random(3)
    for _ in range(200):
        data = bytes(rng.choice(b"ab\x00") for _ in range(rng.randrange(50)))
        assert two_stage_suffix_array(data, 60) == sorted(range(len(data)), key=lambda i: data[i:])


def brute_rest(texts, n):
    texts = [(t or "").encode() for t in texts]
    seen = {}
    for t in texts:
        for k in range(len(t) - n + 1):
            seen[t[k:k + n]] = seen.get(t[k:k + n], 0) + 1
    out = []
    for t in texts:
        gone = set()
        for k in range(len(t) - n + 1):
            if seen[t[k:k + n]] > 1:
                gone.update(range(k, k + n))
        out.append(bytes(b for k, b in enumerate(t) if k not in gone))
    return out


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    from tabscope.llm import repeated_text
    shared, other = " ".join(words(40, 5)), "é" * 90
    texts = [f"a{k} " + " ".join(words(9 + k, k)) + shared + " ".join(words(9, k + 50)) for k in range(12)]
    texts += [None, "", "short", other + "x" + other, "ab" * 150, texts[0], shared[:101]]
    docs = table(spark, list(enumerate(texts)))
    expected = brute_rest(texts, 100)
    for wide in (300, 2):  # with the lower limit, groups are split over tasks by window hash
        monkeypatch.setattr(repeated_text, "WIDE", wide)
        rows = {r.doc_id: r for r in remove_repeated(docs, length=100).collect()}
        assert [bytes(rows[k].kept) for k in range(len(texts))] == expected
        assert all(r.n_bytes - r.n_removed == len(r.kept) for r in rows.values())
    rest = {r.doc_id: r.text for r in without_repeats(docs, length=100).collect()}
    assert [rest[k] for k in range(len(texts))] == [t.decode("utf-8", "ignore") for t in expected]


def test_corpus_drops_repeated_passages_of_over_50_words(spark):
    """Made-up prose: one passage of 51 short words, one of 50 words that have more bytes."""
    import corpus_pipeline
    short = " ".join(f"{k:x}" for k in range(51))
    fifty = " ".join(w.ljust(6, "y") for w in words(50, 6))
    texts = [(k, f"{' '.join(words(70, 10 + k))} {p} {' '.join(words(70, 20 + k))}")
             for k, p in enumerate([short, short, fifty, fifty])]
    rest = {r.doc_id: r.text for r in corpus_pipeline.repeated_text(spark, table(spark, texts), "").collect()}
    assert len(short) < 150 < len(fifty) < 400
    assert [rest[k] for k in range(4)] == [t.replace(short, "") for _, t in texts]


def test_remaining_text_lacks_long_passages_of_short_words(spark, tmp_path):
    """Made-up prose: 51 short words repeat, in fewer bytes than the byte strings that are cut."""
    from tabscope.llm.repeated_text import remove_repeated_passages
    short = " ".join(f"{k:x}" for k in range(51))
    texts = [f"é {' '.join(words(70, 10 + k))} {p}" for k, p in enumerate([short, short, "alone"])]
    table(spark, list(enumerate(texts))).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in remove_repeated_passages(spark, str(tmp_path)).collect()}
    assert [rows[k].text for k in range(3)] == [t.replace(short, "") for t in texts]
    assert [(rows[k].n_bytes, rows[k].n_removed, rows[k].n_spans) for k in range(3)] == [(len(t.encode()), 0, 0) for t in texts]
    assert [rows[k].kept_sha256 for k in range(3)] == [hashlib.sha256(t.encode()).hexdigest() for t in texts]


def test_texts_move_once_for_both_searches(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    docs = table(spark, [(k, " ".join(words(200, 100 + k))) for k in range(10)])
    rows = remove_repeated(docs.mapInArrow(count, docs.schema), least_words=51).collect()
    assert [r.n_removed for r in rows] == [0] * 10
    assert seen.value <= 40  # each search reads them, then they meet its finds, and are cut


def test_one_reading_of_the_texts_serves_both_searches(spark):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    short = " ".join(f"{k:x}" for k in range(51))
    texts = [(k, f"{' '.join(words(200, 100 + k))} {short if k < 2 else ''}") for k in range(10)]
    rows = remove_repeated(table(spark, texts).mapInArrow(count, SCHEMA), least_words=51).collect()
    assert {r.doc_id: bytes(r.rest).decode() for r in rows} == {k: t.replace(short, "") for k, t in texts}
    assert read.value <= 30  # for the contexts of both searches, the bytes that these need, and the cut


def test_word_windows_by_hash_equal_sorted_ones():
    from tabscope.llm.repeated_text import _hashed_repeats, _sorted_repeats
    block = [b"xx" + b"abcdefgh" * 3, b"yabcdefghabz", b"0123456789", b"zabcdefgh"]
    by_hash, sorted_ = _hashed_repeats(block, 8), _sorted_repeats(block, 8)
    assert [r.tolist() for r in by_hash] == [r.tolist() for r in sorted_] and by_hash[2].tolist() == []
