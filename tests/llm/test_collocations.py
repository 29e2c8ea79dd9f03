"""Collocations against a brute-force count."""

import re
from collections import Counter

from tabscope.llm.collocations import collocations

SCHEMA = "lang string, text string, n long, phrase string"


def brute(texts, least, top, longest=4):
    """Every count, cut and longer phrase, one by one."""
    found, total = Counter(), Counter()
    for lang, text in texts:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                found.update((lang, tuple(words[i:i + size])) for i in range(len(words) - size + 1))
    candidates = {k: n for k, n in found.items() if len(k[1]) > 1 and n >= least}
    absorbed = set()
    for (lang, phrase), n in candidates.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                inner = (lang, phrase[i:i + size])
                if 100 * n >= 80 * found[inner]:
                    absorbed.add(inner)
    rows = {}
    for (lang, phrase), n in candidates.items():
        if (lang, phrase) not in absorbed:
            score, _, left, right = min(
                (2_000_000 * n // (found[lang, phrase[:k]] + found[lang, phrase[k:]]), k,
                 found[lang, phrase[:k]], found[lang, phrase[k:]]) for k in range(1, len(phrase)))
            rows.setdefault(lang, []).append((-score, -n, " ".join(phrase).encode(), left, right))
    return {(lang, i + 1, p.decode(), -n, left, right, total[lang], -score)
            for lang, found in rows.items() for i, (score, n, p, left, right) in enumerate(sorted(found)[:top])}


def test_equals_brute_force_on_made_up_texts(spark):
    texts = [("en", "New York city, new york  City! New\tYork. new york"), (None, "a b a b a b a b"),
             ("und", "a b\x0bc"), ("en", None), ("en", ""), ("de", " .;,\n"), ("fr", "à la la la la carte"),
             ("fr", "\x01 à la carte \x01 à"), ("en", "in the end the end in the end"), ("en", "york new")] * 2
    df = spark.createDataFrame([(*t, 5, "x") for t in texts], SCHEMA)
    for least, top in ((1, 1000), (2, 1000), (3, 2)):
        rows = {tuple(r) for r in collocations(df, least=least, top=top).collect()}
        assert rows == brute(texts, least, top)


def test_equals_brute_force_on_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    texts = [tuple(r) for r in docs.select("lang", "text").collect()]
    assert {tuple(r) for r in collocations(docs).collect()} == brute(texts, 30, 2000)


def test_a_long_text_without_piece_ends_is_counted_whole(spark):
    text = "one two three " * 150_000 + "." + "four five, " * 100_000
    rows = collocations(spark.createDataFrame([("en", text, 1, "")], SCHEMA)).collect()
    assert ("four five", 100_000) in {(r.phrase, r.n) for r in rows}
    assert {tuple(r) for r in rows} == brute([("en", text)], 30, 2000)


def test_no_documents_have_no_phrases(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
