"""Language, quality, toxicity, leaks, tokens, pages and URLs on small tables."""

import random
import re

import numpy as np
import pytest

from tabscope.llm import decontamination, graded_quality, language_id, quality_rules, toxicity, url_rules
from tabscope.llm.html_text import extract_main_text, extract_text
from tabscope.llm.segmentation import Chunk, boundary_states
from tabscope.llm.token_ids import decode, encode, load_model

#: Made-up texts: odd rows that every operator has to take.
ODD = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "!!! 123"), (-5, "x"), (-5, "x"), (None, "word " * 30)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "h", 1.0) for i, t in rows], "doc_id long, text string, id string, score double")


def prose(vocabulary, n, seed):
    rng = random.Random(seed)
    return " ".join(rng.choice(vocabulary) for _ in range(n))


ENGLISH = "the house and this weather with some other things were thought about when they walked home".split()
GERMAN = "das Haus und dieses Wetter mit einigen anderen Dingen wurde bedacht während sie nach Hause gingen".split()


def test_languages(spark):
    known = [(k, prose(ENGLISH if k % 2 else GERMAN, 30, k)) for k in range(40)]
    labelled = spark.createDataFrame([(t, "en" if k % 2 else "de") for k, t in known] + [(None, "en"), ("x", None)],
                                     "text string, lang string")
    filters = language_id.fit_filters(labelled)
    rows = language_id.identify(frame(spark, [(100, "this weather with other things"), (101, "dieses Wetter mit anderen"), *ODD]), filters).collect()
    found = {r.doc_id: r.lang_pred for r in rows}
    assert len(rows) == 2 + len(ODD) and (found[100], found[101]) == ("en", "de")
    assert found[-1] == found[-2] == found[-3] == found[-4] == "und" and found[-5] in ("en", "de")
    assert all(0 <= r.score <= 1 for r in rows)


def test_rare_languages_are_learned_from_large_tables(spark, scratch, monkeypatch):
    """Made-up texts: 1 in 100 is German, and most rows have no language."""
    monkeypatch.setattr(language_id, "FIT_TEXTS", 20)
    rows = [(k, prose(GERMAN if k % 100 == 0 else ENGLISH, 30, k), None if k % 4 == 3 else "de" if k % 100 == 0 else "en")
            for k in range(3000)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r.lang_pred for r in language_id.identify_languages(spark, scratch).collect()}
    assert all(found[k] == ("de" if k % 100 == 0 else "en") for k in range(3000))


def test_text_statistics_equal_plain_python(spark):
    rng = random.Random(2)
    texts = ["a b c a b c a b", "a a a a", "x\nx\n\n \nx y|z <b>", "é#ü $ 1", "\x0bA!\x0c B"]
    texts += [" ".join(rng.choice("abcd") for _ in range(60)) for _ in range(5)]
    rows = [*enumerate(texts), *ODD]
    found = quality_rules.text_statistics(frame(spark, rows)).collect()
    for (i, text), r in zip(rows, found, strict=True):
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = {}
        for k in range(len(w) - 2):
            runs.setdefault(tuple(w[k:k + 3]), []).append(k)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            i, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len({k + j for v in runs.values() if len(v) > 1 for k in v for j in range(3)}))


def test_learned_quality_rules(spark):
    vocabulary = [f"w{k}" for k in range(3000)]
    good = [(k, prose(vocabulary, 80, k)) for k in range(60)]
    bad = [(k, " ".join(w + "%%" for w in prose(vocabulary, 80, k).split())) for k in range(60, 100)]
    labels = spark.createDataFrame([(k, int(k < 60), 0) for k in range(100) if k % 2], "doc_id long, quality int, toxic int")
    rows = quality_rules.judge_quality(frame(spark, good + bad + ODD), labels).collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(60)) and len(rows) == 100 + len(ODD)
    none = quality_rules.judge_quality(frame(spark, good), labels.where("false"))
    assert none.where("not kept").count() == 0


def test_graded_quality(spark):
    rated = [(prose(ENGLISH + [f"good{k % 3}"] * (5 * g), 40, k), g) for k in range(90) for g in (k % 3,)]
    model = graded_quality.fit(spark.createDataFrame([*rated, (None, 1), ("x", None)], "text string, grade int"))
    assert np.all(np.diff(model.thresholds) >= 0)
    rows = graded_quality.grade_texts(frame(spark, [(g, next(t for t, x in rated if x == g)) for g in range(3)] + ODD), model).collect()
    grades = [r.expected_grade for r in rows]
    assert grades[0] < grades[1] < grades[2] and grades[3:6] == [0, 0, 0] and len(rows) == 3 + len(ODD)


def test_texts_without_words_are_never_dropped_as_toxic(spark):
    """All labelled texts are toxic here, so every text with a word goes."""
    labels = spark.createDataFrame([(k, 1) for k in range(40)], "doc_id long, toxic int")
    docs = frame(spark, [*((k, "some words") for k in range(40)), (50, "more"), (51, ""), (52, None), (53, " \n")])
    assert {r.doc_id for r in toxicity.drop_toxic(docs, labels).collect()} == {51, 52, 53}


def test_toxicity(spark):
    """The insults are made up for the test."""
    rows = [(k, prose(ENGLISH + ["you", "blorf", "you"] * (k % 3 == 0), 40, k)) for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 == 0)) for k in range(200)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = toxicity.score_toxicity(frame(spark, rows + ODD), labels).collect()
    hit = [r.predicted == int(r.doc_id % 3 == 0) for r in found if (r.doc_id or 0) >= 200]
    assert len(found) == 240 + len(ODD) and np.mean(hit) > 0.9 and all(0 <= r.score <= 1 for r in found)
    assert toxicity.score_toxicity(frame(spark, ODD), labels.where("false")).where("predicted = 1").count() == 0


def test_retrieval_equals_scoring_every_item():
    rng = random.Random(4)
    vocabulary = [f"w{int(rng.paretovariate(0.7))}" for _ in range(400)]
    index = decontamination.build_index([(k, prose(vocabulary, rng.randrange(5, 50), k)) for k in range(700)])
    for k in range(40):
        terms = np.unique(decontamination._words(prose(vocabulary, 60, 1000 + k))).tolist()
        scores = {}
        for t in terms:
            if t in index.terms:
                for item, weight in zip(index.terms[t].items, index.terms[t].weights):
                    scores[item] = scores.get(item, 0) + weight
        for threshold in (0.3, 0.5):
            assert set(decontamination.retrieve(index, terms, threshold)) == {i for i, s in scores.items() if s >= threshold}


def test_leaks(spark, monkeypatch):
    vocabulary = [f"w{k}" for k in range(2000)]
    texts = [prose(vocabulary, 300, k) for k in range(20)]
    items = [(k, f"{prose(vocabulary, 20 + k, 100 + k)}. {prose(vocabulary, 1 + k % 4, 200 + k)}") for k in range(12)]
    for k in range(6):
        w = texts[k].split()
        texts[k] = " ".join(w[:25 * k] + [items[k][1].upper()] + w[25 * k:])
    table = spark.createDataFrame([*items, (50, None), (51, "")], "item_id long, text string")
    docs = frame(spark, [*enumerate(texts), *ODD])
    for block in (20_000, 5):
        monkeypatch.setattr(decontamination, "ITEMS_PER_INDEX", block)
        assert sorted((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, table).collect()) == [(k, k) for k in range(6)]
    left = decontamination.drop_leaks(docs, table)
    assert left.columns == docs.columns and left.count() == 14 + len(ODD)


def test_leaks_of_long_items(spark):
    """Made-up items of 500 and 300 words: held whole at any offset, or only by a third."""
    vocabulary = [f"w{k}" for k in range(2000)]
    items = [(k, f"{prose(vocabulary, 490 - 200 * (k % 2), k)}. {prose(vocabulary, 10, 100 + k)}") for k in range(8)]
    texts = [f"{prose(vocabulary, 17 * k, 200 + k)} {text} {prose(vocabulary, 90, 300 + k)}" for k, text in items]
    texts += [" ".join(text.split()[-len(text.split()) // 3:]) for _, text in items]
    found = decontamination.find_leaks(frame(spark, enumerate(texts)), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, k) for k in range(8)]


TEXTS = ["The quick brown fox", "  two  spaces\n\ttab ", "漢字 🎉 naïve", "a" * 90, "Zm9vYmFyYmF6cXV4MTIz" * 8, "x" + " " * 60 + "y"]


def test_chunked_segmentation_equals_the_encoder():
    model = load_model()
    for size in (17, 40):
        for text in TEXTS:
            z, chunks = model.processor.normalize(text), []
            for at in range(0, len(z), size):
                begin, end = max(0, at - model.longest), min(len(z), at + size)
                chunks.append(Chunk(model, z[begin:end + model.longest], at - begin, end - begin))
            states = boundary_states([c.transfer() for c in chunks])
            ids = [i for c, s in zip(chunks, states) for p in c.pieces_between(*s) for i in model.ids(p)]
            assert ids == model.processor.encode(text)


def test_encode_and_decode(spark):
    model = load_model()
    rows = [*enumerate(TEXTS), *ODD]
    docs = frame(spark, rows)
    found = decode(encode(docs, model, giant_chars=50, chunk_chars=30), model).collect()
    assert len(found) == len(rows)
    assert all(r.decoded == (r.text or "") and r.token_ids == model.processor.encode(r.text or "") for r in found)


PAGE = """<html><head><title>T</title></head><body class="page-{n}"><nav>Menu</nav><div class="wrap"><div class="post-{n} body">
<h1>Head &amp; line</h1><p>First   <b>par</b>t<br>two</p><script>var a = "<p>no</p>";</script><aside>Side</aside>
<div class="cookie-notice">We use</div><ul class="share"><li>Share</ul><p>Last &lt;one&gt;</div>
<div id="comments"><p>{long}</p></div></div><footer>End</footer>"""


@pytest.mark.parametrize("url", ["http://a.example.org/x", None])
def test_page_text(spark, url):
    pages = [(n, url, PAGE.format(n=n, long="A reader says. " * 90)) for n in range(5)] + [(8, url, None), (9, url, "plain text")]
    found = extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert {texts[n] for n in range(5)} == {"Head & line First part two Last <one>"}
    assert texts[8] == "" and texts[9] == "plain text" and len(found) == 7


LONG = "Long text of the entry. " * 20
LAYOUTS = {
    "nested": "<div class=post><h1>Title</h1><p>Intro</p><div class=entry>{}</div></div><div class=x><a href=x>More</a></div>",
    "article": "<article><h1>Title</h1><p>Intro</p><div class=a><div class=b>{}</div></div></article><p>Other</p>",
    "split": "<div class=post><div class=top><h1>Title</h1> Intro</div><div class=entry>{}</div></div>",
    "form": "<form id=f><div><h1>Title</h1><p>Intro<span class=ad>Buy</span></p><p>{}</p></div></form><footer>End</footer>",
    "layout": "<div class='has-sidebar no-ads'><h1>Title</h1><p>Intro</p><p>{}</p><div class=sidebar>Side</div></div>",
    "name": "<p>Top</p><div class=widget-page><article><h1>Title</h1><p>Intro</p><p>{}</p></article></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_page_text_is_whole_in_any_layout(layout):
    html = f"<html><body><nav>Menu</nav>{LAYOUTS[layout].format(LONG)}<form><label>Mail</label> Send</form></body>"
    assert extract_text(html, None) == f"Title Intro {LONG.strip()}"


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), ("", "/", "block"), (None, "/", "block")]
    urls = ["http://net/", "https://B.Example.NET/en/1?q", "http://a.example.net/en/xy#z", "http://notnet/", "no address", None,
            "http://example.net", "http://xexample.net/en/"] * 2
    pages = spark.createDataFrame([(k if k else None, u) for k, u in enumerate(urls)], "page_id long, url string")
    found = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    by = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert len(found) == len(urls) and by[None] == ("net", "/", "net/", "block")
    assert by[1] == ("b.example.net", "/en/1", "example.net/en/", "allow")
    assert by[2][2:] == ("a.example.net/en/x", "block") and by[3][2:] == (None, "allow")
    assert by[4] == by[5] == ("", "", None, "allow") and by[6][2:] == (None, "allow") and by[7][2:] == ("net/", "block")
    assert url_rules.judge_urls(pages.where("false"), spark.createDataFrame([], "host string, path string, verdict string")).count() == 0
