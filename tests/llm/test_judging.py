"""Languages, toxicity, language model, URL and licence judgements."""

import itertools
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from meterflow.llm import language_id, language_model, licenses, toxicity, url_filter


def test_held_out_languages_are_recognised(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language_id.document_languages(spark, folder).join(docs, "doc_id").where("held_out")
    assert got.where("lang_pred = lang").count() >= 0.98 * got.count()
    profiles = language_id.learn_profiles(spark.read.parquet(f"{folder}/documents.parquet"))
    odd = {x["doc_id"]: x for x in language_id.identify_languages(odd_docs, profiles).collect()}
    assert [odd[i]["lang_pred"] for i in (-3, 4, 11, 18)] == ["und"] * 4
    assert all(0 <= x["score"] <= 1 for x in odd.values())
    assert language_id.identify_languages(no_docs, language_id.learn_profiles(no_docs)).count() == 0


def test_held_out_toxic_documents_are_found(spark, data_root, odd_docs, no_docs):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.learn_from_corpus(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet").join(labels, "doc_id").where(toxicity.held_out())
    got = Counter((x["toxic"], x["predicted"]) for x in toxicity.score_toxicity(docs, model).join(labels, "doc_id").collect())
    assert got[0, 1] <= 0.02 * (got[0, 0] + got[0, 1])
    assert got[1, 1] >= 0.4 * (got[1, 0] + got[1, 1])
    odd = toxicity.score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= x["score"] <= 1 for x in odd)
    unlearned = toxicity.learn_toxicity(no_docs.withColumn("toxic", F.lit(1)))
    assert toxicity.score_toxicity(odd_docs, unlearned).count() == len(odd)


def test_counts_and_base_scores_are_exact(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT", 5)  # so that most words are joined
    rows = [(x["doc_id"], x["text"]) for x in odd_docs.collect()]
    docs = odd_docs.withColumn("learns", F.col("doc_id") % 2 == 0)
    small = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(small)), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 2 == 0 for w in ws)
    whole, kinds = counts.total(), len(counts)
    for x in language_model.score_texts(docs).collect():
        own = tokens.pop(x["doc_id"])
        base = sum(math.log10((counts[w] + 0.1) / (whole + 0.1 * (kinds + 1))) for w in own)
        assert (x["n_tokens"], x["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert x["train_tokens"] == whole and x["base_score"] == pytest.approx(base)
        assert x["score"] < 0
    assert not tokens
    assert language_model.score_texts(no_docs.withColumn("learns", F.lit(True))).count() == 0


def test_network_gives_probabilities_and_learns_order():
    symbols = np.tile([0, 1, 2, 3, 9], 4000)
    model = language_model.LogBilinear(np.bincount(symbols, minlength=10))
    for turn in range(language_model.ROUNDS):
        model.learn(symbols, np.random.default_rng(turn))
    model.tabulate()
    for context in ([9, 0], [1, 2]):
        chances = [10 ** model.log10_chances(np.array([*context, word]))[-1] for word in range(10)]
        assert sum(chances) == pytest.approx(1, abs=1e-5)
        assert int(np.argmax(chances)) == context[1] + 1


def test_every_learning_text_and_common_word_is_learned(spark):
    many = " ".join(f"w{k}" for k in range(1000))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit(True).alias("learns"))
    place = F.row_number().over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    docs = docs.withColumn("text", F.when(place <= 1000, "one two three four ").otherwise("red green blue black "))
    docs = docs.withColumn("text", F.repeat("text", 20))
    asked = [(-1, "red green blue black " * 5), (-2, "blue red black green " * 5), *((-k, many) for k in range(3, 10))]
    asked = spark.createDataFrame(asked, "doc_id long, text string").withColumn("learns", F.col("doc_id") < -2)
    docs = docs.unionByName(asked)
    got = {x["doc_id"]: x["score"] for x in language_model.score_texts(docs).where("doc_id < 0").collect()}
    assert got[-1] > got[-2] + 5
    vocabulary = language_model.learn_vocabulary(language_model.count_words(asked))
    assert len(vocabulary.own) == 1001


def test_held_out_texts_score_above_the_unigram_base(spark, data_root):
    scored = language_model.document_scores(spark, f"{data_root}/sf0.1").where("held_out")
    [(tokens, base, score)] = scored.agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).collect()
    assert score / tokens > -3.96 > base / tokens


def test_url_rules_and_parts(spark):
    urls = {
        "https://WWW.Example.com/en/a?x=1": ("www.example.com", "/en/a", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://a.net/fr/1#t": ("a.net", "/fr/1", "net/fr/", "block"),
        "http://a.com/": ("a.com", "/", "com/", "allow"),
        "http://a.com?x/": ("a.com", "", None, None),
        "http://notnet/fr/": ("notnet", "/fr/", None, None),
        "mailto:x": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    # Pages made up for the test: junk under one host, clean ones elsewhere.
    clean, junk = "<p>A clean page, all words.</p>", "<script>var a;</script><p>b%%% c### d*** $$$</p>"
    rows = [(k, url, None) for k, url in enumerate(urls)]
    rows += [(100 + k, f"http://bad.org/en/{k}", junk) for k in range(20)]
    rows += [(200 + k, f"http://m.example.com/en/{k}", clean) for k in range(150)]
    rows += [(400 + k, f"http://good.net/en/{k}", clean) for k in range(150)]
    rows += [(600, "http://www.bad.org/de/1", clean), (601, "http://new.net/en/1", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("verdict", F.lit(1))
    got = {x["page_id"]: x for x in url_filter.filter_urls(pages).collect()}
    assert len(got) == len(rows)
    for k, want in enumerate(urls.values()):
        assert tuple(got[k])[1:4] == want[:3]
        assert want[3] in (None, got[k]["verdict"])
    assert got[600]["rule"] is None and got[600]["verdict"] == "block"  # learned from bad.org
    # A stated rule blocks English pages of example.com, and theirs alone.
    assert got[200]["verdict"] == "block" and got[400]["verdict"] == got[601]["verdict"] == "allow"
    assert url_filter.filter_urls(pages.where("false")).count() == 0


def test_token_rules_equal_brute_force_counts(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(400):
        tokens = sorted(rng.sample("abcdef", rng.randrange(1, 5)))
        rows.append((tokens, "block" if "a" in tokens and rng.random() < 0.97 else "allow"))
    wanted = {}
    for size in range(1, 5):
        for needs in itertools.combinations("abcdef", size):
            verdicts = Counter(v for tokens, v in rows if set(needs) <= set(tokens))
            for verdict, n in verdicts.items():
                if n >= url_filter.MIN_SUPPORT * len(rows) and n >= url_filter.MIN_CONFIDENCE * verdicts.total():
                    wanted[needs, verdict] = pytest.approx(n / verdicts.total())
    got = url_filter.learn_token_rules(spark.createDataFrame(rows, "tokens array<string>, verdict string")).collect()
    assert {(tuple(sorted(x["needs"])), x["verdict"]): x["confidence"] for x in got} == wanted


def test_licences_are_inherited_from_the_nearest_folder(spark):
    notice = "Released under the MIT License."
    rows = [
        ("a/LICENSE", notice),
        ("a/b/c/x.py", "print(1)"),
        ("a/b/own.py", f"{'some code here ' * 9}\nLicensed under the Apache License,\nVersion 2.0 (the license).\nmore"),
        ("a/b/d/COPYING", "Licensed under CC BY-NC 4.0."),
        ("a/b/d/e/y.py", None),
        ("ab/z.py", ""),
        ("top.py", "a licence to write about permission and other things entirely"),
        (None, notice),
    ]
    files = spark.createDataFrame([(*x, "old") for x in rows], "path string, text string, license string")
    got = {x["path"]: (x["license"], x["license_path"]) for x in licenses.scan_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "a/LICENSE"),
        "a/b/c/x.py": ("MIT", "a/LICENSE"),
        "a/b/own.py": ("Apache-2.0", "a/b/own.py"),
        "a/b/d/COPYING": ("CC-BY-NC-4.0", "a/b/d/COPYING"),
        "a/b/d/e/y.py": ("CC-BY-NC-4.0", "a/b/d/COPYING"),
        "ab/z.py": (None, None),
        "top.py": (None, None),
        None: (None, None),
    }
    assert licenses.scan_licenses(files.where("false")).count() == 0


def test_whole_licence_texts_cover_their_folders(spark):
    texts = dict(licenses.license_texts())
    rows = [(f"{name}/LICENSE", f"Copyright (c) 2020 Some Author\n\n{text}") for name, text in texts.items()]
    rows += [(f"{name}/src/x.py", "print(1)") for name in texts]
    rows += [("MIT/own.txt", "A story.\nAll rights reserved.\nThe end of it.")]
    files = spark.createDataFrame(rows, "path string, text string")
    got = {x["path"]: x["license"] for x in licenses.scan_licenses(files).collect()}
    assert got.pop("MIT/own.txt") == licenses.RESERVED
    assert got == {path: path.split("/")[0] for path in got}
