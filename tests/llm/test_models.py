"""Language, toxicity and URL models: held-out accuracy and defined answers for awkward rows."""

from __future__ import annotations

from tillwise.llm import language, toxicity, urls

ODD = [(1, None), (2, ""), (3, "12 34 !"), (4, " \n")]


def test_languages_of_held_out_documents(spark, medium_dir):
    found = language.document_languages(spark, medium_dir).toPandas()
    truth = spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang").toPandas()
    tested = found[found["held_out"]].merge(truth, on="doc_id")
    assert len(found) == len(truth) and (tested["lang"] == tested["lang_pred"]).mean() > 0.97


def test_texts_without_letters_have_no_language(spark):
    known = spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("x", None)], "text string, lang string")
    model = language.fit_language_model(known)
    docs = spark.createDataFrame([*ODD, (5, "the dog")], "doc_id bigint, text string")
    found = {r["doc_id"]: (r["lang_pred"], r["score"] > 0) for r in language.identify_languages(docs, model).collect()}
    assert found == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("und", False), 5: ("en", True)}
    assert [r["doc_id"] for r in language.with_language(docs, model).collect()] == [5]
    untrained = language.fit_language_model(known.filter("false"))
    assert {r["lang_pred"] for r in language.identify_languages(docs, untrained).collect()} == {"und"}


def test_codewords_are_far_apart():
    for count in (2, 4, 6, 9, 30):
        code = language.codewords(count)
        distance = min((code[i] != code[j]).sum() for i in range(count) for j in range(i))
        assert distance >= max(1, code.shape[1] // 4)


def test_toxicity_of_held_out_documents(spark, medium_dir):
    found = toxicity.document_toxicity(spark, medium_dir).toPandas()
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet").select("doc_id", "toxic").toPandas()
    tested = found[found["held_out"]].merge(labels, on="doc_id")
    toxic = tested["toxic"] == 1
    assert found["score"].between(0, 1).all() and ((found["score"] >= 0.3) == (found["predicted"] == 1)).all()
    assert tested[~toxic]["predicted"].mean() < 0.03 and tested[toxic]["predicted"].mean() > 0.5


def test_toxicity_without_examples(spark):
    docs = spark.createDataFrame(ODD, "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity_model(docs, labels)
    assert model is None
    assert {r["score"] for r in toxicity.score_toxicity(docs, model).collect()} == {0.0}


def test_url_rules_and_odd_urls(spark):
    rows = [
        ("http://WWW.Example.com/en/1", "www.example.com/en/", "allow"),
        ("http://a.example.com/en/1?x", "example.com/en/", "block"),
        ("http://notexample.com/en/1", "com/", "allow"),
        ("https://a.net/es/", "net/es/", "block"),
        ("https://a.net/esx", None, None),
        ("https://com", None, None),
        ("no scheme", None, None),
        (None, None, None),
    ]
    pages = spark.createDataFrame([(i, url, "n") for i, (url, _, _) in enumerate(rows)], "page_id bigint, url string, n string")
    found = {r["page_id"]: r for r in urls.judge_urls(pages).collect()}
    for i, (_, rule, verdict) in enumerate(rows):
        assert found[i]["rule"] == rule and found[i]["verdict"] in ([verdict] if verdict else ["allow", "block"])
    assert (found[0]["host"], found[0]["path"]) == ("www.example.com", "/en/1")
    assert (found[7]["host"], found[7]["path"]) == ("", "")
    assert urls.judge_urls(pages.filter("false")).count() == 0


def test_trees_judge_unlabelled_urls_by_their_spelling(spark):
    """Made-up URLs: long paths full of digits are blocked, short ones allowed; 400 have no rule."""
    spelled = lambda i: f"a{i}-7{i}3/9{i}1/{i}{i}/x?p={i}&q=8{i}" if i % 2 else "about"
    hosts = {i: f"{'bad' if i % 2 else 'good'}.org" if i < 800 else f"h{i % 7}.org" for i in range(1200)}
    pages = spark.createDataFrame([(i, f"http://{host}/{spelled(i)}") for i, host in hosts.items()], "page_id bigint, url string")
    found = urls.judge_urls(pages, [("block", "bad.org", "/"), ("allow", "good.org", "/")]).filter("rule is null").toPandas()
    assert len(found) == 400
    assert ((found["verdict"] == "block") == (found["page_id"] % 2 == 1)).mean() > 0.95
