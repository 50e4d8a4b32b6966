"""Shards, nearest neighbours and page text on small rows, against brute force."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from tillwise.llm import neighbours, page_text, shards


def test_shards_are_even_and_keep_groups_together(spark):
    links = [i // 3 for i in range(300)] + [1000 + i for i in range(300)] + [7000] * 301  # the last group fits no shard
    docs = spark.createDataFrame(list(enumerate(links)), "id bigint, link bigint")
    found = shards.propagate_shards(docs, 7).toPandas()
    sizes = found.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert len(found) == len(links) and sizes["count"].max() - sizes["count"].min() <= 1
    assert (sizes["max"] == sizes["count"] - 1).all() and (sizes["nunique"] == sizes["count"]).all()
    small = found[found["link"] < 100].groupby("link")["shard"].nunique()
    assert (small == 1).mean() > 0.8
    assert shards.propagate_shards(docs.filter("false"), 7).count() == 0


def test_pairs_stay_together_where_no_document_is_unlinked(spark):
    docs = spark.range(2400).selectExpr("id", "id % 1200 as link")
    found = shards.propagate_shards(docs, 24).toPandas()
    assert set(found.groupby("shard")["slot"].nunique()) == {100}
    assert (found.groupby("link")["shard"].nunique() == 1).mean() > 0.98


def test_groups_up_to_a_whole_shard_are_not_divided(spark):
    links = [0] * 250 + [1] * 100 + [2] * 99 + [3] * 60 + [4] * 40 + [5] * 13 + list(range(10, 448))
    docs = spark.createDataFrame(list(enumerate(links)), "id bigint, link bigint")
    found = shards.propagate_shards(docs, 10).toPandas()
    assert set(found.groupby("shard")["slot"].nunique()) == {100}
    assert found.groupby("link")["shard"].nunique()[:6].tolist() == [3, 1, 1, 1, 1, 1]
    assert sorted(found[found["link"] == 0].groupby("shard").size()) == [50, 100, 100]
    few = shards.propagate_shards(spark.range(50).selectExpr("id", "if(id < 20, id % 10, id) as link"), 24).toPandas()
    assert (few[few["link"] < 10].groupby("link")["shard"].nunique() == 1).all()


def test_links_between_documents_cut_no_more_than_the_best_division(spark):
    near = [(a, b) for part in range(3) for a, b in combinations(range(part, 12, 3), 2)]  # 0, 3, 6, 9 and so on
    links = near[:5] + near[6:] + [(0, 1), (4, 5), (2, 3), (1, 0), (7, 7), (8, 99)]  # repeated, to itself, to no document
    docs = spark.range(12).selectExpr("id", "cast(null as bigint) as link")
    found = shards.propagate_shards(docs, 3, spark.createDataFrame(links, "a bigint, b bigint")).toPandas()
    assert sorted(found.groupby("shard").size()) == [4, 4, 4]

    real = {(min(link), max(link)) for link in links if len(set(link)) == 2 and max(link) < 12}
    cut = lambda shard_of: sum(shard_of[a] != shard_of[b] for a, b in real)
    divisions = (
        {i: 0 if i in one else 1 if i in two else 2 for i in range(12)}
        for one in combinations(range(12), 4) for two in combinations(sorted(set(range(12)) - set(one)), 4)
    )
    assert cut(dict(zip(found["id"], found["shard"]))) == min(map(cut, divisions)) == 3


def test_planted_communities_are_found(spark):
    draw = np.random.default_rng(3)
    links = [(a, b) for a, b in combinations(range(200), 2) if draw.random() < (0.4 if a % 5 == b % 5 else 0.01)]
    docs = spark.range(200).selectExpr("id", "cast(null as bigint) as link")
    found = shards.propagate_shards(docs, 5, spark.createDataFrame(links, "a bigint, b bigint")).toPandas()
    assert set(found.groupby("shard").size()) == {40}
    shard_of = dict(zip(found["id"], found["shard"]))
    planted = sum(a % 5 != b % 5 for a, b in links)
    assert sum(shard_of[a] != shard_of[b] for a, b in links) <= 1.3 * planted


def test_document_shards_of_odd_rows(spark, tmp_path):
    texts = [None, "", "é", "é", "a" * 300_000, "a" * 300_000] + [f"text {i}" for i in range(40)] + ["copy"] * 30
    rows = [(i if i else None, text, "x") for i, text in enumerate(texts)] + [(7, "text 1", "x")] * 3
    spark.createDataFrame(rows, "doc_id bigint, text string, link string").write.parquet(f"{tmp_path}/documents.parquet")
    found = shards.document_shards(spark, str(tmp_path), 4).toPandas()
    assert len(found) == len(rows) and found["doc_id"].isna().sum() == 1 and (found["doc_id"] == 7).sum() == 4
    sizes = found.groupby("shard")["slot"].agg(["count", "nunique", "max"])
    assert sizes["count"].max() - sizes["count"].min() <= 1 and (sizes["nunique"] == sizes["count"]).all()
    assert (sizes["max"] == sizes["count"] - 1).all()
    assert found["size"].sum() == sum(len((text or "").encode()) + 8 for _, text, _ in rows)
    by_text = found.groupby(["text_crc32", "size"])["shard"].nunique()
    assert by_text.max() == 2 and (by_text > 1).sum() == 1  # 30 copies fit into no shard of 20


def test_neighbours_of_odd_vectors(spark):
    draw = np.random.default_rng(1)
    vectors = [row.tolist() for row in draw.normal(size=(60, 8))]
    vectors[1] = vectors[0]
    vectors += [vectors[0]] * 9 + [None, [0.0] * 8, [1.0] * 7 + [None], [float("nan")] * 8, [1.0, 2.0]]
    table = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>, a int")
    found = neighbours.nearest_neighbours(table, table).toPandas()
    usable = np.array(vectors[:69])
    unit = usable / np.linalg.norm(usable, axis=1, keepdims=True)
    for query, rows in found.groupby("query_id"):
        cosines = np.round(unit @ unit[query], 12)
        cosines[query] = -2
        expected = np.lexsort((np.arange(len(unit)), -cosines))[:5]
        assert rows.sort_values("rank")["vec_id"].tolist() == expected.tolist()
        assert np.allclose(rows.sort_values("rank")["score"], cosines[expected])
    assert found["query_id"].nunique() == 69
    assert neighbours.nearest_neighbours(table.filter("false"), table).count() == 0


def test_ties_go_to_the_smallest_ids(spark):
    rows = [(i, [float(x * (i + 1) / 7) for x in (0.3, -0.1, 0.7)]) for i in range(40)]  # scaled copies of one vector
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id in (2, 39)")).toPandas()
    near = {query: rows.sort_values("rank")["vec_id"].tolist() for query, rows in found.groupby("query_id")}
    assert near == {2: [0, 1, 3, 4, 5], 39: [0, 1, 2, 3, 4]}


def test_recall_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 16)
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(60, 12))[draw.integers(0, 60, 4000)] + 0.4 * draw.normal(size=(4000, 12))).round(3)
    table = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = neighbours.nearest_neighbours(table, table.filter("vec_id % 40 = 0")).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        cosines = unit @ unit[query]
        cosines[query] = -2
        hits += len(set(rows["vec_id"]) & set(np.argsort(-cosines)[:5].tolist()))
    assert found["query_id"].nunique() == 100 and hits >= 0.9 * 500


# Made-up pages for the test.
PAGE = (
    "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>Menu</nav><div class='ad'>Buy</div>"
    "<article><h1>A &amp; B</h1><p>One\n  two<br>three<p>Four <b>five</b></p><div class=comments><p>First!</p></div></article>"
    "<footer>&copy; us</footer>"
)


def test_article_text():
    blocks, _ = page_text.page_blocks(PAGE)
    assert [b.text for b in blocks if b.article and not b.aside] == ["A & B", "One two three", "Four five"]


def test_template_of_a_host(spark):
    plain = "<html><body><div><p>Slogan</p><p>Text {0}</p></div></body></html>"
    pages = [(i, f"http://h.example/{i}", plain.format(i)) for i in range(6)]
    pages += [(6, "http://other.example/", plain.format(6)), (7, None, None), (8, "x", ""), (9, "http://h2.example/", PAGE)]
    found = {r["page_id"]: r for r in page_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [found[i]["text"] for i in range(6)] == [f"Text {i}" for i in range(6)]
    assert found[6]["text"] == "Slogan\nText 6"  # one page shows no template
    assert found[7]["text"] == found[8]["text"] == "" and found[9]["n_chars"] == len(found[9]["text"]) == 29


def test_texts_that_a_host_repeats_inside_articles_are_template(spark):
    page = "<html><body><article><h1>Title {0}</h1><p>Text {0}</p><p>Write a reply</p></article></body></html>"
    pages = [(i, f"http://h.example/{i}", page.format(i)) for i in range(12)]
    pages += [(20 + i, "http://copies.example/", page.format(0)) for i in range(6)]  # copies of one page show no template
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert [found[i] for i in range(12)] == [f"Title {i}\nText {i}" for i in range(12)]
    assert {found[20 + i] for i in range(6)} == {"Title 0\nText 0\nWrite a reply"}


def test_names_that_only_contain_a_mark_are_no_marks():
    def text(page):
        return [block.text for block in page_text.main_blocks(page_text.page_blocks(page)[0])]

    article = "<article><h2 id='navigation'>A</h2><section id='related-work'>B</section><div class='x comments'>C</div></article>"
    for wrapper in ("class='site has-sidebar'", "id='page' class='no-comments'", "class='sidebar'", "data-id='ad'"):
        assert text(f"<body><div {wrapper}>{article}</div></body>") == ["A", "B"]
    assert text(f"<body><div class='sidebar'><article>Teaser</article></div>{article}</body>") == ["A", "B"]
    assert text("<body><div class='has-sidebar'>D</div><div class='sidebar'>E</div></body>") == ["D"]


def test_odd_attributes_adverts_and_repeated_headlines(spark):
    def text(body):
        return [block.text for block in page_text.main_blocks(page_text.page_blocks(f"<article>{body}</article>")[0])]

    assert text("<p title=it's>One</p><p title='a > b'>Two</p><p a=\"x'>y\" b>Three</p>") == ["One", "Two", "Three"]
    assert text("<p>Before <span class='ad'>Buy <span>now</span></span>after</p><div class='ad-slot'>Buy</div>") == ["Before after"]
    assert text("<p>A <b class=ads>unclosed</p><p>B <span class='header'>C</span></p>") == ["A", "B C"]
    page = "<article><h1>Weather report</h1><p>Day {0}</p><p>Write a reply</p></article>"
    pages = [(i, "http://h.example/", page.format(i)) for i in range(12)]
    found = page_text.extract_text(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Weather report\nDay {i}" for i in range(12)}
