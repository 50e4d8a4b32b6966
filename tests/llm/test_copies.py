"""Exact copies and near copies against brute force, with awkward rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tillwise.llm import near_copies
from tillwise.llm.exact_copies import mark_exact_copies, without_exact_copies
from tillwise.llm.near_copies import near_copy_classes, without_near_copies

SCHEMA = "doc_id bigint, text string, id string, component_id string"


def documents(spark, texts):
    """Rows with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, "x", "y") for i, text in enumerate(texts)], SCHEMA)


def test_exact_copies_keep_the_largest_id(spark):
    texts = ["a b", "a b ", None, "", "a b", "A b", "é" * 50_000, "é" * 50_000, "a b"]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in mark_exact_copies(docs).collect()}
    for i, text in enumerate(texts):
        same = [j for j, other in enumerate(texts) if (other or "") == (text or "")]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
    kept = without_exact_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 3, 5, 7, 8]


def test_empty_tables(spark):
    docs = documents(spark, ["a"]).filter("false")
    assert mark_exact_copies(docs).count() == 0
    assert near_copy_classes(docs).count() == 0


def brute_classes(texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + 4]) for i in range(max(len(words) - 3, 1))} if words else set())
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return [(len(one), label[i]) for i, one in enumerate(sets)]


def test_near_copies_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    changed = [" ".join(base[:k] + ["new"] + base[k + 1 :]) for k in (5, 20, 40, 59)]
    chain = [" ".join(base[k : k + 45]) for k in (0, 4, 8, 12, 16)]  # neighbours are similar, ends are not
    texts = [" ".join(base), *changed, *chain, "One two", "one  TWO", "one two three", None, "", " \n", " ".join(base).upper(), "wörter " * 3000]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_classes(documents(spark, texts), shingle_words=4).collect()}
    assert [found[i] for i in range(len(texts))] == brute_classes(texts)


def test_texts_similar_to_one_another_but_not_to_their_centre_are_linked(spark, monkeypatch):
    """Random edits put the texts around the threshold, so links lie between members of a star."""
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 2000)
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(150):
        start = draw.randrange(30)
        words = base[start : start + 90]
        words[draw.randrange(90)] = f"new{draw.randrange(1000)}"
        texts.append(" ".join(words))
    draw.shuffle(texts)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copy_classes(documents(spark, texts), shingle_words=4).collect()}
    assert [found[i] for i in range(len(texts))] == brute_classes(texts)


def test_blocks_find_links_that_stars_miss(spark):
    """The centre 1 is similar to neither 2 nor 3, which are similar to each other."""
    words = [f"w{i}" for i in range(100)]
    texts = [None, " ".join(words), " ".join(words[30:] + ["x"] * 9), " ".join(words[32:] + ["x"] * 9), "a b c d e"]
    docs = documents(spark, texts).select(F.col("doc_id").alias("id"), "text")
    stars = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (4, 4)], "centre bigint, id bigint")
    classes = spark.createDataFrame([], "node bigint, component bigint")
    links = near_copies.links_beside_centres(stars, classes, near_copies.shingle_sets(docs, 4)).collect()
    assert [tuple(row) for row in links] == [(2, 3)]


def test_near_copies_are_dropped_by_shingles_of_five_words(spark):
    """Four scattered changes leave a similarity of 0.815 on four words, but 0.773 on five."""
    words = [f"w{i}" for i in range(160)]
    changed = [f"new{i}" if i in (20, 60, 100, 140) else word for i, word in enumerate(words)]
    docs = documents(spark, [" ".join(words), " ".join(changed), " ".join([*words, "end"])])
    assert sorted(r["doc_id"] for r in without_near_copies(docs).collect()) == [0, 1]
    assert {r["component_id"] for r in near_copy_classes(docs, shingle_words=4).collect()} == {0}


def test_rows_that_repeat_ids_are_dropped_one_by_one(spark):
    """Each text stays once, whatever other rows its id has."""
    words = [f"w{i}" for i in range(60)]
    near = [" ".join(words), " ".join([*words, "end"]), "another text"]
    schema = "doc_id bigint, text string"
    docs = spark.createDataFrame([(5, "A"), (7, "A"), (5, "B"), (9, "C"), (9, "C"), (None, "D"), (None, "D")], schema)
    assert sorted(r["text"] + str(r["doc_id"]) for r in without_exact_copies(docs).collect()) == ["A7", "B5", "C9", "DNone"]
    docs = spark.createDataFrame([(7, near[1]), (5, near[0]), (7, near[2]), (9, "C"), (9, "C")], schema)
    assert sorted((r["doc_id"], r["text"]) for r in without_near_copies(docs).collect()) == [(5, near[0]), (7, near[2]), (9, "C")]
