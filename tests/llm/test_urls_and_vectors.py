"""URL rules and near vectors, against plain versions of what they compute."""

import numpy as np
import pytest

from riskloom.llm import near_vectors, url_rules
from riskloom.llm.components import components


def test_longest_site_rule_wins(spark):
    rules = [url_rules.site_rule("allow", "org/"), url_rules.site_rule("block", "example.org/en/1"), url_rules.word_rule("block", "free bets"), url_rules.Rule("digits", "block", 0, [], "/[0-9]{9}")]
    urls = {
        "http://WWW.Example.org/en/12?x": ("example", "example.org/en/1", "block"), "https://example.org/en/2": ("", "org/", "allow"),
        "http://notexample.org/en/1": ("", "org/", "allow"), "http://free-bets.example.net/": ("", "free bets", "block"), "http://freebets.example.net/": ("", None, "allow"),
        "http://a.net/123456789": ("", "digits", "block"), "http://example.org": ("", None, "allow"), "no address": ("", None, "allow"), "": ("", None, "allow"), None: ("", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*urls, *urls])], "page_id long, url string, host string")
    got = url_rules.judge_urls(pages, rules).orderBy("page_id").collect()
    assert [(r.rule, r.verdict) for r in got] == [x[1:] for x in [*urls.values(), *urls.values()]]
    assert (got[0].host, got[0].path) == ("www.example.org", "/en/12")


def test_categories_block_other_spellings_and_spare_harmless_words(spark):
    blocked = ["freebets.example.net", "casinos.example.com", "onlinecasino.example.org", "www.buy-cheap-meds.example.com", "discountpharmacies.example.net", "livesexcams.example.com", "example.com/ads/1.gif", "cdn.example.com/adclick.php", "payday-loans.example.org", "seo-link-farm.example.net", "example.org/Poker/rules"]
    allowed = ["specialist.example.org", "alphabet.example.com", "essex.example.org/sussex", "downloads.example.org/uploads", "torrential-rain.example.net", "roads.example.org/adsorption", "example.org/en/12", "linked-data.example.com/farms", "live-chat.example.org/time-slots"]
    pages = spark.createDataFrame([(i, f"https://{u}") for i, u in enumerate(blocked + allowed)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, url_rules.category_rules()).collect()}
    assert [u for i, u in enumerate(blocked + allowed) if got[i] == "block"] == blocked


@pytest.mark.parametrize("block", [1000, 5])
def test_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)  # small blocks cut the buckets into slices
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 48))
    vectors = np.concatenate([b + random.normal(size=(8, 48)) * 0.15 for b in base] + [base[:1]] * 3)
    odd = [None, [], [0.0] * 48, [float("nan")] * 48, [None] * 48]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = {r.vec_id: r for r in got}
    assert len(got) == len(rows) and all(found[i].n_links <= n for i, n in enumerate(links))
    assert sum(r.n_links for r in got) >= 0.9 * links.sum() > 0
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))
    assert near_vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_equal_vectors_count_as_often_as_they_occur(spark):
    """Thousands of copies are not compared with each other, but each is linked with all others and with near ones."""
    random = np.random.default_rng(4)
    base = random.normal(size=48)
    near = [base + random.normal(size=48) * 0.01 for _ in range(3)]
    rows = [(10 + i, base.tolist()) for i in range(5000)] + [(i, v.tolist()) for i, v in enumerate(near)] + [(5, (-base).tolist()), (6, [0.0] * 48), (7, [0.0] * 48), (10, base.tolist()), (None, base.tolist())]
    got = near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)).collect()
    assert len(got) == len(rows)
    linked = [r for r in got if r.vec_id is not None and (r.vec_id >= 10 or r.vec_id < 3)]
    assert {(r.n_links, r.component_id) for r in linked} == {(5002, 0)}
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in got if r.vec_id in (5, 6, 7)} == {(i, 0, i, True) for i in (5, 6, 7)}


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(41), 0), 90: 90, 95: 90, 100: 90}


def test_components_over_many_tasks(spark):
    """Links of one component that lie in different tasks are still joined, with repeated and turned links among them."""
    rng = np.random.default_rng(3)
    links = [(int(a), int(b)) for a, b in rng.integers(0, 400, (260, 2))]
    links += [(b, a) for a, b in links[:50]] + [(1000 + i, 1001 + i) for i in range(60)] + [(None, 5), (7, None), (2000, 2000)]
    root = {}
    find = lambda x: x if root.setdefault(x, x) == x else find(root[x])
    for a, b in links:
        if a is not None and b is not None and a != b:
            low, high = sorted([find(a), find(b)])
            root[high] = low
    table = spark.createDataFrame(links, "a long, b long").repartition(16)
    spark.conf.set("spark.sql.files.openCostInBytes", "128m")  # a task for each written file
    try:
        got = [(r.node, r.component) for r in components(table).collect()]
    finally:
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got) == sorted((x, find(x)) for x in root)
