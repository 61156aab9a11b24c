"""Vector and URL operators against brute force on small rows made up for the tests."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import metric_join, url_filter, vector_search
from ledgerlens.llm.components import connected_components
from ledgerlens.session import checkpoint_dir

VECTORS = "vec_id long, embedding array<float>, links string, v string"
ODD = [(9001, None), (9002, []), (9003, [0.0] * 8), (9004, [None] + [1.0] * 7), (9005, [float("nan")] * 8), (9006, [1.0, 2.0])]


def vectors(spark):
    rng = np.random.default_rng(4)
    free, base = rng.normal(size=(300, 8)), rng.normal(size=8)
    rows = [*free, *(base + rng.normal(size=(60, 8)) * 0.05), *[base * 2] * 40]
    data = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    return data, spark.createDataFrame([(i, v, "x", "y") for i, v in data + ODD], VECTORS)


def test_links_equal_brute_force(spark):
    data, df = vectors(spark)
    got = {r.vec_id: r for r in metric_join.link_neighbours(df, cell_rows=50, block_rows=16).collect()}
    units = np.array([v for _, v in data])
    units /= np.linalg.norm(units, axis=1)[:, None]
    near = units @ units.T >= 0.95
    np.fill_diagonal(near, False)
    root = np.arange(len(data))
    while (low := np.minimum(root, np.where(near, root, len(data)).min(1))).tolist() != root.tolist():
        root = low
    for i, _ in data:
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (near[i].sum(), root[i], root[i] == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i, _ in ODD)
    assert metric_join.link_neighbours(df.limit(0)).count() == 0


def test_linking_stores_each_vector_a_bounded_number_of_times(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(2000, 32)))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    stored = lambda: sum(f.stat().st_size for f in Path(checkpoint_dir(spark).removeprefix("file:")).rglob("*.parquet"))
    before = stored()
    assert metric_join.link_neighbours(df, cell_rows=50, block_rows=16).count() == 2000
    assert stored() - before < 6 * 2000 * 32 * 8


def test_search_is_exact_at_factor_one(spark):
    data, df = vectors(spark)
    found = vector_search.nearest_neighbours(df, F.col("vec_id") % 20 == 0, factor=1.0, shard_rows=70, query_rows=5).toPandas()
    rows = np.array([v for _, v in data])
    for query in range(0, len(data), 20):
        far = np.sqrt(((rows - rows[query]) ** 2).sum(1))
        far[query] = np.inf
        want = np.lexsort((np.arange(len(data)), far))[:10]
        got = found[found["query_id"] == query].sort_values("rank")
        assert got["vec_id"].tolist() == want.tolist() and np.allclose(got["score"], far[want], rtol=0, atol=1e-12)
    assert vector_search.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0


def test_smallest_ids_of_many_equal_vectors_are_found(spark):
    rng = np.random.default_rng(9)
    near, far = [1.0] * 8, rng.normal(size=(500, 8)) * 5
    rows = [(i, near) for i in range(2000)] + [(3000 + i, v.tolist()) for i, v in enumerate(far)] + [(5000, [1.1] * 8), (3, near)]
    found = vector_search.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id").isin(5000, 4))
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    assert got == {5000: [*range(10)], 4: [i for i in range(11) if i != 4]}


def test_default_factor_finds_most():
    rows = np.random.default_rng(8).normal(size=(6000, 64))
    rows /= np.linalg.norm(rows, axis=1)[:, None]
    tree, queries = vector_search.VantagePointTree(rows, np.arange(len(rows))), np.arange(0, 6000, 100)
    exact, near = (tree.search(rows[queries], queries, 10, f)[1] for f in (1.0, vector_search.FACTOR))
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, near)]) >= 0.9


@pytest.mark.parametrize("few", [0, 1000])
def test_components_of_chains_and_stars(spark, few):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (None, 3), (205, 100)]
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in connected_components(table, few).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in [100, *range(200, 250)]}
    assert connected_components(table.limit(0), few).count() == 0


def test_url_parts_and_rules(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/ads/", "block")]
    urls = ["http://WWW.Shop.com/en/1?x#y", "https://a.shop.com/en/", "https://shop.com/de/#/en/", "http://com", "http://xshop.com/en/1",
            "ftp://a.net/ads/b://c", "a.com/en/", None, "http://"]
    urls += [f"http://s{i}.net/ads/{i}" for i in range(20)] + ["http://n.org/ads/7", "http://n.org/news/7"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = [tuple(r)[1:5] for r in url_filter.filter_urls(pages, rules).orderBy("page_id").collect()]
    assert got[:9] == [
        ("www.shop.com", "/en/1", "www.shop.com/en/", "allow"), ("a.shop.com", "/en/", "shop.com/en/", "block"),
        ("shop.com", "/de/", "com/", "allow"), ("com", "", None, "allow"), ("xshop.com", "/en/1", "com/", "allow"),
        ("a.net", "/ads/b://c", "net/ads/", "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow")]
    # The policy blocks every /ads/ that it knows, so the word is mined and blocks elsewhere too.
    assert [g[3] for g in got[-2:]] == ["block", "allow"]
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_mined_rules_do_not_stretch_the_policy(spark):
    rules = [("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/fr/", "block")]
    urls = [f"http://s{i}.{end}" for i in range(20) for end in ("shop.com/en/1", "com/fr/1", "net/fr/1")]
    urls += [f"http://s{i}.shop.com/en/casino/1" for i in range(5)] + [f"http://lone.shop.com/en/{i}" for i in range(20)]
    left_open = {"http://a.net/en/1": "allow", "http://a.org/en/1": "allow", "http://a.org/fr/1": "allow", "http://shop.org/de/1": "allow",
                 "http://lone.org/de/1": "allow", "http://a.org/de/casino/1": "block"}
    pages = spark.createDataFrame(list(enumerate([*left_open, *urls])), "page_id long, url string")
    got = url_filter.filter_urls(pages, rules).orderBy("page_id").limit(len(left_open)).collect()
    assert dict(zip(left_open, (r.verdict for r in got))) == left_open


def test_labelled_urls_teach_which_hosts_are_bad(spark):
    # Made-up addresses: reviewers blocked gambling hosts, and nothing in the policy says so.
    labels = [(f"https://win-casino.site{i}.test/page/{i}", "block") for i in range(16)]
    labels += [(f"https://news.site{i}.test/page/{i}", "allow") for i in range(16)] + [(None, "block"), ("https://news.test/", None)]
    pages = spark.createDataFrame([(1, "https://new-casino.other.test/play"), (2, "https://news.other.test/page/7"), (3, None),
                                   (4, "https://casino.museum.org/")], "page_id long, url string")
    rules = [("museum.org", "/", "allow")]
    verdicts = lambda given: {r.page_id: (r.verdict, r.matched) for r in url_filter.filter_urls(pages, rules, labels=given).collect()}
    nothing = ("allow", None)
    assert verdicts(None) == {i: nothing for i in (1, 2, 3, 4)}
    # The policy still decides first.  Its museum has a casino too: 16 of 17 blocked is too few for that word alone.
    assert verdicts(spark.createDataFrame(labels, "url string, verdict string")) == {
        1: ("block", ["casino", "test"]), 2: nothing, 3: nothing, 4: nothing}
