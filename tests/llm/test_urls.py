import random
import re

from hustings.llm.urls import DEFAULT_RULES, UrlModel, filter_urls


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme/en/", "http://WWW.Example.com/en/x?q#f", "http://a.example.com/en/", "http://x.com", "x://y.net/es/",
            "http://y.net/en/", "http://É.NET?x=/es/", "http://com/", "http://notexample.com/en/a", "a://b://c.net/fr/\n"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'old' as host", "1 as verdict")
    for r in filter_urls(df).collect():
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.url or "")
        host = re.sub("[A-Z]", lambda c: c[0].lower(), m[1]) if m else ""
        path = m[2] if m else ""
        fits = [x for x in DEFAULT_RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.name), default=None)
        assert (r.host, r.path, r.rule) == (host, path, best and best.name)
        assert r.verdict == best.verdict if best else r.verdict in ("allow", "block")
    assert filter_urls(df.limit(0)).count() == 0


def test_model_separates_held_out_urls(spark):
    rng = random.Random(3)

    def url(bad):
        name = "".join(rng.choices("abcdefgh", k=6))
        if bad:
            return f"http://{name}-{name}.info/{rng.randint(10**6, 10**9)}?a={rng.randint(1, 999)}&b=2&c=3"
        return f"http://{name}.org/{'/'.join(rng.choices(['news', 'about', 'sport'], k=2))}"

    rows = [(i, url(i % 3 == 0), i % 3 == 0) for i in range(600)]
    df = spark.createDataFrame(rows, "id long, url string, blocked boolean")
    model = UrlModel(df.where("id < 400"), trees=5)
    judged = model.judge(df.where("id >= 400").drop("blocked")).collect()
    assert sum(r.blocked == (r.id % 3 == 0) for r in judged) >= 0.97 * len(judged)


def test_rates_count_rows_outside_the_sample(spark):
    rows = [(f"http://d{i % 100}.org/{i}", i % 100 < 30) for i in range(1000)] + [("http://often.org/", False)] * 500
    model = UrlModel(spark.createDataFrame(rows, "url string, blocked boolean"), rows=50, trees=2)
    assert model.sample.count() == model.sample.select("url").distinct().count() == 50
    keys = spark.createDataFrame([("org", f"d{i}.org") for i in range(100)], "_suffix string, _domain string")
    for r in model._rated(keys).collect():
        blocked = 10 * (int(r._domain[1:-4]) < 30)
        assert abs(r.domain_rate - (blocked + 10 * 300 / 1500) / 20) < 1e-9
    one_kind = UrlModel(spark.createDataFrame(rows, "url string, blocked boolean"), rows=1, trees=2)
    assert one_kind.judge(keys.selectExpr("_domain as url")).count() == 100


def test_unseen_domains_are_judged_by_their_features(spark):
    """Each URL has a domain of its own and one label in ten is wrong, so domain rates tell nothing."""
    rng = random.Random(8)
    rows = []
    for i in range(3000):
        bad = rng.random() < 0.35
        path = f"{rng.randint(10**6, 10**9)}?a={i}&b=2" if bad else "/".join(rng.choices(["news", "about", "sport"], k=2))
        rows.append((i, f"http://d{i}.org/{path}", bad, bad != (rng.random() < 0.1)))
    df = spark.createDataFrame(rows, "id long, url string, bad boolean, blocked boolean")
    judged = UrlModel(df.where("id < 2000"), trees=5).judge(df.where("id >= 2000").drop("blocked"))
    assert judged.where("bad = blocked").count() >= 0.95 * 1000
