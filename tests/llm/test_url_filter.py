import random
from collections import defaultdict
from math import sqrt

from emberlake.llm.url_filter import judge

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def verdicts(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' host", "1 template")
    found = {r.page_id: r for r in judge(pages, RULES, **options).collect()}
    assert len(found) == len(urls)
    return [(r.host, r.path, r.rule, r.verdict) for _, r in sorted(found.items())]


def test_hosts_paths_and_longest_rule(spark):
    assert verdicts(spark, ["HTTP://Example.COM/en/1?x=/", "https://www.example.com/en/2#a", "x://a.example.com/de", "x://net/es/",
                            "x://b.net/es", "x://notcom/", "no scheme/com/", None, "", "x://a.com", "x://É.com/É?://"]) == [
        ("example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/2", "www.example.com/en/", "allow"),
        ("a.example.com", "/de", "com/", "allow"), ("net", "/es/", "net/es/", "block"), ("b.net", "/es", None, "allow"),
        ("notcom", "/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.com", "", None, "allow"), ("É.com", "/É", "com/", "allow")]


def test_templates_with_blocked_pages_only_are_rejected(spark):
    # A made-up site that files blocked pages under changing names, some of which no rule names.
    rules = {f"shop.org/p/{i}x": "block" for i in range(30)}
    urls = [f"x://shop.org/p/{i}x" for i in range(40)] + ["x://shop.org/about", "x://other.org/p/1x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge(pages, rules).collect()}
    assert [found[i] for i in range(42)] == ["block"] * 40 + ["allow"] * 2


def test_verdicts_do_not_change_with_the_size_of_the_crawl(spark):
    # Made-up sites: two with many language folders, of which two are blocked, and one that files
    # blocked pages under changing names, some of which no rule names.
    rules = {"net/es/": "block", "net/fr/": "block"} | {f"shop.org/p/{i}x": "block" for i in range(30)}
    names = ["es", "fr", "en", *(f"l{i}" for i in range(21))]
    urls = []
    for times in (1, 10):
        urls += [f"x://few{times}.net/{name}/{i}" for name in names[:20] for i in range(times * (6 if name in ("es", "fr") else 4))]
        urls += [f"x://many{times}.net/{name}/{i}" for name in names for i in range(times * 4)]
        urls += [f"x://s{times}.shop.org/p/{i}x" for i in range(40)] * times
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    for r in judge(pages, rules).collect():
        blocked = r.host.endswith("shop.org") or r.path.startswith(("/es/", "/fr/"))
        assert r.verdict == ("block" if blocked else "allow"), (r.host, r.path)


def plain_templates(pages, level=1):
    """Each page's steps below one node, by recursion; ``pages`` maps ids to (segments, label)."""
    steps = {i: () for i in pages}
    going = {i: page for i, page in pages.items() if len(page[0]) > level}
    blocked, labelled = (sum(p[1] in wanted for p in going.values()) for wanted in (("block",), ("block", "allow")))
    if not 0 < blocked < len(going):
        return steps | {i: ("**",) for i in going}
    branches, merged = defaultdict(list), defaultdict(dict)
    for i, (segments, label) in going.items():
        branches[segments[level]].append(label)
    wide = len(going) ** 2 >= 20 * sum(len(labels) ** 2 for labels in branches.values())
    share = (blocked + 1) / (labelled + 2)
    for i, page in going.items():
        labels = [label for label in branches[page[0][level]] if label]
        apart = abs((labels.count("block") + 1) / (len(labels) + 2) - share)
        alike = labels and apart <= 2 * sqrt(share * (1 - share) / (len(labels) + 2))
        merged["*" if wide else "=" if alike else page[0][level]][i] = page
    for step, members in merged.items():
        steps |= {i: (step, *below) for i, below in plain_templates(members, level + 1).items()}
    return steps


def test_same_verdicts_as_a_plain_tree(spark):
    pick = random.Random(3)
    # Made-up sites whose blocked pages differ from others in the second to the sixth segment.
    hosts = [f"s{n}.net" for n in range(6)]
    urls, rules = [], {}
    for n, host in enumerate(hosts):
        above = "/" + "/".join("abcdef"[:n])
        for i in range(30):
            urls += [f"{host}{above}/bad/p{i}x"] + [f"{host}{above}/good/{pick.choice('uvw')}/q{i}x"] * (i % 3)
            urls.append(f"{host}/" + "/".join(pick.choices("abcd", k=pick.randint(0, 7))))
        rules |= {f"{host}{above}/bad/p{i}x": "block" for i in range(22)} | {f"{host}{above}/good/u/": "allow"}
        rules |= {url: pick.choice(["block", "allow"]) for url in pick.sample(urls[-60:], 2)}
    pages = spark.createDataFrame([(i, "x://" + url) for i, url in enumerate(urls)], "page_id long, url string")
    found = {r.page_id: r for r in judge(pages, rules).collect()}
    expected = {}
    for host in hosts:
        mine = {i: url for i, url in enumerate(urls) if url.startswith(host)}
        labels = {i: rules.get(max((r for r in rules if url.startswith(r)), key=len, default=None)) for i, url in mine.items()}
        groups = defaultdict(list)
        for i, steps in plain_templates({i: (url.rstrip("/").split("/"), labels[i]) for i, url in mine.items()}).items():
            groups[steps].append(i)
        for steps, members in groups.items():
            known = [labels[i] for i in members if labels[i]]
            bad = (known.count("block") + 1) / (len(known) + 2) >= 0.9 and ("*" not in steps or 2 * len(known) >= len(members))
            expected |= {i: labels[i] or ("block" if bad else "allow") for i in members}
    assert {i: r.verdict for i, r in found.items()} == expected
    unnamed = {url for i, url in enumerate(urls) if found[i].rule is None and found[i].verdict == "block"}
    assert all(any(url.startswith(host) and "/bad/" in url for url in unnamed) for host in hosts)
    assert not any("/good/" in url for url in unnamed)


def test_empty_tables_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "x://b.net/es/1")] * 3 + [(None, None)] * 2, "page_id long, url string")
    assert judge(pages.limit(0), RULES).collect() == []
    assert sorted(r.verdict for r in judge(pages, RULES).collect()) == ["allow"] * 2 + ["block"] * 3
