"""URL filter, word runs and prefix trie against plain versions, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from meterline.llm import prefix_trie, url_filter, word_runs

rng = random.Random(11)
WORD = re.compile(r"[^\x20\x09-\x0D]+")

URLS = [
    None, "", "example.com/en/", "http://example.com", "http://example.com/", "http://Example.COM/en/a?x=1",
    "https://www.example.com/en/a#b", "https://m.www.example.com/en/", "http://badexample.com/en/", "x://net/es/1",
    "http://a.net/es", "http://a.net/es/../fr/", "http://shop.a.net/fr/x", "http://a.net?/fr/", "http://a.org/en/",
    "http://user@a.net:80/es/", "http://a.net./%66r/", "ftp://a.net/de/://b.com/", "http:///en/", "http://.com/",
    "http://K.com/", "http://a.com/" + "long/" * 5000]


def judged(url, sites):
    """The rule for an address as it is written, by comparing it with every site."""
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = found.groups() if found else ("", "")
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [site for site in sites for h, _, p in [site.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    return host, path, max(fits, key=len, default=None)


@pytest.mark.parametrize("sites", [url_filter.SITES, {f"{h}.{t}/{p}": v for h in ("a", "b", "example", "x.a")
                                                      for t in ("com", "net") for p, v in (("", "allow"), ("en/", "block"),
                                                                                           ("fr/x/", "allow"))}])
def test_urls_take_the_longest_site_that_covers_them(spark, sites):
    rows = [(url, k, "mine", 1) for k, url in enumerate(URLS + URLS[:6])]
    pages = spark.createDataFrame(rows, "url string, id int, rule string, site int")
    got = url_filter.judge_urls(pages, url_filter.listed_sites(spark, sites)).collect()
    assert len(got) == len(rows)
    for row in got:
        host, path, rule = judged(row.url, sites)
        assert (row.host, row.path, row.rule, row.site) == (host, path, rule, 1)
        assert row.verdict == sites[rule] if rule else row.verdict in ("allow", "block")


def test_odd_spellings_are_judged_by_the_plain_address(spark):
    pages = spark.createDataFrame([(u,) for u in URLS], "url string")
    got = {r.url: r for r in url_filter.judge_urls(pages, url_filter.listed_sites(spark, url_filter.SITES)).collect()}
    for url in ("http://user@a.net:80/es/", "http://a.net./%66r/"):
        assert (got[url].rule, got[url].verdict) == (None, "block")


def test_long_lists_and_empty_tables(spark):
    many = spark.range(40_000).selectExpr("concat('h', id, '.org/') site", "if(id % 2 = 0, 'block', 'allow') verdict")
    pages = spark.createDataFrame([(f"http://www.h{k}.org/x",) for k in range(39_990, 40_010)], "url string")
    got = {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, many).collect()}
    assert got == {f"http://www.h{k}.org/x": (f"h{k}.org/", "allow" if k % 2 else "block") if k < 40_000
                   else (None, "allow") for k in range(39_990, 40_010)}
    assert url_filter.judge_urls(pages.limit(0), many).count() == 0
    assert {r.verdict for r in url_filter.judge_urls(pages, many.limit(0)).collect()} == {"allow"}
    both = spark.createDataFrame([("h39990.org", "block"), ("h39990.org/", "allow"), (None, "block")], "site string, verdict string")
    assert url_filter.judge_urls(pages, both).where("verdict = 'block'").count() == 1


def plain_runs(words, least=6, periods=4):
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, periods * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return sorted(((s, e - s, p) for (s, e), p in found.items()), key=lambda run: (run[0], run[2]))


def made_up_loops():
    texts = [None, "", " \n", "a", "a " * 5000, "a b " * 3000, "\x1ca\x1ca \x1ca\x1ca " * 5, "x\ty\r\nx y\vx y\fx y"]
    for _ in range(250):
        words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.randint(0, 70))]
        start, period = rng.randint(0, 40), rng.randint(1, 7)
        for k in range(start + period, len(words)):
            words[k] = words[k - period]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    return texts


def test_runs_equal_a_comparison_of_all_periods(spark):
    texts = made_up_loops()
    docs = spark.createDataFrame([(t, k % 50, "mine") for k, t in enumerate(texts)], "text string, doc_id int, runs string")
    got = word_runs.collapse_runs(docs.repartition(3).withColumn("given", docs.text)).collect()
    assert len(got) == len(texts)
    for row in got:
        words = [w for w in WORD.findall(row.given or "")]
        # Long loops are checked by their known run, others by brute force.
        want = plain_runs(words) if len(words) < 1000 else [(0, len(words), len(set(words)))]
        assert [tuple(run) for run in row.runs] == want
        dropped = {k for start, length, period in want for k in range(start + period, start + length)}
        assert row.text == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert word_runs.collapse_runs(docs.limit(0)).count() == 0


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children[node]
        leaves[node] = sum(leaves[c] for c in below) or 1
        own = (len(members[node]) - 1) * len(WORD.findall(node[-1][1])) if node else 0
        saved[node] = own + sum(saved[c] for c in below)
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), leaves[n],
             saved[n]) for n in members}


def made_up_chats():
    """Chats that share beginnings; one is much deeper than a band and longer than a block of turns."""
    chats = {}
    for conv in range(-5, 60):
        old = chats.get(rng.randint(-5, conv), ())
        fresh = tuple((rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "how are you", "b c"]))
                      for _ in range(rng.randint(1, 12)))
        chats[conv] = old[:rng.randint(0, 30)] + fresh
    chats[70] = chats[3] + tuple(("user", f"turn {k}") for k in range(1500))
    chats[71] = chats[70][:1300] + (("user", "bye now"),)
    return chats


def test_trie_equals_one_made_of_whole_sequences(spark):
    chats = made_up_chats()
    rows = [(conv, None if k == 0 else 3 * k, role or None, text or None, 0)
            for conv, turns in chats.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 0)], "conv_id long, turn long, role string, text string, depth int")
    silent = spark.createDataFrame([(99,), (3,), (None,)], "conv_id long")
    trie = prefix_trie.build_trie(turns, silent)
    want = plain_trie(chats | {99: ()})
    got = trie.nodes.drop("node").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    depth_of = {r.node: r.depth for r in trie.nodes.collect()}
    assert {r.conv_id: depth_of[r.node] for r in trie.ends.collect()} == {c: len(t) for c, t in (chats | {99: ()}).items()}
    ids = {(r.node, r.block): r.ids for r in prefix_trie.joined_ids(trie.ends, 4).collect()}
    assert sorted(int(i) for text in ids.values() for i in text.split(",")) == sorted(chats | {99: ()})
    assert all(len(text.split(",")) <= 4 for text in ids.values())


def test_trie_of_nothing_and_of_silence(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.build_trie(none).nodes.count() == 0
    (root,) = prefix_trie.build_trie(none, spark.createDataFrame([(4,), (2,)], "conv_id long")).nodes.collect()
    assert tuple(root)[1:] == (2, 0, None, 2, 0, 1, 0)
