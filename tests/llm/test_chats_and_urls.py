"""Conversation snapshots and URL verdicts on small made-up tables, with odd rows."""

from huegraph.llm import chat_snapshots, url_filter


def test_only_the_longest_conversations_are_rendered(spark):
    # Made-up chat turns: 1 and 2 are snapshots of 3, 4 and 5 are equal, 6 differs in its first role, 7 spans several parts.
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "bye"), ("assistant", None)]
    rows = [(c, t, *turns[t]) for c, n in ((1, 1), (2, 3), (3, 4)) for t in range(n)]
    rows += [(c, t, "user", f"q{t}") for c in (5, 4) for t in range(2)] + [(6, 0, "system", "hi")]
    rows += [(7, t, "user", f"long {t}") for t in range(200)] + [(8, t, "user", f"long {t}") for t in range(130)]
    rows += [(3, 0, "user", "hi"), (9, None, None, None), (None, 0, "user", "lost")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, part string")
    found = chat_snapshots.render_conversations(table).orderBy("conv_id", "part").collect()
    assert [(r.conv_id, r.part, r.n_turns, r.n_copies) for r in found] == [
        (3, 0, 4, 1), (4, 0, 2, 2), (6, 0, 1, 1), *[(7, k, 200, 1) for k in range(4)], (9, 0, 1, 1)]
    assert found[0].text == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                             "<|im_start|>user\nbye<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    whole = "".join(r.text for r in found if r.conv_id == 7)
    assert whole == "".join(f"<|im_start|>user\nlong {t}<|im_end|>\n" for t in range(200))
    assert chat_snapshots.render_conversations(table.limit(0)).count() == 0


RULES = [("allow", "org/"), ("block", "a.org/x/"), ("block", "a.org/x/1")]


def test_longest_fitting_rule_decides(spark):
    urls = {"http://WWW.A.org/x/12?q=1": ("www.a.org", "/x/12", "a.org/x/1", "block"), "https://a.org/x/2#t": ("a.org", "/x/2", "a.org/x/", "block"),
            "ftp://ba.org/x/1": ("ba.org", "/x/1", "org/", "allow"), "http://a.org": ("a.org", "", None, None), "http://a.org?x/": ("a.org", "", None, None),
            "a.org/x/": ("", "", None, None), None: ("", "", None, None), "": ("", "", None, None)}
    pages = spark.createDataFrame([(i, u, "x", "y", "z") for i, u in enumerate(urls)], "page_id long, url string, host string, segment string, judged string")
    found = url_filter.filter_urls(pages, RULES).orderBy("page_id").collect()
    for row, (host, path, rule, verdict) in zip(found, urls.values(), strict=True):
        assert (row.host, row.path, row.rule, row.segment, row.judged) == (host, path, rule, "y", "z")
        assert row.verdict == verdict if verdict else row.verdict in ("allow", "block")
    assert url_filter.filter_urls(pages.limit(0), RULES).count() == 0


def test_trees_judge_urls_they_were_not_fitted_on(spark):
    # Made-up labels: long addresses with many digits and parameters are blocked.
    good = [(f"https://site{i % 9}.net/news/{'abcdefgh'[i % 8]}", 0) for i in range(300)]
    bad = [(f"http://win-{i * 7919}.biz/{i * 104729}/{i}?a={i}&b=2&c=3", 1) for i in range(300)]
    data = url_filter.with_host_and_path(spark.createDataFrame(good + bad, "url string, blocked int"))
    judged = url_filter.UrlClassifier.fit(data.where("pmod(hash(url), 2) = 0")).judge(data.where("pmod(hash(url), 2) = 1")).collect()
    assert sum((r.judged == "block") == r.blocked for r in judged) >= 0.97 * len(judged)


def test_every_suffix_and_segment_has_its_own_share(spark):
    # Made-up labels: 1,500 suffixes with two URLs each, blocked for every other suffix.
    rows = [(f"http://a.s{i}/{k}", i % 2) for i in range(1500) for k in "xy"]
    data = url_filter.with_host_and_path(spark.createDataFrame(rows, "url string, blocked int"))
    fitted = url_filter.UrlClassifier.fit(data, most_rows=100)
    found = {r.suffix: round(r.suffix_blocked, 6) for r in fitted.suffixes.collect()}
    assert found == {f"s{i}": round((2 * (i % 2) + 5) / 12, 6) for i in range(1500)}
    assert fitted.segments.count() == 3000
