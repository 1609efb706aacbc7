"""URL filters and article extraction on made-up pages."""

import random

from careflow.llm.html_tree import article_blocks, parse
from careflow.llm.reputation import Rule, host_reputations, judge_urls
from careflow.llm.wrappers import extract_articles, matching, merge

RULES = [Rule("net", "/", "block"), Rule("example.net", "/en/", "allow")]


def test_rules_come_before_reputation(spark):
    pages = [
        (1, "https://A.example.NET/en/x?q=/"), (2, "http://example.net/de/"), (3, "http://notexample.net"), (4, "http://bad.org/1"), (5, "http://good.org/1"),
        (6, None), (7, "no scheme"), (8, "http://new.bad.org?x"), (8, "http://new.bad.org?x"), (9, "http://bad.org.net/"),
    ]
    outcomes = [("http://bad.org/", True)] * 80 + [("http://good.org/", False)] * 80 + [(None, True), ("http://good.org/", None)]
    found = judge_urls(
        spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, host int"), spark.createDataFrame(outcomes, "url string, bad boolean"), RULES
    )
    got = sorted((r.page_id, r.host, r.path, r.rule, r.verdict) for r in found.collect())
    assert got[:5] == [
        (1, "a.example.net", "/en/x", "example.net/en/", "allow"),
        (2, "example.net", "/de/", "net/", "block"),
        (3, "notexample.net", "", None, "allow"),
        (4, "bad.org", "/1", None, "block"),
        (5, "good.org", "/1", None, "allow"),
    ]
    # The unlabelled host leans on its domain.
    assert got[5:] == [(6, "", "", None, "allow"), (7, "", "", None, "allow")] + [(8, "new.bad.org", "", None, "block")] * 2 + [(9, "bad.org.net", "/", "net/", "block")]


def test_domains_under_suffixes_of_two_labels(spark):
    for suffix in ("org", "co.uk", "com.au"):
        outcomes = [(f"http://a.spam.{suffix}/", True)] * 80 + [(f"http://good{k}.{suffix}/", False) for k in range(20) for _ in range(20)]
        pages = [(0, f"http://b.spam.{suffix}/"), (1, f"http://new.{suffix}/")] + [(2 + k, u) for k, (u, _) in enumerate(sorted(set(outcomes)))]
        found = judge_urls(spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(outcomes, "url string, bad boolean"), [])
        verdicts = {r.page_id: r.verdict for r in found.collect()}
        assert (verdicts[0], verdicts[1]) == ("block", "allow"), suffix


def test_no_outcomes_allow_everything(spark):
    none = spark.createDataFrame([], "url string, bad boolean")
    found = judge_urls(spark.createDataFrame([(1, "http://a.b/")], "page_id long, url string"), none, []).first()
    assert (found.verdict, found.bad_at_least) == ("allow", 0.0)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), none, RULES).count() == 0


def text_of(source):
    return [text for text, _ in article_blocks(parse(source)[1])]


def test_articles_without_their_surroundings():
    page = """<!doctype html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body class=has-sidebar>
    <header>Site</header><nav><ul><li>Menu</ul></nav><div class="ad-slot">Buy</div><div id=cookie-notice>We use cookies</div>
    <article class="with-sidebar"><header><h1>Head &amp; line</h1></header><p><b>One<br>two<p>  Three&nbsp;&lt;b&gt;\n four <!-- no --></p>
    <form><input>Mail</form><table><tr><td>a<td>b</table><div class=share>Share</div>loose</article>
    <section id="comments"><article class="comment"><p>First!</p></article></section><aside>More</aside><footer>&copy;</footer></body>"""
    assert text_of(page) == ["Head & line", "One two", "Three <b> four", "a", "b", "loose"]
    assert text_of("<p>no article<p>element") == ["no article", "element"]


def test_marked_elements_that_hold_the_content():
    side = "<div class=sidebar>Menu and more</div><ul class=comments><li class=comment>A comment that is longer than all of the text of the page</ul>"
    body = '<h2 id="related-work">Related work</h2><p id=x>The text of this page.</p>'
    wanted = ["Related work", "The text of this page."]
    for around in ("<div class='content has-sidebar'>{}</div>", "<form action=x>{}</form>", "<form><div class=search-page>{}</div></form>"):
        assert text_of(f"<p>Site</p>{around.format(body + side)}") == ["Site", *wanted]
        assert text_of(around.format(f"<article>{body}</article>{side}") + "<p>Words outside the article. " * 9) == wanted


def test_broken_pages():
    assert text_of("") == [] and text_of("<") == ["<"] and text_of("a < b <p") == ["a < b <p"]
    assert text_of("<div>" * 3000 + "deep" + "</div>" * 5000) == ["deep"]
    assert text_of("<script>never closed <p>x") == [] and text_of('<a title="open>x') == ['<a title="open>x']


def test_templates_of_some_pages_and_of_small_hosts(spark):
    blog = lambda i: f"<div class=post><h1>Post {i}</h1><p>Long text of post number {i}</p><i>From our blog</i></div>"
    shop = lambda i: f"<div class=product><h1>Product {i}</h1><p>Long text of product number {i}</p><i>Buy it here</i></div>"
    rows = [(i, "https://two.kinds/", (blog if i % 2 else shop)(i)) for i in range(24)]
    rows += [(30 + i, "https://small.host/", blog(i)) for i in range(2)]
    rows += [(40 + i, "https://near.copies/", blog(7) + f"<b>{i}</b>") for i in range(2)]
    texts = {r.page_id: r.text for r in extract_articles(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[1] == "Post 1\n\nLong text of post number 1" and texts[2] == "Product 2\n\nLong text of product number 2"
    assert texts[30] == "Post 0\n\nLong text of post number 0"
    # Two pages with nearly the same text are copies, not a template.
    assert texts[40] == "Post 7\n\nLong text of post number 7\n\nFrom our blog\n\n0"


def test_text_of_the_template_goes(spark):
    item = lambda i: "".join(f"<ul><li>point {k} of {i}</ul>" for k in range(i % 3))
    page = lambda i: f"<div class=top>Our site</div><div><h1>Title {i}</h1><p>Read this first<p>Body {i}{item(i)}<p>All rights</div>"
    rows = [(i, f"https://a.b/{i}", page(i), "x") for i in range(12)]
    rows += [(20 + i, "https://few.pages/", page(1), "x") for i in range(15)] + [(50, None, None, "x"), (51, "https://a.b/", "", "x")]
    found = extract_articles(spark, spark.createDataFrame(rows, "page_id long, url string, html string, tree string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    assert texts[0] == "Title 0\n\nBody 0" and texts[2] == "Title 2\n\nBody 2\n\npoint 0 of 2\n\npoint 1 of 2"
    # Copies of one page do not make a template.
    assert texts[20] == "Our site\n\nTitle 1\n\nRead this first\n\nBody 1\n\npoint 0 of 1\n\nAll rights" and texts[50] == texts[51] == ""


def test_near_copied_pages_keep_their_article(spark):
    page = lambda i: f"<div><h1>Heading number {i}</h1><p>{'The same long article stands here. ' * 10}</p></div>"
    rows = [(i, f"https://same.article/{i}", page(i)) for i in range(40)]
    found = extract_articles(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Heading number {r.page_id}\n\n" + ("The same long article stands here. " * 10).strip() for r in found)


def bounds_by_hand(outcomes, hosts):
    """Each host's lower bound of bad pages, by going down from all pages to its suffix, domain and itself."""
    level = {host: (len(own := [bad for h, bad in outcomes if h == host]), sum(own)) for host in hosts}
    pages, bad = (sum(v[k] for v in level.values()) for k in (0, 1))
    above = {host: (pages, bad, 0.5, 1.0) for host in hosts}
    for labels in (1, 2, 9):
        name = lambda host, labels=labels: ".".join(host.split(".")[-labels:])
        members = {}
        for host in hosts:
            n, k = (sum(level[h][i] for h in hosts if name(h) == name(host)) for i in (0, 1))
            up_n, up_k, up_prior, up_weight = above[host]
            members[name(host)] = (n, k, (up_k - k + up_weight * up_prior) / (up_n - n + up_weight))
        known = [m for m in members.values() if m[0]]
        excess = sum(n * (k / n - p) ** 2 / (p * (1 - p)) for n, k, p in known) - len(known)
        rest = sum(n for n, _, _ in known) - len(known)
        weight = 1 / min(max(excess / rest if rest else 0, 0.001), 0.5) - 1
        above = {host: (*members[name(host)], weight) for host in hosts}
    found = {}
    for host, (n, k, prior, weight) in above.items():
        mean = (k + weight * prior) / (n + weight)
        found[host] = max(0.0, mean - 1.645 * (mean * (1 - mean) / (n + weight + 1)) ** 0.5)
    return found


def test_reputation_bounds_by_hand(spark):
    rng = random.Random(6)
    hosts = [f"h{k}.d{k % 7}.{'org' if k % 3 else 'net'}" for k in range(40)]
    outcomes = [(h, rng.random() < (0.9 if k % 7 == 2 else 0.1)) for k, h in enumerate(hosts) if k % 5 for _ in range(rng.choice([1, 4, 60]))]
    found = host_reputations(spark.createDataFrame([(h,) for h in hosts], "host string"), spark.createDataFrame(outcomes, "host string, bad boolean"))
    wanted = bounds_by_hand(outcomes, hosts)
    assert {r.host: round(r.bad_at_least, 9) for r in found.collect()} == {h: round(b, 9) for h, b in wanted.items()}
    assert max(wanted.values()) > 0.5 > min(wanted.values())


def most_shared(a, b):
    """The most nodes that two trees share, by trying every way to match them."""

    def rows(left, right):
        if not left or not right:
            return 0
        return max(rows(left[1:], right), rows(left, right[1:]), most_shared(left[0], right[0]) + rows(left[1:], right[1:]))

    return 0 if a[0] != b[0] else 1 + rows(a[1], b[1])


def test_trees_are_aligned_as_well_as_possible():
    rng = random.Random(7)
    tree = lambda depth: (rng.choice("ab") if depth < 3 else "a", tuple(tree(depth - 1) for _ in range(rng.randint(0, 3))) if depth else ())
    size = lambda node: 1 + sum(map(size, node[1]))
    for _ in range(60):
        one, other = tree(3), tree(3)
        assert matching(one, other) == most_shared(one, other)
        both = merge(one, other)
        # The merged tree holds both, and nothing twice.
        assert (matching(both, one), matching(both, other)) == (size(one), size(other))
        assert size(both) == size(one) + size(other) - matching(one, other)
