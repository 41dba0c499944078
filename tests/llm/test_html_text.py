import itertools
import random

import pytest

from shoplens.llm import html_text

# Made-up pages for the test.
MENU = "<div class='top'><a>Home</a><a>Shop</a></div><p>All prices include tax.</p>"
ARTICLE = (
    "<html><head><title>T</title><script>var a='</p>'</script></head><body><nav>Menu</nav><header>Site</header>"
    "<article><h1>Head&amp;line</h1><p>One\n two<br>three <b>fo</b>ur<p>All prices include tax.</p>"
    "<form>Sign up</form><div class='reader comments'><p>Nice!</p></div></article><aside>Side</aside>"
    "<div class='cookie-notice'>We use<div>cookies</div></div><footer>&copy; me</footer>"
)


def test_common_lines_are_a_longest_common_subsequence():
    draw = random.Random(1)

    def longest(a, b):
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        return best[-1][-1]

    for _ in range(500):
        a, b = ([draw.choice("abcd") for _ in range(draw.randrange(10))] for _ in range(2))
        found = html_text.common_lines(a, b)
        rest = iter(b)
        assert len(found) == longest(a, b) and all(a[i] in rest for i in sorted(found))


def pages(spark, rows):
    return spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id long, url string, html string, host string, text string")


def test_texts(spark):
    rows = [
        (1, "http://a.example/1", MENU + "<p>First story.</p>"),
        (2, "http://a.example/2?q", MENU + "<p>Second story.</p><p>Its end.</p>"),
        (3, "http://b.example/1", ARTICLE),
        (4, "http://b.example/2", ARTICLE),
        (5, "http://c.example/", MENU),
        (6, None, None),
        (7, "http://d.example/", ""),
        (8, "http://d.example/x", "<p>" + "word " * 50_000),
        (8, "http://d.example/x", "<nav>open <main><p>kept</main>"),
    ]
    found = sorted((r.page_id, r.text, r.n_chars) for r in html_text.extract_text(pages(spark, rows).coalesce(1)).collect())
    article = "Head&line\n\nOne two three four\n\nAll prices include tax."
    texts = [
        "First story.", "Second story.\n\nIts end.", article, article, "HomeShop\n\nAll prices include tax.", "", "", "kept",
        ("word " * 50_000).strip(),
    ]
    assert found == [(i, t, len(t)) for i, t in zip([1, 2, 3, 4, 5, 6, 7, 8, 8], texts, strict=True)]
    assert html_text.extract_text(pages(spark, [])).count() == 0


def test_copies_are_not_compared(spark):
    # Made-up stories for the test.
    one, two = ("".join(f"<p>{name} story, part {k}, is told here.</p>" for k in range(5)) for name in ("First", "Second"))
    rows = [
        (1, "http://a.example/1", MENU + one),
        (2, "http://a.example/1?utm_source=x", MENU + one + "<p>Seen 7 times.</p>"),
        (3, "http://a.example/1?print=1", one),
        (4, "http://a.example/1#top", MENU + one),
        (5, "http://a.example/2", MENU + two),
        (6, "http://a.example/3", MENU + two),
        (7, "http://b.example/", MENU + one),
        (8, "http://b.example/?ref=a", MENU + one),
        (9, "http://c.example/?id=1", MENU + one),
        (10, "http://c.example/?id=2", MENU + two),
    ]
    found = {r.page_id: r.text for r in html_text.extract_text(pages(spark, rows).coalesce(1)).collect()}
    menu, first, second = (html_text.main_text(html_text.page_blocks(h), []) for h in (MENU, one, two))
    whole = menu + "\n\n" + first
    texts = [first, first + "\n\nSeen 7 times.", first, first, second, second, whole, whole, first, second]
    assert found == dict(enumerate(texts, 1))


def test_texts_do_not_depend_on_partitions(spark):
    # Made-up pages for the test: two menus, and stories that only one page tells.
    rows = [
        (i, f"http://{'ab'[i % 3 == 0]}.example/{i % 7}/{i}", MENU + f"<p>Story {i} is told by page {i} alone.</p><p>Its end is {i * i}.</p>")
        for i in range(60)
    ]
    expected = {i: f"Story {i} is told by page {i} alone.\n\nIts end is {i * i}." for i in range(60)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, group_pages in itertools.product((2, 30), (8, 512)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found = html_text.extract_text(pages(spark, rows).repartition(partitions), group_pages)
            assert {r.page_id: r.text for r in found.collect()} == expected
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize(
    "html, text",
    [
        ("<div class='layout no-sidebar'><article><p>Story.</article></div>", "Story."),
        ("<div class='layout no-sidebar'><p>Story.</div>", "Story."),
        ("<div class='page-widget'><article><p>Story.</article></div><div class='ad'>Buy</div>", "Story."),
        ("<body><p>Hi<form><div><main><p>Story.</main></div></form>", "Story."),
        ("<body><form id='page'><div><p>Story.</div></form>", "Story."),
        ("<body><form class='search'>Find</form><p>Story.", "Story."),
        ("<p class='ad'>Buy<p>Story.<div>End.</div>", "Story.\n\nEnd."),
        ("<div><p class='ad'>Buy <b>now</b></div>Story.", "Story."),
        ("<ul><li class='share'>Send<ul><li>Mail<li>Post</li></ul>it<li>Story.</ul>End.", "Story.\n\nEnd."),
        ("<ul><li class='share'>Send</ul><p>Story.", "Story."),
        ("<article><p>Story.<p class='ad'>Buy</article><p>Other", "Story."),
        ("<article><p>Story.<div class='comments'><article>Nice</article></div></article>", "Story."),
        ("<article><p>Story.</article><aside><article>Teaser</article></aside>", "Story."),
        ("<template><article>Draft</article></template><p>Story.", "Story."),
    ],
)
def test_furniture_ends_where_an_article_or_its_element_does(html, text):
    assert html_text.main_text(html_text.page_blocks(html), []) == text
