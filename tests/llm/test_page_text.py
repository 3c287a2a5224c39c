"""Main texts of small pages, with and without a marked article."""

import pytest

from flowmetrics.llm import page_text as pt

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{margin:0}}</style><script>var t="</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy</div>
<article><h1>{0} &amp; more</h1><p><b>One   <i>two</i>\nthree<br>four<p>Five&nbsp;six</p><aside>Side</aside><ul><li>x<li>y</ul>
<form>Name <input></form><table><tr><td>a</td><td>b</td></tr></table><section id="comments"><p>Nice!</p></section></article>
<div class="cookie-notice">We use cookies</div><footer>&copy; all</footer>"""


def test_marked_article():
    assert pt.main_text(PAGE.format("é😀")) == "é😀 & more\nOne two three four\nFive six\nx\ny\na b"


@pytest.mark.parametrize("html", [None, "", " ", "<", "<!-- open", "<p", "</p></div>", "<nav>menu</nav>", "<![if x]>", "&#xZZ;<script>x"])
def test_odd_pages_do_not_fail(html):
    assert isinstance(pt.main_text(html), str)


def test_broken_nesting_and_long_pages():
    assert pt.main_text("<article><p>a</div></b><p>b" + "<p>c" * 5_000).count("\n") == 5_001
    assert pt.main_text("<article>" + "<div>" * 3_000 + "deep") == "deep"


def plain(i):
    return (
        f"<body><div id=top>Our daily paper</div><div id=wrap><div id=story><h2>Title {i}</h2><p>{'text %d ' % i * 30}</p>"
        + f"<p>more {i}</p>" * (i % 3)
        + f"</div><div id=other>See {i}</div></div><p>All rights reserved</p></body>"
    )


def test_unmarked_articles_come_from_the_host_template(spark):
    rows = [(i, f"http://Paper.example/{i}", plain(i)) for i in range(12)]
    rows += [(20, "http://other.example/", "<article>Mine</article>"), (21, None, None), (21, None, None), (22, "no url", "<p>A</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = {r["page_id"]: r for r in pt.page_texts(pages).collect()}
    for i in range(12):
        assert got[i]["text"] == "\n".join([f"Title {i}", " ".join([f"text {i}"] * 30)] + [f"more {i}"] * (i % 3))
        assert got[i]["n_chars"] == len(got[i]["text"])
    assert (got[20]["text"], got[21]["text"], got[22]["text"]) == ("Mine", "", "A")
    assert pt.page_texts(pages).count() == len(rows)
    assert pt.page_texts(pages.limit(0)).count() == 0


def test_hosts_that_mark_only_some_articles(spark):
    """Marked or not, an article keeps all its lines, and a page loses those outside."""
    rows = []
    for i in range(12):
        story = f"<h2>Title {i}</h2><p>{'text %d ' % i * 30}</p><p>Read all our stories</p>"
        story = f"<article>{story}</article>" if i % 4 else f"<div class=story>{story}</div>"
        rows.append((i, "http://mixed.example/", f"<body><div id=top>Our daily paper</div>{story}<p>All rights reserved</p>"))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5)
    got = {r["page_id"]: r["text"] for r in pt.page_texts(pages).collect()}
    assert got == {i: f"Title {i}\n" + " ".join([f"text {i}"] * 30) + "\nRead all our stories" for i in range(12)}


@pytest.mark.parametrize("article", ["article", "div"])
@pytest.mark.parametrize(
    "wrapper", ["div class='layout no-sidebar'", "div class='post has-comments'", "section id=social-science", "form action=/", "span class=widget"]
)
def test_names_and_forms_around_whole_articles(spark, wrapper, article):
    def page(i):
        story = f"<{article} id=story-{i}><h1>Title {i}</h1><p>{'text %d ' % i * 30}</p></{article}>"
        return f"<body><{wrapper}>{story}<div class=sidebar>See {i}</div></{wrapper.split()[0]}><form>Search {i}</form></body>"

    pages = spark.createDataFrame([(i, "http://wrapped.example/", page(i)) for i in range(6)], "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in pt.page_texts(pages.coalesce(2)).collect()}
    assert got == {i: f"Title {i}\n" + " ".join([f"text {i}"] * 30) for i in range(6)}


def test_template_of_differing_pages():
    a, b = (pt.Template.of([("body/p", "same"), ("body/div", x), *rest]) for x, rest in (("1", []), ("2", [("body/h2", "only")])))
    whole = a.aligned(b)
    assert [(p.path, p.text, p.optional) for p in whole.parts] == [
        ("body/p", "same", False),
        ("body/div", None, False),
        ("body/h2", "only", True),
    ]


def texts_of(spark, pages):
    rows = [(i, "http://host.example/", html) for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    return [r["text"] for r in pt.page_texts(table).orderBy("page_id").collect()]


@pytest.mark.parametrize("element", ["article", "div class=story"])
def test_articles_keep_lines_that_the_host_repeats(spark, element):
    def page(*lines):
        story = "".join(f"<p>{line}</p>" for line in lines)
        return f"<body><div id=top>Our daily paper</div><{element}>{story}</{element.split()[0]}><div id=end>All rights reserved</div></body>"

    recipes = [[f"Soup {i}", "Ingredients", f"{i} carrots and water " * 5] for i in range(6)]
    assert texts_of(spark, [page(*lines) for lines in recipes]) == ["\n".join(lines).strip() for lines in recipes]
    agency = [["Storm over the coast", "Heavy rain fell all night. " * 9 + "It stopped.", f"Updated {i}"] for i in range(4)]
    agency += [[f"Other news {i}", f"Story {i} " * 30 + "ends.", "Updated"] for i in range(2)]
    assert texts_of(spark, [page(*lines) for lines in agency]) == ["\n".join(lines) for lines in agency]


def test_bare_pages_lose_the_fixed_ends_of_the_template(spark):
    def page(i):
        return f"<body><h1>Our daily paper</h1><h2>Title {i}</h2><p>{'text %d ' % i * 30}</p><h3>More</h3><p>rest {i}</p><h4>All rights reserved</h4>"

    story = "Title {0}\n" + " ".join(["text {0}"] * 30) + "\nMore\nrest {0}"
    assert texts_of(spark, [page(i) for i in range(40)] + ["<p>Gone"]) == [story.format(i) for i in range(40)] + ["Gone"]


def test_templates_of_many_tasks_meet_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(pt, "MERGED_TEMPLATES", 2)
    pages = spark.createDataFrame([(i, "http://paper.example/", plain(i)) for i in range(12)], "page_id long, url string, html string")
    assert pt.host_rules(pages.repartition(9)).count() == 1
