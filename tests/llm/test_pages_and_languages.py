"""Main texts of made-up pages, and languages learned from made-up texts."""

import random
import time

from pyspark.sql import functions as F
from wayfare.llm import language
from wayfare.llm.templates import Page, main_text

SCHEMA = "page_id long, url string, html string, text string"


def _texts(spark, pages):
    rows = spark.createDataFrame([(i, u, h, "old") for i, (u, h) in enumerate(pages)], SCHEMA)
    return [r.text for r in main_text(rows).orderBy("page_id").collect()]


def test_article_without_its_surroundings(spark):
    page = """<html><head><title>T</title><style>p{}</style><script>var t="</p>"</script></head><body>
      <nav><ul><li><a>Menu</a></ul></nav><header>Top</header><div class="cookie-notice">Cookies</div>
      <article><h1>Fish &amp; chips</h1><p><b>One <i>two</i>
      three<br>four<p>Five&nbsp;&lt;6<aside>Aside</aside><form>Name</form><div id="comments"><p>First!</p></div></article>
      <footer>&copy;</footer></body>"""
    assert _texts(spark, [("http://a.example/x", page), (None, None), ("x", ""), ("http://a.example/", "<article>cut &am")]) == [
        "Fish & chips\n\nOne two three four\n\nFive <6", "", "", "cut &am"]


def test_marked_elements_around_the_article_are_no_template(spark):
    story, comment = "<article><p>A long story</p><div class='share'>Share</div></article>", "<div class='comments'><article>First!</article></div>"
    pages = [f"<div class='content-sidebar-wrap'>{story}<div class='sidebar'>Beside</div></div>", f"<p>Top</p><div class='no-sidebar'>{story}{comment}</div>",
             f"<main class='no-sidebar'><h1>Title</h1><div class='has-sidebar'>{story}</div></main>", f"<div>A long story</div>{comment}",
             f"{story}{comment}", f"<aside>{story}</aside><p>Text</p>"]
    assert _texts(spark, [(None, page) for page in pages]) == [
        "A long story", "A long story", "Title\n\nA long story", "A long story", "A long story", "Text"]


def test_what_recurs_on_a_host_is_deleted(spark):
    page = "<div><div class='q1'><p>Call us now</p></div><div><p>Story {}</p></div></div>"
    pages = [("https://shop.example/%d" % i, page.format(i)) for i in range(8)] + [("https://other.example/", page.format(9))]
    assert _texts(spark, pages) == [f"Story {i}" for i in range(8)] + ["Call us now\n\nStory 9"]


def test_a_box_on_few_pages_of_a_large_host_is_deleted(spark):
    pages = [("https://a.example/%d" % i, f"<div><div><p>Call us now</p></div><div><p>Story {i}</p></div></div>" if i < 6 else f"<p>Story {i}</p>")
             for i in range(100)]
    assert _texts(spark, pages) == [f"Story {i}" for i in range(100)]


def test_nothing_in_an_article_is_template(spark):
    # Made-up quiz pages, whose answers are the same on all of them.
    page = "<div><p>Call us now</p></div><article><p>Question {}?</p><ul><li>Yes<li>No</ul><div>Think first</div></article>"
    pages = [("https://quiz.example/%d" % i, page.format(i)) for i in range(6)]
    assert _texts(spark, pages) == [f"Question {i}?\n\nYes\n\nNo\n\nThink first" for i in range(6)]


def test_templates_match_counting_every_subtree(spark):
    rnd = random.Random(3)

    def tree(depth):
        if depth == 0 or rnd.random() < 0.3:
            return "p", rnd.choice("abcdefgh") * rnd.randint(1, 2)
        return "div", [tree(depth - 1) for _ in range(rnd.randint(1, 3))]

    def html(node):
        return f"<{node[0]}>{node[1] if node[0] == 'p' else ''.join(map(html, node[1]))}</{node[0]}>"

    def text(node, gone=()):
        return [] if repr(node) in gone else [node[1]] if node[0] == "p" else [t for n in node[1] for t in text(n, gone)]

    def subtrees(node):
        return {repr(node)}.union(*(subtrees(n) for n in node[1] if node[0] == "div"))

    pages = [(f"https://{i % 3}.example/{i}", ("div", [("p", f"story {i // 2}"), tree(3), tree(2)])) for i in range(60)]
    on = {}
    for url, page in pages:
        for subtree in subtrees(page):
            on.setdefault((url[:9], subtree), set()).add(tuple(text(page)))
    want = ["\n\n".join(text(page, {s for (host, s), texts in on.items() if host == url[:9] and len(texts) >= 5})) for url, page in pages]
    assert want != ["\n\n".join(text(page)) for _, page in pages]
    assert _texts(spark, [(url, html(page)) for url, page in pages]) == want


def test_columns_of_any_name_are_kept(spark):
    rows = spark.createDataFrame([(1, "<p>A", "h", "p", "t")], "row long, html string, _host string, _page string, _template string") \
        .selectExpr("*", "'https://a.example/' url")
    assert main_text(rows).first().asDict() == {
        "row": 1, "html": "<p>A", "_host": "h", "_page": "p", "_template": "t", "url": "https://a.example/", "text": "A"}


def test_time_follows_the_size_of_nested_pages():
    def seconds(levels):
        start = time.perf_counter()
        assert len(Page("<div>a" * levels).subtrees) == levels
        return time.perf_counter() - start
    assert min(seconds(8000) for _ in range(3)) < 10 * min(seconds(2000) for _ in range(3))


def test_copies_of_a_page_are_no_template(spark):
    page = "<div><p>A long story</p></div>"
    assert _texts(spark, [("https://a.example/%d" % i, page) for i in range(9)]) == ["A long story"] * 9


def test_languages_from_all_evidence(spark):
    rnd = random.Random(1)
    syllables = {"xx": ["tha", "ing", "er", "on"], "yy": ["eau", "que", "ille", "oux"]}
    def text(lang, n):
        return " ".join("".join(rnd.choice(syllables[lang]) for _ in range(3)) for _ in range(n))
    rows = [(i, text(lang, 30), lang, f"site{i % 3}.{lang}") for i in range(200) for lang in ("xx", "yy")]
    held_out = [(1000 + i, text(("xx", "yy")[i % 2], 5), None, None) for i in range(100)]
    odd = [(2000, None, "xx", "a.xx"), (2001, "12 | 3", "xx", "a.xx"), (2002, "", None, None),
           (2003, "e", "yy", "new.yy"), (2004, text("xx", 30), "yy", "site0.yy")]
    table = spark.createDataFrame(rows + held_out + odd, "id long, text string, language string, host string")
    columns = F.col("text"), F.col("language")
    got = {r.id: r for r in language.with_language(table, language.fit(table, *columns), *columns, F.col("host")).collect()}
    assert all(got[i].language == ("xx", "yy")[i % 2] for i, *_ in held_out) and len(got) == 200 + 100 + 5
    assert [got[i].language for i in range(2000, 2005)] == ["und", "und", "und", "yy", "xx"]
    empty = table.where("false")
    assert language.with_language(empty, language.fit(empty, *columns), *columns, F.col("host")).isEmpty()


def test_declarations_of_one_language_are_one(spark):
    codes = language.language_codes(spark)
    said = ["en", "eng", "English", " en-GB", "Deutsch", "german", "ger-x", "Français", "ceb", "xx", "klingonish", "", None, "12"]
    rows = spark.createDataFrame(list(enumerate(said)), "id long, said string").withColumn("code", language.language_of(F.col("said"), codes))
    assert [r.code for r in rows.orderBy("id").collect()] == [
        "en", "en", "en", "en", "de", "de", "de", "fr", "ceb", "xx", "", "", "", ""]


def test_long_texts_count_the_same_in_parts():
    text = "It was, so they say, a  dark -- and ÉTÉ-like night... 12 " * 40
    for part in (1, 2, 3, 7, 100):
        assert (language.trigram_counts(text, part) == language.trigram_counts(text)).all()
    assert language.trigram_counts("12 | 3").sum() == language.trigram_counts("").sum() == 0 < language.trigram_counts("e").sum()


def test_rare_languages_are_learned(spark):
    rnd = random.Random(2)
    def text(letters):
        return " ".join("".join(rnd.choice(letters) for _ in range(4)) for _ in range(12))
    rows = [(i, text("abcdefgh"), "xx") for i in range(8000)] + [(8000 + i, text("αβγδ"), "yy-YY") for i in range(6)]
    rows += [(9000 + i, "a common text", "xx") for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, text string, language string")
    columns = F.col("text"), F.col("language")
    model = language.fit(table, *columns)
    assert model.languages == ["xx", "yy", "und"]
    found = language.with_language(table.where("id between 7990 and 8005"), model, *columns, F.lit(None).cast("string"))
    assert [r.language for r in found.orderBy("id").collect()] == ["xx"] * 10 + ["yy"] * 6
