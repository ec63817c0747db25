"""Web archives and page texts on small made-up pages."""

from __future__ import annotations

from collections import Counter

import pytest

from pitrating.llm import page_text, warc

PAGES = "page_id bigint, url string, html string, text string"


def odd_pages(spark):
    rows = [
        (1, "http://a.example/1", "<p>one</p>"), (2, "http://a.example/2 x", "<p>one</p>"), (3, None, None), (4, "", ""),
        (5, "http://a.example/5", "é\r\n\r\nWARC/1.1\r\n0\r\n\r\n" * 3000), (6, "http://a.example/6", "x" * 200_000),
        (6, "http://a.example/6", "x" * 200_000), (6, "http://a.example/6b", "y" * 200_000), (None, "u", "<p>one</p>"), (None, "u", "alone"),
    ]
    return spark.createDataFrame([(*row, "clash") for row in rows], PAGES)


def test_archives_give_back_every_payload(spark, scratch_dir):
    pages = odd_pages(spark)
    warc.write_archives(pages, f"{scratch_dir}/warc", segment_bytes=5000)
    found = warc.read_archives(spark, f"{scratch_dir}/warc").collect()
    bodies = [(r.page_id, (r.html or "").encode()) for r in pages.collect()]
    first = {body: min((i for i, b in bodies if b == body and i is not None), default=None) for _, body in bodies}
    expected = Counter()
    for i, body in bodies:
        revisit = first[body] is not None and first[body] != i
        kind = "revisit" if revisit else "response"
        expected[i, None if revisit else body, len(body), warc.payload_digest(body), kind, first[body] if revisit else None] += 1
    got = Counter(
        (r.page_id, None if r.payload is None else bytes(r.payload), r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
        for r in found
    )
    assert got == expected
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_a_missing_segment_is_an_error():
    import pandas as pd

    records = [*warc.page_records(1, "u", b"z" * 9000, None, 4000)]
    parsed = [next(warc.archive_records(r + b"\r\n\r\n")) for r in records]
    rows = pd.DataFrame(
        [
            ("o", int(h["warc-segment-number"]), int(h["warc-segment-total-length"]) if "warc-segment-total-length" in h else None, r, b)
            for r, (h, b) in zip(records, parsed, strict=True)
        ],
        columns=["origin", "segment", "total_length", "head", "block"],
    )
    with pytest.raises(ValueError, match="missing"):
        warc.join_segments(rows.drop(index=1))
    with pytest.raises(ValueError, match="shorter"):
        warc.from_chunks(b"5\r\nabc\r\n0\r\n\r\n")
    assert warc.from_chunks(warc.to_chunks(b"")) == b""


def site(topic: str, n: int) -> str:
    """A made-up page without telling names: only a comparison of pages shows what is template."""
    return (
        f"<html><head><title>t</title></head><body><div class=top><p>Our site</p></div><div class=main><h2>{topic} {n}</h2>"
        f"<p>Text {n} of {topic} &amp; more<br>here.<p>Last  words {n * 7}</div><div class=end><p>All rights kept</p></div></body></html>"
    )


def test_constant_nodes_are_template_and_varying_ones_content(spark):
    rows = [(n, f"https://www.b.example/{n}", site("trees", n), "x") for n in range(9)]
    rows.append((50, "https://lonely.example/", site("stones", 1), "x"))
    texts = {r.page_id: r for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts[4].text == "trees 4\nText 4 of trees & more here.\nLast words 28"
    assert texts[4].n_chars == len(texts[4].text)
    assert texts[50].text.startswith("Our site\nstones 1")


def test_named_parts_and_markup_are_left_out(spark):
    source = (
        "<!DOCTYPE html><html><body class='page ad'><nav><ul><li>Menu</ul></nav><header>Site</header><div class=\"ad\">Buy</div>"
        "<article><header><h1>Title</h1></header><p>A<b> b</b>&nbsp;c &lt;i&gt;<!-- no > --><p>D<script>if (a<b) '</p>'</script>"
        "<ul><li>x<li>y</ul><div id='comments'><p>First!</p></div></article><footer>&copy;</footer>tail < 5"
    )
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000
    rows = [(1, "http://c.example/", source, "x"), (2, None, None, "x"), (3, "::", "", "x"), (4, "u", deep, "x"), (4, "u", deep, "x")]
    rows += [(5, "http://c.example/", "<p title='a>b'>kept</p><p title='open>too</p>", "x"), (None, "http://c.example/", "plain", "x")]
    pages = spark.createDataFrame(rows, PAGES)
    found = Counter((r.page_id, r.text) for r in page_text.extract_text(pages).collect())
    assert found[1, "Title\nA b c <i>\nD\nx\ny\ntail < 5"] == 1
    assert found[2, ""] == found[3, ""] == 1 and found[4, "deep"] == 2
    assert found[5, "kept\ntoo"] == 1 and found[None, "plain"] == 1
    assert page_text.extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<div class='container no-sidebar'><article>Post</article></div>", "Post"),
        ("<div class='post comments-open'>Post</div>", "Post"),
        ("<article><h2 id='related-work'>Related</h2><section id='search-methods'>How</section><section id=search>Find</section></article>", "Related\nHow\nFind"),
        ("<div class=sidebar><form><main>Post</main></form></div><div class=sidebar>Links</div>", "Post"),
        ("<article>Post<ul class='comment-list'><li>First!</ul></article><div class=related_posts>More</div><div id=site-footer>End</div>", "Post"),
        ("<ul><li><a>A</a> |<li><a>B</a> &middot;<li><a>C</a></ul><p>Post<ul><li><a>A</a> is<li><a>B</a><li>C</ul>", "Post\nA is\nB\nC"),
        ("<article><ul><li><a>A</a><li><a>B</a><li><a>C</a></ul></article>", "A\nB\nC"),
        ("<template><article>Pattern</article></template><div role=navigation>Menu</div><p>Post", "Post"),
    ],
)
def test_only_whole_names_mark_parts_and_none_that_hold_the_article(source, text):
    assert "\n".join(page_text.blocks(page_text.parse(source))) == text


def test_a_slot_that_few_pages_fill_is_content_and_copies_do_not_hide_the_template(spark):
    def page(n: int, note: str = "") -> str:
        return f"<div class=top>Our site</div><div class=note>{note}</div><div class=text>Text {n}</div>"

    rows = [(n, f"http://rare.example/{n}", page(n, f"Note {n}" if n % 20 == 7 else ""), "x") for n in range(60)]
    rows += [(100 + n, f"http://copies.example/{n}", page(n // 12), "x") for n in range(60)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(texts[n] == (f"Note {n}\nText {n}" if n % 20 == 7 else f"Text {n}") for n in range(60))
    assert all(texts[100 + n] == f"Text {n // 12}" for n in range(60))


def test_constant_blocks_inside_an_article_are_template_but_words_of_a_sentence_are_not(spark):
    page = "<article><header><h1>Title {0}</h1></header><p>Text {0}, see <a>here</a></p><div class=join>Join our readers</div></article>"
    rows = [(n, f"http://d.example/{n}", page.format(n), "x") for n in range(5)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts == {n: f"Title {n}\nText {n}, see here" for n in range(5)}


def test_constant_labels_stay_with_the_content_they_name(spark):
    page = (
        "<article><h1>Cake {0}</h1><h2>Ingredients</h2><p>Flour {0}</p><table><thead><tr><th>Time</th></tr></thead><tr><td>{0} min</td></tr></table>"
        "<h3>Newsletter</h3> <div>Join our readers</div></article>"
    )
    rows = [(n, f"http://e.example/{n}", page.format(n), "x") for n in range(5)]
    texts = {r.page_id: r.text for r in page_text.extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert texts == {n: f"Cake {n}\nIngredients\nFlour {n}\nTime\n{n} min" for n in range(5)}


def test_template_is_found_behind_any_number_of_siblings_and_levels():
    def page(n: int) -> str:
        many = "".join(f"<p class=c{i}>Text {i * n}</p>" for i in range(1, 600))
        return f"{'<div>' * 300}{many}<div class=end>All rights kept</div>{'</div>' * 300}"

    template = frozenset(page_text.induce([page(n) for n in range(1, 5)]))
    assert page_text.blocks(page_text.parse(page(9)), template) == [f"Text {i * 9}" for i in range(1, 600)]


def test_alignment_keeps_the_most_slots_in_order():
    items = [(4, 1, 0), (0, 2, 1), (1, 2, 2), (3, 5, 3), (2, 1, 4), (5, 1, 5)]
    assert page_text.heaviest_in_order(items) == (10, [5, 3, 2, 1])
    assert page_text.heaviest_in_order([]) == (0, [])
