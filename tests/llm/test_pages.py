"""Archives and page texts on small made-up pages."""

import hashlib

from pyspark.sql import functions as F

from prospecta.llm import warc, wrappers

PAGE_SCHEMA = "page_id long, url string, html string"


def page(body, extra=""):
    return (
        "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a='</p>';</script></head><body>"
        f"<header><p>Our site</p></header><nav><ul><li><a href='/'>Home</a></li></ul></nav>{extra}"
        f"<article><h1>Head</h1>{body}</article><div class='comments'><p>First!</p></div><footer>&copy; us</footer></body></html>"
    )


def text_of(spark, rows):
    return {r.page_id: r.text for r in wrappers.extract_articles(spark.createDataFrame(rows, PAGE_SCHEMA)).collect()}


def test_article_without_its_surroundings(spark):
    rows = [
        (1, "http://a.example/1", page("<p>One  &amp;\n two <b>three</b></p><p>Four<br>five", "<aside>More</aside>")),
        (2, "http://a.example/2", page("<p>Six</p>", "<div id='cookie-notice'>We use cookies</div><form>Name <input></form>")),
        (3, None, None),
        (4, "not a url", ""),
        (5, "http://b.example/", "plain text &lt;here&gt;"),
    ]
    assert text_of(spark, rows) == {
        1: "Head\n\nOne & two three\n\nFour five", 2: "Head\n\nSix", 3: "", 4: "", 5: "plain text <here>",
    }


def test_text_of_a_single_page_is_not_shared(spark):
    pages = ["<div><h2>Alone</h2></div><div><p>a</p><p>b</p></div>", "<div><p>c</p><p>d</p></div>", "<pre>whole text</pre>"]
    rows = [(i, f"http://c.example/{i}", f"{html}<section>Our site</section>") for i, html in enumerate(pages)]
    assert text_of(spark, rows) == {0: "Alone\n\na\n\nb", 1: "c\n\nd", 2: "whole text"}


def test_shared_text_of_any_length_and_number_of_blocks_is_left_out(spark):
    notice = "All our texts are made up for this test. " * 10
    rows = [
        (i, f"http://d.example/{i}", f"<div><h2>Head {i}</h2><p>Text {i}</p><p>More {i}</p></div><div>{notice}</div><div><p>Us</p><p>Here</p></div>")
        for i in range(3)
    ]
    assert text_of(spark, rows) == {i: f"Head {i}\n\nText {i}\n\nMore {i}" for i in range(3)}


def test_changing_text_chooses_the_article(spark):
    def html(i):
        offer = "<article class='offer'><h2>Buy now</h2><p>Cheap</p></article>"
        return f"{offer}<article class='post'><h1>Head {i}</h1><div>Read by many</div><p>Text {i}</p><p>More {i}</p><p>Same</p></article><div>Day {i}</div>"

    rows = [(i, f"http://e.example/{i}", html(i)) for i in range(3)]
    assert text_of(spark, rows) == {i: f"Head {i}\n\nText {i}\n\nMore {i}\n\nSame" for i in range(3)}


def test_copies_of_an_article_keep_their_text(spark):
    body = "<h2>One</h2><p>a</p><h3>Two</h3><p>b</p><pre>c</pre>"
    rows = [(i, f"http://f.example/{i}", f"<article><h1>Head {i}</h1>{body}</article>") for i in range(2)]
    assert text_of(spark, rows) == {i: f"Head {i}\n\nOne\n\na\n\nTwo\n\nb\n\nc" for i in range(2)}


def test_wrapper_has_optional_and_repeated_parts():
    one = wrappers.layout("<div><p>a</p><p>b</p></div><h2>same</h2>")
    two = wrappers.layout("<div><p>c</p></div><h2>same</h2><pre>more</pre>")
    merged = wrappers.align(one, two)
    assert [part[0] for part in merged] == ["+", wrappers.TEXT, "?"]
    assert wrappers.template_texts(merged) == [["h2", "same"]]


def test_archives_round_trip(spark, scratch_dir):
    shared, small = "<p>" + "same text " * 20 + "\r\n\r\n</p>", "tiny"
    rows = [(7, "http://a/7", shared), (3, "http://a/3", shared), (5, "http://a/5\nx", small), (6, None, small), (8, "http://a/8", None)]
    warc.write_archives(spark.createDataFrame(rows, PAGE_SCHEMA).repartition(2), f"{scratch_dir}/archives")
    index = warc.index_archives(spark, f"{scratch_dir}/archives")
    got = {r.page_id: r for r in warc.read_records(index).collect()}
    assert {i: r.record_type for i, r in got.items()} == {
        "7": "revisit", "3": "response", "5": "response", "6": "response", "8": "response",
    }
    assert got["7"].refers_to == "3" and bytes(got["7"].payload) == b""
    assert bytes(got["3"].payload).decode() == shared
    assert got["7"].digest == got["3"].digest == hashlib.sha256(shared.encode()).hexdigest()
    assert (got["5"].url, got["6"].url, bytes(got["8"].payload)) == ("http://a/5%0Ax", None, b"")
    chosen = warc.read_records(index.where("page_id = '5'")).collect()
    assert [bytes(r.payload) for r in chosen] == [b"tiny"]


def test_records_have_all_mandatory_headers(spark, scratch_dir):
    body = "x" * 200
    rows = [(None, None, "no id"), (1, "http://a.example/1", body), (2, "http://a.example/2", body)]
    folder = f"{scratch_dir}/dated"
    day = F.lit("2024-05-06 07:08:09 UTC").cast("timestamp")
    warc.write_archives(spark.createDataFrame(rows, PAGE_SCHEMA), folder, date=day)
    records = [r.value for r in spark.read.text(folder, wholetext=True).collect()]
    heads = [h for text in records for h in text.split("\r\n\r\n") if h.startswith("WARC/1.1")]
    assert len(heads) == 3
    for head in heads:
        names = {line.partition(":")[0] for line in head.split("\r\n")[1:]}
        assert {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"} <= names
        assert "WARC-Date: 2024-05-06T07:08:09Z" in head
        assert ("WARC-Profile" in names) == ("WARC-Type: revisit" in head)
    read = warc.read_records(warc.index_archives(spark, folder)).select(F.col("page_id").cast("long").alias("page_id"))
    assert {r.page_id for r in read.collect()} == {None, 1, 2}
