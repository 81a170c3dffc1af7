"""Corpus operators on small rows, against plain statements of what they compute.

All texts, personal data and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfline.llm import decontamination, html_text, personal_data, quality_rules, url_filter
from shelfline.llm.packed_ids import pack, read_id_range, read_packed_documents, unpack, write_packed_ids
from shelfline.llm.sequence_packing import pack_lengths, pack_sequences
from shelfline.llm.tokens import WordwiseEncoder, default_tokenizer
from shelfline.operators.shared_tables import new_folder, stored

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "tu", "re") for b in ("ban", "dor", "fel", "gis") for c in ("", "ta", "no", "s")]


def prose(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def encoder():
    return WordwiseEncoder(default_tokenizer())


@settings(max_examples=150, deadline=None)
@given(st.text(st.characters(exclude_categories=["Cs"]) | st.sampled_from(" \n'.,!éßİΣσ<|>\x01"), max_size=60))
def test_wordwise_ids_equal_those_of_the_whole_text(text):
    encoder = test_wordwise_ids_equal_those_of_the_whole_text.__dict__.setdefault("e", WordwiseEncoder(default_tokenizer()))
    assert np.frombuffer(next(encoder.encode([text])), "<u4").tolist() == encoder.tokenizer.encode(
        text, add_special_tokens=False
    ).ids


@settings(max_examples=60, deadline=None)
@given(st.integers(1, 32), st.integers(0, 300), st.sampled_from([5, 8, 64]))
def test_packed_ids_unpack_from_any_place(bits, n, per_block):
    ids = np.random.default_rng(n).integers(0, 1 << bits, n).astype("<u4")
    packed = pack(ids, bits, per_block)
    for a, b in ((0, n), (n // 3, n // 2), (n, n + 5)):
        assert unpack(packed, a, b).tolist() == ids[a:b].tolist()


def test_packed_documents_come_back_in_order(spark):
    texts = {7: "one two", 3: None, 5: "", 9: prose(3000, 1)}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, start string")
    path = new_folder(spark, "ids")
    write_packed_ids(docs, path, default_tokenizer(), end_id=2)
    rows = read_packed_documents(spark, path).orderBy("doc_id").collect()
    plain, start, everything = Tokenizer.from_file(default_tokenizer()), 0, []
    for r in rows:
        ids = [*plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (r.start, r.n_tokens, crc32(r.ids)) == (start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
        everything += ids
    assert [r.doc_id for r in rows] == [3, 5, 7, 9]
    assert read_id_range(spark, path, 3, start - 4).tolist() == everything[3:-4]
    empty = new_folder(spark, "ids")
    write_packed_ids(docs.limit(0), empty, default_tokenizer(), end_id=2)
    assert read_packed_documents(spark, empty).count() == 0


def test_lengths_fill_bins_without_overlap():
    lengths = np.random.default_rng(3).integers(1, 50, 3000)
    bins, offsets, fill = pack_lengths(lengths, 100)
    for b in range(len(fill)):
        own = np.flatnonzero(bins == b)
        order = own[np.argsort(offsets[own])]
        assert offsets[order].tolist() == np.concatenate([[0], np.cumsum(lengths[order])[:-1]]).tolist()
        assert lengths[own].sum() == fill[b] <= 100
    assert len(fill) <= -(-lengths.sum() // 100) + 2


def test_sequences_hold_every_token_once(spark):
    docs = spark.createDataFrame([(i, prose(i * 7, i)) for i in range(60)] + [(99, None)], "doc_id long, text string")
    rows = pack_sequences(docs, default_tokenizer(), end_id=1, length=64, window_tokens=2000).toPandas()
    plain = Tokenizer.from_file(default_tokenizer())
    for doc, text in docs.collect():
        own = rows[rows.doc_id == doc].sort_values("piece")
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert len(own) == -(-len(ids) // 64)
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum().tolist()[:-1]] and own.length.sum() <= 64
    assert rows.sequence_id.nunique() <= -(-rows.length.sum() // 64) + 2


def test_texts_that_fill_no_sequence_are_closed_over_many_tasks(spark):
    docs = spark.createDataFrame([(i, prose(18, 4)) for i in range(600)], "doc_id long, text string")
    rows = pack_sequences(docs, default_tokenizer(), end_id=1, length=64, window_tokens=3000).toPandas()
    assert rows.length.between(33, 63).all() and len(rows) == rows.sequence_id.nunique() == 600
    by_task = rows.groupby(rows.sequence_id // (1 << 32)).length.sum()
    assert by_task.max() <= 3200 and by_task.sum() == rows.length.sum()


PERSONAL = [
    None, "", "a@b.c_d@e.f, x@y", "1.2.3.4.5.6.7.8 999.1.1.1 001.002.3.4",
    "card 4111 1111 1111 1111 \x01 +1 (555) 123-4567 é😀 a.b@c.de", "9" * 20000, "a" * 20000 + "@", "+" * 50 + "12345678 9",
    "o'x@y.zz " * 500,
]


def plain_spans(text: str) -> list[tuple]:
    def luhn(digits: str) -> bool:
        twice = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
        return sum(x - 9 if x > 9 else x for x in twice) % 10 == 0

    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        found += [("ip", *m.span())] * all(int(x) <= 255 for x in m[0].split("."))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        found += [("card", *m.span())] * (16 <= len(digits) <= 19 and luhn(digits))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        found += [("phone", *m.span())] * (8 <= len(re.sub("[^0-9]", "", m[0])) <= 15)
    return found


def test_personal_data_equals_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(PERSONAL)), "doc_id long, text string")
    for r in personal_data.personal_data_report(personal_data.with_personal_data(docs)).collect():
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(PERSONAL[r.doc_id] or ""))
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert r.spans.startswith(joined)


def test_context_and_checksums_decide_on_other_numbers(spark):
    texts = ["IBAN GB82 WEST 1234 5698 7654 32.", "IBAN GB83 WEST 1234 5698 7654 32.", "call 555-123-4567", "part 555-123-4567"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    cleaned = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert cleaned == ["IBAN <IBAN>.", texts[1], "call <NATIONAL_PHONE>", texts[3]]
    assert personal_data.redact(docs).columns == docs.columns


def test_leaks_are_found_through_replaced_words(spark):
    item = prose(30, 5).split()
    changed = [*item]
    changed[11] = "other"
    texts = [prose(200, 6), f"{prose(50, 7)} {' '.join(changed).upper()}! {prose(50, 8)}", " ".join(item[:9]), None, "", " ".join(item)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (5, 1)]
    blocks = decontamination.contaminated(docs, items, block_windows=7)
    assert sorted(blocks.collect()) == sorted(found.collect())
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).orderBy("doc_id").collect()] == [0, 2, 3, 4]


def test_overlap_counts_the_whole_item(spark):
    words = [f"w{i}" for i in range(200)]
    replaced = [f"other{i}" if i in (50, 120) else w for i, w in enumerate(words)]
    docs = spark.createDataFrame(
        [(1, "intro text " + " ".join(words) + " end"), (2, " ".join(replaced)), (3, " ".join(words[80:])), (4, None)],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([("long", " ".join(words)), ("long", " ".join(words))], "item_id string, text string")
    found = decontamination.contaminated(docs, items)
    assert sorted(map(tuple, found.collect())) == [(1, "long", 200), (2, "long", 196), (3, "long", 120)]


def test_long_texts_full_of_an_item_fit_in_memory(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = spark.createDataFrame([(1, f"{item} " * 10_000), (2, f"{prose(195, 4)} {item}")], "doc_id long, text string")
    found = decontamination.contaminated(docs, spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 7, 20), (2, 7, 20)]


def test_short_items_and_regularly_replaced_words_are_found(spark):
    short, item, long = (" ".join(random.Random(k).sample(WORDS, n)) for k, n in ((1, 5), (2, 18), (3, 40)))
    every = lambda text, n: " ".join("other" if k % n == 1 else w for k, w in enumerate(text.split()))
    held = [(1, short), (2, every(item, 4)), (2, every(item, 5)), (3, every(long, 4)), (3, every(long, 5))]
    docs = [(k, f"Before {text}, after.") for k, (_, text) in enumerate(held)] + [(9, " ".join(short.split()[:4])), (10, prose(300, 9))]
    found = decontamination.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"),
        spark.createDataFrame([(1, short), (2, item), (3, long)], "item_id long, text string"),
    )
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(k, i) for k, (i, _) in enumerate(held)]


def test_repeated_words_equal_a_plain_count():
    words = (prose(40, 1) + " " + prose(12, 2) + " " + prose(40, 1)).encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert quality_rules.repeated_words(words) == len(covered) == 80
    assert quality_rules.count_text(None) == quality_rules.count_text("") == (0,) * 8


def test_cutoffs_reject_bad_texts_and_few_good_ones(spark):
    rows, labels = [], []
    for i in range(1600):
        bad = i % 4 == 0
        text = prose(30, i)
        rows.append((i, text.replace(" ", "*** ") if bad else text, None))
        labels.append((i, 0 if bad else 1))
    rows += [(5000, None, "en"), (5001, "", "xx")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = quality_rules.keep_good_documents(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {i for i, q in labels if q} and kept.columns == docs.columns
    assert quality_rules.at_most(0, 100, 0.01) == pytest.approx(0.99**100)


def test_rules_and_aliases_decide_on_urls(spark):
    page = '<html><head><link rel="canonical" href="{}"></head></html>'
    urls = [
        ("http://A.b.NET/x", None), ("https://example.net/en/1?q", ""), ("http://example.net", None), (None, None), ("no url", ""),
        ("http://mirror.example.com/1", page.format("http://shop.net/1")),
        ("http://mirror.example.com/2", page.format("http://example.net/en/2")),
        ("http://third.example.com/2", page.format("http://mirror.example.com/2#a")),
        ("https://www.mirror.example.com/1/", None),
    ]
    pages = spark.createDataFrame([(i, u, h, "own") for i, (u, h) in enumerate(urls)], "page_id long, url string, html string, rule string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.filter_pages(pages).collect()}
    assert rows[0] == ("a.b.net", "/x", "net/", "block") and rows[1] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert rows[2] == ("example.net", "", None, "allow") and rows[3] == rows[4] == ("", "", None, "allow")
    assert [rows[i][3] for i in (5, 6, 7, 8)] == ["block", "allow", "allow", "block"]


def test_links_lead_on_from_the_folder_of_their_page(spark):
    source = "http://a.example/x/y/p.html?q=1"
    links = {
        "page-2.html": "http://a.example/x/y/page-2.html", "?id=5": "http://a.example/x/y/p.html?id=5",
        "p?x=1&amp;y=2&#38;z=&#xe9;": "http://a.example/x/y/p?x=1&y=2&z=é", "../z": "http://a.example/x/z",
        "/r?a&b": "http://a.example/r?a&b", "//b.example/": "http://b.example/", "./": "http://a.example/x/y/", "mailto:x": None,
    }
    rows = [(source, f'<link rel="canonical" href="{x}">') for x in links] + [("http://a.example", '<link rel=canonical href="b">')]
    found = url_filter.page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert [r.target for r in found] == [*filter(None, links.values()), "http://a.example/b"]


def page(article: str, menu: str) -> str:
    return (
        f"<html><head><title>t</title><script>var a='</p>';</script></head><body><nav>{menu}</nav><header>top</header>"
        f'<article><h1>Title&amp;</h1><p><b>{article}<br><p>More &lt;text&gt;\n here</p><div class="x comments">said</div>'
        "<p>Read our other pages</p></article><footer>end</footer>"
    )


def test_template_text_goes_and_articles_stay(spark):
    rows = [(i, f"http://h.example/{i}", page(f"Story {i} ", f"menu {i}")) for i in range(25)]
    rows += [(100, "http://small.example/", page("Alone", "m")), (101, "http://small.example/2", None), (102, None, "")]
    found = {r.page_id: r.text for r in html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == "Title& Story 3" and found[101] == found[102] == ""
    assert found[100] == "Title& Alone More <text> here Read our other pages"


def test_copies_of_one_page_keep_their_text(spark):
    rows = [(i, f"http://h.example/{i}", page("Same story", "menu")) for i in range(30)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.text for r in found.collect()} == {"Title& Same story More <text> here Read our other pages"}


def test_template_is_found_where_names_and_pages_differ(spark):
    notice = "<p>Subscribe to read on</p>"
    rows = [
        (i, f"http://h.example/{i}", f'<body class="postid-{i}"><article id="post-{i}"><h2 id="story-{i}">Read also</h2>'
         f'<div id="text-{i}"><p>Story {i}</p>{notice if i % 4 else ""}</div></article>')
        for i in range(24)
    ]
    rows += [(100 + i, "http://small.example/", f"<article><p>Story {i}</p>{notice}</article>") for i in range(4)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {
        i: f"Read also Story {i}" if i < 100 else f"Story {i - 100}" for i, *_ in rows
    }


def test_versions_of_a_story_and_headings_keep_their_text(spark):
    def story(i, *paragraphs):
        text = "".join(f"<p>{p}</p>" for p in paragraphs)
        return i, f"http://h.example/{i}", f"<article><h2>Introduction</h2>{text}<h2>Conclusion</h2><p>End {i}</p></article>"

    rows = [story(i, "They met at noon.", f"Corrected {i} times.", "Nobody else came.") for i in range(3)]
    rows += [story(i, f"Story {i}") for i in range(3, 9)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    texts = {r.page_id: r.text for r in found.collect()}
    assert texts[1] == "Introduction They met at noon. Corrected 1 times. Nobody else came. Conclusion End 1"
    assert texts[8] == "Introduction Story 8 Conclusion End 8"


def test_template_of_pages_too_long_for_reference_is_found(spark):
    long = ["word%d " % i * 20_000 for i in range(6)]
    rows = [(i, f"https://long.example/{i}", f"<article><p>{text}</p><div>Read our other stories</div></article>") for i, text in enumerate(long)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    assert {r.page_id: r.text for r in found.collect()} == {i: text.strip() for i, text in enumerate(long)}


def test_no_pages_no_texts(spark):
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def matched_nodes(a, b, x=0, y=0):
    """The most nodes that two trees can share, by trying all pairings of children."""
    if a.tags[x] != b.tags[y]:
        return 0

    def lists(xs, ys):
        if not xs or not ys:
            return 0
        return max(lists(xs[1:], ys), lists(xs, ys[1:]), lists(xs[1:], ys[1:]) + matched_nodes(a, b, xs[0], ys[0]))

    return 1 + (a.keys[x] == b.keys[y] if a.keys[x] else lists(a.below[x], b.below[y]))


def test_tree_matching_equals_brute_force():
    rnd = random.Random(5)

    def tree(depth):
        if depth == 0 or rnd.random() < 0.3:
            return f"<p>{rnd.choice('abc')}</p>"
        tag = rnd.choice(["div", "section"])
        return f"<{tag}>{''.join(tree(depth - 1) for _ in range(rnd.randint(1, 4)))}</{tag}>"

    for _ in range(60):
        a, b = (html_text.Article("<main>" + tree(3) + tree(2) + "</main>") for _ in range(2))
        shared = {}
        found = html_text.same_places(a, b, shared)
        assert shared[0, 0] + 1 == matched_nodes(a, b)
        assert len(set(found)) == len(found)
        assert {a.keys[i] for i in found} <= set(b.keys)


@pytest.mark.parametrize("html, text", [
    ("<div>" * 1500 + "Deep" + "</div>" * 1500, "Deep"), ("story <a " * 40_000, None), ("<p>a</p>" * 20_000, None),
])
def test_odd_pages_take_little_time(html, text):
    start = time.perf_counter()
    found = html_text.main_text(html)
    assert found == text or (text is None and found)
    assert time.perf_counter() - start < 5


@pytest.mark.parametrize("html", [
    '<div class="content has-sidebar"><p>Story</p></div><div class="sidebar">x</div>',
    '<main class="no-sidebar">Story</main>',
    '<article class="post comments">Story</article>',
    '<form><div class="search"><main>Story</main></div></form>',
    '<main><div class="content sidebar"><article>Story</article></div></main>',
    '<article>Story</article><div class="comments"><article>said</article></div>',
])
def test_names_beside_the_article_do_not_drop_it(html):
    assert html_text.main_text(html) == "Story"


@pytest.mark.parametrize("html, text", [
    ('<p>One <svg viewBox="0 0 1 1"/>two</p><p>three</p>', "One two three"),
    ("<p><svg-icon name='x'></svg-icon>One</p><video-player></video-player><p>two</p>", "One two"),
    ("<p>One <svg><title>x</title><text>y</text></svg>two <video>no player</p><p>three</p>", "One two three"),
    ("if a < b then c", "if a < b then c"),
    ("<p>x</p>1 < 2 <a href='", "x 1 < 2"),
])
def test_text_goes_on_after_embedded_elements_and_signs(html, text):
    assert html_text.main_text(html) == text


def test_marks_in_texts_and_capitals_after_an_account_number(spark):
    # All numbers are made up or published examples.
    texts = ["pay 4111\x011111\x011111\x011111", "IBAN GB82 WEST 1234 5698 7654 32 OR ANY", "iban NO93 8601 1117 947 X", "a\x01b@c.de"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = personal_data.personal_data_report(personal_data.with_personal_data(docs)).orderBy("doc_id").collect()
    assert [r.spans for r in found] == ["", "iban:5:32", "iban:5:23", "email:2:8"]


def test_redaction_leaves_columns_of_any_name(spark):
    docs = spark.createDataFrame([(1, "a@b.de", "x", "y", "z")], "doc_id long, text string, _text string, base_spans string, _card string")
    assert [tuple(r) for r in personal_data.redact(docs).collect()] == [(1, "<EMAIL>", "x", "y", "z")]


def test_texts_are_not_shuffled_to_be_compared_with_long_test_items(spark):
    text = F.expr("array_join(transform(sequence(1, 600), k -> concat('word', id, 'x', k * k)), ' ')")
    docs = stored(spark.range(40).select(F.col("id").alias("doc_id"), text.alias("text")), "long-texts")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        found = decontamination.contaminated(docs, docs.withColumnRenamed("doc_id", "item_id"))
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert {(r.doc_id, r.item_id, r.overlap) for r in found.collect()} == {(k, k, 600) for k in range(40)}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"BroadcastHashJoin \[[^]]*doc_id", plan)
