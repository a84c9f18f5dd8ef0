"""Articles, pseudonyms, token counts and licences on small made-up texts, odd rows included."""

from __future__ import annotations

import random
import re
import textwrap

import pytest

from hourcast.llm import licences, piece_counts, pseudonyms, queries, wrappers

PAGE = """<!DOCTYPE html><html><head><title>no</title><script>var a="</p><p>no</p>";</script></head><body>
<nav><ul><li><a href="/">no</a><li>no</ul></nav><!-- <p>no</p> --><div class="cookie notice">no</div>{ad}
<{tag}><h1>Tea &amp;  milk</h1><p>One <b>two</b>
three<br>four<p>Five<form><input value=">">no</form><div class="comments"><p>no</p></div></{tag}><aside>no</aside><footer>&copy; no</footer>"""


@pytest.mark.parametrize("tag", ["article", "main", 'div class="story"'])
def test_articles(spark, tag):
    pages = [(i, f"https://{'a' if i % 3 else 'B'}.example/{i}", PAGE.replace("{tag}", tag).replace("{ad}", '<div class="ad">no</div>' * (i % 2))) for i in range(30)]
    pages = [(i, u, p.replace('</div class="story">', "</div>")) for i, u, p in pages]
    pages += [(90, None, None), (91, "x", ""), (92, "https://a.example/odd", "plain text"), pages[0]]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    found = wrappers.extract_articles(table).collect()
    assert len(found) == len(pages)
    for row in found:
        text = {90: "", 91: "", 92: "plain text"}.get(row.page_id, "Tea & milk\n\nOne two three four\n\nFive")
        assert (row.page_id, row.text, row.n_chars) == (row.page_id, text, len(text))
    assert wrappers.extract_articles(table.where("false")).count() == 0


@pytest.mark.parametrize("tag", ["article", "main", "div"])
@pytest.mark.parametrize("around", ['body class="{}"', 'div class="{}"'])
@pytest.mark.parametrize("name", ["has-sidebar", "no-sidebar", "nav-open", "content-sidebar-wrap"])
def test_names_of_the_layout_hide_no_article(tag, around, name):
    page = f"<{around.format(name)}><nav>no</nav><{tag}><h1>Tea</h1><p>One two</p><p>Three</p><div class='comments'>no</div></{tag}><footer>no</footer></{around[:4].strip()}>"
    assert wrappers.main_text(page, wrappers.article_label(wrappers.form(wrappers.blocks(page)))) == "Tea\n\nOne two\n\nThree"


def test_texts_that_all_pages_of_a_host_share_are_left_out(spark):
    page = "<body><article><h1>Tea {0}</h1><p>Read our offers!</p><p>One {0}</p><div>Call us</div><p>Two {0}</p></article></body>"
    pages = [(i, f"https://a.example/{i}", page.format(i % 9)) for i in range(12)] + [(20, "https://b.example/", page.format(20))]
    found = wrappers.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)).collect()
    texts = {r.page_id: r.text for r in found}
    assert all(texts[i] == f"Tea {i % 9}\n\nOne {i % 9}\n\nTwo {i % 9}" for i in range(12))
    assert texts[20] == "Tea 20\n\nRead our offers!\n\nOne 20\n\nCall us\n\nTwo 20"


def test_articles_keep_what_they_share_with_others(spark):
    """Revised copies, common headings, list items and quotations come out whole; so do sections named like parts of articles."""
    words = [f"Part {k} of the article tells of tea." for k in range(6)]
    inner = "<h2>Summary</h2><ul><li>Flour</ul><blockquote><p>To be or not to be</p></blockquote>"
    pages = [(i, "https://a.example/", f"<article>{''.join(f'<p>{word}</p>' for word in words)}{f'<p>Update {i}</p>' * (i > 0)}</article>") for i in range(4)]
    pages += [(i, "https://b.example/", f"<article><h1>Cake {i}</h1><p>Bake {i}</p>{inner}<p>Eat {i}</p><p>Enjoy {i}</p></article>") for i in range(10, 16)]
    named = "<section class='related-work'><p>Others wrote on tea.</p></section><div class='login-guide'><p>Log in first.</p></div>"
    pages += [(20, "https://c.example/", f"<article><div class='post-header'><h1>Tea</h1></div>{named}<div class='related-posts'><p>no</p></div></article>")]
    pages += [(21, "https://d.example/", "<body><div class='post-header'><h1>Tea</h1></div><div class='text'><p>One</p><p>Two</p></div></body>")]
    found = {r.page_id: r.text.split("\n\n") for r in wrappers.extract_articles(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert found[i] == [*words, *([f"Update {i}"] if i else [])]
    for i in range(10, 16):
        assert found[i] == [f"Cake {i}", f"Bake {i}", "Summary", "Flour", "To be or not to be", f"Eat {i}", f"Enjoy {i}"]
    assert found[20] == ["Tea", "Others wrote on tea.", "Log in first."]
    assert found[21][-2:] == ["One", "Two"]


def test_dates_in_all_written_forms_move_and_quantities_stay():
    """The personal values are made up for the test."""
    for form in ("01/25/1980", "1/5/1980", "January 5, 1980", "5 March 1980", "Feb 29, 1980", "7.5.1980", "25.01.1980"):
        new, n = pseudonyms.replaced(f"born {form}, they say", b"key")
        assert n == 1 and form not in new and pseudonyms._VALUE.search(new)
    for text in ("a population of 1380004385", "a budget of 12345678 euros", "13/25/1980", "May 1980", "room 12"):
        assert pseudonyms.replaced(text, b"key") == (text, 0)
    new, n = pseudonyms.replaced("call 5551234567 or 0171234567, phone number: 5551234567", b"key")
    assert n == 3 and new.split()[1] == new.split()[-1] != "5551234567"
    new, _ = pseudonyms.replaced("+1 (555) 123-4567 and 1-555-123-4567 and (555) 123-4567; +44 (0)20 7946 0958 and 020 7946 0958", b"key")
    assert new.startswith("+1 (") and "+44 (0)" in new
    numbers = ["".join(c for c in part if c.isdigit()) for part in new.replace(";", " and").split(" and ")]
    assert numbers[0] == numbers[1] == "1" + numbers[2] and numbers[3] == "44" + numbers[4]


def test_permutations_are_bijections_with_an_inverse():
    for size in (1, 2, 10, 97, 1000):
        moved = [pseudonyms.permuted(i, size, b"k") for i in range(size)]
        assert sorted(moved) == [*range(size)]
        assert [pseudonyms.permuted(i, size, b"k", back=True) for i in moved] == [*range(size)]


def test_pseudonyms_keep_format_and_links(spark):
    """The personal values are made up for the test."""
    text = "card 4111111111111111 or 4111 1111 1111 1111, call +1 (017) 555-7713, from 10.20.30.40, born 1980-02-29 or 29.02.1980, ann.b7@mail.example.com, 300.1.1.1 1980-02-31"
    docs = spark.createDataFrame([(1, text, 0), (2, text, 0), (3, None, 0), (4, "", 0), (5, "no 12 values", 0)], "doc_id long, text string, n_pseudonyms int")
    rows = {r.doc_id: r for r in pseudonyms.pseudonymise(docs, b"key").collect()}
    new = rows[1].text
    assert new == rows[2].text and rows[3].text is None and rows[4].text == "" and rows[5].text == "no 12 values"
    assert not any(v in new for v in ("4111111111111111", "555-7713", "10.20.30.40", "1980-02-29", "29.02.1980", "ann.b7"))
    card = new.split()[1]
    assert len(card) == 16 and pseudonyms.check_digit(card[:-1]) == int(card[-1])
    assert new[new.index("or ") + 3 :][:19].replace(" ", "") == card
    assert "@mail.example.com, 300.1.1.1 " in new


def test_values_side_by_side_are_told_apart():
    """The personal values are made up for the test."""
    values = ["+1 (826) 555-4081", "190.137.223.204", "4111 1111 1111 1111", "5500005555555559", "1980-02-29", "+49 30 1234567", "020 7946 0958"]
    values += ["DE89 3704 0044 0532 0130 00", "ann@mail.example.com", "+33 1 23 45 67 89", "(826) 555-4081", "123-45-6789"]
    alone = {value: pseudonyms.replaced(value, b"key") for value in values}
    assert all(count == 1 and new != value for value, (new, count) in alone.items())
    for one in values:
        for other in values:
            assert pseudonyms.replaced(f"{one} {other}", b"key") == (f"{alone[one][0]} {alone[other][0]}", 2)
    for text in ("4111 1111 1111 1112", "4111111111111112", "from 1980-1990", "300.1.1.1"):
        assert pseudonyms.replaced(text, b"key") == (text, 0)


def longest_match(word, pieces):
    tokens = 0
    while word:
        size = next((n for n in range(min(6, len(word)), 0, -1) if word[:n] in pieces), 0)
        if not size:
            return 1
        word, tokens = word[size:], tokens + 1
    return tokens


def test_counts_equal_those_of_the_greedy_search(spark):
    draw = random.Random(1)
    pieces = {"".join(draw.choice("abc") for _ in range(draw.randint(1, 5))) for _ in range(60)} | {"▁" + "".join(draw.choice("abc") for _ in range(draw.randint(0, 4))) for _ in range(30)}
    texts = [" ".join("".join(draw.choice("abcab" + "é" * (draw.random() < 0.1)) for _ in range(draw.randint(1, 12))) for _ in range(draw.randint(0, 30))) for _ in range(400)]
    texts += [None, "", " \n", "a" * 50_000]
    texts.append(" ".join("".join("abc"[i // 3**k % 3] for k in range(11)) for i in range(100_000)))  # many distinct words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in piece_counts.count_tokens(docs, sorted(pieces)).collect():
        words = (texts[row.doc_id] or "").split()
        assert (row.n_words, row.n_tokens) == (len(words), sum(longest_match("▁" + w, pieces) for w in words))


def test_licences_match_in_whole_only(spark):
    known = spark.createDataFrame([("A", "Copyright (c) 1999 Ann\nThis Licence is free; use it."), ("B", "Be good."), ("B", "be good")], "licence string, text string")
    texts = ["THIS LICENSE is free:\n\nuse it!\n(c) 2020 Bob", "x\nBe  good", "be good too", None, "", "...", "be good"]
    found = licences.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), known)
    assert sorted((r.doc_id, r.line, r.licence) for r in found.collect()) == [(0, 0, "A"), (1, 2, "B"), (6, 0, "B")]


def test_full_licence_texts_are_known(spark, scratch_dir):
    known = {name: max((t for n, t in licences.known_licences() if n == name), key=len) for name, _ in licences.known_licences()}
    names = ["MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    assert all(len(known[name]) > 600 for name in names)
    rows = [(k, "Copyright (c) 2020 Ann\n\n" + known[name].upper()) for k, name in enumerate(names)]
    rows.append((50, "SPDX-License-Identifier: MIT\nimport this"))
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = {(r.doc_id, r.line, r.licence) for r in queries.licence_matches(spark, scratch_dir).collect()}
    assert {(k, 0, name) for k, name in enumerate(names)} | {(50, 1, "MIT")} <= found


def test_licences_match_however_they_are_set(spark):
    """Every known text in other line widths, capitals, list marks, spellings and copyright lines, and none with a word more."""
    draw, known = random.Random(3), licences.known_licences()
    owners = ["Copyright Ann Smith, 2020", "Copyright The Tea Authors", "(C) Ann Smith 2020", "# Copyright: 1999-2003 Bob", "© Bob", "Portions copyright (c) Ann\nAll rights reserved."]
    rows = []
    for name, text in known:
        parts, width = re.split(r"\n\s*\n", text), draw.randint(40, 100)  # a copyright line stays a line
        new = "\n\n".join(part if re.search(r"(?i)copyright \(c\)", part) else textwrap.fill(" ".join(part.split()), width) for part in parts)
        new = new.replace("icense", "icence").replace("opyright holder", "opyright owner")
        new = new.upper() if draw.random() < 0.3 else new
        rows += [(name, draw.choice(owners) + "\n\n" + new), (None, new + "\n\nTea")]
    clauses = max((t for n, t in known if n == "BSD-3-Clause" and "1. Redis" in t), key=len)
    rows.append(("BSD-3-Clause", clauses.replace("1. ", "(a) ").replace("2. ", "(b) ").replace("3. ", "(c) ")))
    rows += [(None, "a b " * 100_000), (None, "copyright " * 50_000), (None, "(c) " * 100_000)]
    docs = spark.createDataFrame([(k, text, "x") for k, (_, text) in enumerate(rows)], "doc_id long, text string, licence string")
    table = spark.createDataFrame(known, "licence string, text string")
    found = {(r.doc_id, r.licence) for r in licences.find_licences(docs, table).where("line = 0").collect()}
    assert found == {(k, name) for k, (name, _) in enumerate(rows) if name}
    assert licences.find_licences(docs.where("false"), table).count() == 0
