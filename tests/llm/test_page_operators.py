from reelcat.llm.html_extraction import ConditionalRandomField, extract_main_text, page_blocks
from reelcat.llm.labelled_pages import LABELLED_PAGES
from reelcat.llm.license_scan import NOTICES, find_licenses
from reelcat.llm.url_filter import judge_urls, labelled_urls, train

# Pages, addresses and texts here are made up for the tests
PAGE = """<html><head><title>No</title><script>var x = "</p>";</script></head><body><nav><a href=/>Home</a></nav><div class="ad">Buy now.</div>
<article><h1>A  title</h1><p><b>First &amp; last.<br>Still&nbsp;here.<p>Short.</p></article><!-- <p>no</p> --><footer>&copy; us</footer></body></html>"""


def test_extracts_the_article(spark):
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x"), (1, PAGE, "x")], "page_id long, html string, text string")
    rows = [(r.page_id, r.text) for r in extract_main_text(pages).collect()]
    article = "A title\nFirst & last. Still here.\nShort."
    assert sorted(rows) == [(1, article), (1, article), (2, ""), (3, ""), (4, "")]


def test_held_out_blocks():
    pages, right, n = [page_blocks(p) for p in LABELLED_PAGES], 0, 0
    for i, page in enumerate(pages):
        labels = ConditionalRandomField(pages[:i] + pages[i + 1 :], steps=100).labels(page)
        right += sum(label == main for label, (_, _, main) in zip(labels, page, strict=True))
        n += len(page)
    assert right >= 0.8 * n


def test_finds_every_notice_anywhere(spark, documents_of):
    texts = [f"{'word ' * before}{notice} {'more ' * 20}" for _, notice in NOTICES for before in range(4)]
    found = {r.doc_id: r.licenses for r in find_licenses(documents_of(texts, words=[1] * len(texts))).collect()}
    for i in found:
        assert NOTICES[i // 4][0] in found[i]
    clean = ["licensed under the sea", None, "", "two words", "text " * 30_000, "Released under the old MIT bridge"]
    assert all(r.licenses == [] for r in find_licenses(documents_of(clean)).collect())


def test_tells_licenses_apart_in_full_notices(spark, documents_of):
    gnu = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by\n"
           "# the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
           "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
           "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
           "documentation and/or other materials provided with the distribution.\n{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS")
    names = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
             "from this software without specific prior written permission.\n")
    isc = ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above "
           "copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\"")
    expected = [
        (gnu.format("General", 3), ["GPL-3.0"]), (gnu.format("General", 2), ["GPL-2.0"]), (gnu.format("Lesser General", "2.1"), ["LGPL-2.1"]),
        (gnu.format("Lesser General", 3), ["LGPL-3.0"]), (gnu.format("Affero General", 3), ["AGPL-3.0"]),
        (bsd.format(""), ["BSD-2-Clause"]), (bsd.format(names), ["BSD-3-Clause"]), (isc, ["ISC"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", ["GPL-2.0", "MIT"]),
        ("// SPDX-License-Identifier: Zlib.\nint x;", ["Zlib"]), ("SPDX-License-Identifier: NONE", []),
    ]
    found = {r.doc_id: r.licenses for r in find_licenses(documents_of([text for text, _ in expected])).collect()}
    assert [found[i] for i in range(len(expected))] == [licenses for _, licenses in expected]


def test_url_verdicts(spark):
    expected = {
        "https://shop.example.net/x": ("shop.example.net", "/x", "net/", "block"),
        "https://WWW.Example.net/en/1?q=://a": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "http://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "http://a.example.com/de/#x": ("a.example.com", "/de/", "example.com/de/", "block"),
        "http://net?x": ("net", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "https://best-casino-bets.example.org/en/3": ("best-casino-bets.example.org", "/en/3", None, "block"),
        "https://village-library.example.org/en/3": ("village-library.example.org", "/en/3", None, "allow"),
    }
    urls = list(expected)
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "1 as host", "2 as prediction")
    for r in judge_urls(pages, train(labelled_urls(spark))).collect():
        assert (r.host, r.path, r.rule, r.verdict) == expected[urls[r.page_id]], urls[r.page_id]
