"""Licence scans and derived archive records on small made-up texts and pages."""

import gzip
import hashlib
import re
import textwrap
import time
from pathlib import Path

from custometry.llm import licenses, web_archive
from custometry.llm.licenses import RULES, SENTENCES, scan_licenses
from custometry.llm.web_archive import derive_records, plain_text, write_records


def test_every_rule_is_found_in_prose_and_across_line_breaks(spark):
    rows, expected = [], {}
    for i, (license_, names) in enumerate(RULES):
        quoted = " ".join(SENTENCES[n].replace("...", "the maker nor others") for n in names)
        wrapped = textwrap.fill(quoted, 70)
        rows += [(2 * i, f"Some words before\n{quoted.upper()}\nAnd after.", 0), (2 * i + 1, f"Before.\n\n{wrapped}", 0)]
        expected |= {2 * i: [license_], 2 * i + 1: [license_]}
    odd = [None, "", "the license is not named", "x" * 50_000, SENTENCES["bsd-source"], "Released under the MIT License. " * 3]
    rows += [(100 + i, t, 0) for i, t in enumerate(odd)]
    expected |= {100: [], 101: [], 102: [], 103: [], 104: [], 105: ["MIT"] * 3}
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, matches int")).collect()
    assert {r.doc_id: [m.license for m in r.matches] for r in found} == expected
    assert {r.doc_id: r.n_sentences for r in found}[104] == 1
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0


GNU = ("This {0} is free software; you can redistribute it and/or\n * modify it under the terms of the GNU {1}General Public\n"
       " * License as published by the Free Software Foundation; either\n * version {2} of the License, or (at your option) any later version.")
NOTICES = {
    GNU.format("program", "", 2): ["GPL-2.0-or-later"],
    GNU.format("program", "", 3): ["GPL-3.0-or-later"],
    GNU.format("library", "Lesser ", 2.1): ["LGPL-2.1-or-later"],
    GNU.format("library", "Library ", 2): ["LGPL-2.0-or-later"],
    GNU.format("program", "Affero ", 3): ["AGPL-3.0-or-later"],
    "it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.": ["GPL-2.0-only"],
    "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy": ["MPL-2.0"],
    "are made available under the terms of the Eclipse Public License v1.0 which accompanies": ["EPL-1.0"],
    "are made available under the\n * terms of the Eclipse Public License 2.0 which is available at": ["EPL-2.0"],
    "To the extent possible under law, the maker has waived all copyright and related or neighboring rights to this.": ["CC0-1.0"],
    "Released under CC0 1.0 Universal.": ["CC0-1.0"],
    SENTENCES["unlicense-domain"]: ["Unlicense"],
    "This project is licensed under the MIT License.": ["MIT"],
    "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
    "The makers license this file to you under the Apache License, Version 2.0 (the \"License\"); you may": ["Apache-2.0"],
    "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    "// SPDX-License-Identifier: (MIT OR Apache-2.0)": ["MIT", "Apache-2.0"],
    "License: BSD 3-Clause": ["BSD-3-Clause"],
    "Distributed under GPLv3+": ["GPL-3.0-or-later"],
    "Distributed under the GNU General Public License (GPLv2)": ["GPL-2.0-only"],
    "It is released under the GPL.": ["GPL-1.0-or-later"],
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
    "The courses are provided under MIT supervision, and a driving license is issued under the law.": [],
    "You should have received a copy of the GNU General Public License along with this program.": [],
}


def test_notices_name_their_licence_in_any_sentence(spark):
    rows = list(enumerate(NOTICES))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {dict(rows)[r.doc_id]: [m.license for m in r.matches] for r in found} == NOTICES


def test_long_lists_without_full_stops_take_linear_time(spark):
    listed = "\n".join(f"package {i} license MIT" for i in range(45_000))
    closing = "\n".join([listed, SENTENCES["unlicense-domain"]])
    began = time.monotonic()
    found = scan_licenses(spark.createDataFrame([(1, listed), (2, closing)], "doc_id long, text string")).collect()
    assert time.monotonic() - began < 30
    assert {r.doc_id: [(m.license, m.position) for m in r.matches] for r in found} == {1: [], 2: [("Unlicense", len(listed))]}


def test_every_rule_has_a_telling_word():
    assert all(re.search(licenses._TELLING, " ".join(SENTENCES[n] for n in names)) for _, names in RULES)


def test_plain_text_of_pages():
    page = ("<!DOCTYPE html><title>T &amp; x</title><style>p{}</style><script>var t='</p>';</script><!-- no --><h1>Head</h1>"
            "<p class=\"a>b\">One <b>bo</b>ld &lt;tag&gt;<br>two &eacute;</p>")
    assert plain_text(page) == "T & x\nHead\nOne bold <tag>\ntwo é"
    assert plain_text("a < b <unclosed") == "a < b <unclosed" and plain_text("x<script>never closed") == "x"
    assert len(plain_text("<" * 200_000)) == 200_000
    # Lower-casing makes two characters of each dotted capital I.
    assert plain_text("İ" * 50 + "<script>var a</SCRIPT><p>Readable text after the script</p>") == (
        "İ" * 50 + "\nReadable text after the script")


def test_links_with_and_without_quotes():
    page = ("<a href=/x>1</a><A class=b HREF=/y?a=1&amp;b=2 id=c>2</A><a href='/z'>3</a><a data-href=no href=\"/q r\">4</a>"
            "<a title=\"say href=no\" href=/w>5</a><a title=\"href=no\">6</a><a href=>7</a>")
    assert web_archive._links(page) == ["/x", "/y?a=1&b=2", "/z", "/q r", "/w"]


def test_records_refer_to_their_response(spark, tmp_path):
    page = '<title>Tea\nroom</title><p>Wörds</p><a href="/next?a=1&amp;b=2">go</a>'
    rows = [("<urn:uuid:1>", "http://a.example/", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: x\r\n", page, "sha1:ABC", 1),
            ("<urn:uuid:2>", None, None, None, None, None, 1)]
    responses = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, "
                                            "payload string, payload_digest string, block int")
    records = derive_records(responses)
    found = {(r.refers_to, r.warc_type): r for r in records.collect()}
    assert len(found) == 4
    meta, text = found["<urn:uuid:1>", "metadata"], found["<urn:uuid:1>", "conversion"]
    assert meta.block == (f"derived-text: {text.record_id}\r\nsource-header: HTTP/1.1 200 OK\r\nsource-header: Server: x\r\n"
                          "title: Tea room\r\noutlink: /next?a=1&b=2\r\n")
    assert text.block == "Tea\nroom\nWörds\ngo" and text.payload_digest == meta.payload_digest == "sha1:ABC"
    assert text.block_digest == "sha1:" + hashlib.sha1(text.block.encode()).hexdigest()
    assert found["<urn:uuid:2>", "conversion"].payload_digest == "sha1:" + hashlib.sha1(b"").hexdigest()
    write_records(records, f"{tmp_path}/out")
    written = b"".join(gzip.open(p).read() for p in sorted(Path(f"{tmp_path}/out").glob("*.gz")))
    count = 0
    while written:  # read the records back by their lengths
        head, _, rest = written.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert fields["WARC-Block-Digest"] == "sha1:" + hashlib.sha1(rest[:size]).hexdigest()
        assert rest[size:size + 4] == b"\r\n\r\n"
        written, count = rest[size + 4:], count + 1
    assert count == 4
    assert derive_records(responses.where("false")).count() == 0
