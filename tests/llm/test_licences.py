"""Licence texts are found however they are spelled, and nothing else is."""

from __future__ import annotations

import re
import textwrap

from blocklake.llm import licences


def test_finds_respelled_texts(spark):
    known = {r.licence: r.text for r in licences.known_licences(spark).collect() if len(r.text) > 200}
    mit = known["MIT"]
    rows = [
        (1, "The licence of this made-up text follows.\n" + mit),
        (2, "Copyright (c) 2020 Some Body\n\n" + mit.upper().replace("SUBLICENSE", "sub-licence").replace(", ", " ,\n  ")),
        (3, "* " + known["BSD-2-Clause"].replace("COPYRIGHT HOLDER ", "copyright owner ") + "\n© 1999 Nobody, all rights reserved"),
        (4, "Some words.\nlicensed under the apache licence version 2.0\nMore words."),
        (5, "This work is licensed under CC BY-NC 4.0"),
        (6, mit.replace("free of charge", "for a fee")),
        (7, None),
        (8, "\n\n!"),
        (5, "This work is licensed under CC BY-NC 4.0"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.licence) for r in licences.find(docs, licences.known_licences(spark)).collect())
    assert got == sorted(
        [(2, 0, "MIT"), (3, 0, "BSD-2-Clause"), (4, 2, "Apache-2.0")] + 2 * [(5, 0, "CC-BY-NC-4.0"), (5, 1, "CC-BY-NC-4.0")]
    )
    assert licences.find(docs.limit(0), licences.known_licences(spark)).count() == 0


def test_finds_each_common_licence_however_wrapped(spark):
    names = [
        "Apache-2.0", "GPL-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-1.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause",
        "CC0-1.0", "Artistic-1.0-Perl", "GFDL-1.2", "GFDL-1.3", "ISC", "MIT", "Unlicense", "Zlib",
    ]

    def wrapped(text: str) -> str:
        """Other line ends in every paragraph; copyright lines stay whole."""
        parts = re.split(r"(?im)\n\s*\n|\n?(^\W*(?:copyright (?:\(c\)|\[)|all rights reserved).*$)\n?", text)
        return "\n\n".join(p if n % 2 else textwrap.fill(" ".join(p.split()), 61, initial_indent="  ") for n, p in enumerate(parts) if p)

    texts = {n: (licences.TEXTS / f"{n}.txt").read_text() for n in names}
    docs = [(i, f(texts[n])) for i, n in enumerate(names) for f in (str, wrapped)]
    apache = texts["Apache-2.0"]
    docs.append((100, apache[: apache.index("APPENDIX")]))
    # A made-up holder, and bullets for numbers.
    bsd = texts["BSD-3-Clause"].replace("the University", "Some Body, Inc.").replace("REGENTS AND", "COPYRIGHT HOLDERS AND")
    docs.append((101, re.sub(r"(?m)^[123]\.", "*", bsd.replace("REGENTS OR", "COPYRIGHT OWNER OR"))))
    found = licences.find(spark.createDataFrame(docs, "doc_id long, text string"), licences.known_licences(spark)).where("line = 0")
    want = [(i, n) for i, n in enumerate(names) for _ in range(2)] + [(100, "Apache-2.0"), (101, "BSD-3-Clause")]
    assert sorted((r.doc_id, r.licence) for r in found.collect()) == want
