"""Licence recognition on whole licence texts, notices and odd rows."""

from __future__ import annotations

import os
import re

from sessionlens.llm.licenses import RULES, SENTENCES, document_licenses, license_scan


def _comment(*names):
    """A licence text as it stands in a source file: wrapped, with comment marks and numbers."""
    words = " ".join(f"{i}. {SENTENCES[n][0]}." for i, n in enumerate(names, 1)).split()
    return "/*\n" + "\n".join(" * " + " ".join(words[i : i + 9]) for i in range(0, len(words), 9)) + "\n */\ncode = 1;"


def test_every_rule(spark):
    texts = [_comment(*seq.split()) if not seq.startswith("spdx") else f"x\n# SPDX-License-Identifier: {SENTENCES[seq.split()[1]][0]}\n" for seq, _ in RULES]
    docs = spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts)], "doc_id long, text string, licenses string")
    assert {r["doc_id"]: r["licenses"] for r in document_licenses(docs).collect()} == {i: [name] for i, (_, name) in enumerate(RULES)}


def test_notices_as_projects_write_them(spark):
    gpl = """
# This program is free software; you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation; either version 2 of the License, or
# (at your option) any later version.
#
# This program is distributed in the hope that it will be useful,"""
    apache = """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION

   1. Definitions."""
    expected = {
        gpl: ["GPL-2.0"],
        gpl.replace("General", "Lesser General").replace("version 2", "version 2.1"): ["LGPL-2.1"],
        apache: ["Apache-2.0"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n": ["GPL-3.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["LGPL-3.0"],
        "Mozilla Public License Version 2.0\n==================================": ["MPL-2.0"],
        "// SPDX-License-Identifier: GPL-2.0-only\nint x;": ["GPL-2.0"],
        "/* SPDX-License-Identifier: (MIT OR Apache-2.0) */": ["Apache-2.0", "MIT"],
        "# SPDX-License-Identifier: GPL-2.0+ WITH Classpath-exception-2.0": ["GPL-2.0"],
        "# SPDX-License-Identifier: MPL-2.0": ["MPL-2.0"],
        "# SPDX-License-Identifier: LicenseRef-Ours": None,
        "This file is licensed under the MIT license.": ["MIT"],
        "## Licence\n\nThe source code is released under the terms of the MIT licence.": ["MIT"],
        "This library is distributed under the 3-clause BSD license.": ["BSD-3-Clause"],
        "This project is available under Apache 2.0.": ["Apache-2.0"],
        "He passed under the gate, licensed under a name.": None,
    }
    docs = spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in document_licenses(docs).collect()}
    assert {text: got.get(i) for i, text in enumerate(expected)} == expected


def test_odd_texts(spark):
    # Made-up texts: no licence, a notice after an unfinished line, two notices, a notice inside a sentence, a long text.
    texts = [None, "", "A driving licence", "no end\nReleased under the MIT License.\nAll rights reserved.", "He said released under the MIT License was fine",
             "licence " * 50000 + ". " + SENTENCES["apache_named"][0], "MIT", "ALL RIGHTS RESERVED"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["licenses"] for r in document_licenses(docs).collect()}
    assert got == {3: ["MIT", "all rights reserved"], 5: ["Apache-2.0"], 7: ["all rights reserved"]}
    assert document_licenses(docs.limit(0)).count() == 0


def test_job_over_the_sample(spark, small_dir):
    notices = {"version 3.": "GPL-3.0", "CC BY-NC 4.0.": "CC-BY-NC-4.0", "the MIT License.": "MIT", "Version 2.0.": "Apache-2.0", "All rights reserved.": "all rights reserved"}
    expected = {}
    for r in spark.read.parquet(os.path.join(small_dir, "documents.parquet")).collect():
        lines = [x for x in re.split(r"\n", r["text"] or "")]
        names = {name for end, name in notices.items() if any(x.endswith(end) and ("icense" in x or "CC" in x or "rights" in x) for x in lines)}
        if names:
            expected[r["doc_id"]] = sorted(names)
    scan = license_scan(spark, small_dir)
    assert {r["doc_id"]: r["licenses"] for r in scan.collect()} == expected and expected
    assert "Exchange" not in scan._jdf.queryExecution().executedPlan().toString()
