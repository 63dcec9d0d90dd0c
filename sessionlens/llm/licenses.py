"""Licences named or quoted in texts, recognised sentence by sentence.

Texts are cut into sentences and each is normalised to lower-case words.  A
sentence of a known licence text has an identifier; a document thus becomes a
sequence of identifiers, all other sentences dropped.  Rules, each a sequence
of identifiers with the licence that it shows, are then tried in order, the
most specific first.  What a rule matches is used up, so a licence's notice is
not read as the beginning of another's.  Sentences that say under which licence
something stands count alike, whatever that thing is called.  The licences of
an SPDX tag are read from its expression, joined by AND or OR or not.

Licence texts are wrapped over lines and one-line notices stand between
unfinished lines, so each text is read twice: with line breaks as spaces and
with line breaks as sentence ends.

Everything is a built-in expression on the document's own row: no join, no
shuffle.  Only texts with one of the `MARKS` are cut up; every known sentence
sequence has one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm.tables import text_rows
from sessionlens.sources.tables import read_table

# Words of which every rule's sentences hold at least one.
MARKS = "(?i)licen[sc]|permi|redistribut|rights reserved|under (?:the )?(?:terms of the )?(?:mit|apache|l?gpl|mpl)|terms and conditions for use"

# Sentences of licence texts and notices, by identifier.
SENTENCES = {
    "mit_named": ["Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License"],
    "mit_grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"
    ],
    "mit_notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "isc_grant": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ],
    "bsd_grant": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ],
    "bsd_source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd_binary": [
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution"
    ],
    "bsd_names": [
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission"
    ],
    "apache_named": ["Licensed under the Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License")'],
    "apache_use": ["you may not use this file except in compliance with the License"],
    "gpl3_named": [
        "This work is licensed under the GNU General Public License, version 3",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version",
    ],
    "gpl2_named": [
        "This work is licensed under the GNU General Public License, version 2",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 2 of the License, or (at your option) any later version",
    ],
    "lgpl3_named": [
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version"
    ],
    # The number after "v." reads as a sentence of its own.
    "mpl_named": ["This Source Code Form is subject to the terms of the Mozilla Public License, v"],
    "cc_by_named": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc_by_sa_named": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc_by_nc_named": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "gpl_terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl_terms": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "agpl3_named": [
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version"
    ],
    "later_than_2": ["either version 2 of the License, or (at your option) any later version"],
    "later_than_2_1": ["either version 2.1 of the License, or (at your option) any later version"],
    "later_than_3": ["either version 3 of the License, or (at your option) any later version"],
    "mit_title": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "apache_title": ["Apache License"],
    "apache_date": ["Version 2.0, January 2004"],
    "apache_terms": ["TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "gpl_title": ["GNU GENERAL PUBLIC LICENSE"],
    "lgpl_title": ["GNU LESSER GENERAL PUBLIC LICENSE"],
    "agpl_title": ["GNU AFFERO GENERAL PUBLIC LICENSE"],
    "gpl2_date": ["Version 2, June 1991"],
    "lgpl2_1_date": ["Version 2.1, February 1999"],
    "gpl3_date": ["Version 3, 29 June 2007"],
    "agpl3_date": ["Version 3, 19 November 2007"],
    "mpl_title": ["Mozilla Public License Version 2.0", "Mozilla Public License, version 2.0"],
    "reserved": ["All rights reserved"],
    "under_mit": ["Licensed under MIT", "Licensed under the MIT License (MIT)", "Licensed under the MIT License, see LICENSE"],
    "under_apache": ["Licensed under Apache 2.0", "Licensed under the Apache 2.0 License", "Licensed under the Apache License 2.0", "Licensed under Apache-2.0 License"],
    "under_gpl2": ["Licensed under the GPL v2", "Licensed under the GPLv2", "Licensed under GPL 2.0", "Licensed under the GNU General Public License v2.0"],
    "under_gpl3": ["Licensed under the GPL v3", "Licensed under the GPLv3", "Licensed under GPL 3.0", "Licensed under the GNU General Public License v3.0"],
    "under_lgpl3": ["Licensed under the LGPL v3", "Licensed under the LGPLv3", "Licensed under the GNU Lesser General Public License, version 3"],
    "under_mpl": ["Licensed under the MPL 2.0", "Licensed under the Mozilla Public License 2.0", "Licensed under the Mozilla Public License, version 2.0"],
    "under_bsd2": ["Licensed under the BSD 2-Clause License", "Licensed under the 2-Clause BSD License", "Licensed under the Simplified BSD License"],
    "under_bsd3": ["Licensed under the BSD 3-Clause License", "Licensed under the 3-Clause BSD License", "Licensed under the New BSD License"],
    "under_isc": ["Licensed under the ISC License"],
    "spdx": ["SPDX-License-Identifier"],
    "tag_mit": ["MIT"],
    "tag_apache": ["Apache-2.0"],
    "tag_gpl3": ["GPL-3.0-only", "GPL-3.0-or-later"],
    "tag_bsd3": ["BSD-3-Clause"],
}

# Rules in the order in which they are tried: identifiers that follow each other, and the licence.
RULES = [
    ("spdx tag_mit", "MIT"),
    ("spdx tag_apache", "Apache-2.0"),
    ("spdx tag_gpl3", "GPL-3.0"),
    ("spdx tag_bsd3", "BSD-3-Clause"),
    ("mit_grant mit_notice", "MIT"),
    ("mit_named", "MIT"),
    ("isc_grant", "ISC"),
    ("bsd_grant bsd_source bsd_binary bsd_names", "BSD-3-Clause"),
    ("bsd_grant bsd_source bsd_binary", "BSD-2-Clause"),
    ("apache_named apache_use", "Apache-2.0"),
    ("apache_named", "Apache-2.0"),
    ("gpl3_named", "GPL-3.0"),
    ("gpl2_named", "GPL-2.0"),
    ("lgpl3_named", "LGPL-3.0"),
    ("mpl_named", "MPL-2.0"),
    ("cc_by_named", "CC-BY-4.0"),
    ("cc_by_sa_named", "CC-BY-SA-4.0"),
    ("cc_by_nc_named", "CC-BY-NC-4.0"),
    ("gpl_terms later_than_2", "GPL-2.0"),
    ("gpl_terms later_than_3", "GPL-3.0"),
    ("lgpl_terms later_than_2_1", "LGPL-2.1"),
    ("lgpl_terms later_than_3", "LGPL-3.0"),
    ("agpl3_named", "AGPL-3.0"),
    ("mit_title", "MIT"),
    ("apache_title apache_date", "Apache-2.0"),
    ("apache_terms", "Apache-2.0"),
    ("gpl_title gpl2_date", "GPL-2.0"),
    ("gpl_title gpl3_date", "GPL-3.0"),
    ("lgpl_title lgpl2_1_date", "LGPL-2.1"),
    ("lgpl_title gpl3_date", "LGPL-3.0"),
    ("agpl_title agpl3_date", "AGPL-3.0"),
    ("mpl_title", "MPL-2.0"),
    ("under_mit", "MIT"),
    ("under_apache", "Apache-2.0"),
    ("under_gpl2", "GPL-2.0"),
    ("under_gpl3", "GPL-3.0"),
    ("under_lgpl3", "LGPL-3.0"),
    ("under_mpl", "MPL-2.0"),
    ("under_bsd2", "BSD-2-Clause"),
    ("under_bsd3", "BSD-3-Clause"),
    ("under_isc", "ISC"),
    ("reserved", "all rights reserved"),
]

# SPDX identifiers that a tag may name, without "-only", "-or-later" and "+".
SPDX_NAMES = """
0BSD AFL-3.0 AGPL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 CC-BY-3.0 CC-BY-4.0
CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-4.0 CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CC0-1.0 CDDL-1.0 ECL-2.0 EPL-1.0 EPL-2.0
EUPL-1.2 GPL-1.0 GPL-2.0 GPL-3.0 ISC LGPL-2.0 LGPL-2.1 LGPL-3.0 MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA OFL-1.1 OSL-3.0 PostgreSQL
Python-2.0 Unlicense UPL-1.0 WTFPL X11 Zlib
""".split()

# What stands before a licence's name in a sentence that puts something under it.
UNDER = (
    "^(?:(?:this|the) (?:[a-z]+ )?(?:code|file|library|module|package|program|project|repository|software|source code|work) is )?"
    "(?:available|distributed|licensed|made available|published|released) under (?:the )?(?:terms of the )?"
)


def _plain(sentence: str) -> str:
    words = re.sub("[^a-z0-9]+", " ", sentence.lower()).strip().replace("licence", "license")
    return re.sub(UNDER, "under ", words)


def _identifiers(text: Column) -> Column:
    """Identifiers of a text's known sentences, in order: a string with a space around each."""
    plain = {_plain(sentence): name for name, sentences in SENTENCES.items() for sentence in sentences}
    known = F.create_map(*[F.lit(x) for pair in plain.items() for x in pair])
    normalised = F.trim(F.regexp_replace(F.lower(text), r"[^a-z0-9.!?;:\n]++|[.!?;:](?![\s.!?;:]|\z)", " "))
    normalised = F.replace(normalised, F.lit("licence"), F.lit("license"))
    sentences = F.split(normalised, r"[.!?;:\n]")
    found = F.transform(sentences, lambda s: known[F.regexp_replace(F.trim(F.regexp_replace(s, " {2,}", " ")), UNDER, "under ")])
    return F.concat(F.lit(" "), F.array_join(F.filter(found, lambda x: x.isNotNull()), "  "), F.lit(" "))


def _licenses(identifiers: Column) -> Column:
    """Licences that the rules find in a string of identifiers."""
    rules = F.array(*[F.struct(F.lit(f" {'  '.join(seq.split())} ").alias("seq"), F.lit(name).alias("name")) for seq, name in RULES])
    start = F.struct(identifiers.alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        used = F.struct(
            F.replace(state["left"], rule["seq"], F.lit("|")).alias("left"), F.array_append(state["found"], rule["name"]).alias("found")
        )
        return F.when(F.contains(state["left"], rule["seq"]), used).otherwise(state)

    return F.aggregate(rules, start, apply, lambda state: state["found"])


def _tagged(text: Column) -> Column:
    """Known licences in the expressions of a text's SPDX tags; NULL without a tag."""
    told = F.array_join(F.regexp_extract_all(text, F.lit(r"SPDX-License-Identifier:([^\n]*)"), F.lit(1)), " ")
    names = F.split(F.regexp_replace(F.lower(told), r"(?:-only|-or-later|\+)(?![a-z0-9.-])", ""), "[^a-z0-9.-]+")
    known = F.filter(F.array(*map(F.lit, SPDX_NAMES)), lambda name: F.array_contains(names, F.lower(name)))
    return F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), known)


def document_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id, licenses, sentences`` of the rows that show a licence.

    ``licenses``: names in alphabetical order, each once; ``sentences``: the
    identifiers found, in the order of the text.  Rows without a licence, NULL
    and empty texts among them, are left out.
    """
    marked = text_rows(docs).where(F.col("text").rlike(MARKS))
    read = marked.select(
        "doc_id",
        _identifiers(F.col("text")).alias("by_line"),
        _identifiers(F.regexp_replace("text", r"[\s*#/]*\n[\s*#/]*", " ")).alias("wrapped"),
        _tagged(F.col("text")).alias("tagged"),
    )
    found = F.array_union(_licenses(F.col("by_line")), _licenses(F.col("wrapped")))
    found = F.array_sort(F.array_union(found, F.coalesce("tagged", F.array().cast("array<string>"))))
    longer = F.when(F.length("wrapped") > F.length("by_line"), F.col("wrapped")).otherwise(F.col("by_line"))
    named = read.select("doc_id", found.alias("licenses"), F.split(F.trim(longer), " +").alias("sentences"))
    return named.where(F.size("licenses") > 0)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences shown in ``documents``."""
    return document_licenses(read_table(spark, data_dir, "documents"))
