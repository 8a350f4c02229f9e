"""Licence scan: texts that are a known licence or licence notice, by canonical digest.

Entire texts are compared, never parts: the document as a whole, and each of
its lines. Before hashing, a text is brought to one form: copyright lines go,
A-Z are lowered, equivalent spellings become one, and anything that is not a
letter or digit becomes a single space. A licence that spans several lines is
found where it is the whole document. The full texts are the files of
``license_texts``, named by licence.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import groupby
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import lower_latin
from kestrel.operators.joins import checked_broadcast

#: Pairs of equivalent spellings, as whole words of the canonical form: (found, kept).
SPELLINGS = (
    ("licence", "license"), ("licences", "licenses"), ("licenced", "licensed"), ("sublicence", "sublicense"),
    ("v2", "version 2"), ("v3", "version 3"), ("ver", "version"), ("https", "http"),
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("analyse", "analyze"), ("artefact", "artifact"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("calibre", "caliber"), ("cancelled", "canceled"),
    ("capitalisations", "capitalizations"), ("catalogue", "catalog"), ("categorise", "categorize"), ("centre", "center"),
    ("emphasised", "emphasized"), ("favour", "favor"), ("favourite", "favorite"), ("fulfil", "fulfill"),
    ("fulfilment", "fulfillment"), ("initialise", "initialize"), ("judgement", "judgment"), ("labelling", "labeling"),
    ("labour", "labor"), ("maximise", "maximize"), ("modelled", "modeled"), ("modelling", "modeling"), ("offence", "offense"),
    ("optimise", "optimize"), ("organisation", "organization"), ("organisations", "organizations"), ("organise", "organize"), ("practise", "practice"),
    ("programme", "program"), ("programmes", "programs"), ("realise", "realize"), ("recognise", "recognize"), ("signalling", "signaling"),
    ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
    ("non commercial", "noncommercial"), ("sub license", "sublicense"), ("sub licence", "sublicense"), ("per cent", "percent"),
    ("copyright owner", "copyright holder"),
)

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

#: Licence identifier and one text by which it is declared. A name or notice counts as well as the licence itself.
KNOWN_TEXTS = (
    ("MIT", MIT),
    ("MIT", f"MIT License\n{MIT}"),
    ("MIT", f"The MIT License (MIT)\n{MIT}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", ISC),
    ("ISC", f"ISC License\n{ISC}"),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("all-rights-reserved", "All rights reserved."),
)

TEXTS = Path(__file__).parent / "license_texts"
#: Names by which notices call a licence; its identifier is one too.
NAMES = {
    "MIT": ("MIT License",), "ISC": ("ISC License",), "Unlicense": ("Unlicense",),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License", "Modified BSD License"),
    **{
        f"{short}-{version}": tuple(f"{start}{name}{mark}{version.removesuffix('.0')}" for start in ("", "GNU ") for mark in (", version ", " v", " version "))
        for short, name, versions in (
            ("GPL", "General Public License", ("1.0", "2.0", "3.0")),
            ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
            ("LGPL", "Library General Public License", ("2.0",)),
            ("AGPL", "Affero General Public License", ("3.0",)),
            ("GFDL", "Free Documentation License", ("1.2", "1.3")),
        )
        for version in versions
    },
    "MPL-1.1": ("Mozilla Public License, version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    **{
        f"CC-{code}-4.0": (f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License", f"Creative Commons {name} 4.0 License")
        for code, name in (
            ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
            ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
            ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
        )
    },
}
SUBJECTS = ("", "This work is ", "This project is ", "This software is ", "This document is ", "This file is ", "This code is ")


def notices() -> list[tuple[str, str]]:
    """Sentences that put a work under a licence: (license, text)."""
    out = []
    for license, names in NAMES.items():
        out += [(license, f"SPDX-License-Identifier: {license}{end}") for end in ("", "-only", "-or-later")]
        for subject in SUBJECTS:
            for verb in ("licensed", "released", "distributed"):
                out += [(license, f"{subject}{verb} under {article}{name}") for name in (license, *names) for article in ("", "the ", "a ")]
    return out


def full_texts() -> list[tuple[str, str]]:
    """Whole licences, with and without what follows their terms: (license, text)."""
    out = []
    for file in sorted(TEXTS.glob("*.txt")):
        text = file.read_text()
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        out += [(file.stem, text), (file.stem, terms), (file.stem, terms + end)]
    regents = (TEXTS / "BSD-3-Clause.txt").read_text()
    for owner in ("HOLDER", "OWNER", "HOLDERS"):
        three = regents.replace("the University", "the copyright holder").replace("THE REGENTS AND", "THE COPYRIGHT HOLDERS AND")
        three = three.replace("THE REGENTS OR", f"THE COPYRIGHT {owner} OR")
        two = re.sub(r"3\. Neither.*?permission\.", "", three, flags=re.S)
        for license, text, name in (("BSD-3-Clause", three, "BSD 3-Clause License"), ("BSD-2-Clause", two, "BSD 2-Clause License")):
            for body in (text, re.sub(r"(?m)^\d\. ", "", text)):
                out += [(license, body), (license, f"{name}\n{body}")]
    return out


RESERVED = "all rights reserved"
#: Copyright lines in plain form: with a year, with a sign, or a short one that goes on with a name and not with a licence's words.
OWNED = (
    "^(?:c |copyright ).*[0-9]{4}|^copyright (?:copyright )?(?:c|by) |^copyright (?!(?:holders?|owners?|notices?|licen[cs]es?|laws?|"
    "statements?|interests?|acts?|treaty|permissions?|protection|disclaimers?|status|terms|and|or|in|is|on|to|for|of|the|also|as)\\b)"
    "(?:[^ ]+ ?){1,5}(?:all rights reserved)?$"
)


def respelled(text: Column, pairs: Sequence[tuple[str, str]]) -> Column:
    """Plain text with the second spelling of each pair in place of the first."""
    by_letter = groupby(sorted(found for found, _ in pairs), lambda found: found[0])
    any_found = "|".join(f"{letter}(?:{'|'.join(found[1:] for found in group)})" for letter, group in by_letter)
    # Each word has its own spaces here, so that neighbours are both found.
    wide = lambda words: F.replace(words, F.lit(" "), F.lit("  "))
    spaced = F.concat(F.lit(" "), wide(text), F.lit(" "))
    for found, kept in pairs:
        spaced = F.replace(spaced, F.lit(f" {found.replace(' ', '  ')} "), F.lit(f" {kept.replace(' ', '  ')} "))
    # One look finds the few texts that have any of them.
    return F.when(text.rlike(f"(?:^| )(?:{any_found})(?: |$)"), F.trim(F.replace(spaced, F.lit("  "), F.lit(" ")))).otherwise(text)


def canonical_lines(text: Column) -> Column:
    """Each line in one form for all ways to write it; of a copyright line only reserved rights stay."""

    def plain(line: Column) -> Column:
        return F.trim(F.regexp_replace(F.replace(line, F.lit("©"), F.lit("copyright (c)")), r"[^\p{L}\p{N}]+", " "))

    def canonical(line: Column) -> Column:
        reserved = F.when(F.contains(line, F.lit(RESERVED)), RESERVED).otherwise("")
        return F.when(line.rlike(OWNED), reserved).otherwise(respelled(line, SPELLINGS))

    # Two steps, so that the plain form is computed once for all its uses.
    return F.transform(F.transform(F.split(lower_latin(text), "\n"), plain), canonical)


def whole(lines: Column) -> Column:
    """One text from canonical lines; reserved rights belong to the copyright line, unless there is nothing else."""
    text = F.array_join(F.filter(lines, lambda line: ~line.isin("", RESERVED)), " ")
    return F.when(text != "", text).when(F.array_contains(lines, RESERVED), RESERVED).otherwise("")


def known_digests(spark: SparkSession, texts: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """Table (digest, license) of known texts; by default of all licences and notices of this module."""
    texts = [*KNOWN_TEXTS, *notices(), *full_texts()] if texts is None else list(texts)
    known = spark.createDataFrame(texts, "license string, text string")
    return known.select(F.sha2(whole(canonical_lines(F.col("text"))), 256).alias("digest"), "license").distinct()


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Name the licences that documents carry.

    `known` has columns digest and license, from `known_digests`. Returns one
    row per row of `docs`: doc_id, whole_license (the licence that the whole
    document is, or null), licenses (sorted identifiers, of the document and its
    lines; empty if none) and n_notices (lines that are a licence text). Null
    counts as empty, which is no licence. Other columns are ignored.
    """
    known = known if known is not None else known_digests(docs.sparkSession)
    lines = canonical_lines(F.coalesce(F.col("text"), F.lit("")))
    # A generator's output is not computed again for each use.
    lines = docs.select("doc_id", F.explode(F.array(lines)).alias("lines"))
    parts = lines.select("doc_id", F.posexplode(F.array_insert("lines", 1, whole(F.col("lines")))).alias("part", "line"))
    digests = parts.where("line <> ''").select("doc_id", "part", F.sha2("line", 256).alias("digest"))
    # Few parts match. The known texts go to every task if they are small, so that only matches are shuffled.
    found = digests.join(checked_broadcast(known), "digest").groupBy("doc_id").agg(
        F.max(F.when(F.col("part") == 0, F.col("license"))).alias("whole_license"),
        F.array_sort(F.collect_set("license")).alias("licenses"),
        F.count_if(F.col("part") > 0).alias("n_notices"),
    )
    result = docs.select("doc_id").join(found, "doc_id", "left")
    return result.select(
        "doc_id", "whole_license",
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
    )
