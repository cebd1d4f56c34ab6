"""License scans: match whole texts and single lines with the digests of known licenses."""

from __future__ import annotations

import hashlib
import re
from importlib import resources

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: License notices in common use, by name.
KNOWN_NOTICES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License")',
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "CC-BY-4.0": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "BSD-3-Clause": ["SPDX-License-Identifier: BSD-3-Clause"],
    "All rights reserved": ["All rights reserved."],
}

#: Titles that the full texts in ``license_texts`` go by, besides none.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License", "ISC License (ISC)"],
    "0BSD": ["BSD Zero Clause License", "Zero-Clause BSD", "BSD Zero Clause License (0BSD)"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "Zlib": ["zlib License", "The zlib License"],
    "Unlicense": ["The Unlicense"],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003"],
}

#: Spellings, in canonical text, that mean the same as another in a license.
SAME_SPELLING = {
    "licence": "license",
    "sub license": "sublicense",
    "authoris": "authoriz",
    "organis": "organiz",
    "recognis": "recogniz",
    "favour": "favor",
    "honour": "honor",
    "behaviour": "behavior",
}

_ASCII_SIGNS = bytes(b if b == 10 or chr(b).isalnum() or b > 127 else 32 for b in range(256))
_OTHER_SIGNS = "©®™«»·–—‘’“”•…\u00a0"
_COPYRIGHT = ("copyright", "(c)", "©")
#: A copyright mark, unless it goes on as the terms of a license do when a line breaks before it.
_COPYRIGHT_LINE = re.compile(
    r"""[ \t*#/;-]*(?:©|\(c\)(?!\ (?:you\ must|under|affirmer|prominently|accompany|if|for)\b)
    |copyright\b(?!-)(?![ ,;.:"')]*(?:$|(?:notice|patent|holder|owner|law|disclaimer|interest|statement|permission|treaty|doctrine)
    |(?:and|or|of|on|in|are|is|if|those|resulting|the\ (?:software|library|program))\b)))""",
    re.VERBOSE,
)


def _is_copyright(line: str) -> bool:
    return "licen" not in line and _COPYRIGHT_LINE.match(line) is not None


def canonical_lines(text: str | None) -> list[bytes]:
    """The lines of ``text``, in UTF-8, without case, punctuation and differences of spelling.

    Lines that are empty then are left out, and so are copyright lines: those that begin with a
    copyright mark and don't speak of a license.
    """
    plain = (text or "").lower()
    if any(mark in plain for mark in _COPYRIGHT):
        plain = "\n".join(line for line in plain.split("\n") if not _is_copyright(line))
    if not plain.isascii():
        for sign in _OTHER_SIGNS:
            plain = plain.replace(sign, " ")
    found = plain.encode("utf-8", "surrogatepass").translate(_ASCII_SIGNS)
    for spelling, same in SAME_SPELLING.items():
        found = found.replace(spelling.encode(), same.encode())
    return [b" ".join(words) for line in found.split(b"\n") if (words := line.split())]


def _license_digests(texts: pd.Series) -> pd.Series:
    """The digest of each canonical text as a whole, then those of its lines if it has several."""
    found = []
    for lines in map(canonical_lines, texts):
        whole = [b" ".join(lines)] if lines else []
        found.append([hashlib.sha256(x).digest() for x in whole + (lines if len(lines) > 1 else [])])
    return pd.Series(found, dtype=object)


def full_texts() -> list[tuple[str, str]]:
    """The complete licenses, each in the forms it is handed out in: (license, text)."""
    found = []
    for file in resources.files("sparktally.llm").joinpath("license_texts").iterdir():
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        bodies = [text]
        if name == "Apache-2.0":  # often without the appendix on how to apply it
            terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
            bodies += [terms, terms + end]
        if name.startswith("BSD-"):  # with bullets for numbers, and after a line on reserved rights
            bodies.append(re.sub(r"(?m)^\s*\d\. ", "* ", text))
            bodies += ["All rights reserved.\n" + body for body in bodies]
        found += [(name, f"{title}\n{body}") for title in ["", *TITLES.get(name, [])] for body in bodies]
    return found


def known_licenses(spark: SparkSession) -> DataFrame:
    """The built-in notices and complete licenses as rows of ``license`` and ``text``."""
    rows = [(name, text) for name, texts in KNOWN_NOTICES.items() for text in texts]
    return spark.createDataFrame(rows + full_texts(), "license string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Where ``docs`` hold a license of ``known`` (``license``, ``text``), as a whole or in a line.

    Returns one row per match: ``doc_id``, ``unit`` (0: the text as a whole; from 1: a
    line, blank and copyright lines not counted), ``license``.  A one-line text matches once, as a whole.  Null, empty and blank texts and
    texts of copyright lines alone match nothing.  The join is on digests, so its cost does not
    depend on how long licenses are, and with few known licenses Spark keeps it in the scan.
    """
    license_digests = F.pandas_udf(_license_digests, "array<binary>")
    digests = known.select("license", F.get(license_digests("text"), F.lit(0)).alias("digest")).distinct()
    return (
        docs.select(F.col(doc_id).alias("doc_id"), F.posexplode(license_digests(text)).alias("unit", "digest"))
        .join(digests.where("digest is not null"), "digest")
        .select("doc_id", "unit", "license")
    )
