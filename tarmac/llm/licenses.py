"""Licence scans by canonical digest, with DataFrame functions only.

Licence texts differ between copies in case, punctuation, line breaks, spelling
and in the copyright lines above them.  Texts are brought to one canonical form
without these, and the digest of an entire text is joined to the digests of known
licences.  Each line is looked up as well, which finds the one-line notices that
name a licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings with the same meaning in licence texts.
EQUIVALENT = (
    ("licence", "license"),
    ("sub license", "sublicense"),
    ("non commercial", "noncommercial"),
    ("copyright holder", "copyright owner"),
    ("merchantibility", "merchantability"),
    ("favour", "favor"),
    ("https", "http"),
)

# How notices refer to a licence, and by which names.
NOTICES = ("licensed under", "released under", "distributed under", "available under", "this work is licensed under", "spdx license identifier")
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "Apache-2.0"),
    "MIT": ("the MIT License", "MIT"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GNU GPL v3", "GPL-3.0"),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU GPL v2", "GPL-2.0"),
    "BSD-3-Clause": ("the 3-Clause BSD License", "BSD-3-Clause"),
    "BSD-2-Clause": ("the 2-Clause BSD License", "BSD-2-Clause"),
    "MPL-2.0": ("the Mozilla Public License, Version 2.0", "MPL-2.0"),
    "CC0-1.0": ("CC0 1.0", "CC0-1.0"),
    "CC-BY-4.0": ("CC BY 4.0", "CC-BY-4.0"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "CC-BY-SA-4.0"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "CC-BY-NC-4.0"),
}

# Full texts of short licences.
TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.""",
}



def bsd_text(clauses: int, holder: str = "copyright holder", party: str = "copyright holders", marks: bool = True) -> str:
    """The BSD licence with two or three clauses; ``marks`` numbers them."""
    conditions = (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution.",
        f"Neither the name of the {holder} nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    )
    listed = "\n".join(f"{k}. {text}" if marks else text for k, text in enumerate(conditions[:clauses], 1))
    liable = holder if party.startswith("copyright") else party
    return f"""Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
{listed}

This software is provided by the {party} and contributors "as is" and any express or implied warranties, including, but not
limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall
the {liable} or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages
(including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business
interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including
negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage."""


# Digests of the canonical form of long licences, without the instructions below their terms.
DIGESTS = {
    "Apache-2.0": "f45538b138cf9aea39fa205de037a0bede8305e68281650e7ab809a8b3ebb2f0",
    "Artistic-1.0-Perl": "bc4d0c00d493021b9f3b1041689fa28b4bf980cf2e37601f7cb475a7265e3b93",
    "CC0-1.0": "96bdc7f63190fb4bd1ae584b890300ed7517d858b34c945642a3b9b2f1612a5f",
    "GFDL-1.2": "603e47d0d5c187a2ef255f8c54d1abc982e72db25b81da7ed75b501178cf222e",
    "GFDL-1.3": "d2ed5613b7ea43e4b551f5bcbd6c4378edbb5fd8fef4dd564f9e08acb36eb037",
    "GPL-1.0": "0cd0bbeab530437c9e940625cdd421413d597cb851a7a9d02d3564fd7a1a2c97",
    "GPL-2.0": "a3db1dc05d3402837c5bc4299347d05289c19dd35d9a83ca860b3ff0ed80139f",
    "GPL-3.0": "29951961c20bc75c51a70a6d694657031fa98b63fb17cebfe5b00f5f735549c8",
    "LGPL-2.0": "d0b7dbc5dc6107ecdbc79f1564605f1854c72f2ef580f03e3a4c9742496fd53a",
    "LGPL-2.1": "faf4a75815f3729ef863099d37c5ea709e467d8931198c97938f98bdf876b951",
    "LGPL-3.0": "11a7eabf884f5575b70a6cff6628e05126a0a629a3b4fb202a995d21f65452b8",
    "MPL-1.1": "a1b36de49a400e3d3385d5987188db954a084f9876243aa7207cd91de3f24a7b",
    "MPL-2.0": "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a",
}


# Copyright lines by their sign or year; a line of a licence's own words can begin with "copyright" too.
COPYRIGHT = r"(?m)^[ \t]*+(?:copyright[ \t]*+(?:\(c\)|©|[0-9]{4})[^\n]*+|(?:\(c\)|©)[ \t]*+[0-9]{4}[^\n]*+|all rights reserved\.?[ \t\r]*+)$"
# The notice above the licences of the GNU project, whose address and line ends differ between copies.
GNU_NOTICE = r"copyright \(c\)[^\n]{4,40}free software foundation[\s\S]{0,250}?changing\s++it\s++is\s++not\s++allowed"
# Titles and copyright lines without a year, above a canonical text.
_TITLES = "mit|isc|bsd 2 clause|bsd 3 clause|2 clause bsd|3 clause bsd|simplified bsd|new bsd|bsd"
HEAD = rf"\A(?:[ \n]*+(?:(?:the )?(?:{_TITLES}) license(?: (?:{_TITLES}))?|copyright [^\n]*+) ?\n)++"

# How to apply a licence, below its terms.
INSTRUCTIONS = r"(end of terms and conditions) (?:appendix )?how to apply [\s\S]*+| addendum how to use this license for your documents [\s\S]*+"


def usual_spelling(text: Column) -> Column:
    for other, usual in EQUIVALENT:
        text = F.replace(text, F.lit(other), F.lit(usual))
    return text


def canonical_text(text: Column) -> Column:
    """Lower case, no copyright lines, single spaces for punctuation, one spelling; line ends stay."""
    out = F.regexp_replace(F.regexp_replace(F.lower(text), GNU_NOTICE, ""), COPYRIGHT, "")
    out = F.regexp_replace(out, r"[^\p{L}\p{N}\n]++", " ")
    return usual_spelling(out)


def digest(canonical: Column) -> Column:
    return F.sha2(F.btrim(canonical, F.lit(" ")), 256)


def whole(canonical: Column) -> Column:
    """A canonical text as one line, without the titles and copyright lines above it and the instructions below it."""
    line = F.regexp_replace(F.regexp_replace(canonical, HEAD, ""), r"[ \n]++", " ")
    # Spellings of two words can be cut by a line end.
    return usual_spelling(F.regexp_replace(line, INSTRUCTIONS, "$1"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license_id, text)`` of the licences and notices named above."""
    notices = [(name, f"{notice} {form}") for name, forms in NAMES.items() for form in forms for notice in NOTICES]
    holders = (("copyright holder", "copyright holders"), ("copyright owner", "copyright holders"), ("University", "Regents"))
    bsd = [(f"BSD-{n}-Clause", bsd_text(n, *names, marks)) for n in (2, 3) for names in holders for marks in (True, False)]
    return spark.createDataFrame(notices + list(TEXTS.items()) + bsd, "license_id string, text string")


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Licences found in each document.

    Takes ``doc_id, text`` and, as ``known(license_id, text)``, the licences and
    notices to look for (default :func:`known_licenses` and ``DIGESTS``); other columns are ignored.
    Returns ``doc_id, license_id, entire_text, n_found``, one row per document and
    licence found: ``entire_text`` tells whether the licence is the whole document
    rather than lines of it.  Null texts and texts or lines without letters or digits
    match nothing; rows that share a ``doc_id`` are reported together.
    """
    spark = docs.sparkSession
    texts = known_licenses(spark) if known is None else known
    table = texts.select("license_id", digest(whole(canonical_text(F.col("text")))).alias("digest")).where(
        F.col("digest") != F.sha2(F.lit(""), 256)
    )
    if known is None:
        table = table.unionByName(spark.createDataFrame(list(DIGESTS.items()), table.schema))
    canonical = docs.select("doc_id", canonical_text(F.col("text")).alias("text")).where(F.col("text").isNotNull())
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.struct(digest(line).alias("digest"), F.lit(False).alias("entire_text")))
    entire = F.array(F.struct(digest(whole(F.col("text"))).alias("digest"), F.lit(True).alias("entire_text")))
    # A text of one line is looked up as a whole only.
    units = F.when(F.instr("text", "\n") > 0, F.concat(entire, lines)).otherwise(entire)
    found = canonical.select("doc_id", F.inline(units)).join(table.distinct(), "digest")
    return found.groupBy("doc_id", "license_id", "entire_text").agg(F.count(F.lit(1)).alias("n_found"))
