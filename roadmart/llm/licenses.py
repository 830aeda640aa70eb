"""Licence scan by canonical digests.

Known licence texts and candidate texts are brought to one canonical form (case,
punctuation, copyright lines, equivalent spellings), and whole texts are looked up
by the digest of that form. A document is tried as a whole, paragraph by paragraph
and line by line, so a licence file, an embedded licence and a one-line notice are
all found, and a text that merely resembles a licence is not.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadmart.llm.texts import documents

#: Spellings that mean the same in a licence.
SPELLINGS = {"licence": "license", "licenced": "licensed", "sub license": "sublicense", "non infringement": "noninfringement",
             "favour": "favor", "merchantable": "merchantability", "https": "http"}

_AS_IS = ('THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
          "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE "
          "FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION "
          "WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_DISCLAIMED = ('THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED '
               "WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR "
               "CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, "
               "NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_MAY_USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

#: Licence identifiers and the texts by which they are known: short full texts and the customary notices.
KNOWN = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software.\n\n" + _AS_IS),
    ("ISC", _MAY_USE + ", provided that the above copyright notice and this permission notice appear in all copies.\n\n" + _DISCLAIMED),
    ("0BSD", _MAY_USE + ".\n\n" + _DISCLAIMED),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("all-rights-reserved", "All rights reserved."),
]

#: A line that only states who holds the copyright.
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)[^\n]*\d{4}[^\n]*$"


def canonical(text: Column, spellings: Mapping[str, str] = SPELLINGS) -> Column:
    """Lower case, letters and digits only, single spaces, one spelling, no copyright lines; null stays null."""
    out = F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}]+", " ")
    out = F.concat(F.lit(" "), F.trim(out), F.lit(" "))
    for other, usual in spellings.items():
        out = F.replace(out, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(out)


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(KNOWN, "license string, text string")


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) and licence found in it.

    ``part`` is the largest part that is the licence: document, paragraph or line;
    ``times`` counts its occurrences as that part. ``known`` holds (license,
    text); texts with one canonical form are known by their first licence. Null
    and wordless texts match nothing; rows of one doc_id are taken together.
    """
    known = known.select(digest(F.col("text")).alias("digest"), "license", F.length(canonical(F.col("text"))).alias("size")).where("size > 0")
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    sized = lambda parts, part: F.transform(parts, lambda x: F.struct(F.lit(part).alias("part"), x.alias("text")))
    tried = F.concat(sized(F.array("text"), 3), sized(F.split("text", r"\n\s*\n"), 2), sized(F.split("text", r"\n"), 1))
    rows = docs.select("doc_id", F.explode(tried).alias("tried")).select("doc_id", "tried.part", digest(F.col("tried.text")).alias("digest"))
    found = rows.join(known, "digest").groupBy("doc_id", "license", "part").agg(F.count("*").alias("times"))
    largest = found.groupBy("doc_id", "license").agg(F.max(F.struct("part", "times")).alias("best"))
    return largest.select("doc_id", "license", F.element_at(F.array(*map(F.lit, ("line", "paragraph", "document"))), F.col("best.part")).alias("part"),
                          F.col("best.times").alias("times"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that documents state or consist of."""
    return find_licenses(documents(spark, folder), known_licenses(spark))
