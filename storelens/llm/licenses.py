"""Licence scan: whole licence texts and notices, looked up by the digest of a canonical form.

The canonical form drops copyright lines, case, punctuation and spacing, and gives equal
spellings one form ("licence" and "license", "GNU GPL" and its full name). A document is
looked up as a whole, by paragraph and by line, so a licence counts when it is the whole
file as well as when it stands as a notice in other text. Wording that merely mentions a
licence has another digest and does not count.
"""

from __future__ import annotations

import re
from collections import defaultdict
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Notices of who holds the rights. Wrapped sentences may start a line with "copyright" too, so case and years matter.
COPYRIGHT_LINE = r"(?m)^[ \t#/*;-]*(Copyright\b|(?i:copyright)[ \t]*(?i:\(c\)|©|[0-9])|(?i:\(c\))[ \t]*[0-9]|©|(?i:all rights reserved)).*$"
RESERVED = r"(?i)^[^\p{L}\p{N}]*all rights reserved[^\p{L}\p{N}]*$"
#: Paragraphs of a full text that grant its licence on their own, in other text as well.
GRANT = r"(?i)^\W*(permission is|redistribution and|neither the name|licensed under|this (program|library|source code form) is (free software|subject))"
KINDS = {"Apache-2.0": "permissive", "BSD-2-Clause": "permissive", "BSD-3-Clause": "permissive", "CC0-1.0": "public domain", "CC-BY-SA-4.0": "copyleft",
         "GPL-2.0": "copyleft", "GPL-3.0": "copyleft", "LGPL-2.1": "copyleft", "LGPL-3.0": "copyleft", "MPL-2.0": "copyleft"}
#: Spellings that mean the same, after case and punctuation are gone.
EQUIVALENTS = [("licence", "license"), ("licensed under the terms of", "licensed under"), ("released under", "licensed under"),
               ("distributed under", "licensed under"), ("this work is licensed", "licensed"), ("this software is licensed", "licensed"),
               ("creative commons attribution", "cc by"), ("gnu gpl", "gnu general public license"), ("version ", "v"),
               ("copyright holder", "copyright owner"), ("non commercial", "nc"), ("noncommercial", "nc"), ("https", "http")]


def canonical(text: Column) -> Column:
    """Lower-case words joined by single spaces, without copyright lines, in one spelling.

    "All rights reserved" is left out beside other text and kept where it stands alone.
    """
    words = F.trim(F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, " ")), r"[^\p{L}\p{N}]+", " "))
    for spelling, common in EQUIVALENTS:
        words = F.replace(words, F.lit(spelling), F.lit(common))
    return F.when(text.rlike(RESERVED), "all rights reserved").otherwise(words)


def known_licenses(spark: SparkSession) -> DataFrame:
    """license_id, kind and digest of every known text, and of the paragraphs that only one licence has and that grant it."""
    entries = []
    for entry in Path(__file__).with_name("known_licenses.txt").read_text(encoding="utf-8").split("\n== ")[1:]:
        head, text = entry.split("\n", 1)
        license_id, kind = head.split(" | ")
        text = text.strip()
        entries += [(license_id, kind, part) for part in {text, *(p for p in text.split("\n\n") if p.startswith("Permission"))}]
    texts = {name: Path(__file__).with_name("license_texts").joinpath(f"{name}.txt").read_text(encoding="utf-8").strip() for name in KINDS}
    holders = defaultdict(set)
    for name, text in texts.items():
        entries.append((name, KINDS[name], text))
        for part in re.split(r"\n[ \t\r]*\n", text):
            if re.match(GRANT, part):
                holders[" ".join(part.split())].add(name)
    entries += [(name, KINDS[name], part) for part, names in holders.items() if len(names) == 1 for name in names]
    return (spark.createDataFrame(entries, "license_id string, kind string, text string")
            .select("license_id", "kind", F.sha2(canonical(F.col("text")), 256).alias("digest")).dropDuplicates(["digest"]))


def scan_licenses(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it: doc_id, license_id, kind, n_places and first_place.

    ``first_place`` is the number of the line or paragraph, -1 when the whole text is the
    licence. Null and empty texts hold none; documents without a licence have no row; rows
    that repeat an id count together; other columns are ignored.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    text = F.coalesce(F.col(text_col), F.lit(""))
    whole = F.array(F.struct(F.lit(-1).alias("place"), text.alias("unit")))

    def numbered(pattern):
        return F.transform(F.split(text, pattern), lambda unit, i: F.struct(i.alias("place"), unit.alias("unit")))

    # A text without a blank line is its only paragraph; one without a line break is its only line.
    units = F.when(F.contains(text, F.lit("\n")), F.concat(
        whole, numbered("\n"), F.when(text.rlike(r"\n[ \t\r]*\n"), numbered(r"\n[ \t\r]*\n")).otherwise(F.array().cast("array<struct<place:int,unit:string>>")))
    ).otherwise(whole)
    rows = docs.select(F.col(id_col).alias("doc_id"), F.explode(units).alias("u"))
    found = rows.select("doc_id", "u.place", F.sha2(canonical(F.col("u.unit")), 256).alias("digest"))
    # Known licences are a reference table; Spark broadcasts it below its size limit and shuffles thin digests beyond.
    return (found.join(known, "digest").groupBy("doc_id", "license_id", "kind")
            .agg(F.countDistinct("place").alias("n_places"), F.min("place").alias("first_place")))
