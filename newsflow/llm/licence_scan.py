"""Recognising licence texts by the digest of their canonical form.

Two texts are the same licence if they differ only in case, punctuation, white space,
copyright statements, a title and equivalent spellings.  All of that is normalised away, and the digest
of what is left is looked up among those of the known licences.  Whole documents are
looked up, and each line as a text of its own, since documents often carry a licence
notice on a line.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.catalog import read_table
from newsflow.operators.lineage import materialize
from newsflow.operators.lookup import broadcast_if_small

# Notices with which a work names its licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0."],
}

# What stands between a licence's terms and its appendix.
END = "END OF TERMS AND CONDITIONS"

# Spellings that mean the same, in lower case and without punctuation; the second is canonical.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "non infringement": "noninfringement",
    "merchantibility": "merchantability", "acknowledgement": "acknowledgment", "favour": "favor",
    "organisation": "organization", "whilst": "while", "wilful": "willful", "per cent": "percent",
    "and or distribute": "and distribute", "1 redistributions": "redistributions", "2 redistributions": "redistributions",
    "3 neither": "neither", "http ": "https ",
}

# Words with which licences go on after a copyright statement, if both are on one line.
OPENINGS = ["permission is hereby granted", "permission to use", "redistribution and use", "everyone is permitted",
            "licensed under", "released under", "this program is free software", "this library is free software",
            "this work is licensed", "permission is granted", "gnomovision comes with", "this program comes with",
            "all rights reserved"]

# Who holds the copyright: a sign or a year follows the word, or a year the sign, which licence terms do not have.
COPYRIGHT = (r"(?im)(?:\b(?:portions|parts|original work|modified work)\s+)?"
             r"(?:\bcopyright:?\s*(?:©|\(c\)|\d{4}|[\[{<]y)|©|\(c\)\s*(?:copyright|\d{4}))"
             rf".*?(?=$|\b(?:{'|'.join(OPENINGS)}))|\ball rights reserved\b")

# Where the Free Software Foundation has been.
ADDRESS = r"(?i)\b(?:51 franklin|59 temple|675 mass)\b[\s\S]{1,80}?\busa\b|<?https?://(?:www\.)?fsf\.org/?>?"

# A title that some copies of a short licence have; longer licences always have theirs.
TITLE = (r"(?m)^ *(?:the )?(?:mit|expat|isc|(?:bsd )?(?:[023]|zero|two|three) clause(?: bsd)?(?: new or revised| simplified)?"
         r"|(?:(?:new|modified|revised|simplified) )?bsd) licen[cs]e(?: mit| expat| isc| 0bsd)?(?: |$)")

# Places where a licence names its holder, and what stands there instead.
HOLDERS = {
    r"\bneither\s+the\s+names?\s+of\s[\s\S]{1,100}?\snor\s+the\s+names\s+of\b": "neither the name of the holder nor the names of",
    r"\bsoftware\s+is\s+provided\s+by\s[\s\S]{1,100}?\sas\s+is\b": "software is provided by the holder as is",
    r"\bevent\s+shall\s[\s\S]{1,100}?\sbe\s+liable\s+for\s+any\s+direct\b": "event shall the holder be liable for any direct",
}


def canonical_lines(text: Column) -> Column:
    """``text`` with every line in canonical form; lines stay apart."""
    text = F.lower(F.regexp_replace(F.regexp_replace(text, COPYRIGHT, ""), ADDRESS, ""))
    text = F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " "), TITLE, "")
    text = reduce(lambda t, h: F.regexp_replace(t, *h), HOLDERS.items(), text)
    return _spelled(text)


def _spelled(text: Column) -> Column:
    return reduce(lambda t, s: F.replace(t, F.lit(s[0]), F.lit(s[1])), SPELLINGS.items(), text)


def whole_text(lines: Column) -> Column:
    """Canonical lines as one text; spellings may have been split between lines."""
    return F.trim(_spelled(F.regexp_replace(lines, r"\s+", " ")))


def known_licences(spark: SparkSession) -> DataFrame:
    """``(licence, text)``: the notices above and the full texts in the folder ``licences``.

    Texts with an appendix on how to apply them are also known without it.
    """
    full = [(p.stem, p.read_text()) for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
    full += [(name, text[:text.index(END) + len(END)]) for name, text in full if END in text]
    return spark.createDataFrame([(k, t) for k, texts in NOTICES.items() for t in texts] + full,
                                 "licence string, text string")


def scan_licences(docs: DataFrame, licences: DataFrame) -> DataFrame:
    """``(doc_id, licence, notices)`` for every row of ``docs``.

    ``licence`` is the one that the whole text is, else NULL; ``notices`` are those that
    some line is, sorted.  NULL and empty texts match nothing.  Several licences with one
    canonical text count as the first by name.
    """
    canonical = whole_text(canonical_lines(F.col("text")))
    known = (licences.select("licence", canonical.alias("text")).where("text != ''")
             .groupBy("text").agg(F.min("licence").alias("licence"))
             .select("licence", F.length("text").alias("size"), F.sha2("text", 256).alias("digest")))
    lines = F.transform(F.split("lines", "\n"), lambda line: F.trim(line))
    # a line can only be a licence if it is as long as one
    sizes = [r["size"] for r in known.select("size").distinct().orderBy("size").collect()]
    lines = F.array_distinct(F.filter(lines, lambda line: F.length(line).isin(sizes)))
    row = ["doc_id", "key"]
    digests = materialize(
        docs.select("doc_id", F.xxhash64("text").alias("key"), canonical_lines(F.col("text")).alias("lines"))
        .select(*row, F.sha2(whole_text(F.col("lines")), 256).alias("digest"),
                F.transform(lines, lambda line: F.sha2(line, 256)).alias("line_digests")))
    known = broadcast_if_small(known.select("licence", "digest"))
    notices = (digests.select(*row, F.explode("line_digests").alias("digest")).join(known, "digest")
               .groupBy(*row).agg(F.array_sort(F.collect_set("licence")).alias("notices")))
    same = F.col("d.doc_id").eqNullSafe(F.col("n.doc_id")) & F.col("d.key").eqNullSafe(F.col("n.key"))
    return (digests.join(known, "digest", "left").alias("d").join(notices.alias("n"), same, "left")
            .select("d.doc_id", "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))


def licence_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: the licence that it is, and the licences of notices in it."""
    return scan_licences(read_table(spark, base_dir, "documents"), known_licences(spark))
