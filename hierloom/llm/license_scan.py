"""Licence scans: whole texts and single lines, normalised and looked up by digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hierloom.llm.license_texts import LICENSE_NAMES, LICENSE_TEXTS, TITLED_TEXTS

# Spellings that a licence text may use for the same word or phrase, applied in this order to plain text.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "favour": "favor",
    "honour": "honor",
    "whilst": "while",
    "wilful": "willful",
    "non infringement": "noninfringement",
    "copyright holder": "copyright owner",
    "copyright holders": "copyright owners",
    "https": "http",
    "version ": "v",
}
# Where the terms end; instructions for applying the licence may follow or be left out.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
COPYRIGHT_LINE = r"(?i)^\W*(copyright\s*(\(c\)|©|:|\d{4}|\[yyyy\])|\(c\)\s*\d{4}|©|all rights reserved)"
# What a notice says before the licence's name.
GRANT = r"^(this (work|software|file|program|project|document|code) is )?(licensed|released|distributed|available|published) under (the )?(terms of (the )?)?"


# A number before an item of a list: at the start of the text or after the end of a sentence or clause.
LIST_NUMBER = r"(^|[:;.]\s)\s*\(?\d{1,2}[.)](?=\s)"


def plain_lines(text: Column) -> Column:
    """A text's lines in lower case, with single spaces for all that is no letter or digit.

    Copyright lines, blank lines and the numbers of list items fall away.
    """
    unnumbered = F.regexp_replace(text, LIST_NUMBER, "$1")
    lines = F.filter(F.split(unnumbered, "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE) & line.rlike(r"[\p{L}\p{N}]"))
    return F.transform(lines, lambda line: F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")))


def respelled(plain: Column) -> Column:
    """A plain line or text with one spelling for equivalent ones, and "under" for a grant ("released under the ...")."""
    patterns = {rf"\b{spelling}" + (r"(?=\d)" if spelling.endswith(" ") else r"(?!\p{L})"): word for spelling, word in SPELLINGS.items()}
    common = plain
    for pattern, word in patterns.items():
        common = F.regexp_replace(common, pattern, word)
    # Few texts hold any of the spellings; the others are done.
    return F.regexp_replace(F.when(plain.rlike("|".join(patterns)), common).otherwise(plain), GRANT, "under ")


def known_digests(spark: SparkSession) -> DataFrame:
    """(digest, license) of every known licence text, with and without a title, and notice; a few rows per licence."""
    notices = [(name, f"Licensed under {alias}") for name, aliases in LICENSE_NAMES.items() for alias in aliases]
    titled = [
        (name, f"{start}{alias}\n{text}") for name, text in LICENSE_TEXTS.items() for alias in LICENSE_NAMES[name] for start in ("", "The ")
    ]
    terms = [(name, text.partition(END_OF_TERMS)[0] + END_OF_TERMS) for name, text in TITLED_TEXTS.items() if END_OF_TERMS in text]
    known = [*LICENSE_TEXTS.items(), *titled, *TITLED_TEXTS.items(), *terms, *notices]
    texts = spark.createDataFrame(known, "license string, text string")
    return texts.select(_digest(respelled(F.array_join(plain_lines(F.col("text")), " "))).alias("digest"), "license").distinct()


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def find_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, license, whole_text): the licences that each document is or names.

    ``whole_text`` is true if the entire text is the licence (or its notice), false if
    a single line is.  Each finding is listed once per doc_id; documents without one,
    and NULL or empty texts, are not listed.
    """
    lines = docs.select("doc_id", plain_lines(F.col("text")).alias("lines")).select("doc_id", "lines", F.array_join("lines", " ").alias("joined"))
    # Spellings of several words may stand across a line break, so the whole text is respelled after joining.
    whole = F.struct(_digest(respelled(F.col("joined"))).alias("digest"), F.lit(True).alias("whole_text"))
    single = F.transform(
        F.array_distinct("lines"), lambda line: F.struct(_digest(respelled(line)).alias("digest"), F.lit(False).alias("whole_text"))
    )
    units = lines.select("doc_id", F.explode(F.concat(F.array(whole), single)).alias("unit")).select("doc_id", "unit.*")
    found = units.join(F.broadcast(known_digests(docs.sparkSession)), "digest")
    return found.groupBy("doc_id", "license").agg(F.max("whole_text").alias("whole_text"))
