"""Recognising known licences by the digest of their canonical text.

A text is brought to a canonical form in which copies of one licence agree: lower case,
words only, no copyright lines, one spelling for words that are written differently.
Whole texts are then looked up by digest in a table of known licences. The same lookup
is made for every line on its own, which finds the one-line notices inside documents.

All of it is built-in expressions; the texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caskline.llm.licence_texts import KNOWN_LICENCES

# Words that licences spell in several ways, and the form they are given. Punctuation is gone by then.
# A line may end between two of them.
SPELLINGS = (("licen[cs]e", "license"), ("licen[cs]ed", "licensed"), ("sublicen[cs]e", "sub license"),
             ("noninfringement", "non infringement"), (r"copyright([ \n]+)(?:owners?|holder)", "copyright$1holders"),
             ("https?", "http"), ("v(?:ersion)?([0-9])", "version $1"), (r"v([ \n]+[0-9])", "version$1"))

# Notices whose end is known, wherever they stand: those of the licence texts themselves, and blanks to fill in.
_OWN_NOTICE = (r"(?i)copyright\s+(?:\(c\)\s*)?(?:[0-9][0-9,\s-]*free\s+software\s+foundation,\s+inc\.(?:\s*<http[^>]*>)?"
               r"|[<\[{](?:year|yyyy)[>\]}]\s+[<\[{][^>\]}]*[>\]}]|year\s+name\s+of\s+author)")
# Other notices fill their line. "Copyright" alone may also start a line of the licence: a sign, a year or a name must follow.
_COPYRIGHT_LINE = (r"(?m)^[ \t#*/;-]*(?:(?i:copyright)[ \t]*(?:(?i:\(c\))|©|[0-9]{4})|(?i:\(c\))[ \t]*[0-9]{4}|©"
                   r"|Copyright:?[ \t]+(?!Holder|Owner|Notice|Licen|Law)\p{Lu})[^\n]*$|^[ \t#*/;-]*(?i:all rights reserved)\.?[ \t]*$")


def canonical_lines(text: Column | str) -> Column:
    """The lines of a text in canonical form; one without words is empty."""
    text = F.lower(F.regexp_replace(F.regexp_replace(text, _OWN_NOTICE, ""), _COPYRIGHT_LINE, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, common in SPELLINGS:
        text = F.regexp_replace(text, rf"\b{spelling}\b", common)
    return F.transform(F.split(text, "\n"), lambda line: F.trim(line))


def _digest(canonical: Column) -> Column:
    return F.when(canonical != "", F.sha2(canonical, 256))


def _whole(lines: Column) -> Column:
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def known_digests(spark: SparkSession, licences: tuple[tuple[str, str], ...] = KNOWN_LICENCES) -> DataFrame:
    """(digest, licence) of licence texts given as (licence, text)."""
    known = spark.createDataFrame(list(licences), "licence string, text string")
    return known.select(_digest(_whole(canonical_lines("text"))).alias("digest"), "licence").distinct()


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """(doc_id, line, licence): known licences found in ``docs`` (doc_id, text).

    Line 0 stands for the whole text; lines count from 1. ``known`` has (digest, licence).
    Null texts and lines without words match nothing; repeated rows match each.
    """
    lines = docs.select("doc_id", canonical_lines("text").alias("lines"))
    units = lines.select("doc_id", F.posexplode(F.concat(F.array(_whole(F.col("lines"))), F.col("lines"))).alias("line", "unit"))
    return (units.where(F.col("unit") != "").select("doc_id", "line", F.sha2("unit", 256).alias("digest"))
            .join(known, "digest").select("doc_id", "line", "licence"))
