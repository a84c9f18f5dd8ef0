"""Known licences and notices, found by the digest of their canonical text.

A text and each of its lines are brought to canonical form: small letters, equivalent
spellings made one, copyright lines, letters that mark clauses and punctuation left out, white
space single. No step depends on where lines are broken. The digests are joined with those
of the known texts, so only whole texts match.

Odd input: null and empty texts, and lines without words, match nothing. Repeated rows are
reported each. A known text given twice, or under two names, is reported once for each
name. Extra columns are ignored. Empty tables give no rows. Very long texts are treated like others.
"""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Full texts of standard licences, with and without title or appendix, and their notices.
KNOWN_FILE = Path(__file__).with_name("licences.jsonl")

#: Spellings that licence texts use for the same word, in part or in whole, and the form that stands for both.
SPELLINGS = [
    ("acknowledgement", "acknowledgment"),
    ("authoris", "authoriz"),
    ("behaviour", "behavior"),
    ("favour", "favor"),
    ("fulfill", "fulfil"),
    ("holder", "owner"),
    ("https", "http"),
    ("initialis", "initializ"),
    ("judgement", "judgment"),
    ("licence", "license"),
    ("noncommercial", "non commercial"),
    ("noninfring", "non infring"),
    ("organis", "organiz"),
    ("percent", "per cent"),
    ("programme", "program"),
    ("recognis", "recogniz"),
    ("sublicen", "sub licen"),
    ("utilis", "utiliz"),
    ("whilst", "while"),
    ("wilful", "willful"),
]
#: Words after "copyright" where a line goes on with a sentence of the licence.
SENTENCE_WORDS = (
    "also and are disclaimer doctrines holders? if in interests? is laws? licen[cs]e line notices? of on or owners? ownership"
    " patent permission resulting rights? statement the\\s+(?:library|program|software) those treaty"
)
_COPYRIGHT_LINE = (
    r"^[^\p{L}\p{N}]*(?:all rights reserved\W*$|(?:portions\s+|\(c\)\s*)?copyright(?!\p{L}|\W*(?:"
    + SENTENCE_WORDS.replace(" ", "|")
    + r")\b)|©|\(c\)(?=.*\b(?:19|20)\d\d\b))"
)
#: What stands between words, letters that mark clauses included.
_BETWEEN = r"(?:[^\p{L}\p{N}]++(?:\p{L}(?=[.)]))?)++"


def known_licences() -> list[tuple[str, str]]:
    """Name and text of every licence and notice in ``KNOWN_FILE``."""
    rows = map(json.loads, KNOWN_FILE.read_text(encoding="utf-8").splitlines())
    return [(row["licence"], row["text"]) for row in rows]


def canonical_lines(text: Column) -> Column:
    """The words of each line of a text, parted by single spaces; none for copyright lines."""

    def words(line: Column) -> Column:
        found = F.regexp_replace(F.concat(F.lit(" "), line), _BETWEEN, " ")
        for other, usual in SPELLINGS:
            found = F.replace(found, F.lit(other), F.lit(usual))
        return F.when(line.rlike(_COPYRIGHT_LINE), "").otherwise(F.trim(found))

    return F.transform(F.split(F.lower(text), "\n", -1), words)


def canonical(lines: Column) -> Column:
    """The text that canonical lines make up."""
    return F.array_join(F.filter(lines, lambda line: line != ""), " ")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Per match: ``doc_id``, ``line`` (0 for the whole text, else its number), ``licence`` and ``digest``.

    ``known`` has columns ``licence`` and ``text``.
    """
    digests = known.select("licence", canonical(canonical_lines(F.col("text"))).alias("text")).where("text != ''")
    digests = digests.select("licence", F.sha2("text", 256).alias("digest")).distinct()
    lines = F.explode(F.array(canonical_lines(F.col("text").cast("string"))))  # as rows of their own, or each use would clean the lines again
    parts = F.when(F.size("lines") > 1, F.concat(F.array(canonical(F.col("lines"))), "lines")).otherwise(F.col("lines"))
    found = docs.select("doc_id", lines.alias("lines")).select("doc_id", F.posexplode(parts).alias("line", "part")).where("part != ''")
    return found.select("doc_id", "line", F.sha2("part", 256).alias("digest")).join(digests, "digest").select("doc_id", "line", "licence", "digest")
