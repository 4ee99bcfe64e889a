"""Find licence texts by their canonical digest.

A text is brought to one spelling: lower case, no copyright lines, no
punctuation, one variant of words that licences spell differently. Equal texts
then have equal SHA-256 digests, and one hash join names the licence.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = Path(__file__).with_name("licence_texts")

#: Short statements that stand for a licence when they fill a line or a text.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License.", "The MIT License", "SPDX-License-Identifier: MIT"],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC0-1.0": ["Released under CC0 1.0.", "SPDX-License-Identifier: CC0-1.0"],
}

#: Spellings that mean the same in licences: pattern -> the one that is kept.
SPELLINGS = {
    r"\blicence": "license",
    r"\bsub license": "sublicense",
    r"\bnon commercial": "noncommercial",
    r"\bauthorise": "authorize",
    r"\borganisation": "organization",
    r"\bfavour": "favor",
    r"\bfulfil\b": "fulfill",
    r"\bcopyright owner": "copyright holder",
    r"\bcopyright holders\b": "copyright holder",
    r"\bregents (?=(?:and|or) contributors\b)": "copyright holder ",
    r"\b(?:[0-9] )?neither the names? of (?:[^ ]+ ){1,12}?nor the names? of (?:its|their|the|any) contributors\b": "neither the holder nor contributors",
    r"\b[0-9] (?=redistributions )": "",
    r"\b(?:675 mass ave cambridge ma 02139|59 temple place (?:suite 330 )?boston ma 02111 1307|51 franklin st(?:reet)? (?:fifth floor )?boston ma 02110 1301)(?: usa)?(?: |$)": "",
    r"\bhttps\b": "http",
    r"\b(?:this (?:work|software|file|text|document) is )?(?:released|distributed|available|licensed) under (?:the )?": "licensed under ",
    r"\bversion (?=[0-9])": "",
}

#: In every text that SPELLINGS changes; others skip the replacements.
RESPELLED = (
    r"licence|sub license|non commercial|authorise|organisation|favour|fulfil|copyright owner|copyright holders|https|(?:ed|available) under |version [0-9]"
    r"|regents |neither the name|[0-9] redistributions |ma 02(?:139|11)"
)

#: A line that names who holds the copyright; sentences of licences can also have these words at the start of a line.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\p{N}\n©]*(?:"
    r"copyright\b(?![\"”']| (?:notice|holder|owner|licen[cs]e|laws?\b|line\b|also\b|on\b|and\b|or\b|of\b|in\b|are\b|if\b"
    r"|interest|statement|permission|disclaimer|treaty|doctrines|resulting|the (?:software|library)\b))"
    r"|©|\(c\)(?= *copyright|[^\n]*\b(?:19|20)[0-9]{2}\b)|all rights reserved)[^\n]*+$"
)
LAST_TERM = "END OF TERMS AND CONDITIONS"


def canonical(text: Column) -> Column:
    """The text in its one spelling; '' for NULL and for texts without a word."""
    out = F.lower(F.coalesce(text, F.lit("")))
    out = F.regexp_replace(out, COPYRIGHT_LINE, " ")
    out = F.regexp_replace(F.replace(out, F.lit("&"), F.lit(" and ")), r"[^\p{L}\p{N}]++", " ")
    respell = lambda t: reduce(lambda c, s: F.regexp_replace(c, s[0], s[1]), SPELLINGS.items(), t)
    return F.trim(F.transform(F.array(out), lambda t: F.when(F.regexp_like(t, F.lit(RESPELLED)), respell(t)).otherwise(t))[0])


def known_licences(spark: SparkSession) -> DataFrame:
    """(licence, text) of the licences and notices that this package holds.

    Licences with advice on their use after the last term are held with and without it.
    """
    full = [(p.stem, p.read_text(encoding="utf-8")) for p in sorted(TEXTS.glob("*.txt"))]
    terms = [(k, t[: t.index(LAST_TERM) + len(LAST_TERM)]) for k, t in full if LAST_TERM in t]
    return spark.createDataFrame([*full, *terms, *((k, t) for k, texts in NOTICES.items() for t in texts)], "licence string, text string")


def find(docs: DataFrame, licences: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, line, licence): each document, or line of one, that is a licence text.

    ``line`` counts from 1, and is 0 when the whole text is the licence; a text
    of one line gives both. ``licences`` (licence, text) may share a canonical
    text; the smallest name then stands for all. Empty and NULL texts match nothing.
    """
    known = (
        licences.select("licence", canonical(F.col("text")).alias("canonical"))
        .where("canonical <> '' AND licence IS NOT NULL")
        .groupBy(F.sha2("canonical", 256).alias("digest"))
        .agg(F.min("licence").alias("licence"))
    )
    text = F.coalesce(F.col(text_column), F.lit(""))
    parts = docs.select(F.col(id_column).alias("id"), F.posexplode(F.concat(F.array(text), F.split(text, "\n", -1))).alias("line", "part"))
    digests = parts.select("id", "line", canonical(F.col("part")).alias("canonical")).where("canonical <> ''")
    digests = digests.select("id", "line", F.sha2("canonical", 256).alias("digest"))
    return digests.join(known, "digest").select(F.col("id").alias(id_column), "line", "licence")
