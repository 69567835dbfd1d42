"""Licence scan: canonical digests of whole texts and lines, looked up among known licences."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.llm.documents import document_key, text_or_empty

# One-line notices by which works name their licence.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC-BY-SA-4.0": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
    ],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License."],
}

# A notice that names no licence but reserves the rights.
RESERVED = "All rights reserved."

# Titles of the licence texts that are stored without one. The others begin with theirs.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License', "The BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License', "The BSD 3-Clause License"],
    "ISC": ["ISC License", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "Zlib": ["zlib License", "The zlib License", "The zlib/libpng License"],
}
# Ends the terms of some licences; advice on their use may follow.
END = "END OF TERMS AND CONDITIONS"

# What begins a copyright line, and not a line of terms that wraps before "copyright" or "(c)".
STATED = (
    r"^(copyright\b(?!\W*($|(also|and|are|disclaimer|doctrines|holders?|if|interest|law|licen[cs]e|like|line|notices?|on|or|owner|ownership|patent"
    r"|permission|resulting|statement|those|treaty)\b))|\(c\)\s*copyright\b|\(c\).*\b\d{4}\b|©)"
)

# Spellings that mean the same in licence texts: the one found and the one compared.
EQUIVALENT = {
    "licence": "license",
    "sublicence": "sublicense",
    "organisation": "organization",
    "acknowledgement": "acknowledgment",
    "noncommercial": "non commercial",
    "merchantibility": "merchantability",
    "whilst": "while",
    "copyright owner": "copyright holder",
}


def canonical(line: Column) -> Column:
    """A line in lower case, without punctuation and extra space, in one spelling; a
    copyright line becomes empty."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    for found, compared in EQUIVALENT.items():
        words = F.replace(words, F.lit(found), F.lit(compared))
    stated = F.lower(F.ltrim(line)).rlike(STATED)
    return F.when(stated, F.lit("")).otherwise(words)


def digests(text: Column) -> Column:
    """Digests of a whole text and of its lines; empty lines have none. Rights notices that
    stand with other lines, as below the copyright line of a licence, don't count for the whole."""
    lines = F.filter(F.transform(F.split(text, "\n", -1), canonical), lambda x: x != "")
    terms = F.filter(lines, lambda x: x != canonical(F.lit(RESERVED)))
    terms = F.when(F.size(terms) > 0, terms).otherwise(F.slice(lines, 1, 1))
    whole = F.struct(F.lit(True).alias("whole"), F.md5(F.array_join(terms, " ")).alias("digest"))
    each = F.transform(lines, lambda x: F.struct(F.lit(False).alias("whole"), F.md5(x).alias("digest")))
    return F.when(F.size(lines) > 0, F.concat(F.array(whole), each))


def _forms(licence: str, text: str) -> list[str]:
    """A licence text with and without its title, and with and without what follows its terms."""
    if licence in TITLES:
        return [text, *[f"{title}\n\n{text}" for title in TITLES[licence]]]
    forms = [text, text.split("\n\n", 1)[1]]
    return forms + [form[: form.index(END) + len(END)] for form in forms if END in form]


def known_licences(spark: SparkSession) -> DataFrame:
    """The licence texts and notices of this package → licence, text."""
    files = (resources.files("casework.llm") / "licences").iterdir()
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in files if f.name.endswith(".txt")]
    texts = [(name, form) for name, text in texts for form in _forms(name, text)]
    notices = [(k, t) for k, notices in NOTICES.items() for t in notices] + [("All rights reserved", RESERVED)]
    return spark.createDataFrame(sorted(texts + notices), "licence string, text string")


def scan_licences(docs: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find known licences → one row per input row: id, `licences` (sorted names, empty if
    none), `is_licence` (the whole text is one).

    `known` holds licence and text, a list of known licences of at most some thousands, and
    is sent to every executor. A licence is found where the whole text of a document, or one
    of its lines, equals it after `canonical`. Null and empty texts have none. Rows that
    repeat id and text get the same result.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    table = known.select("licence", F.explode(digests(F.col("text"))).alias("d")).filter("d.whole").select("licence", "d.digest").distinct()
    found = (
        docs.select(document_key(id_col, text_col).alias("document"), F.explode(digests(text_or_empty(text_col))).alias("d"))
        .select("document", "d.*")
        .join(F.broadcast(table), "digest")
        .groupBy("document")
        .agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.max("whole").alias("is_licence"))
    )
    rows = docs.select(document_key(id_col, text_col).alias("document"), F.col(id_col).alias("id"))
    return rows.join(found, "document", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("licences", F.array().cast("array<string>")).alias("licences"),
        F.coalesce("is_licence", F.lit(False)).alias("is_licence"),
    )
