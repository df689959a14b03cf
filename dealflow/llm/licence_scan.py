"""Licences in a corpus, by the digest of whole texts in a canonical form.

The canonical form is in lower case, without punctuation, copyright lines and
titles, and spells equivalent words one way. Two texts with equal forms are the same
licence, so a join of digests finds them, however they were typed or wrapped.
Two kinds of text are looked up: whole documents, against full licences, and
single lines, against the one-line notices with which a document names its
licence; of a notice, only the licence's name counts, not the phrase around it.

The known texts are a parameter; they are few and are measured before they are
broadcast. A null or empty text has no licence. Repeated rows are looked up
each. Other columns are ignored.
"""

from __future__ import annotations

from functools import reduce
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that mean the same in a licence: variant, kept form.
EQUIVALENT = {"licence": "license", "licenced": "licensed", "licences": "licenses", "sub license": "sublicense", "non infringement": "noninfringement",
              "merchantibility": "merchantability", "acknowledgement": "acknowledgment", "organisation": "organization", "favour": "favor",
              "per cent": "percent", "copyright owner": "copyright holder", "https": "http",
              "regents and contributors": "copyright holders and contributors", "regents or contributors": "copyright holder or contributors",
              "1 redistributions of source": "redistributions of source", "2 redistributions in binary": "redistributions in binary", "3 neither the name": "neither the name"}
#: Lines that differ between copies of one licence: who holds the copyright, and the address to write to.
HOLDER = (r"(?m)^[^\w\n]*(?:copyright\s*(?:\(c\)|©|\d{4}|<|\[|the [^\n]*(?:authors|contributors|developers|regents))|(?:\(c\)|©)\s*\d{4}|all rights reserved[^\w\n]*$"
          r"|51 franklin st|59 temple place|675 mass ave)[^\n]*$")
#: Title lines, which copies of short licences have or lack.
TITLE = (r"(?m)^[^\w\n]*(?:spdx-license-identifier:[^\n]*|(?:the\s+)?(?:mit|expat|isc|zlib|0?bsd|(?:new|modified|revised|simplified|zero-clause|(?:\d|two|three)[- ]clause) bsd"
         r"|boost software license|(?:the )?unlicense)\b[^\n.,;:]{0,60}(?:1\.0[^\n]{0,30})?)$")
#: What stands before and after a licence's name in a one-line notice.
BEFORE = (r"^(?:(?:(?:this|the|our|all|its) (?:\S+ ){0,6}?(?:is|are) |(?:it|code|text|content) is )?(?:dual |also |made |freely )?(?:licensed|released|distributed|published|provided|available|offered|shared)"
          r" (?:to you )?under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?|(?:spdx license identifier|license) "
          r"|(?:publié|distribué|diffusé)e?s? sous (?:la )?(?:license )?|(?:veröffentlicht|lizenziert|lizensiert) unter (?:der )?|(?:publicad|distribuid|licenciad)[oa]s? bajo (?:la )?(?:licencia )?)")
AFTER = (r"(?: (?:international|unported|generic|only|or later|or newer|or (?:at your option )?any later version|license|lizenz|the license|(?:please )?see .*|you may not use .*))+$")


def _names() -> dict[str, list[str]]:
    """Licences and how notices name them."""
    names = {"MIT": ["MIT", "MIT/X11", "Expat"], "ISC": ["ISC"], "Zlib": ["zlib", "zlib/libpng"], "0BSD": ["0BSD", "Zero-Clause BSD"], "Unlicense": ["Unlicense"],
             "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "two-clause BSD", "Simplified BSD", "BSD 2-Clause Simplified"],
             "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "three-clause BSD", "New BSD", "Modified BSD", "Revised BSD"],
             "BSL-1.0": ["Boost Software License 1.0", "Boost Software License, Version 1.0", "BSL-1.0"],
             "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero", "Creative Commons Zero 1.0"]}
    versions = {"Apache": ("Apache License|Apache Software License|Apache|ASL", "2.0"), "MPL": ("Mozilla Public License|MPL", "1.1 2.0"), "EPL": ("Eclipse Public License|EPL", "1.0 2.0"),
                "GPL": ("GNU General Public License|GNU GPL|GPL|General Public License", "1.0 2.0 3.0"), "AGPL": ("GNU Affero General Public License|GNU AGPL|AGPL", "3.0"),
                "LGPL": ("GNU Lesser General Public License|GNU Library General Public License|GNU LGPL|LGPL", "2.0 2.1 3.0"), "GFDL": ("GNU Free Documentation License|GNU FDL|GFDL", "1.2 1.3")}
    for licence, (titles, numbers) in versions.items():
        for number in numbers.split():
            names[f"{licence}-{number}"] = [title + between + n for title in titles.split("|") for between in (" ", ", version ", " v", " v.", "v", " (" + licence + ") version ", " (" + licence + ") v")
                                            for n in {number, number.removesuffix(".0")}]
    words = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
        title = "-".join(words[t] for t in terms.split("-"))
        for number in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            names[f"CC-{terms}-{number}"] = [f"{t} {number}" for t in (f"CC {terms}", f"Creative Commons {terms}", f"Creative Commons {title}", f"Creative Commons {title.replace('Share', 'Share ').replace('Non', 'Non-')}")]
    return names


#: One-line notices: licence, text.
NOTICES = [(licence, f"Licensed under {name}") for licence, names in _names().items() for name in names]
#: Every known licence holds one of the first words, every notice one of the second.
HINTS = {"document": ("licen", "warrant"), "line": ("licen", "lizen", "under", "sous", "unter", "bajo")}
#: Known texts above this number are joined, not broadcast.
BROADCAST_ROWS = 10_000


def known_texts() -> list[tuple[str, str, str]]:
    """``(licence, scope, text)`` of the licences, with and without their appendix, and of the notices that come with the library."""
    full = [(p.stem, "document", p.read_text()) for p in sorted((Path(__file__).parent / "licences").glob("*.txt"))]
    end = "END OF TERMS AND CONDITIONS"
    terms = [(name, scope, text[:text.index(end)] + rest) for name, scope, text in full if end in text for rest in ("", end)]
    return full + terms + [(name, "line", text) for name, text in NOTICES]


def canonical(text: Column, scope: str) -> Column:
    """The form in which equal licences (scope: document) or notices (line) are equal texts."""
    lines = F.regexp_replace(F.lower(text), HOLDER, " ")
    if scope == "document":
        lines = F.regexp_replace(lines, TITLE, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(lines, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, kept in EQUIVALENT.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {kept} "))
    words = F.trim(words)
    if scope == "line":
        return F.regexp_replace(F.regexp_replace(words, BEFORE, "under "), AFTER, "")
    return F.regexp_replace(words, r"neither the names? of .{1,200}? nor the names of (?:its|any|the) contributors", "neither the name of the copyright holder nor the names of its contributors")


def scan_licences(docs: DataFrame, known: list[tuple[str, str, str]] | None = None) -> DataFrame:
    """``doc_id``, ``licence``, ``scope`` (document or line) and ``times`` for each licence that a document is or names."""
    table = docs.sparkSession.createDataFrame(known if known is not None else known_texts(), "licence string, scope string, text string")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    units = {"document": docs, "line": docs.select("doc_id", F.explode(F.split("text", "\n")).alias("text"))}

    def digests(rows: DataFrame, scope: str, *columns: str) -> DataFrame:
        return rows.select(*columns, F.lit(scope).alias("scope"), F.sha2(canonical(F.col("text"), scope), 256).alias("digest"))

    found = []
    for scope, rows in units.items():
        rows = rows.where(F.trim("text") != "")
        if known is None:  # a quick look spares most texts the canonical form
            rows = rows.where(reduce(lambda a, b: a | b, (F.lower("text").contains(hint) for hint in HINTS[scope])))
        texts = digests(table.where(F.col("scope") == scope), scope, "licence").distinct()
        if len(known or ()) <= BROADCAST_ROWS:
            texts = F.broadcast(texts)
        found.append(digests(rows, scope, "doc_id").join(texts, ["scope", "digest"]))
    return found[0].unionByName(found[1]).groupBy("doc_id", "licence", "scope").agg(F.count("*").alias("times"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """The licences that documents are or name."""
    return scan_licences(spark.read.parquet(f"{root}/documents.parquet"))
