"""Finding documents that are nothing but a known licence text.

Texts are brought to a canonical form -- case, punctuation, white space,
titles, copyright lines, named parties and equivalent spellings do not count -- and their digests
are looked up among those of known licences.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that licence texts use for the same word, in canonical form.
SPELLINGS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "copyright owners": "copyright holders",
    "merchantibility": "merchantability",
    "favour": "favor",
    "https": "http",
    "whilst": "while",
    "per cent": "percent",
}
#: Line between the terms of a licence and its appendix.
END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# Words after "copyright" where a line of a licence goes on, rather than naming a holder.
_PROSE = "notices?|holders?|owners?|licen[cs]es?|laws?|statements?|interests?|protection|treaty|treaties|disclaimers?"
_PROSE += "|permission|and|or|in|is|to|of|on|the|for|as|with|by|that|which|may|shall|status"
# Words with which a licence begins after its title and copyright lines.
_BEGINS = "permission is hereby|permission to use|redistribution and use|redistributions? of|licensed under|everyone is permitted"
_BEGINS += "|this program|this software|this library"
#: Lines that name a copyright holder, by a sign, a year anywhere or their place at the start of a paragraph;
#: a licence that follows on the same line stays.
COPYRIGHT_LINE = (
    r"(?m)^[^\p{L}\n]*(?:copyright[ \t:]*(?:\(c\)|©)|©|\(c\)[ \t]*(?:copyright|\d{4})"
    rf"|copyright\b(?![ \t]+(?:{_PROSE})\b)(?:(?=[^\n]*\b\d{{4}}\b)"
    r"|(?<=(?:\A|\n[^\p{L}\p{N}\n]{0,20}\n)[^\p{L}\n]{0,20}copyright)))"
    rf"[^\n]{{0,300}}?(?=\b(?:{_BEGINS})\b|$)"
    r"|^[^\p{L}\n]*all rights reserved\.?[^\p{L}\n]*$"
)
#: Title and copyright before a short licence, in canonical form.
TITLE = (
    r"^(?:(?:the|an?|new|modified|revised|simplified|open|source|software|license|mit|expat|x11|isc|bsd|[234]|clause|style)\b ?)*"
    r"(?:(?:copyright|c) .{0,150}?)?(?=(?:permission is hereby granted|permission to use copy|redistribution and use in source)\b)"
)
#: Parts of licences that name a party, number a list or give an address, and what stands for them.
PARTS = {
    r"\bneither the names? of .{1,150}? nor the names? of (?:its |the |any |other )*contributors\b": "neither holder nor contributors",
    r"\b(?:provided by|event shall) (?:the )?(?:[^ ]+ ){1,12}?(?=as is\b|be liable\b)": "holder ",
    r"\b[123] (?=redistributions (?:of|in)\b|neither holder\b)": "",
    r"\b(?:51 franklin|59 temple|675 mass) (?:[^ ]+ ){2,9}?usa\b ?": "",
}


def canonical_text(text: str = "text") -> Column:
    """A text as lower-case words with single spaces; null counts as empty."""
    plain = F.lower(F.coalesce(text, F.lit("")))
    plain = F.regexp_replace(plain, COPYRIGHT_LINE, " ")
    plain = F.trim(F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "))
    words = "|".join([*sorted(SPELLINGS, key=len, reverse=True), _BEGINS, "usa"])
    # Only texts with one of the spellings, or words of a licence with such parts, are rewritten.
    found = plain.rlike(rf"\b({words})\b")
    spelled = plain
    for word, same in SPELLINGS.items():
        spelled = F.regexp_replace(spelled, rf"\b{word}\b", same)
    spelled = F.regexp_replace(spelled, TITLE, "")
    for part, same in PARTS.items():
        spelled = F.regexp_replace(spelled, part, same)
    return F.when(found, spelled).otherwise(plain)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``license_id`` and ``text`` of the licences and notices that come with the library.

    Licences with an appendix on how to apply them are often copied without
    it, so they have further rows that end with their terms, or the line after these.
    """
    folder = files("reelhouse.llm").joinpath("license_texts")
    rows = [(x.name.removesuffix(".txt"), x.read_text("utf-8")) for x in folder.iterdir() if x.name.endswith(".txt")]
    parts = [(name, text.partition(END_OF_TERMS)) for name, text in rows if END_OF_TERMS in text]
    rows += [(name, terms + last) for name, (terms, line, _) in parts for last in ("", line)]
    return spark.createDataFrame(sorted(rows), "license_id string, text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the canonical text, and ``license_id`` where a licence has that digest.

    ``licenses`` has ``license_id`` and ``text``; of several with one
    digest the first id counts.  Texts without a letter or digit, null ones
    included, have no digest and match nothing.  Rows stay as many as they
    are, other columns are ignored, an empty table gives an empty one.
    """

    def digests(df: DataFrame, *columns: str) -> DataFrame:
        plain = df.select(*columns, canonical_text().alias("plain"))
        return plain.select(*columns, F.when(F.col("plain") != "", F.sha2("plain", 256)).alias("digest"))

    known = digests(licenses, "license_id").where("digest is not null")
    known = known.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    return digests(docs, "doc_id").join(known, "digest", "left").select("doc_id", "digest", "license_id")
