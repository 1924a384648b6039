"""Texts that are licences as a whole, found by digest.

A text is reduced to what its licence says: case, punctuation, line breaks,
copyright lines and spelling variants go.  What is left is hashed and joined to
the digests of known licences, reduced in the same way.  A licence inside a
longer text does not match.

A null text has no digest and no licence.  Every input row gives one row; other
columns are ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpareto.llm.license_texts import LICENSES
from stockpareto.llm.long_licenses import LONG_LICENSES

#: Lines that name an owner and a year, or reserve all rights.
_OWNER_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright|\(c\)|©)[^\p{L}\p{N}\n]*(?:\(?c\)[^\p{L}\p{N}\n]*)?(?:\d{4}|year|yyyy)[^\n]*"
               r"|all rights reserved[^\p{L}\p{N}\n]*)$")

#: Spellings that count as the same word, as (variant, kept form).
SPELLINGS = (
    ("acknowledgement", "acknowledgment"), ("analogue", "analog"), ("analyse", "analyze"), ("artefact", "artifact"),
    ("authorisation", "authorization"), ("authorised", "authorized"), ("calibre", "caliber"), ("cancelled", "canceled"),
    ("catalogue", "catalog"), ("centre", "center"), ("copyright owner", "copyright holder"), ("emphasised", "emphasized"),
    ("favour", "favor"), ("favourite", "favorite"), ("fulfil", "fulfill"), ("initialise", "initialize"),
    ("judgement", "judgment"), ("labelling", "labeling"), ("labour", "labor"), ("licence", "license"),
    ("maximise", "maximize"), ("modelled", "modeled"), ("non infringement", "noninfringement"), ("offence", "offense"),
    ("optimise", "optimize"), ("organisation", "organization"), ("practise", "practice"), ("programme", "program"),
    ("realise", "realize"), ("recognise", "recognize"), ("signalling", "signaling"), ("sub license", "sublicense"),
    ("utilisation", "utilization"), ("whilst", "while"), ("wilful", "willful"),
)


def canonical(text: Column) -> Column:
    """Lower-case words of a licence text, one space apart, in kept spellings and without owner lines."""
    words = F.trim(F.regexp_replace(F.regexp_replace(F.lower(text), _OWNER_LINE, " "), r"[^\p{L}\p{N}]+", " "))
    kept = words
    for variant, form in SPELLINGS:
        kept = F.regexp_replace(kept, rf"\b{variant}\b", form)
    return F.when(words.rlike(r"\b(?:" + "|".join(variant for variant, _ in SPELLINGS) + r")\b"), kept).otherwise(words)


def text_digest(text: Column) -> Column:
    """Digest of a text's canonical form, by which licences are known."""
    return F.sha2(canonical(text), 256)


def known_licenses(spark: SparkSession) -> DataFrame:
    """``(license_id, digest)`` of common licences, the short ones with and without their titles."""
    texts = [F.struct(F.lit(name).alias("license_id"), F.lit(opening + text).alias("text"))
             for name, title, text in LICENSES for opening in ("", title + "\n\n")]
    short = spark.range(1).select(F.inline(F.array(*texts))).select("license_id", text_digest(F.col("text")).alias("digest"))
    digests = [F.struct(F.lit(name).alias("license_id"), F.lit(digest).alias("digest"))
               for name, found in LONG_LICENSES.items() for digest in found]
    return short.unionByName(spark.range(1).select(F.inline(F.array(*digests))))


def whole_text_licenses(docs: DataFrame, known: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, digest, license_id)`` per input row; ``license_id`` is null for a text that is no known licence.

    ``known`` has ``license_id`` and ``digest``, the ``text_digest`` of the licence.
    Names with one digest count as the first of them.
    """
    digests = known.groupBy("digest").agg(F.min("license_id").alias("license_id"))
    texts = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    return texts.join(digests, "digest", "left").select("id", "digest", "license_id")
