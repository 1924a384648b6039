"""Whole-text licences in the many ways that people write them."""

from pathlib import Path

import pytest

from stockpareto.llm.license_digests import known_licenses, whole_text_licenses
from stockpareto.llm.license_texts import LICENSES

TEXTS = {name: text for name, _, text in LICENSES}


def _found(spark, texts):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, digest string")
    rows = sorted(whole_text_licenses(docs, known_licenses(spark)).collect(), key=lambda r: r.id)
    assert [r.id for r in rows] == list(range(len(texts)))
    return [r.license_id for r in rows]


def test_every_known_text_is_found_under_its_own_name(spark):
    assert _found(spark, list(TEXTS.values())) == list(TEXTS)


def test_long_licences_are_found_with_and_without_their_closing_instructions(spark):
    folder = Path("/usr/share/common-licenses")
    names = {"Apache-2.0": "Apache-2.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0",
             "MPL-2.0": "MPL-2.0", "CC0-1.0": "CC0-1.0"}
    if not all((folder / name).exists() for name in names):
        pytest.skip("no licence texts on this machine")
    texts = [(folder / name).read_text() for name in names]
    assert _found(spark, texts) == list(names.values())
    short = [text.split("END OF TERMS AND CONDITIONS")[0] for text in texts]
    assert _found(spark, [text.replace("http://", "https://") for text in short]) == list(names.values())
    assert _found(spark, [text + " More." for text in texts]) == [None] * len(texts)


def test_case_punctuation_owners_and_spelling_do_not_matter(spark):
    mit = TEXTS["MIT"]
    same = [mit.upper(), "MIT License\n\nCopyright (c) 2020 Some One\n\n" + mit, " ".join(mit.split()),
            "// Copyright © 1999-2003, A & B\n// All rights reserved.\n" + "\n".join("// " + x for x in mit.split("\n")),
            mit.replace('"', "''").replace("sublicense", "sub-licence").replace(",", " ,")]
    assert _found(spark, same) == ["MIT"] * len(same)


def test_other_texts_do_not_match(spark):
    mit = TEXTS["MIT"]
    other = [None, "", " ", "Released under the MIT License.", mit + " More.", mit.replace("free of charge", "for a fee"),
             "copyright notice and this permission notice\n" + mit, "x " * 50000]
    assert _found(spark, other) == [None] * len(other)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    known = known_licenses(spark)
    docs = spark.createDataFrame([(None, TEXTS["ISC"]), (1, TEXTS["ISC"]), (1, TEXTS["ISC"])], "doc_id long, text string")
    assert [r.license_id for r in whole_text_licenses(docs, known.union(known)).collect()] == ["ISC"] * 3
    assert whole_text_licenses(docs.limit(0), known).count() == 0
    assert whole_text_licenses(docs, known.limit(0)).filter("license_id IS NULL").count() == 3
