"""Licence notices: each known wording is found as its own licence, also when some of its words differ."""

import random

import pytest

from landledger.llm import licenses
from landledger.llm.license_wordings import BSD_END, BSD_START, GNU_HEADER, TEXTS, wordings

PROSE = "the river carries silt past the old mill and children count the boats from the bridge before supper"


def prose(rng, n):
    return " ".join(rng.choice(PROSE.split()) for _ in range(n))


@pytest.mark.parametrize(("name", "wording"), wordings())
def test_every_wording_is_its_own_licence(name, wording):
    rng = random.Random(3)
    text = f"{prose(rng, 120)}\n\n{wording}\n\n{prose(rng, 150)}"
    found = list(licenses.notices(text))
    assert {n[2] for n in found} == {name}
    assert text[found[0][0] : found[0][1]].split()[0] == wording.split()[0]


@pytest.mark.parametrize(("name", "text"), TEXTS.items())
def test_compression_finds_the_changed_text_of_a_licence(name, text):
    rng = random.Random(4)
    changed = " ".join("changed" if rng.random() < 0.06 else word for word in text.split())
    ranking = [template.license for _, template in licenses.ranked(f"{prose(rng, 60)} {changed} {prose(rng, 60)}")]
    # A text that holds all of another one, as with the two BSD texts, saves as much; exact differences then decide.
    assert name in ranking[:2] and len(set(ranking)) > 3
    assert {n[2] for n in licenses.notices(f"Copyright (c) 2020 Someone\n{changed}")} == {name}


def test_related_licences_are_told_apart():
    texts = {
        "Licensed under the GNU Affero General Public License, version 3.": {"AGPL-3.0"},
        "Licensed under the GNU Lesser General Public License, version 3.": {"LGPL-3.0"},
        "Licensed under the GNU General Public License, version 3.": {"GPL-3.0"},
        GNU_HEADER.format(kind="", version="2").replace(" ", "\n * ", 20): {"GPL-2.0-or-later"},
        "Licensed under the GNU General Public License, version 7.": set(),
        "Licensed under the Eiffel Forum License, version 2.": set(),
        BSD_START + BSD_END: {"BSD-2-Clause"},
        "Her driving licence, version unknown, is free software to nobody.": set(),
        "": set(),
    }
    assert {text: {n[2] for n in licenses.notices(text)} for text in texts} == texts


def test_tables_without_rows_and_long_or_repeated_texts(spark):
    rng = random.Random(5)
    long = f"{prose(rng, 60_000)} Licensed under the MIT License. {prose(rng, 60_000)}"
    # Columns named like the operator's own must not disturb it.
    docs = spark.createDataFrame([(1, long, "a"), (1, long, "a"), (2, None, "b")], "doc_id long, text string, license string")
    rows = licenses.find_licenses(docs).collect()
    assert [(r.doc_id, r.license) for r in rows] == [(1, "MIT")] * 2
    assert "MIT License" in long[rows[0].start : rows[0].end]
    assert licenses.find_licenses(docs.limit(0)).collect() == []
