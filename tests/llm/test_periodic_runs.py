"""Runs of repeated words against a plain search of every period."""

import random

import numpy as np

from landledger.llm import periodic_runs


def plain_runs(words):
    """Every maximal stretch by its smallest period, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i - start), period)
                start = i - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words):
    dropped = {i for start, length, period in plain_runs(words) for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def random_words(rng):
    words = []
    while rng.random() < 0.8:
        piece = [rng.choice("abcd") for _ in range(rng.choice([1, 2, 3, 7, 12, 30]))]
        words += (piece * rng.choice([1, 2, 3, 4, 9, 30]))[: rng.randrange(1, 200)]
    return words


TEXTS = [
    None,
    "",
    " \t\n ",
    "one two three",
    "so " * 23,
    "so " * 24,
    "a b \x1c x\n" * 9,
    " ".join(f"w{i}" for i in range(3_000)),
    " ".join(f"w{i % 700}" for i in range(30_000)),
    "na " * 40_000,
]


def collapsed(spark, texts):
    # Columns named like the operator's own must not disturb it.
    rows = [(i, text, "a", "b") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, collapsed string")
    return {r["doc_id"]: ([tuple(run) for run in r["runs"]], r["collapsed"]) for r in periodic_runs.collapse_runs(docs).collect()}


def test_runs_match_a_plain_search(spark):
    rng = random.Random(7)
    texts = [" ".join(random_words(rng)) for _ in range(600)]
    got = collapsed(spark, texts)
    for i, text in enumerate(texts):
        assert got[i] == (plain_runs(text.split()), plain_collapse(text.split())), text


def test_unusual_texts(spark):
    got = collapsed(spark, [*TEXTS, TEXTS[6]])
    assert [got[i] for i in range(4)] == [([], ""), ([], ""), ([], ""), ([], "one two three")]
    assert got[4] == ([], " ".join(["so"] * 23))
    assert got[5] == ([(0, 24, 1)], "so")
    assert got[6] == got[10] == ([(0, 27, 3)], "a b \x1c x")
    assert got[7] == ([], TEXTS[7])
    assert got[8] == ([(0, 30_000, 700)], " ".join(f"w{i}" for i in range(700)))
    assert got[9] == ([(0, 40_000, 1)], "na")


def test_small_groups_and_steps_change_nothing(monkeypatch):
    rng = random.Random(8)
    texts = [[word.encode() for word in random_words(rng)] for _ in range(100)]
    whole = [(runs.tolist(), text) for runs, text in periodic_runs._search(texts)]
    monkeypatch.setattr(periodic_runs, "PAIRS", 50)
    single = [(runs.tolist(), text) for words in texts for runs, text in periodic_runs._search([words])]
    assert whole == single


def test_agreement_of_any_two_places():
    rng = np.random.default_rng(9)
    words = np.append(rng.integers(0, 2, 400), 2)
    words[200:300] = words[50:150]
    i, j = (at.ravel() for at in np.triu_indices(400, 1))
    expected = [next(k for k in range(401) if words[a + k] != words[b + k]) for a, b in zip(i, j, strict=True)]
    assert periodic_runs.Agreement(words)(i, j).tolist() == expected


def test_an_empty_table_gives_an_empty_one(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
