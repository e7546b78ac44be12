"""Licence notices in document texts, found by conditional compression.

The words around every mention of a licence, across line ends and inside lines of any length, are
compressed with each known wording as a raw zstandard dictionary.  Wordings are ranked by the bytes
that they save: what the text shares with a wording costs next to nothing.  From the top, each is
laid where it fits the words best, and the first whose exact differences are few and touch no word
that tells licences apart, such as a version or ``NC``, is the notice.

A null or empty text has no notices, an empty table gives an empty one, and texts of any length are
searched whole.  Repeated rows and repeated notices are each listed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import islice

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.llm.license_wordings import wordings
from landledger.sources.tables import table_path

MENTIONS = r"(?i)licen[cs]e|SPDX|permission is hereby|permission to use|redistribution and use|free software"
#: Share of a wording's words that may be missing or changed.
MAX_DIFFERENCE = 0.25
LEVEL = 6
WORD = re.compile(r"\w+")
#: Words that tell licences apart beside those of their identifiers.
TELLING = frozenset("affero lesser library endorse later noncommercial sharealike noderivatives".split())
#: In wordings longer than this, numbers count items and tell nothing.
LONG_WORDING = 60


def _words(text: str) -> list[str]:
    return WORD.findall(text.lower())


@dataclass(frozen=True)
class Template:
    """A known wording with what it takes to compare texts with it."""

    license: str
    words: list[str]
    counts: Counter
    telling: frozenset[str]
    compressor: zstandard.ZstdCompressor


def _options() -> dict:
    return {"level": LEVEL, "write_checksum": False, "write_content_size": False, "write_dict_id": False}


@lru_cache(maxsize=1)
def templates() -> list[Template]:
    known = wordings()
    words = {w for name, _ in known for w in _words(name)} - {"or"}
    numbers = {w for _, text in known for w in _words(text) if w.isdigit()}
    found = []
    for name, text in known:
        own = _words(text)
        telling = words | TELLING | numbers if len(own) <= LONG_WORDING else {w for w in words | TELLING if not w.isdigit()} - {"by"}
        dictionary = zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        found.append(Template(name, own, Counter(own), frozenset(telling), zstandard.ZstdCompressor(dict_data=dictionary, **_options())))
    return found


def ranked(block: str) -> list[tuple[float, Template]]:
    """The wordings that make ``block`` compress better, best first, with the share of its size that each saves."""
    data = block.encode()
    alone = len(zstandard.ZstdCompressor(**_options()).compress(data))
    saved = [(1 - len(t.compressor.compress(data)) / alone, t) for t in templates()]
    # Of equally good wordings the shortest comes first: a longer one may only contain it.
    return sorted((each for each in saved if each[0] > 0), key=lambda each: (-each[0], len(each[1].words)))


@lru_cache(maxsize=1)
def _reach() -> int:
    """Words to look at on each side: a notice has at most as many added words as its wording has words."""
    return 2 * max(len(t.words) for t in templates())


def _around(text: str, start: int, end: int) -> tuple[list[re.Match], int, int]:
    """The words near ``text[start:end]``, and the places among them of its first and last word."""
    while start and WORD.match(text[start - 1]):
        start -= 1
    size = 1_024
    while True:
        first = max(start - size, 0)
        before = list(WORD.finditer(text, first, start))
        if not first or len(before) > _reach():  # one more, since the first may be the end of a word
            break
        size *= 2
    before = before[-_reach() :]
    here = []
    after = WORD.finditer(text, start)
    for word in after:
        here.append(word)
        if word.end() >= end:
            break
    return [*before, *here, *islice(after, _reach())], len(before), len(before) + len(here) - 1


def _closest(expected: list[str], found: list[str], first: int, last: int) -> tuple[int, int]:
    """The stretch of ``found`` with the fewest words missing or added that touches ``first`` to ``last``."""
    costs, starts = [0] * (len(found) + 1), list(range(len(found) + 1))
    for word in expected:
        corner, corner_start = costs[0], starts[0]
        costs[0] += 1
        for j, other in enumerate(found, 1):
            cost, start = costs[j] + 1, starts[j]
            if costs[j - 1] + 1 < cost:
                cost, start = costs[j - 1] + 1, starts[j - 1]
            if word == other and corner <= cost:
                cost, start = corner, corner_start
            corner, corner_start = costs[j], starts[j]
            costs[j], starts[j] = cost, start
    # A stretch ends with a word that it needs, so that a later mention doesn't lengthen a finished notice.
    ends = [end for end in range(first + 1, len(found) + 1) if starts[end] <= last and costs[end] < costs[end - 1]]
    _, size, end = min(((costs[end], end - starts[end], end) for end in ends), default=(0, 0, 0))
    return end - size, end


def _differences(expected: list[str], found: list[str]) -> tuple[list[str], list[str]]:
    missing, added = [], []
    for kind, a, b, c, d in SequenceMatcher(None, expected, found, autojunk=False).get_opcodes():
        if kind != "equal":
            missing += expected[a:b]
            added += found[c:d]
    return missing, added


def _whole_lines(text: str, places: list[re.Match], start: int, end: int, spare: int) -> tuple[int, int, int, int] | None:
    """The stretch and span of the lines that hold words ``start`` to ``end``, if at most ``spare`` other words are there."""
    low, high = max(start - spare - 1, 0), min(end + spare, len(places) - 1)
    left = text.rfind("\n", places[low].start() if low else 0, places[start].start()) + 1
    right = text.find("\n", places[end - 1].end(), places[high].end() if high < len(places) - 1 else len(text))
    right = len(text) if right < 0 else right
    first = next(i for i in range(low, start + 1) if places[i].start() >= left)
    last = next(i for i in range(high, end - 2, -1) if places[i].end() <= right) + 1
    return (first, last, left, right) if start - first + last - end <= spare else None


def confirmed(text: str, places: list[re.Match], first: int, last: int, template: Template) -> tuple[int, int, list[str], list[str]] | None:
    """Start, end, missing and added words of the wording in ``text`` at words ``first`` to ``last`` of ``places``, if it is there."""
    expected, few = template.words, int(MAX_DIFFERENCE * len(template.words))
    low = max(first - 2 * len(expected), 0)
    places, first, last = places[low : last + 2 * len(expected)], first - low, last - low
    words = [place[0].lower() for place in places]
    held = Counter(words)
    if not template.telling & template.counts.keys() <= held.keys() or (template.counts - held).total() > few:
        return None
    a, b = _closest(expected, words, first, last)
    if a == b:
        return None
    while b < len(places) and text[places[b - 1].end() : places[b].start()] in ("-", "."):
        b += 1  # the rest of a name or version
    left, right = places[a].start(), places[b - 1].end()
    if lines := _whole_lines(text, places, a, b, few):
        a, b, left, right = lines
    missing, added = _differences(expected, words[a:b])
    if len(missing) > few or template.telling & {*missing, *added}:
        return None
    return left, right, missing, added


def identify(text: str, start: int, end: int) -> tuple[int, int, str, float, list[str], list[str]] | None:
    """The notice around the mention ``text[start:end]``: its start and end, licence, the share of the
    compressed size that its wording saves there, and the words missing and added."""
    places, first, last = _around(text, start, end)
    for saved, template in ranked(text[places[0].start() : places[-1].end()]):
        if found := confirmed(text, places, first, last, template):
            left, right, missing, added = found
            return left, right, template.license, saved, missing, added
    return None


def notices(text: str) -> Iterator[tuple[int, int, str, float, list[str], list[str]]]:
    """What :func:`identify` finds around the mentions in ``text``, each notice once."""
    done = 0
    for mention in re.finditer(MENTIONS, text):
        if mention.start() >= done and (notice := identify(text, *mention.span())) and notice[0] >= done:
            yield notice
            done = notice[1]


def find_licenses(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per notice: ``doc``, its place (``start`` and ``end`` in code points), ``license``,
    ``saved``, and the words ``missing`` from and ``added`` to the known wording."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(key, *notice) for key, body in zip(batch[doc], batch["text"], strict=True) for notice in notices(body)]
            yield pd.DataFrame(found, columns=[doc, "start", "end", "license", "saved", "missing", "added"])

    rows = docs.select(doc, F.col(text).alias("text")).where(F.col("text").rlike(MENTIONS))
    kind = rows.schema[doc].dataType.simpleString()
    return rows.mapInPandas(
        search,
        f"`{doc}` {kind}, start long, end long, license string, saved double, missing array<string>, added array<string>",
    )


def license_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(spark.read.parquet(table_path(sf_dir, "documents")))
