"""Boolean trigram queries derived from regular expressions.

A text can only match a pattern if it holds certain three-letter pieces.  For
``(token|secret)=[a-z]+`` those are all pieces of ``token=`` or all pieces of ``secret=``.
The idea is Russ Cox's ("Regular Expression Matching with a Trigram Index", 2012).
"""

from __future__ import annotations

from re import _parser

#: A query is a list of clauses that must all hold.  A clause is a list of alternatives, and
#: an alternative holds when a text has all its trigrams.
Query = list[list[frozenset[str]]]

MAX_TEXTS = 64


def _texts(node: tuple) -> set[str] | None:
    """Every text one syntax node can match, in lower case; None when they are too many."""
    kind, value = str(node[0]), node[1]
    if kind == "LITERAL":
        return {chr(value).lower()}
    if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind == "SUBPATTERN":
        return _joined(value[-1])
    if kind == "BRANCH":
        options = [_joined(branch) for branch in value[1]]
        return None if None in options else set().union(*options)
    if kind == "MAX_REPEAT" and value[:2] == (0, 1):
        inner = _joined(value[2])
        return None if inner is None else inner | {""}
    return None


def _joined(nodes) -> set[str] | None:
    texts = {""}
    for node in nodes:
        options = _texts(node)
        if options is None or len(texts) * len(options) > MAX_TEXTS:
            return None
        texts = {a + b for a in texts for b in options}
    return texts


def _runs(nodes) -> list[set[str]]:
    """The stretches of a pattern whose possible texts can be listed."""
    runs, texts = [], {""}
    for node in nodes:
        options = _texts(node)
        if options is not None and len(texts) * len(options) <= MAX_TEXTS:
            texts = {a + b for a in texts for b in options}
            continue
        runs.append(texts)
        texts = options or {""}
        if options is None and str(node[0]) == "SUBPATTERN":
            runs += _runs(node[1][-1])
    return [*runs, texts]


def trigrams(text: str) -> frozenset[str]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> Query:
    """The clauses every text matching ``pattern`` meets; none when it needs no trigram."""
    query = []
    for texts in _runs(_parser.parse(pattern)):
        options = {trigrams(t) for t in texts}
        if frozenset() not in options:
            query.append(sorted((o for o in options if not any(p < o for p in options)), key=sorted))
    return query
