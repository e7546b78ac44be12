"""Quality rules, decontamination and the secret scan against plain Python on small texts."""

import collections
import hashlib
import re

import pytest

from landledger.llm import credentials, decontamination, quality_rules
from landledger.llm.trigrams import trigram_query

#: Columns named like the operators' own ones must not disturb them.
SCHEMA = "doc_id long, text string, lang string, source string, text_key string, row string, h string, kind string"
#: Made-up credentials.
KEY = "0123456789abcdef0123"


def documents(spark, texts):
    rows = [(i, t, "en" if i % 2 else None, "web", "a", "b", "c", "d") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def write(spark, tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


TEXTS = [
    None,
    "",
    " \n\t ",
    "one two three",
    "a b c a b c a b c",
    "x\n\nx\nx \ny\r\ny\r",
    "*** $$ word ### é ünï " * 30,
    " ".join(f"w{i}" for i in range(400)),
    " ".join(f"w{i % 7}" for i in range(5000)),
    "long" * 50_000,
]


def test_quality_counts_match_a_plain_count(spark, tmp_path):
    folder = write(spark, tmp_path, documents=documents(spark, TEXTS))
    got = {r[0]: tuple(r[1:7]) for r in quality_rules.quality_rules_job(spark, folder).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        repeated = {k + d for k, w in enumerate(windows) if often[w] > 1 for d in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed)
        assert got[i] == expected, i


def test_a_source_is_judged_by_what_is_usual_there(spark):
    prose = [" ".join(f"w{i}x{k}" for k in range(80)) for i in range(300)]
    tables = [" | ".join(f"c{i}x{k}" for k in range(80)) for i in range(300)]
    rows = [(i, t, "en", "prose") for i, t in enumerate([*prose, tables[0]])]
    rows += [(1000 + i, t, "en", "tables") for i, t in enumerate(tables)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in quality_rules.judge(quality_rules.measure(docs)).where("kept").collect()}
    assert kept == {*range(300), *range(1000, 1300)}


def test_benchmark_overlap_matches_a_plain_search(spark, tmp_path):
    items = [(1, " ".join(f"q{i}" for i in range(14))), (2, "Short ITEM é"), (3, ""), (4, None), (10, "short item é"), (5, "solo")]
    passage = " ".join(f"Q{i}" for i in range(14))
    texts = [
        None,
        "",
        "nothing here at all",
        f"start {passage} end",
        "q0 q1 q2 q3 q4 q5 q6 q7 q8",
        "x, q3-q4 q5 q6 q7 q8 q9 q10 q11 q12",
        "some short item é and short item É",
        f"{passage} " * 40,
        "SOLO",
    ]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.benchmark_overlap_job(spark, write(spark, tmp_path, documents=docs, benchmark=benchmark))
    got = {r[0]: tuple(r[1:]) for r in got.collect()}

    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    for i, text in enumerate(texts):
        body, hit, found = words(text), set(), set()
        for item, item_text in items:
            known = words(item_text)
            n = min(len(known), 10)
            windows = {tuple(known[k : k + n]) for k in range(len(known) - n + 1)} if n else set()
            for k in range(len(body) - n + 1):
                if tuple(body[k : k + n]) in windows:
                    hit |= set(range(k, k + n))
                    found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert got[i] == (len(body), len(hit), len(found), digest, bool(hit)), i
    clean = decontamination.decontaminate(docs, benchmark)
    assert clean.columns == docs.columns
    assert {r["doc_id"] for r in clean.collect()} == {0, 1, 2, 4}


@pytest.mark.parametrize("kind", [r.kind for r in credentials.RULES])
def test_every_rule_has_the_trigram_query_it_allows(kind):
    rule = next(r for r in credentials.RULES if r.kind == kind)
    assert bool(trigram_query(rule.pattern)) == (kind != "hex")


def test_trigram_queries_hold_for_alternatives_and_options():
    assert trigram_query("ab") == []
    assert trigram_query("abc[0-9]+def") == [[frozenset({"abc"})], [frozenset({"def"})]]
    either = trigram_query("(token|key)s?=")
    assert len(either) == 1
    assert frozenset({"key", "ey="}) in either[0]
    assert frozenset({"tok", "oke", "ken", "ens", "ns="}) in either[0]


def test_secrets_match_a_plain_search(spark, tmp_path):
    texts = [
        None,
        "",
        "token",
        f'é token = "{KEY}" and again password:{KEY}',
        "password=token:abcdefghijklmnop",
        "AKIA" + "A1" * 8 + " AKIASHORT",
        KEY * 3 + "g" + KEY[:15],
        f"API_KEY={KEY} " * 300,
    ]
    docs = documents(spark, texts)
    folder = write(spark, tmp_path, documents=docs.unionByName(docs))
    rows = credentials.secret_scan_job(spark, folder).collect()
    assert len(rows) == 2 * len(texts)  # repeated rows each get their result
    got = {r[0]: tuple(r[1:5]) for r in rows}
    plain = [
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    for i, text in enumerate(texts):
        spans = []
        for rank, (kind, pattern, group, least) in enumerate(plain):
            for m in re.finditer(pattern, text or ""):
                if len(m[group]) >= least:
                    spans.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
        counts = [sum(rank == k for _, rank, _ in spans) for k in range(3)]
        digest = hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()
        assert got[i] == (*counts, digest), i


def test_redaction_cuts_out_findings_and_nothing_else(spark):
    docs = documents(spark, [None, "plain é", f"é token={KEY} end", f"{KEY} x {KEY}"])
    masked = credentials.redact(docs)
    assert masked.columns == docs.columns
    texts = {r["doc_id"]: r["text"] for r in masked.collect()}
    assert texts == {0: None, 1: "plain é", 2: "é [SECRET] end", 3: "[SECRET] x [SECRET]"}


def test_redaction_takes_whole_keys_and_passwords(spark):
    # Made-up keys and passwords.
    lines = [f"{'MIIEow+/' * 8}"] * 3
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C"
    body = "\n".join([*lines, "QUJD=="])
    texts = {
        f"a {begin}\n{body}\n{end} z": "a [SECRET] z",
        f"a {begin}\n{headers}\n\n{body}\n{end}\nz": "a [SECRET]\nz",
        f"a {begin}\\n{lines[0]}\\nQUJD\\n{end}\\n z": "a [SECRET]\\n z",
        f"a {begin}\n{body}\nThe text goes on.": "a [SECRET]\nThe text goes on.",
        f"a {begin}\n{headers}\n\n{body}\n\nThe text goes on.": "a [SECRET]\n\nThe text goes on.",
        f"{begin}\n{body}\nThe text goes on. {begin}\n{body}\n{end}": "[SECRET]\nThe text goes on. [SECRET]",
        f"{begin}\n{'A1b2' * 20_000}\n{end} z": "[SECRET] z",
        "redis://:hidden@host": "redis[SECRET]host",
        f"db://user:{'pw-' * 40}@host": "db[SECRET]host",
    }
    masked = {r["doc_id"]: r["text"] for r in credentials.redact(documents(spark, list(texts))).collect()}
    assert [masked[i] for i in range(len(texts))] == list(texts.values())


def test_empty_tables_pass_through(spark, tmp_path):
    none = documents(spark, ["x"]).where("false")
    benchmark = spark.createDataFrame([], "item_id long, text string")
    folder = write(spark, tmp_path, documents=none, benchmark=benchmark)
    for job in (quality_rules.quality_rules_job, decontamination.benchmark_overlap_job, credentials.secret_scan_job):
        assert job(spark, folder).count() == 0
