"""Near duplicates, quality scores, packing, token files, licences, archives, tool calls, the pipeline."""

import gzip
import json
import os
import random
import zlib
from html import escape

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

import corpus_pipeline
from landledger.llm import licenses, near_duplicates, packing, quality_classifier, token_counts, tool_calls, warc

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, same string, doc string, chunk string"


def documents(spark, texts):
    rows = [(i, t, "en", "web", len(t or ""), "a", "b", "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))


def edited(text, seed):
    words = text.split()
    words[seed % len(words)] = f"edit{seed}"
    return " ".join(words)


def test_near_duplicates_match_brute_force_with_split_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CHUNK", 8)  # groups below are dealt to many chunk pairs
    texts = [None, "", "...", "two words", "Two words!", *[prose(i) for i in range(20)]]
    texts += [edited(prose(0), k) for k in range(40)] + [prose(1)] * 30 + [edited(edited(prose(2), k), k + 40) for k in range(6)]
    docs = documents(spark, texts)
    got = {r[0]: (r[1], r[2]) for r in near_duplicates.near_duplicates(docs).collect()}
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    links = {
        (a, b)
        for a in range(len(texts))
        for b in range(len(texts))
        if a != b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    }
    classes = list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            classes[a] = min(classes[a], classes[b])
    assert got == {i: (classes[i], sum(a == i for a, _ in links)) for i in range(len(texts))}
    left = near_duplicates.without_near_duplicates(docs.unionByName(docs.where("doc_id < 10")))
    assert left.columns == docs.columns
    assert sorted(r["doc_id"] for r in left.collect()) == sorted(set(classes))


@pytest.mark.parametrize("kind", ["long", "string"])
def test_texts_that_share_an_identifier_are_judged_one_by_one(spark, kind):
    big = (1 << 60) + 1  # a floating-point number would lose its last digit
    rows = [(1, prose(1)), (2, edited(prose(1), 3)), (2, prose(2)), (None, prose(3)), (None, edited(prose(3), 5)), (big, prose(3)), (None, prose(4))]
    rows += [(None, None), (4, ""), (4, "")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id long, text string, text_key string, leader string")
    docs = docs.withColumn("doc_id", docs["doc_id"].cast(kind))
    classes = near_duplicates.near_duplicates(docs).collect()
    found = sorted((str(r[0]), str(r[1]), r[2]) for r in classes)
    assert found == sorted([
        ("1", "1", 1), ("2", "1", 1), ("2", "2", 0), ("None", str(big), 2), ("None", str(big), 2), (str(big), str(big), 2),
        ("None", "None", 0), ("None", "None", 0), ("4", "4", 0), ("4", "4", 0),
    ])
    left = near_duplicates.without_near_duplicates(docs)
    assert left.schema == docs.schema
    kept = sorted((str(r["doc_id"]), r["text"] or "") for r in left.collect())
    assert kept == sorted([("1", prose(1)), ("2", prose(2)), (str(big), prose(3)), ("None", prose(4)), ("None", ""), ("4", "")])
    assert near_duplicates.without_near_duplicates(docs.limit(0)).collect() == []


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    shared = rng.integers(0, 1 << 62, 900, dtype=np.uint64)
    kept = 0
    for k in range(100):
        own = rng.integers(0, 1 << 62, 200, dtype=np.uint64)
        a, b = (np.concatenate([shared + np.uint64(k), part]) for part in (own[:100], own[100:]))
        pair = np.stack([near_duplicates.signature(a), near_duplicates.signature(b)])
        kept += len(near_duplicates.likely_pairs(pair, pair, same=True)[0])
    assert kept >= 99


def test_quality_scores_tell_held_out_junk(spark):
    texts = [prose(i) if i % 4 else " ".join(f"{w}***" for w in prose(i).split()) for i in range(400)]
    docs = documents(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)], "doc_id long, quality int")
    voters = quality_classifier.fit(docs, labels)
    scores = {r[0]: r[1] for r in quality_classifier.score(docs, voters).collect()}
    unseen = [i for i in range(400) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((scores[i] >= 0.3) == (i % 4 > 0) for i in unseen) >= 0.97 * len(unseen)
    assert scores[400] == scores[401] == 0.5
    assert quality_classifier.fit(docs, labels.where("false")) is None
    assert {r["score"] for r in quality_classifier.score(docs, None).collect()} == {0.5}


def test_packed_pieces_restore_every_token(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = [None, "", "é <|endoftext|> x", " " * 120_000, *[prose(i, 20 + 37 * i) for i in range(60)]]
    docs = documents(spark, texts)
    rows = packing.pack(docs.unionByName(docs.where("doc_id = 7")), folder, window=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces = sorted((r for r in rows if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == expected * (1 + (i == 7)) or i == 7 and len(ids) == 2 * len(expected)
        assert {r["doc_tokens"] for r in pieces} == {len(expected)}
    windows = {}
    for r in sorted(rows, key=lambda r: r["offset"]):
        assert windows.get(r["sequence_id"], 0) == r["offset"]
        windows[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(windows.values()) <= 256
    assert sum(n < 256 for n in windows.values()) <= 16  # one a task at most


def test_sum_of_squares_prefers_to_fill_and_to_spread():
    levels = packing.Levels(10)
    ids = np.zeros(4, dtype="<u4")
    assert levels.level_for(4) == 0
    levels.place(packing.Piece(1, 0, ids, 4))
    assert levels.level_for(6) == 4  # fills the window
    assert levels.level_for(4) == 4  # a second window at level 4 would cost more
    assert levels.level_for(3) in (0, 4)


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_token_counts_across_blocks(spark, tmp_path, block):
    files = {"a": [5, 6, 9, 9, 7, 9], "b": [1, 2, 3, 4, 5, 6, 7, 8], "c": [], "d": [9, 1, 1, 1, 1, 1, 1, 1, 9, 4]}
    for name, ids in files.items():
        (tmp_path / name).write_bytes(np.array(ids, dtype="<u2").tobytes())
    rows = token_counts.count_tokens(spark, str(tmp_path), end_id=9, block_tokens=block).collect()
    got = sorted((r["path"][-1], r["document"], r["start"], r["n_tokens"], r["closed"]) for r in rows)
    assert got == [
        ("a", 0, 0, 2, True),
        ("a", 1, 3, 0, True),
        ("a", 2, 4, 1, True),
        ("b", 0, 0, 8, False),
        ("d", 0, 0, 0, True),
        ("d", 1, 1, 7, True),
        ("d", 2, 9, 1, False),
    ]


def test_licences_are_told_apart(spark):
    texts = [
        None,
        "",
        "é\nReleased under the MIT License.\nmore",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC 3.0.",
        "This work is licensed under the GNU General Public License, version 3.",
        "Our drivers' licence office opens at nine.",
        "Now licensed under the Apache License, Version 2.0.",
    ]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    found = {r["doc_id"]: (r["license"], texts[r["doc_id"]][r["start"] : r["end"]].strip()) for r in rows}
    assert {k: v[0] for k, v in found.items()} == {2: "MIT", 3: "CC-BY-NC-4.0", 5: "GPL-3.0", 7: "Apache-2.0"}
    assert found[2][1] == "Released under the MIT License."
    assert next(r["added"] for r in rows if r["doc_id"] == 7) == ["now"]


def test_licences_are_found_across_line_ends_and_inside_long_lines(spark):
    # Usual notices in made-up prose.
    grant = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
        'of this software and associated documentation files (the "Software"), to deal\n'
        "in the Software without restriction, including without limitation the rights"
    )
    texts = [
        f"{prose(1, 300)} Released under the MIT License. {prose(2, 300)} by 2 Licensed under CC BY 4.0. {prose(3, 300)}",
        f"Copyright\n\n{grant}\nto use",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use it otherwise.',
        f"{prose(4)} this work is licensed\n# under the GNU General Public\n# License, version 2. {prose(5)}",
    ]
    rows = licenses.find_licenses(documents(spark, texts)).collect()
    found = sorted((r["doc_id"], r["start"], r["license"]) for r in rows)
    assert [(i, name) for i, _, name in found] == [(0, "MIT"), (0, "CC-BY-4.0"), (1, "MIT"), (2, "Apache-2.0"), (3, "GPL-2.0")]
    spans = {(r["doc_id"], r["license"]): texts[r["doc_id"]][r["start"] : r["end"]] for r in rows}
    assert spans[0, "MIT"] == "Released under the MIT License"
    assert spans[0, "CC-BY-4.0"] == "Licensed under CC BY 4.0"
    assert spans[1, "MIT"].startswith("Permission is hereby granted")


def test_archive_records_can_be_read_back(spark, tmp_path):
    html = f"<html><head><title>t</title></head><body><p>{escape('a < é')}</p><script>no()</script>b<br>c</body></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + html.encode()
    image = b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\n\x89PNG"
    rows = [("<urn:uuid:1>", "http://a/", "2026-01-01T00:00:00Z", block), ("<urn:uuid:2>", "http://b/", None, image), (None,) * 4]
    records = warc.derive_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, block binary"))
    assert sorted((r["source_id"], r["type"]) for r in records.collect()) == [
        ("", "metadata"),
        ("<urn:uuid:1>", "conversion"),
        ("<urn:uuid:1>", "metadata"),
        ("<urn:uuid:2>", "metadata"),
    ]
    warc.write_records(records.where("source_id = '<urn:uuid:1>'").coalesce(1), f"{tmp_path}/warc")
    data = next((tmp_path / "warc").glob("part-*")).read_bytes()
    read = {}
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(headers["Content-Length"])
        body, data = rest[:size], rest[size + 4 :]
        assert headers["WARC-Refers-To"] == "<urn:uuid:1>"
        assert headers["WARC-Block-Digest"] == warc.digest(body)
        read[headers["WARC-Type"]] = body.decode()
    assert read["conversion"] == "a < é\nb\nc"
    assert f"source-payload-digest: {warc.digest(html.encode())}" in read["metadata"]


def test_encoded_responses_yield_their_text():
    html = f"<p>{prose(1)}</p>".encode()
    packed = gzip.compress(html)
    chunks = b"".join(b"%x;a=b\r\n%s\r\n" % (len(c), c) for c in (packed[:50], packed[50:])) + b"0\r\n\r\n"
    bodies = [
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunks),
        ("Content-Encoding: gzip", packed),
        ("Content-Encoding: deflate", zlib.compress(html)),
        ("Content-Encoding: deflate", zlib.compress(html, wbits=-15)),
        ("Content-Encoding: zstd", zstandard.compress(html)),
        ("Transfer-Encoding: chunked\r\nContent-Encoding: gzip", html),  # stored decoded
    ]
    for headers, body in bodies:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n{headers}\r\n\r\n".encode() + body
        metadata, conversion = warc.derived("<urn:uuid:1>", "http://a/", "", block)
        assert conversion[-1].endswith(b"\r\n\r\n" + prose(1).encode()), headers
        assert f"source-payload-digest: {warc.digest(body)}".encode() in metadata[-1]
    unknown = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Encoding: br\r\n\r\n\x0b"
    assert [r[2] for r in warc.derived("<urn:uuid:1>", "http://a/", "", unknown)] == ["metadata"]


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up calls: a chain in reverse order, a circle, one without a result, one without an identifier.
    chain = [(1, f"c{i}", 100 - i, "add", '{"b": 1, "a": %d}' % i, f"c{i - 1}" if i else None) for i in range(20)]
    calls = [*chain, (1, "c3", 500, "add", "{}", None), (2, "x", 1, "add", "{", "y"), (2, "y", 2, "none", "{}", "x")]
    calls += [(2, "late", 3, "add", '{"a": "1", "z": 0}', "unknown"), (2, None, 4, "add", '{"a": 1}', None)]
    results = [(1, f"c{i}", 200, f"r{i}") for i in range(20)] + [(2, "lost", 9, "r"), (None, "x", 1, "r")]
    schemas = {"add": {"type": "object", "properties": {"a": {"type": "integer"}}, "required": ["a"]}}
    rows = tool_calls.link_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        schemas,
    ).collect()
    assert [(r["call_id"], r["message"]) for r in rows if r["status"] == "repeated"] == [("c3", '{"arguments":{},"call_id":"c3","name":"add"}')]
    first = sorted((r for r in rows if r["conv_id"] == 1 and r["status"] != "repeated"), key=lambda r: r["position"])
    assert [(r["position"], r["call_id"], r["depth"]) for r in first] == [(i + 1, f"c{i}", i) for i in range(20)]
    assert first[3]["message"] == '{"arguments":{"a":3,"b":1},"call_id":"c3","content":"r3","name":"add"}'
    rest = {(r["conv_id"], r["call_id"]): r for r in rows if r["conv_id"] != 1}
    assert {k: r["status"] for k, r in rest.items()} == {
        (2, "x"): "cyclic",
        (2, "y"): "cyclic",
        (2, "late"): "no_result",
        (2, None): "no_result",
        (2, "lost"): "no_call",
        (None, "x"): "no_call",
    }
    assert rest[2, "x"]["errors"] == ["$: not JSON"]
    assert rest[2, "y"]["errors"] == ["unknown tool none"]
    assert rest[2, "late"]["errors"] == ["$.a: not of type integer"]
    assert all(json.loads(r["message"]) for r in rows)


def test_arguments_are_checked_by_common_schemas():
    place = {"type": "object", "properties": {"lat": {"type": "number", "minimum": -90, "maximum": 90}}, "additionalProperties": {"type": "string"}}
    schema = {
        "$defs": {"place": place},
        "type": "object",
        "properties": {
            "note": {"type": ["string", "null"], "maxLength": 3},
            "n": {"type": "integer"},
            "day": {"anyOf": [{"type": "string", "pattern": "^[0-9]{4}$"}, {"type": "integer"}]},
            "at": {"$ref": "#/$defs/place"},
            "flag": {"enum": [True, None]},
        },
    }
    fine = [{"note": None}, {"note": "abc", "n": 5.0}, {"day": "2026"}, {"day": 7}, {"at": {"lat": 1, "name": "x"}}, {"flag": True}, {"more": 1}]
    wrong = [{"note": 1}, {"note": "abcd"}, {"n": 5.5}, {"n": True}, {"day": "x"}, {"at": {"lat": 91}}, {"at": {"name": 1}}, {"flag": 1}]
    assert [tool_calls.schema_errors(value, schema) for value in fine] == [[]] * len(fine)
    assert [len(tool_calls.schema_errors(value, schema)) for value in wrong] == [1] * len(wrong)
    assert tool_calls.unknown_keywords(schema) == set()
    assert tool_calls.unknown_keywords({"items": {"uniqueItems": True}}) == {"uniqueItems"}


def test_repeated_calls_are_kept_and_other_columns_ignored(spark):
    # Made-up calls and results that share one identifier.
    calls = [(1, "a", 1, "add", "{}", None), (1, "a", 1, "add", "{}", None), (1, "a", 3, "add", '{"x":1}', None), (1, "b", 4, "add", "{}", None)]
    results = [(1, "a", 2, "one"), (1, "a", 5, "two")]
    asked = spark.createDataFrame([(*c, True, "deep", 9) for c in calls], "conv_id long, call_id string, turn long, name string, arguments string, after string, answered boolean, depth string, number long")
    answered = spark.createDataFrame([(*r, "clash", 1) for r in results], "conv_id long, call_id string, turn long, content string, name string, asked int")
    rows = tool_calls.link_calls(asked, answered, {"add": {}}).collect()
    assert sorted((r["call_id"], r["status"], r["position"] or 0, r["message"]) for r in rows) == [
        ("a", "linked", 1, '{"arguments":{},"call_id":"a","content":"one","name":"add"}'),
        ("a", "repeated", 0, '{"arguments":{"x":1},"call_id":"a","name":"add"}'),
        ("a", "repeated", 0, '{"call_id":"a","content":"two"}'),
        ("b", "no_result", 2, '{"arguments":{},"call_id":"b","name":"add"}'),
    ]
    assert tool_calls.link_calls(asked.limit(0), answered.limit(0), {}).collect() == []


def test_archive_records_have_identifiers_of_their_own(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n\r\n"
    rows = [("<urn:uuid:1>", "http://a/", "", head + b"a"), ("<urn:uuid:1>", "http://a/", "", head + b"b"), (None, None, None, head), (None, "http://a/", None, head)]
    responses = spark.createDataFrame([(*r, "x") for r in rows + rows[:2]], "record_id string, target_uri string, date string, block binary, _content string")
    records = warc.derive_records(responses).collect()
    assert len(records) == len({r["record_id"] for r in records}) == 8
    assert warc.derive_records(responses.limit(0)).collect() == []


def test_pipeline_keeps_clean_documents_and_packs_them(spark, tmp_path):
    passage = prose(900, 12)
    junk = " ".join(f"{w}###" for w in prose(901).split())
    texts = [prose(0), edited(prose(0), 3), f"{prose(1)} {passage}", f"{prose(2)} token=abcdef0123456789", junk, None, prose(3)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = docs.columns
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{n}")
        docs = spark.read.parquet(f"{tmp_path}/{n}")
        assert docs.columns == columns
    left = {r["doc_id"]: r for r in docs.collect()}
    assert set(left) == {0, 3, 6}
    assert left[3]["text"] == f"{prose(2)} [SECRET]"
    assert left[3]["n_chars"] == len(left[3]["text"])
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == {0, 3, 6}
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, row in left.items():
        pieces = sorted((r for r in packed if r["doc_id"] == i), key=lambda r: r["start"])
        ids = np.concatenate([np.frombuffer(r["ids"], "<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(row["text"], add_special_tokens=False).ids, packing.END_ID]
