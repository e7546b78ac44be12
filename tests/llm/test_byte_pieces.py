"""Token ids by a sentencepiece model built from a rank file, against tiktoken with the same ranks."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from landledger.llm import byte_pieces
from landledger.llm.tokens import SPLIT

TEXTS = [
    None,
    "",
    " ",
    "\x00 \t\x1f\r\n  x  \n",
    "We'll say it's 3.14 <|endoftext|> ١٢٣ né 𝔘 İstanbul'da",
    "日本語のテキスト ещё текст ğüşıöç",
    "a" * 60_000,
    "ab " * 60_000,
    " " * 5_000 + "b",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pieces.VOCABULARY)


@pytest.fixture(scope="module")
def tiktoken_ids(path):
    ranks = {piece: rank for rank, piece in enumerate(byte_pieces.read_ranks(path))}
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.array(encoding.encode_ordinary(text), dtype="<u4").tobytes()


def test_every_document_has_the_ids_of_its_whole_text(spark, tmp_path, tiktoken_ids):
    rows = [(i, text, "a", "b") for i, text in enumerate([*TEXTS, TEXTS[4]])]
    # Columns named like the operator's own must not disturb it.
    spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r[0]: tuple(r)[1:] for r in byte_pieces.byte_pieces_job(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, text, *_ in rows:
        ids = tiktoken_ids(text or "")
        digests = (hashlib.sha256(ids).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        assert got[i] == (len(ids) // 4, *digests), i


def test_random_characters_survive_the_round_trip(path, tiktoken_ids, monkeypatch):
    monkeypatch.setattr(byte_pieces, "REMEMBERED", 50)  # so that the memory overflows
    encoder = byte_pieces.BytePieces(path)
    rng = random.Random(5)
    alphabet = "abcde  \n'sğü0Ω漢🙂́"
    for _ in range(300):
        text = "".join(rng.choices(alphabet, k=rng.randrange(60)))
        ids = encoder.encode(text)
        assert ids == tiktoken_ids(text)
        assert encoder.decode(ids) == text.encode()


def test_an_empty_table_gives_an_empty_one(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert byte_pieces.byte_pieces_job(spark, str(tmp_path)).collect() == []
