"""Byte-level BPE token ids by sentencepiece, from a rank file, and back to text.

A rank file lists byte strings in the order in which they were merged.  It is turned into a
sentencepiece BPE model as it stands: every byte becomes one character, every byte string one
piece scored by its negative rank, and nothing is normalised.  The model then merges the pair of
lowest rank first, as the rank file asks.  A text is cut by the vocabulary's split pattern and
each part is encoded by itself; decoding looks the ids up and joins their bytes.

A null text counts as empty and has no ids.  Texts of any length are encoded whole.  Repeated rows
are encoded alike, an empty table gives an empty one, and columns beside the text don't matter.
The split pattern goes by the Unicode version of the ``regex`` package, so letters that newer
versions added may be cut differently elsewhere.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from landledger.llm.tokens import SPLIT
from landledger.sources.tables import table_path

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
#: The character that stands for each byte: none is a blank or a control character.
ALPHABET = {byte: 0x100 + byte for byte in range(256)}
#: Parts of texts whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 1 << 18


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(ALPHABET)


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, lines)}
    return [ranks[rank] for rank in range(len(ranks))]


def bpe_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece model whose ids are the ranks of ``pieces``."""
    model = model_pb2.ModelProto()
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=as_characters(piece), score=-rank)
    # The format wants a piece for unknown characters; with all bytes known it never occurs.
    model.pieces.add(piece="<unk>", type=model_pb2.ModelProto.SentencePiece.UNKNOWN)
    model.trainer_spec.model_type = model_pb2.TrainerSpec.BPE
    model.trainer_spec.vocab_size = len(model.pieces)
    model.trainer_spec.unk_id = len(pieces)
    model.trainer_spec.bos_id = model.trainer_spec.eos_id = model.trainer_spec.pad_id = -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    return model.SerializeToString()


class Parts(dict):
    """The ids of parts of texts, worked out when first asked for."""

    def __init__(self, pieces: list[bytes]) -> None:
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=bpe_model(pieces))
        self.ranks = {piece: rank for rank, piece in enumerate(pieces)}

    def __missing__(self, part: str) -> bytes:
        data = part.encode()
        # A part that is a piece has that id, even where merging would not lead to it.
        ids = [self.ranks[data]] if data in self.ranks else self.model.EncodeAsIds(as_characters(data))
        if len(self) >= REMEMBERED:
            self.clear()
        self[part] = found = np.array(ids, dtype="<u4").tobytes()
        return found


class BytePieces:
    """Encodes and decodes with the rank file at ``path``; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        self.pieces = read_ranks(path)
        self.parts = Parts(self.pieces)
        self.split = regex.compile(SPLIT)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def byte_pieces(path: str) -> BytePieces:
    """One encoder per Python worker."""
    return BytePieces(path)


def encoded(text: Column, path: str) -> Column:
    """The ids of ``text`` as little-endian unsigned 32-bit integers, by the rank file at ``path``."""

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: byte_pieces(path).encode(text or ""))

    # Else Spark would encode a text again for every expression that uses its ids.
    return encode.asNondeterministic()(text)


def decoded(ids: Column, path: str) -> Column:
    """The UTF-8 bytes that ``ids``, as ``encoded`` gives them, stand for."""

    @F.pandas_udf("binary")
    def decode(each: pd.Series) -> pd.Series:
        return each.map(lambda ids: byte_pieces(path).decode(ids))

    return decode(ids)


def byte_pieces_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, for every document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = spark.read.parquet(table_path(sf_dir, "documents")).select("doc_id", encoded(F.col("text"), path).alias("ids"))
    return docs.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decoded(F.col("ids"), path), 256).alias("decoded_sha256"),
    )
