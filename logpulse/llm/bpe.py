"""Byte-level BPE encoding and decoding by a sentencepiece model built from a rank file.

Every byte stands for one letter, so that any byte sequence is a plain string
and needs no normalisation. A piece scores minus its rank: of the pairs that
can be joined, the one of the lowest rank is joined first, as the vocabulary
was made. Texts are cut by the split pattern first, and each cut is encoded on
its own.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as proto

from logpulse.llm.common import whole_text

#: The cuts of a text for which the 50k rank files were made.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes stand for the letters from here on, none of which is white space.
FIRST_LETTER = 0x100
#: Different cuts whose ids a task remembers at once.
REMEMBERED = 100_000
#: Texts encoded in one call of the library, whose calls are costly.
TEXTS = 250


def read_ranks(path: str) -> list[bytes]:
    """The byte sequences of a .tiktoken rank file, by rank."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    pairs = sorted((int(rank), base64.b64decode(piece)) for piece, rank in pairs)
    if [rank for rank, _ in pairs] != list(range(len(pairs))):
        raise ValueError(f"{path}: ranks don't count from 0 without gaps")
    return [piece for _, piece in pairs]


def _letters(data: bytes) -> str:
    return "".join([chr(FIRST_LETTER + b) for b in data])


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose id n + 1 is the piece of rank n; id 0 is never given."""
    model = proto.ModelProto()
    model.trainer_spec.model_type = proto.TrainerSpec.BPE
    model.trainer_spec.unk_id, model.trainer_spec.bos_id, model.trainer_spec.eos_id, model.trainer_spec.pad_id = 0, -1, -1, -1
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = False
    model.normalizer_spec.remove_extra_whitespaces = False
    model.normalizer_spec.escape_whitespaces = False
    model.pieces.add(piece="<unk>", score=0, type=proto.ModelProto.SentencePiece.UNKNOWN)
    for rank, piece in enumerate(pieces):
        model.pieces.add(piece=_letters(piece), score=-rank, type=proto.ModelProto.SentencePiece.NORMAL)
    return model.SerializeToString()


def text_encoder(model: bytes, pattern: str = SPLIT_PATTERN) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    split = regex.compile(pattern).findall
    letters = {b: FIRST_LETTER + b for b in range(256)}
    known: dict[str, bytes] = {}

    def encode(texts: list[str]) -> list[np.ndarray]:
        if len(known) > REMEMBERED:
            known.clear()
        cuts = [split(x) for x in texts]
        if new := [x for x in {x for row in cuts for x in row} if x not in known]:
            rows = pieces.encode([x.encode().decode("latin-1").translate(letters) for x in new], num_threads=1)
            known.update(zip(new, [np.array(x, np.int32).tobytes() for x in rows]))
        return [np.frombuffer(b"".join([known[x] for x in row]), np.int32) - 1 for row in cuts]

    return encode


def encoded(text: Column, model: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """The ids of whole texts, array<int>; null counts as empty."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = text_encoder(model, pattern)
        for texts in batches:
            rows = [ids for at in range(0, len(texts), TEXTS) for ids in encode(texts.slice(at, TEXTS).to_pylist())]
            ends = np.cumsum([0, *map(len, rows)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *rows])))

    return ids(F.coalesce(text, F.lit("")))


def decoded(ids: Column, pieces: list[bytes]) -> Column:
    """The bytes that arrays of ids stand for; they needn't be valid UTF-8."""

    @F.arrow_udf("binary")
    def data(rows: pa.Array) -> pa.Array:
        values = (row.values.to_numpy().tolist() for row in rows)
        return pa.array([b"".join([pieces[i] for i in row]) for row in values], pa.binary())

    return data(ids)


def token_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Each text's number of tokens and digests of its ids and of the text decoded from them.

    Returns doc_id, n_tokens, ids_sha256 (of decimal ids joined by a space) and
    decoded_sha256 for each row of docs. Null counts as the empty text, which
    has no tokens. Other columns are ignored; an empty table gives an empty result.
    """
    pieces = read_ranks(rank_file)
    ids = docs.select("doc_id", encoded(whole_text(), sentencepiece_model(pieces)).alias("ids"))
    both = ids.select("doc_id", "ids", decoded(F.col("ids"), pieces).alias("data"))
    return both.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("data", 256).alias("decoded_sha256"),
    )


def encoded_documents(docs: DataFrame, rank_file: str) -> DataFrame:
    """doc_id, source and the token ids of each row of docs."""
    return docs.select("doc_id", "source", encoded(whole_text(), sentencepiece_model(read_ranks(rank_file))).alias("ids"))
