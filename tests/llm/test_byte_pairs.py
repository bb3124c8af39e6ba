"""Byte-level BPE against the tokenizer library of the rank file's format, and its round trip."""

import hashlib
import os

import pytest
import tiktoken
from rows import odd_texts, table

from logpulse.llm.bpe import SPLIT_PATTERN, read_ranks, sentencepiece_model, text_encoder, token_digests

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_and_round_trip(spark):
    pieces = read_ranks(RANKS)
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks={p: i for i, p in enumerate(pieces)}, special_tokens={})
    texts = odd_texts() + ["<|endoftext|> <unk> ▁x", "   \n\n  tail   ", "á ٣４ x²", "we'll don't 'S"]
    for row in token_digests(table(spark, texts), RANKS).collect():
        text = texts[row.doc_id] or ""
        ids = plain.encode_ordinary(text)
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert token_digests(table(spark, []), RANKS).count() == 0


def test_a_small_vocabulary_joins_the_lowest_rank_first(tmp_path):
    pieces = [bytes([b]) for b in range(256)] + [b"bc", b"ab"]
    encode = text_encoder(sentencepiece_model(pieces), ".+")
    assert [ids.tolist() for ids in encode(["abc", "", "abab"])] == [[97, 256], [], [257, 257]]


def test_gaps_in_the_ranks_are_refused(tmp_path):
    (tmp_path / "r").write_text("YQ== 0\nYg== 2\n")
    with pytest.raises(ValueError, match="gaps"):
        read_ranks(str(tmp_path / "r"))
