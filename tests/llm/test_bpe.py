"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

from __future__ import annotations

import base64
import os
import struct
from collections import Counter
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    digest,
    documents,
    get_physical_plan,
    read_sample_rows,
    write_table,
)
from tierflow.llm import bpe
from tierflow.llm.perfect_hash import PerfectHash
from tierflow.llm.queries import token_round_trip

COMMON_CHARACTERS = st.characters(max_codepoint=0x52F) | st.sampled_from(
    "  \n'sll字語🙂\u2003\u2028\u3000"
)


@pytest.fixture(scope="module")
def tokenizer() -> bpe.Tokenizer:
    return bpe.Tokenizer.load()


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=bpe.PRETOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_document_encoding_matches_tiktoken_and_round_trips(
    spark, tmp_path, data_root, library
):
    rows = [
        *read_sample_rows(data_root),
        *EDGE_CASE_ROWS,
        (800, "<|endoftext|> " + "ab" * 4_000 + " " * 900),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = library.encode_ordinary(text or "")
        packed_ids = struct.pack(f"<{len(token_ids)}I", *token_ids)
        expected[
            doc_id, len(token_ids), sha256(packed_ids).hexdigest(), digest(text or "")
        ] += 1
    result_df = token_round_trip(spark, write_table(tmp_path, "documents", rows))
    assert to_multiset(result_df) == expected and "Exchange" not in get_physical_plan(
        result_df
    )


@settings(max_examples=500, deadline=None)
@given(text=st.text(COMMON_CHARACTERS) | st.text())
def test_encode_matches_tiktoken_for_arbitrary_text(tokenizer, library, text):
    assert tokenizer.encode(text).tolist() == library.encode_ordinary(text)


def test_pretokenization_matches_tiktoken_across_code_points(tokenizer, library):
    # A contraction stays intact after a letter or digit, but a symbol absorbs its apostrophe.
    code_points = (*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200))
    text = "".join(f"{chr(code_point)}'s " for code_point in code_points)
    assert np.array_equal(tokenizer.encode(text), library.encode_ordinary(text))


@given(text=st.text())
def test_arbitrary_text_round_trips(tokenizer, text):
    assert tokenizer.decode(tokenizer.encode(text)) == text.encode()


def test_very_long_word_round_trips(tokenizer):
    assert tokenizer.decode(tokenizer.encode("the" * 50_000)) == b"the" * 50_000


def test_cache_eviction_does_not_change_token_ids(library, monkeypatch):
    monkeypatch.setattr(bpe, "MEMO_ENTRIES", 8)
    tokenizer = bpe.Tokenizer.load()
    text = " ".join(f"w{'xyz'[n % 3] * n}" for n in range(30))
    assert tokenizer.encode(text * 2).tolist() == library.encode_ordinary(text * 2)
    assert len(tokenizer._memo) <= 8


def test_decodes_encoded_documents_in_separate_step(spark, tokenizer):
    encoded_df = bpe.encode_documents(
        documents(spark, [(1, "Héllo  wörld\n"), (2, None)]), tokenizer
    )
    encoded_df = encoded_df.unionByName(
        spark.sql("SELECT 3L AS doc_id"), allowMissingColumns=True
    )
    decoded_by_id = dict(bpe.decode_documents(encoded_df, tokenizer).collect())
    assert decoded_by_id == {1: "Héllo  wörld\n".encode(), 2: b"", 3: b""}


def test_rejects_unknown_ids_and_incomplete_vocabularies(tokenizer):
    with pytest.raises(IndexError):
        tokenizer.decode(np.array([10**6]))
    with pytest.raises(ValueError, match="every byte"):
        bpe.Tokenizer({b"a": 0})


@given(st.sets(st.binary(max_size=4), min_size=1, max_size=200))
def test_hash_is_perfect_and_minimal(keys):
    assert sorted(map(PerfectHash(keys).slot, keys)) == list(range(len(keys)))
