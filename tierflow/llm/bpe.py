"""Byte-level BPE encoding and decoding with a supplied vocabulary of merge ranks.

Text is split into pre-tokens, and a minimal perfect hash finds those already in the vocabulary.
The rest start as a linked list of bytes, and a heap merges the lowest-ranked pair until no
mergeable pair remains. Documents are encoded within their partitions, without a shuffle.
"""

from __future__ import annotations

import base64
import os
import pickle
import struct
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from tierflow.llm.arrays import Batches, slice_batches
from tierflow.llm.perfect_hash import PerfectHash
from tierflow.llm.pretokens import PRETOKEN_PATTERN, pretokenize
from tierflow.llm.rows import doc_id
from tierflow.llm.texts import text_or_empty

RANK_FILE = "byte_bpe_50k.tiktoken"
# Cap the vocabulary size because the tokenizer is broadcast.
MAX_TOKENS = 1 << 20
# Each worker caches the ids of up to this many short pre-tokens (about 100 MB).
MEMO_ENTRIES = 690_000
MAX_CACHED_PRETOKEN_CHARS = 32
PACKED_ID_DTYPE = np.dtype("<u4")


class Tokenizer:
    """BPE tokenizer that uses ranks as token ids. Special tokens are treated as ordinary text."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = PRETOKEN_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        if max(ranks.values()) >= MAX_TOKENS:
            raise ValueError(f"More than {MAX_TOKENS:,} tokens")
        self._ranks = dict(ranks)
        self._splitter = regex.compile(pattern)
        self._hash = PerfectHash(self._ranks.keys())
        self._slots = sorted(ranks.items(), key=lambda entry: self._hash.slot(entry[0]))
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._memo: _PretokenCache | None = None

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = PRETOKEN_PATTERN
    ) -> Tokenizer:
        """Load one Base64 token and rank per line. Defaults to `RANK_FILE` in $TOKENIZER_DIR."""
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Name a rank file, or set TOKENIZER_DIR")
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode text as token ids."""
        if self._memo is None:
            self._memo = _PretokenCache(self)
        pretokens = pretokenize(text, self._splitter)
        return np.frombuffer(
            b"".join(map(self._memo.__getitem__, pretokens)), PACKED_ID_DTYPE
        )

    def decode(self, ids: np.ndarray | pa.Array) -> bytes:
        """Decode token ids to bytes. Raise `IndexError` for a null or out-of-vocabulary id."""
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise IndexError("An id is null or not in the vocabulary")
        return tokens.buffers()[2][: tokens.total_values_length].to_pybytes()

    def encode_piece(self, pretoken: bytes) -> list[int]:
        """Encode a single pre-token as token ids."""
        token, rank = self._slots[self._hash.slot(pretoken)]
        return [rank] if token == pretoken else self._merge(pretoken)

    def _merge(self, pretoken: bytes) -> list[int]:
        """Merge adjacent symbols in O(n log n), lowest rank first and leftmost on ties.

        Symbols are indexed by start offset. A heap entry is stale unless its span still covers
        exactly two symbols.
        """
        get_rank, size = self._ranks.get, len(pretoken)
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap = [
            (rank, start, start + 2)
            for start in range(size - 1)
            if (rank := get_rank(pretoken[start : start + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_start[start]
            if not middle or next_start[middle] != end:
                continue
            next_start[start], next_start[middle], prev_start[end] = end, 0, start
            if (
                start
                and (rank := get_rank(pretoken[prev_start[start] : end])) is not None
            ):
                heappush(heap, (rank, prev_start[start], end))
            if (
                end < size
                and (rank := get_rank(pretoken[start : next_start[end]])) is not None
            ):
                heappush(heap, (rank, start, next_start[end]))

        ids, start = [], 0
        while start < size:
            ids.append(get_rank(pretoken[start : next_start[start]]))
            start = next_start[start]
        return ids


def encode_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize documents, returning `doc_id`, `n_tokens` and `ids` for each row.

    `ids` is an array or, if `packed`, the little-endian uint32 buffer that training jobs read.
    `round_trip` also decodes the ids to a binary `decoded` column in the same pass. Null or empty
    text produces no tokens. Every row is encoded independently, regardless of its id or length.
    """
    broadcast_tokenizer = _broadcast_tokenizer(docs.sparkSession, tokenizer)

    def encode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            encoded = [
                broadcast_tokenizer.value.encode(text)
                for text in batch["text"].to_pylist()
            ]
            columns = {
                "doc_id": batch["doc_id"],
                "n_tokens": [len(ids) for ids in encoded],
            }
            columns["ids"] = [
                ids.tobytes() if packed else ids.astype(np.int32) for ids in encoded
            ]
            if round_trip:
                columns["decoded"] = [
                    broadcast_tokenizer.value.decode(ids) for ids in encoded
                ]
            yield pa.record_batch(columns)

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    texts = docs.select(doc_id(), text_or_empty().alias("text"))
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded binary" if round_trip else schema
    )


def decode_documents(encoded_docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode each `ids` array, returning `doc_id` and `decoded` bytes (empty for a null array)."""
    broadcast_tokenizer = _broadcast_tokenizer(encoded_docs.sparkSession, tokenizer)

    def decode_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            decoded = [
                broadcast_tokenizer.value.decode(ids.values) for ids in batch["ids"]
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "decoded": decoded})

    ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
    return encoded_docs.select(doc_id(), ids).mapInArrow(
        decode_batches, "doc_id bigint, decoded binary"
    )


class _PretokenCache(dict):
    """Cache of packed token ids, keyed by pre-token.

    When full, it evicts the newer half, since common words tend to be cached early.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode_piece = tokenizer.encode_piece

    def __missing__(self, pretoken: str) -> bytes:
        ids = self._encode_piece(pretoken.encode())
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) >= MEMO_ENTRIES:
            for _ in range(MEMO_ENTRIES // 2):
                self.popitem()
        if len(pretoken) <= MAX_CACHED_PRETOKEN_CHARS:
            self[pretoken] = packed
        return packed

    def __reduce__(self) -> tuple:
        # Unpickle as None so a copied tokenizer starts without a cache.
        return type(None), ()


class _PickleByValue:
    """Wrapper that unpickles as the wrapped object, even where its class can't be imported."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _broadcast_tokenizer(spark: SparkSession, tokenizer: Tokenizer) -> Broadcast:
    """Broadcast the tokenizer so each Python worker reuses one copy and its cache across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(tokenizer))
