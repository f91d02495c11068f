"""Byte-level BPE encoding and decoding based on a table of merge ranks."""

import base64
from array import array
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapfit.llm.arrays import Ragged, as_strings, sizes_to_offsets, text_slices
from gapfit.llm.perfect_hash import PerfectHash

# Pre-tokenization pattern that the public 50k byte-level vocabularies were trained with.
# The letter and number classes depend on the Unicode version of the regex package.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Per-task token cache limits: maximum entry count and maximum pre-token length in characters.
MEMO_ENTRIES, MEMO_CHARS = 500_000, 32


class Tokenizer:
    """BPE tokenizer that looks up pre-tokens in a perfect hash, falling back to merging by rank."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        self.pattern = pattern
        self.vocabulary = PerfectHash(ranks)
        self.byte_ids = [ranks.get(bytes([value])) for value in range(256)]
        if None in self.byte_ids:
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.width = max(ranks.values()) + 2
        # Index by left id, then right id, so the small dicts of frequent ids stay in the CPU cache.
        self.merges: list[dict[int, int]] = [{} for _ in range(self.width)]
        for token, rank in ranks.items():
            for pos in range(1, len(token)):
                if token[:pos] in ranks and token[pos:] in ranks:
                    self.merges[ranks[token[:pos]]][ranks[token[pos:]]] = rank

    @classmethod
    def from_file(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local ``.tiktoken`` file with one base64 token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_piece(self, piece: bytes) -> list[int]:
        """Encode a single pre-token as token ids."""
        token_id = self.vocabulary.get(piece)
        return self._merge(piece) if token_id is None else [token_id]

    def _merge(self, piece: bytes) -> list[int]:
        """Merge adjacent tokens in a linked list, by lowest rank then position, in O(n log n).

        Each heap entry packs a rank and a position into one integer. Entries invalidated by earlier
        merges are skipped when popped. The `sentinel` id never merges; it marks deleted nodes and
        both ends of the list.
        """
        merges = self.merges
        sentinel = self.width - 1
        n_bytes = len(piece)
        ids = [*map(self.byte_ids.__getitem__, piece), sentinel]
        next_links = list(range(1, n_bytes + 2))
        prev_links = list(range(-1, n_bytes))
        heap = [
            rank * n_bytes + pos
            for pos in range(n_bytes - 1)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            merged_id, pos = divmod(heappop(heap), n_bytes)
            right_pos = next_links[pos]
            if merges[ids[pos]].get(ids[right_pos]) != merged_id:
                continue
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            ids[pos], ids[right_pos] = merged_id, sentinel
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := merges[ids[prev_pos]].get(merged_id)) is not None:
                heappush(heap, rank * n_bytes + prev_pos)
            if (rank := merges[merged_id].get(ids[next_pos])) is not None:
                heappush(heap, rank * n_bytes + pos)
        return [token_id for token_id in ids if token_id != sentinel]

    def token_bytes(self) -> pa.BinaryArray:
        """Return the id-to-bytes lookup table. Unused ids, including the last, map to null."""
        id_to_token = dict(zip(self.vocabulary.values, self.vocabulary.keys))
        return pa.array(
            [id_to_token.get(rank) for rank in range(self.width)], pa.binary()
        )


class _TokenCache(dict):
    """Per-task cache that maps pre-tokens to packed token ids and is cleared when full."""

    def __init__(self, tokenizer: Tokenizer):
        self.encode_piece = tokenizer.encode_piece

    def __missing__(self, piece: str) -> bytes:
        packed = array("i", self.encode_piece(piece.encode())).tobytes()
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        if len(piece) <= MEMO_CHARS:
            self[piece] = packed
        return packed


def _decode(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.BinaryArray:
    sentinel = len(token_bytes) - 1
    flat_ids = ids.flatten().fill_null(sentinel).to_numpy()
    pieces = token_bytes.take(
        np.where((flat_ids >= 0) & (flat_ids < sentinel), flat_ids, sentinel)
    )
    offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy()).astype(
        np.int32
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(offsets, pieces, mask=ids.is_null()), b""
    )


def encode(
    docs: DataFrame, tokenizer: Tokenizer, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``doc_id`` and token ``ids``.

    No special tokens are used. Null or empty text produces an empty array, and invalid UTF-8 is
    encoded as the replacement character. Null document ids and duplicate rows are preserved, empty
    input produces empty output, and other columns are ignored. `with_decoded` adds a ``decoded``
    column of round-tripped bytes, which avoids a second Python UDF call through `decode`.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(tokenizer.pattern).findall
        encode_cached = _TokenCache(tokenizer).__getitem__
        token_bytes = tokenizer.token_bytes()
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                pretokenized = (
                    split(text, concurrent=False)
                    for text in as_strings(batch["text"][row_slice])
                )
                packed = [
                    b"".join(map(encode_cached, pieces)) for pieces in pretokenized
                ]
                offsets = sizes_to_offsets([len(ids) // 4 for ids in packed])
                ids = Ragged(
                    np.frombuffer(b"".join(packed), np.int32), offsets
                ).to_arrow()
                decoded = {"decoded": _decode(ids, token_bytes)} if with_decoded else {}
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids} | decoded
                )

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_partition, schema
    )


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token ids to bytes, returning null if the array is null or contains an unknown id."""
    token_bytes = tokenizer.token_bytes()

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode(id_lists, token_bytes)

    return F.arrow_udf(decode_batch, "binary")(ids)
