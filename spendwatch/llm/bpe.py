"""Byte-level BPE encoding and decoding for DataFrames.

Each operation is a single pass with no shuffle. The vocabulary is broadcast, and each worker
lazily determinises only the transducer states that its texts need.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from spendwatch.llm.batches import WorkerCache, annotate, counts_to_offsets
from spendwatch.llm.frames import column, sanitise_text
from spendwatch.llm.transducer import ID_BYTES, BoundedCache, StreamDecoder, Transducer

# Pre-tokenisation pattern of the public 50k byte-level vocabularies. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Number of token IDs passed to the decoder per call.
DECODE_STEP = 1 << 16


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary. Each token's rank is both its ID and its merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    def __post_init__(self) -> None:
        if any(bytes([byte]) not in self.ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Read a local file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as file:
            lines = [line.split() for line in file if line.strip()]
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return cls({token: rank for token, rank in ranks.items() if token}, pattern)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a `token_ids` column encoding the full text. Null or empty text gives an empty array.

    Special tokens are not supported: their names are encoded as ordinary text.
    """
    encoder = WorkerCache(
        docs.sparkSession, text_encoder, vocabulary.ranks, vocabulary.pattern
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [encoder.get()(texts)]

    return annotate(
        docs, [sanitise_text(text)], encode_batch, "token_ids array<int>", keep
    )


def decode(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    token_ids: str = "token_ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Decode token IDs into a `decoded` text column. A null or empty array gives an empty string.

    Each null ID, unknown ID or malformed byte sequence becomes a replacement character.
    """
    decoder = WorkerCache(encoded_df.sparkSession, StreamDecoder, vocabulary.ranks)

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        return [[_decode_ids(decoder.get(), ids) for ids in _iter_token_ids(id_lists)]]

    ids_column = coalesce(column(token_ids).cast("array<bigint>"), array())
    return annotate(encoded_df, [ids_column], decode_batch, "decoded string", keep)


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Encode and decode in one pass, adding checksums for auditing a token shard.

    Adds `n_tokens`, `ids_sha256` (of the IDs as little-endian 32-bit integers), `decoded_sha256`
    (of the decoded bytes) and `token_ids`. Null text is treated as empty.
    """
    encoder = WorkerCache(
        docs.sparkSession, text_encoder, vocabulary.ranks, vocabulary.pattern
    )
    decoder = WorkerCache(docs.sparkSession, StreamDecoder, vocabulary.ranks)

    def round_trip_batch(texts: pa.Array) -> list:
        encoded = encoder.get()(texts)
        id_lists = list(_iter_token_ids(encoded))
        return [
            [len(ids) for ids in id_lists],
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in id_lists],
            [
                hashlib.sha256(_decode_ids(decoder.get(), ids).encode()).hexdigest()
                for ids in id_lists
            ],
            encoded,
        ]

    output_ddl = "n_tokens bigint, ids_sha256 string, decoded_sha256 string, token_ids array<int>"
    return annotate(docs, [sanitise_text(text)], round_trip_batch, output_ddl, keep)


def text_encoder(
    ranks: Mapping[bytes, int], pattern: str
) -> Callable[[pa.Array], pa.ListArray]:
    """Build a function that encodes texts as token ID lists, caching recently encoded pieces."""
    transducer = Transducer(ranks)
    split_regex = regex.compile(pattern)
    if split_regex.groups:
        raise ValueError("the split pattern must not have capturing groups")
    encode_piece = BoundedCache(
        lambda piece: transducer.encode(piece.encode())
    ).__getitem__

    def encode_texts(texts: pa.Array) -> pa.ListArray:
        pieces_per_text = (
            split_regex.findall(text, concurrent=False) for text in texts.to_pylist()
        )
        packed_ids = [b"".join(map(encode_piece, pieces)) for pieces in pieces_per_text]
        offsets = counts_to_offsets(
            [len(ids) // ID_BYTES for ids in packed_ids]
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), "<i4")
        )

    return encode_texts


def _iter_token_ids(id_lists: pa.ListArray) -> Iterator[np.ndarray]:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    offsets = counts_to_offsets(id_lists.value_lengths().to_numpy()).tolist()
    return (ids[start:stop] for start, stop in zip(offsets, offsets[1:]))


def _decode_ids(decoder: StreamDecoder, ids: np.ndarray) -> str:
    chunks = [
        decoder.feed(ids[start : start + DECODE_STEP])
        for start in range(0, len(ids), DECODE_STEP)
    ]
    return "".join(chunks) + decoder.finish()
