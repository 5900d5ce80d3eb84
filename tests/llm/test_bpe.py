"""Test the BPE transducer against a reference encoder and the decoder against bytes.decode."""

from __future__ import annotations

import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spendwatch.llm import bpe, transducer
from tests.llm import corpus
from tests.support import rows_of

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
UTF8_BOUNDARY_BYTES = b"a\x80\x8f\x90\xa0\xbf\xc0\xc2\xe0\xe4\xed\xf0\xf4\xff"


@pytest.fixture(scope="module")
def encode(vocabulary):
    encode_texts = bpe.text_encoder(vocabulary.ranks, vocabulary.pattern)
    return lambda text: encode_texts(pa.array([text]))[0].as_py()


@settings(max_examples=500, deadline=None, derandomize=True)
@given(
    text=st.text(st.characters(max_codepoint=0x7FF))
    | st.text("ab '\n\x1c\xa0　st1é語😀")
)
def test_encoding_matches_reference_encoder(encode, independent_encoder, text):
    assert encode(text) == independent_encoder.encode_ordinary(text)


@pytest.mark.parametrize("unit", ["a", " ", "=", "ab", "0", "ha", "語", "\n"])
def test_long_runs_use_bounded_lookahead(vocabulary, independent_encoder, unit):
    encoder = transducer.Transducer(vocabulary.ranks)
    expected = independent_encoder.encode_ordinary(unit * 5001)
    assert encoder.encode(unit.encode() * 5001) == struct.pack(
        f"<{len(expected)}I", *expected
    )
    assert max(map(len, encoder.arcs)) < 100 and len(encoder.arcs) < 200


@pytest.mark.parametrize("seed", range(20))
def test_random_vocabularies_match_tiktoken_with_small_table_limit(monkeypatch, seed):
    monkeypatch.setattr(transducer, "MAX_TABLE_ENTRIES", 50)
    rng, ranks = random.Random(seed), dict(BYTE_VOCAB)
    for _ in range(40):
        ranks.setdefault(bytes(rng.choices(b"abc", k=rng.randint(2, 4))), len(ranks))
    reference = tiktoken.Encoding(
        "", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    texts = ["".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(60)]
    encoded = bpe.text_encoder(ranks, ".+")(pa.array(texts))
    assert encoded.to_pylist() == [reference.encode_ordinary(text) for text in texts]


@settings(max_examples=500, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.sampled_from(UTF8_BOUNDARY_BYTES))))
def test_stream_decoder_matches_python_for_any_chunking(chunks):
    decoder = transducer.StreamDecoder(BYTE_VOCAB)
    text = "".join(map(decoder.feed, chunks)) + decoder.finish()
    assert text == b"".join(map(bytes, chunks)).decode(errors="replace")


def test_stream_decoder_emits_character_on_last_byte():
    decoder = transducer.StreamDecoder(BYTE_VOCAB)
    assert [decoder.feed([byte]) for byte in "a語".encode()] == ["a", "", "", "語"]


def test_edge_case_rows_round_trip(spark, vocabulary, independent_encoder):
    rows = corpus.make_edge_case_rows(["<|endoftext|>"])
    docs_df = corpus.with_conflicting_columns(corpus.create_documents_df(spark, rows))
    expected = []
    for doc_id, text in rows:
        ids = independent_encoder.encode_ordinary(text or "")
        payloads = (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads), ids)
        )
    round_trip_df = bpe.round_trip(docs_df, vocabulary)
    assert rows_of(
        round_trip_df, "doc_id", *round_trip_df.columns[-4:]
    ) == corpus.sort_rows(expected)
    decoded_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert rows_of(decoded_df, "doc_id", "decoded") == corpus.sort_rows(
        (n, t or "") for n, t in rows
    )


def test_null_and_unknown_ids_decode_to_replacement_characters(spark):
    token_ids_df = spark.createDataFrame(
        [(None,), ([97, None, -5, 999, 0xC3],)], "token_ids array<int>"
    )
    decoded_df = bpe.decode(token_ids_df.coalesce(1), bpe.Vocabulary(BYTE_VOCAB))
    assert rows_of(decoded_df, "decoded") == [
        ("",),
        ("a" + "\N{REPLACEMENT CHARACTER}" * 4,),
    ]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert bpe.round_trip(
        corpus.create_documents_df(spark, []), bpe.Vocabulary(BYTE_VOCAB)
    ).isEmpty()
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
