"""Test BPE encoding with chunk reuse, and decoding, against the tokenizers library."""

import hashlib
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamlens.llm.bpe import (
    Encoder,
    decode_batch,
    decode_ids,
    encode_texts,
    load_tokenizer,
)
from streamlens.llm.queries import TOKENIZER_FILE, token_digests
from tests.llm.corpora import documents, load_sample_texts, generate_dedup_corpus
from tests.support import rows

TEXT_FRAGMENTS = [
    *" \n\t\x0b\x1c\u00a0\u3000'sAΣİß1._z測😀",
    "  ",
    "e\u0301",
    "\u0301",
    "the",
    "ing",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "byte_bpe_50k.json"])
def path(request):
    return Path(os.environ["TOKENIZER_DIR"], request.param)


@pytest.fixture(scope="module")
def encoder(path):
    return Encoder(path.read_text(encoding="utf-8"))


def round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=1, max_size=9).map("".join),
        max_size=5,
    )
)
def test_extend_handles_arbitrary_chunk_boundaries(encoder, chunks):
    text = "".join(chunks)
    ids = bytearray()
    offset = 0
    for chunk in map(str.encode, chunks):
        encoder.extend(
            ids,
            text.encode(),
            offset,
            offset := offset + len(chunk),
            encoder.encode(chunk),
        )
    assert np.frombuffer(ids, "<u4").tolist() == round_trip(encoder.tokenizer, text)[0]


def test_chunked_encoding_matches_full_text_encoding(spark, path, encoder):
    random_text = "".join(Random(5).choices(TEXT_FRAGMENTS, k=3000))
    docs = [
        *generate_dedup_corpus().items(),
        (1000, random_text),
        (1000, random_text),
        (1000, random_text[7:]),
        (None, random_text[:999]),
    ]
    tokenizer = load_tokenizer(spark, str(path))
    single_pass_df = encode_texts(
        documents(spark, docs), tokenizer, chunk_bytes=48, decode=True
    )
    expected = [(doc_id, *round_trip(encoder.tokenizer, text)) for doc_id, text in docs]
    for actual_df in (single_pass_df, decode_ids(single_pass_df, tokenizer)):
        assert sorted(rows(actual_df), key=repr) == sorted(expected, key=repr)


def test_null_and_unknown_ids_are_skipped(path, encoder):
    decoded = decode_batch(
        pa.array([None, [], [70, None, -1, 10**6, 71]]),
        path.read_text(encoding="utf-8"),
    )
    assert decoded.to_pylist() == ["", "", encoder.tokenizer.decode([70, 71])]


def test_token_digests_match_reference_on_sample_data(
    spark, sample_data, without_broadcasts
):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    expected = []
    for doc_id, text in load_sample_texts(sample_data).items():
        ids, decoded = round_trip(tokenizer, text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (np.array(ids, "<u4"), decoded.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert rows(token_digests(spark, str(sample_data / "sf0.001"))) == sorted(expected)


def test_empty_input_returns_no_rows(spark):
    tokenizer = load_tokenizer(
        spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    assert (
        rows(decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer)) == []
    )
