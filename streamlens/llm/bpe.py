"""BPE encoding with chunk-level deduplication across documents, and BPE decoding.

Texts are split by content-defined chunking with a rolling hash, so a passage yields the same chunks at any position.
Each chunk that occurs more than once in the corpus is encoded once. A document is assembled from those token ids and
from the encoding of its remaining text. A chunk boundary may fall inside a word, so a window around each boundary is
re-encoded, and widened until the tokens at its edges match the existing tokens on both sides.
"""

import json
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array
from tokenizers import Tokenizer

from streamlens.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    find_trigger_positions,
)
from streamlens.llm.batches import Columns, map_batches, numbers, transpose
from streamlens.llm.tables import (
    left_join_on_doc_id,
    broadcast_if_small,
    save,
    select_texts,
)

_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"
_TRIGGER_BYTES = 16
_TOKEN_ID_DTYPE = np.dtype("<u4")
_MOST_REMEMBERED_WORDS = 400_000
_LONGEST_REMEMBERED_WORD = 64
_WORD_END_PATTERN = re.compile(rb"(?<=\S)\s")
_LAST_WORD_END_PATTERN = re.compile(rb".*\S(?=\s)", re.DOTALL)
_LEADING_LETTERS_PATTERN = re.compile(rb"[A-Za-z]++(?![\x80-\xff])")
# A fast path is enabled for a tokenizer only if it leaves the token ids of this text unchanged.
_PROBE_TEXT = " It's  a\tTEST,\n12 34 . , <|x|>\r\x0b\x0cÉté \u0301a McQuirkle3d snake_case! ".encode()


class Encoder(dict[bytes, bytes]):
    """Encodes UTF-8 text to packed token ids.

    If the tokenizer discards whitespace, this dict acts as a bounded cache from word to token ids. If the tokenizer
    also splits off and lowercases runs of letters, ASCII letters are passed directly to its BPE model.
    """

    def __init__(self, definition: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._merge = self.tokenizer.model.tokenize
        expected_ids = self._tokenize(_PROBE_TEXT)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self._drops_spacing = (
            b"".join(map(self._tokenize, _PROBE_TEXT.split())) == expected_ids
        )
        self._splits_letters = self._drops_spacing and not any(
            token.content[0].isalpha() for token in added_tokens
        )
        if self.encode(_PROBE_TEXT) != expected_ids:
            self._splits_letters = False
            self.clear()

    def __missing__(self, word: bytes) -> bytes:
        if not (
            letters := self._splits_letters and _LEADING_LETTERS_PATTERN.match(word)
        ):
            ids = self._tokenize(word)
        elif (prefix := letters[0].lower()) == word:
            ids = _pack_ids([token.id for token in self._merge(word.decode())])
        else:
            ids = self[prefix] + self[word[len(prefix) :]]
        if len(self) >= _MOST_REMEMBERED_WORDS:
            self.clear()
        if len(word) <= _LONGEST_REMEMBERED_WORD:
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Return the packed token ids of ``text``, encoded without surrounding context."""
        return (
            b"".join(map(self.__getitem__, text.split()))
            if self._drops_spacing
            else self._tokenize(text)
        )

    def extend(
        self, ids: bytearray, text: bytes, boundary: int, end: int, next_ids: bytes
    ) -> None:
        """Extend ``ids`` in place to encode ``text[:end]``, re-encoding the text around ``boundary``.

        ``ids`` must be the encoding of ``text[:boundary]``, and ``next_ids`` the encoding of ``text[boundary:end]``.
        """
        left = right = boundary
        while True:
            left_match = _LAST_WORD_END_PATTERN.match(text, 0, left)
            right_match = _WORD_END_PATTERN.search(text, right + 1, end)
            left = left_match.end() if left_match else 0
            right = right_match.start() if right_match else end
            tail_ids, head_ids, window_ids = map(
                self.encode,
                (text[left:boundary], text[boundary:right], text[left:right]),
            )
            left_aligned = left == 0 or (
                ids.endswith(tail_ids)
                and window_ids.startswith(tail_ids[: _TOKEN_ID_DTYPE.itemsize])
            )
            right_aligned = right == end or (
                next_ids.startswith(head_ids)
                and window_ids.endswith(head_ids[-_TOKEN_ID_DTYPE.itemsize :])
            )
            if left_aligned and right_aligned:
                ids[len(ids) - len(tail_ids) :] = window_ids + next_ids[len(head_ids) :]
                return

    def _tokenize(self, text: bytes) -> bytes:
        return _pack_ids(
            self.tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Validate and broadcast a BPE file from the ``tokenizers`` library. Its tokens must not cross the end of a word."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    if (
        config["model"].get("type", "BPE") != "BPE"
        or config["model"].get("dropout")
        or not config["pre_tokenizer"]
    ):
        raise ValueError(
            f"{path} is not a deterministic BPE tokenizer that splits its input into words"
        )
    if any(
        _WORD_END_PATTERN.search(token["content"].encode())
        for token in config["added_tokens"]
    ):
        raise ValueError(f"{path} has an added token of several words")
    return spark.sparkContext.broadcast(definition)


def encode_texts(
    docs: DataFrame,
    tokenizer: Broadcast,
    *,
    chunk_bytes: int = 512,
    decode: bool = False,
) -> DataFrame:
    """Encode each row of (``doc_id``, ``text``) to the token ``ids`` of its full text, without adding special tokens.

    ``decode`` adds the ``decoded`` column of ``decode_ids`` in the same pass, avoiding a second Python worker per task.

    Chunks average ``chunk_bytes`` and are identified by 128-bit hashes. A null or empty text yields no token ids.
    Duplicate rows and rows with a shared or null ``doc_id`` are each encoded from their own text.
    """
    texts = select_texts(docs).withColumn("text", col("text").cast("binary"))
    list_chunks = partial(_list_reusable_chunks, chunk_bytes=chunk_bytes)
    chunks = save(
        map_batches(
            texts.dropna(),
            list_chunks,
            "doc_id long, start int, end int, digest binary",
        )
    )
    first_occurrence = F.min(F.struct("doc_id", "start", "end")).alias("at")
    shared_chunks = (
        chunks.groupBy("digest")
        .agg(count("*").alias("n"), first_occurrence)
        .filter("n > 1")
        .select("digest", "at.*")
    )
    chunks_to_encode = save(
        shared_chunks.groupBy("doc_id").agg(
            collect_list(F.struct("start", "end", "digest")).alias("chunks")
        )
    )

    source_docs = texts.join(
        broadcast_if_small(chunks_to_encode.select("doc_id")), "doc_id", "left_semi"
    ).join(chunks_to_encode, "doc_id")
    encoded_chunks = map_batches(
        source_docs,
        partial(_encode_chunks, tokenizer=tokenizer),
        "digest binary, ids binary",
    )
    sorted_chunks = sort_array(
        collect_list(F.struct("start", "end", "digest", "ids"))
    ).alias("chunks")
    chunks_by_doc = save(
        chunks.join(encoded_chunks, "digest").groupBy("doc_id").agg(sorted_chunks)
    )
    assemble = partial(_assemble_batch, tokenizer=tokenizer, decode=decode)
    return map_batches(
        left_join_on_doc_id(texts, chunks_by_doc),
        assemble,
        _DECODED_SCHEMA if decode else _ENCODED_SCHEMA,
    )


def decode_ids(encoded_df: DataFrame, tokenizer: Broadcast) -> DataFrame:
    """Add a ``decoded`` text column to rows of (``doc_id``, ``ids``), keeping special tokens.

    Null and unknown ids are skipped, and a null list decodes to an empty string.
    """

    def decode(batch: pa.RecordBatch) -> Columns:
        return (
            batch["doc_id"],
            batch["ids"],
            decode_batch(batch["ids"], tokenizer.value),
        )

    return map_batches(encoded_df.select("doc_id", "ids"), decode, _DECODED_SCHEMA)


def decode_batch(ids: pa.Array, definition: str) -> pa.Array:
    """Decode each list of token ids to text."""
    vocabulary, decoder = _load_vocabulary(definition)
    flat_ids = numbers(ids.flatten().fill_null(-1))
    is_known = (flat_ids >= 0) & (flat_ids < len(vocabulary))
    offsets = lengths_to_offsets(is_known)[
        lengths_to_offsets(numbers(ids.value_lengths().fill_null(0)))
    ]
    tokens = vocabulary[flat_ids[is_known]].tolist()
    decode = decoder.decode if decoder else " ".join
    return pa.array(
        [decode(tokens[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.string(),
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


@lru_cache(maxsize=1)
def _load_vocabulary(definition: str) -> tuple[np.ndarray, object]:
    tokenizer = _get_encoder(definition).tokenizer
    token_ids = range(max(tokenizer.get_vocab().values()) + 1)
    return (
        np.array(
            [tokenizer.id_to_token(token_id) or "" for token_id in token_ids], object
        ),
        tokenizer.decoder,
    )


def _list_reusable_chunks(batch: pa.RecordBatch, chunk_bytes: int) -> Columns:
    """Split texts into content-defined chunks and return the position and digest of those worth reusing.

    Chunks that are tiny or contain no word end are skipped, as boundary repair would re-encode them anyway.
    """
    data, offsets = flatten_bytes(batch["text"])
    boundaries = find_trigger_positions(data, _TRIGGER_BYTES, chunk_bytes)
    is_within_text = (
        boundaries + _TRIGGER_BYTES
        <= offsets[np.searchsorted(offsets, boundaries, "right")]
    )
    is_char_start = data[boundaries] & 0xC0 != 0x80
    boundaries = np.union1d(boundaries[is_within_text & is_char_start], offsets)
    row_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    text = data.tobytes()
    doc_ids = numbers(batch["doc_id"])[row_indices].tolist()
    return transpose(
        (doc_id, start - offset, end - offset, xxhash.xxh3_128_digest(text[start:end]))
        for doc_id, offset, (start, end) in zip(
            doc_ids, offsets[row_indices].tolist(), pairwise(boundaries.tolist())
        )
        if 4 * (end - start) >= chunk_bytes
        and _WORD_END_PATTERN.search(text, start + 1, end)
    )


def _filter_matching_chunks(text: bytes, chunks: list[dict] | None) -> Iterator[dict]:
    """Yield the chunks whose digest matches ``text``. The others belong to another row with the same ``doc_id``."""
    return (
        c
        for c in chunks or ()
        if xxhash.xxh3_128_digest(text[c["start"] : c["end"]]) == c["digest"]
    )


def _encode_chunks(batch: pa.RecordBatch, tokenizer: Broadcast) -> Columns:
    encoder = _get_encoder(tokenizer.value)
    return transpose(
        (chunk["digest"], encoder.encode(text[chunk["start"] : chunk["end"]]))
        for text, chunks in zip(batch["text"].to_pylist(), batch["chunks"].to_pylist())
        for chunk in _filter_matching_chunks(text, chunks)
    )


def _assemble_batch(
    batch: pa.RecordBatch, tokenizer: Broadcast, decode: bool
) -> Columns:
    encoder = _get_encoder(tokenizer.value)
    packed_ids = [
        _assemble_document(encoder, *row)
        for row in zip(batch["text"].to_pylist(), batch["chunks"].to_pylist())
    ]
    offsets = lengths_to_offsets(
        np.array([len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in packed_ids])
    )
    ids = pa.LargeListArray.from_arrays(
        offsets, np.frombuffer(b"".join(packed_ids), _TOKEN_ID_DTYPE).astype(np.int32)
    )
    return (
        (batch["doc_id"], ids, decode_batch(ids, tokenizer.value))
        if decode
        else (batch["doc_id"], ids)
    )


def _assemble_document(
    encoder: Encoder, text: bytes, chunks: list[dict] | None
) -> bytearray:
    ids, position = bytearray(), 0
    for chunk in _filter_matching_chunks(text, chunks):
        if chunk["start"] > position:
            encoder.extend(
                ids,
                text,
                position,
                chunk["start"],
                encoder.encode(text[position : chunk["start"]]),
            )
        if chunk["start"] >= position:
            encoder.extend(ids, text, chunk["start"], chunk["end"], chunk["ids"])
            position = chunk["end"]
    if position < len(text):
        encoder.extend(ids, text, position, len(text), encoder.encode(text[position:]))
    return ids
