"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from storetrail.llm.arrays import text_chunks
from storetrail.llm.corpus import select_texts
from storetrail.sources.files import Location

SEQUENCE_TOKENS = 2048

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Split pattern used by the byte-level pre-tokenizer.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes that map to themselves in a byte-level vocabulary. The rest map to U+0100 onwards, in order.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Above this many characters, a whitespace run could exceed the fast encoder's regex backtracking limit.
_FAST_PATH_CHARS = 200_000

# The pre-tokenizer always splits where whitespace begins, so long texts are encoded in segments that end there.
_SEGMENT_CHARS = 50_000
_SEGMENT_BOUNDARY = re.compile(r"(?<=\S)[\x09-\x0D ]")

_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it only if it exceeds ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (little-endian uint32 values). Every piece after a document's first has exactly ``max_tokens`` ids.

    ``tokenizer_file`` is a ``tokenizers`` JSON file, given as a path on the submitting machine or a URL that Spark
    can read. It defaults to ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.
    A null or empty text yields one piece containing only ``end_id``. Rows are split independently, regardless of id.
    Long texts are not truncated, and other columns are dropped. Empty input returns an empty DataFrame.
    """
    if max_tokens < 1:
        raise ValueError("A piece needs room for at least one token.")
    path = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    spark = docs.sparkSession
    definition = Location(
        spark, path if "://" in path else f"file://{os.path.abspath(path)}"
    ).read_text()
    tokenize = partial(
        _tokenize_and_split,
        spark.sparkContext.broadcast(definition),
        max_tokens,
        end_id,
    )
    return select_texts(docs).mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


def build_encoder(
    definition: str, segment_chars: int = _SEGMENT_CHARS
) -> Callable[[str], np.ndarray]:
    """Build a function that encodes text with the tokenizer ``definition``, without adding special tokens.

    Plain byte-level BPE uses ``tiktoken``, which produces the same ids several times faster, on segments of about
    ``segment_chars`` characters. Other tokenizers fall back to ``tokenizers``, as do segments that contain an added
    token or are too long because they have no split point.
    """
    config = json.loads(definition)
    get_tokenizer = cache(
        lambda: Tokenizer.from_str(
            json.dumps(config | {"truncation": None, "padding": None})
        )
    )

    def encode_fallback(text: str) -> np.ndarray:
        return np.array(
            get_tokenizer().encode(text, add_special_tokens=False).ids, np.uint32
        )

    ranks = _byte_ranks(config)
    if ranks is None:
        return encode_fallback
    fast_encoder = tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    added_token_re = re.compile(
        "|".join(re.escape(token["content"]) for token in config["added_tokens"])
        or r"\A(?!)"
    )

    def encode(text: str) -> np.ndarray:
        return (
            encode_fallback(text)
            if len(text) > _FAST_PATH_CHARS or added_token_re.search(text)
            else fast_encoder.encode_to_numpy(text)
        )

    return lambda text: np.concatenate(
        [encode(segment) for segment in _split_text(text, segment_chars)]
    )


def _split_text(text: str, segment_chars: int) -> Iterator[str]:
    start = 0
    while boundary := _SEGMENT_BOUNDARY.search(text, start + segment_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids increase in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        != ("ByteLevel", False)
        or not pre_tokenizer.get("use_regex", True)
        or model.get("type") != "BPE"
        or any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        or any(
            token["rstrip"] or _SEGMENT_BOUNDARY.search(token["content"])
            for token in config["added_tokens"]
        )
    ):
        return None
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(unprintable, 0x100)
    )
    vocab = model["vocab"]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    if not all(token in vocab for token in tokens) or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _tokenize_and_split(
    definition: Broadcast,
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encode = None
    for chunk in text_chunks(batches):
        encode = encode or build_encoder(definition.value)
        pieces = []
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), chunk["text"].to_pylist()):
            token_ids = np.append(
                encode(text.decode(errors="replace")), np.uint32(end_id)
            ).astype("<u4", copy=False)
            end_offsets = range(
                (len(token_ids) - 1) % max_tokens + 1, len(token_ids) + 1, max_tokens
            )
            for piece_idx, (start, end) in enumerate(pairwise([0, *end_offsets])):
                pieces.append(
                    (
                        doc_id,
                        piece_idx,
                        start,
                        end - start,
                        token_ids[start:end].tobytes(),
                    )
                )
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_SCHEMA)
