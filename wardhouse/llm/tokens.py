"""Batch-encode texts to token IDs using a vocabulary file from the `tokenizers` library."""

import json
import os
import re
from array import array
from codecs import charmap_decode
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from wardhouse.llm.arrays import lengths_to_offsets, concat_ranges, slice_bounds

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
_SLICE_BYTES = 1 << 19
# Words made of Latin or Cyrillic letters need no pre-tokenization and are passed directly to the tokenizer's model.
_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+")
# Byte-to-Unicode mapping of byte-level models: visible Latin-1 characters map to themselves, the rest to U+0100 and up.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_SYMBOLS = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)
_OTHER, _SPACE, _BREAK, _ALPHANUMERIC, _PUNCTUATION = range(5)


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer file as text, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def _classify_byte(byte: int) -> int:
    if byte == 0x20:
        return _SPACE
    if 0x09 <= byte <= 0x0D:
        return _BREAK
    if 0x20 < byte < 0x7F:
        return _ALPHANUMERIC if chr(byte).isalnum() else _PUNCTUATION
    return _OTHER


def _find_safe_split_points(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where `data` can be split without changing its byte-level tokenization."""
    byte_classes = np.frombuffer(
        (b"\0" + data + b"\0\0").translate(bytes(map(_classify_byte, range(256)))),
        np.uint8,
    )
    prev_class = byte_classes[:-2]
    current_class = byte_classes[1:-1]
    next_class = byte_classes[2:]
    return (
        (
            (prev_class >= _ALPHANUMERIC)
            & ((current_class == _SPACE) | (current_class == _BREAK))
        )
        | ((current_class == _SPACE) & (next_class >= _ALPHANUMERIC))
        | ((prev_class == _ALPHANUMERIC) & (current_class == _PUNCTUATION))
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Check whether `config` defines a plain byte-level tokenizer, as `_find_safe_split_points` requires."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and config["normalizer"] is None
        and all(token["special"] for token in config["added_tokens"])
    )


class Encoder:
    """Batch encoder that produces the same IDs as the tokenizer. Special tokens in the input are treated as plain text.

    When the tokenizer allows it, each distinct word is encoded only once to avoid repeated work.
    """

    def __init__(self, vocabulary: str):
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_plain_byte_level(json.loads(vocabulary))

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts at points that preserve their token IDs. Return the chunks and each text's offset into them."""
        data = b"".join(texts.to_pylist())
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_split_point = (
            _find_safe_split_points(data)
            if self._by_words
            else np.zeros(len(data) + 1, bool)
        )
        # Don't split before a text's last byte, since the lookahead byte belongs to the next text.
        is_split_point[text_offsets - 1] = False
        is_split_point[text_offsets] = True
        split_points = np.flatnonzero(is_split_point).astype(np.int32)
        chunks = pa.Array.from_buffers(
            pa.binary(),
            len(split_points) - 1,
            [None, pa.py_buffer(split_points), pa.py_buffer(data)],
        )
        return chunks, np.searchsorted(split_points, text_offsets)

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each chunk independently. Return the concatenated token IDs and each chunk's offset into them."""
        ids = array("i")
        offsets = array("i", [0])
        tokenize = self._tokenizer.model.tokenize
        for chunk in chunks.to_pylist():
            text = chunk.decode(errors="replace")
            if self._by_words and _WORD_PATTERN.fullmatch(text):
                ids.fromlist(
                    [
                        token.id
                        for token in tokenize(
                            charmap_decode(chunk, "strict", _BYTE_SYMBOLS)[0]
                        )
                    ]
                )
            else:
                ids.fromlist(self._tokenizer.encode(text, add_special_tokens=False).ids)
            offsets.append(len(ids))
        return np.asarray(ids), np.asarray(offsets)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode binary UTF-8 `texts`. Return the concatenated token IDs and the token count of each text."""
        # Process in slices to keep intermediate arrays small, sharing one dictionary across all slices.
        chunked_slices = [
            self._chunks(texts[bounds]) for bounds in slice_bounds(texts, _SLICE_BYTES)
        ]
        dict_encoded = (
            pa.chunked_array([chunks for chunks, _ in chunked_slices], pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        dict_token_ids, offsets = self._encode_chunks(dict_encoded.dictionary)
        ids = [np.zeros(0, np.int32)]
        counts = [np.zeros(0, np.int64)]
        chunk_offset = 0
        for chunks, text_offsets in chunked_slices:
            dict_indices = dict_encoded.indices[
                chunk_offset : chunk_offset + len(chunks)
            ].to_numpy()
            chunk_offset = chunk_offset + len(chunks)
            tokens_per_chunk = offsets[dict_indices + 1] - offsets[dict_indices]
            ids.append(
                dict_token_ids[concat_ranges(offsets[dict_indices], tokens_per_chunk)]
            )
            counts.append(np.diff(lengths_to_offsets(tokens_per_chunk)[text_offsets]))
        return np.concatenate(ids), np.concatenate(counts)
