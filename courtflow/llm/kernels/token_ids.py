"""Tokenize full texts with a ``tokenizers`` file, encoding each distinct chunk once per batch."""

import json
import string
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from courtflow.llm.kernels.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    slices_by_size,
    text_slices,
)
from courtflow.llm.kernels.splitting import (
    split_at_boundaries,
    dictionary_encode_chunks,
    build_split_table,
)

_CHUNK_BYTES_PER_CALL = 2**18
_CHUNKS_PER_PART = 2**17
# The ideographic space is the highest whitespace code point.
_MAX_WHITESPACE_CODE_POINT = 0x3000
# A chunk the byte-level regex never splits. Limited to 1- and 2-byte letters, which are stable across Unicode versions.
_SINGLE_WORD_PATTERN = r"\A ?[^\PL\x{800}-\x{10FFFF}]+\z"
# Byte-level vocabularies map these bytes to themselves and all others to code points starting at 256.
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}


class Encoder:
    """Batch encoder matching ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    Texts are split into chunks only for plain byte-level tokenizers. Other tokenizers receive full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        substitute_code_points = count(256)
        self._is_plain = _is_plain_byte_level(config)
        self._between = (
            _build_safe_split_table(
                [token["content"] for token in config["added_tokens"]]
            )
            & self._is_plain
        )
        self._spelling = [
            chr(byte if byte in _PRINTABLE_BYTES else next(substitute_code_points))
            for byte in range(256)
        ]

    @property
    def largest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield token IDs and per-text offsets for consecutive slices of ``texts``."""
        chunks, offsets = split_at_boundaries(texts, self._between)
        unique_chunks, codes = dictionary_encode_chunks(chunks)
        encoded = [
            self._encode_chunks(batch)
            for batch in text_slices(unique_chunks, _CHUNK_BYTES_PER_CALL)
        ]
        ids_by_chunk = pa.concat_arrays(encoded or [unique_chunks])
        for rows in slices_by_size(np.diff(offsets) + 1, _CHUNKS_PER_PART):
            chunk_offsets = offsets[rows.start : rows.stop + 1]
            data, byte_offsets = byte_view(
                ids_by_chunk.take(codes[chunk_offsets[0] : chunk_offsets[-1]])
            )
            yield data.view(np.uint32), byte_offsets[
                chunk_offsets - chunk_offsets[0]
            ] // 4

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.BinaryArray:
        """Encode chunks in input order. Single words skip pre-tokenization, which is three times as fast."""
        is_word = (
            np.asarray(
                pc.match_substring_regex(chunks.view(pa.string()), _SINGLE_WORD_PATTERN)
            )
            & self._is_plain
        )
        chunk_bytes = chunks.to_numpy(zero_copy_only=False)
        encoded = pa.concat_arrays(
            [
                self._encode_words(chunk_bytes[is_word]),
                self._encode_texts(chunk_bytes[~is_word]),
            ]
        )
        return encoded.take(
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )

    def _encode_words(self, words: np.ndarray) -> pa.BinaryArray:
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word in words:
            ids += [
                token.id
                for token in tokenize(word.decode("latin-1").translate(self._spelling))
            ]
            offsets.append(len(ids))
        return binary_array(np.array(ids, np.uint32), np.array(offsets))

    def _encode_texts(self, texts: np.ndarray) -> pa.BinaryArray:
        decoded = [text.decode(errors="replace") for text in texts]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return binary_array(
            np.array(encoding.ids, np.uint32), lengths_to_offsets(lengths)
        )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether only the byte-level regex splits text and no added token is a word or context-dependent."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config["added_tokens"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config.get("normalizer")
        and not any(
            token[option]
            for token in added_tokens
            for option in ("lstrip", "rstrip", "single_word")
        )
        and not any(
            token["content"].replace(" ", "a").isalpha() for token in added_tokens
        )
    )


def _build_safe_split_table(added_tokens: list[str]) -> np.ndarray:
    """Build a lookup table of byte pairs that the byte-level regex always splits, regardless of context."""
    can_split = np.zeros((256, 256), bool)
    can_split[:, list(b" \n")] = True
    can_split[
        [
            chr(code).encode()[-1]
            for code in range(_MAX_WHITESPACE_CODE_POINT + 1)
            if chr(code).isspace()
        ]
    ] = False
    can_split[
        np.ix_(
            list(string.ascii_letters.encode()),
            list((string.punctuation + string.digits).encode()),
        )
    ] = True
    return can_split & build_split_table(token.encode() for token in added_tokens)
