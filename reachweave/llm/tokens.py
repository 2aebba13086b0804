"""Encode texts as token ids using a `tokenizers` definition file."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from reachweave.llm.texts import slice_by_cost, decode

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A space followed by characters from the older Unicode blocks, excluding the "<" that starts a special token.
_PLAIN_WORD_PATTERN = r"^ [!-;=-~\x{A1}-\x{52F}][\x00-;=-\x{52F}]*$"
_MAX_PLAIN_BYTES = 200

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


class TextEncoder:
    """Batch encoder matching `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Plain byte-level BPE never merges across a word's leading space. For such vocabularies, each
    distinct word is encoded only once per call, and plain words use the faster merge loop of
    `tiktoken`, loaded with the same vocabulary. Everything else falls back to `tokenizers`.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = None
        if ranks := _extract_byte_ranks(json.loads(tokenizer_json)):
            self._merger = tiktoken.Encoding(
                "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
            )
            self._token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
            self._token_bytes[list(ranks.values())] = list(map(len, ranks))

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array."""
        if not self._merger:
            return [
                ids.values.to_numpy()
                for ids in self._encode_each([decode(text) for text in texts])
            ]
        valid_texts = [
            text if text.isascii() else decode(text).encode() for text in texts
        ]
        text_starts = np.cumsum([0, *map(len, valid_texts)])
        data = np.frombuffer(b"".join(valid_texts), np.uint8)
        word_starts = _find_word_starts(data, text_starts)
        words = pa.LargeStringArray.from_buffers(
            len(word_starts) - 1, pa.py_buffer(word_starts), pa.py_buffer(data)
        )
        dict_encoded = words.dictionary_encode()
        ids_per_word = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        token_offsets = ids_per_word.offsets.to_numpy()[
            np.searchsorted(word_starts, text_starts)
        ]
        return np.split(ids_per_word.values.to_numpy(), token_offsets[1:-1])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.and_(
            pc.match_substring_regex(words, _PLAIN_WORD_PATTERN),
            pc.less_equal(pc.binary_length(words), _MAX_PLAIN_BYTES),
        )
        plain_words = words.filter(is_plain)
        fallback_words = words.filter(pc.invert(is_plain))
        chunks = slice_by_cost(pc.binary_length(plain_words).to_numpy(), 1 << 18)
        encoded = pa.concat_arrays(
            [
                *(self._merge(plain_words[chunk]) for chunk in chunks),
                self._encode_each(fallback_words.to_pylist()),
            ]
        )
        plain_cumsum = np.cumsum(is_plain.to_numpy(zero_copy_only=False))
        return encoded.take(
            np.where(
                is_plain,
                plain_cumsum - 1,
                len(plain_words) + np.arange(len(words)) - plain_cumsum,
            )
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Encode the concatenated words, then split the ids by word using each token's byte length."""
        ids = self._merger.encode_to_numpy(
            "".join(words.to_numpy(zero_copy_only=False)), disallowed_special=()
        )
        word_starts = np.concatenate(
            [[0], np.cumsum(pc.binary_length(words).to_numpy())]
        )
        offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_starts, side="right"
        )
        return pa.LargeListArray.from_arrays(offsets, ids)

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return pa.array(
            (
                self._tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts
            ),
            _TOKEN_IDS_TYPE,
        )


def _find_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text starts and of spaces followed by a character other than whitespace or "<".

    All non-ASCII whitespace starts with one of four UTF-8 lead bytes.
    """
    can_start_word = np.arange(256) > ord(" ")
    can_start_word[[ord("<"), 0xC2, 0xE1, 0xE2, 0xE3]] = False
    is_start = np.zeros(len(data) + 1, bool)
    is_start[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & can_start_word[
        data[1:]
    ]
    is_start[text_starts] = True
    return np.flatnonzero(is_start)


def _extract_byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ranks for plain byte-level BPE with ids in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if not (
        model.get("type") == "BPE"
        and not config["normalizer"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}.items()
        and all(map(_is_word_local_token, config["added_tokens"]))
    ):
        return None
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None
    # Byte-level vocabularies store printable bytes as is and map the rest to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    special_tokens = {token["content"] for token in config["added_tokens"]}
    base_vocab = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in base_vocab.items()
    }


def _is_word_local_token(special: dict) -> bool:
    content = special["content"]
    return (
        content.startswith("<")
        and " " not in content
        and not (special["lstrip"] or special["rstrip"])
    )
