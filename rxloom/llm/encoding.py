"""Encode texts as packed token ids with the tokenizers library.

A byte-level BPE tokenizer never merges across the start of a word, or across a byte pair that
appears in none of its tokens. Splitting at these boundaries and encoding each distinct segment once
gives the same ids several times faster. Other tokenizers fall back to encoding whole texts.
"""

import codecs
import json
import os
from array import array
from collections.abc import Iterable
from itertools import count, pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rxloom.llm import arrays

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# A segment the pre-tokenizer would not split: an optional space, then Latin or Cyrillic letters.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ]+$"

# UTF-8 lead bytes that can't start whitespace. Multi-byte whitespace starts with C2 or E1-E3.
_IS_PRINTABLE_LEAD_BYTE = np.isin(
    range(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)


def default_tokenizer_file() -> str:
    """Return the default tokenizer's path, based on the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


def _build_byte_alphabet() -> str:
    """Map printable bytes to themselves and all other bytes to code points starting at 256."""
    alphabet = set(ByteLevel.alphabet())
    extra_code_points = count(256)
    return "".join(
        chr(byte if chr(byte) in alphabet else next(extra_code_points))
        for byte in range(256)
    )


def _find_unmergeable_pairs(tokens: Iterable[str]) -> np.ndarray:
    """Flag byte pairs that appear in no token and whose second byte starts a printable character.

    The pre-tokenizer special-cases contractions, so these and pairs with an apostrophe are excluded.
    """
    mergeable_pairs = {
        pair for token in [*tokens, "re", "ve", "ll"] for pair in pairwise(token)
    }
    pairs = product(_build_byte_alphabet(), repeat=2)
    is_unmergeable = np.array(
        [pair not in mergeable_pairs and "'" not in pair for pair in pairs]
    )
    return is_unmergeable & np.tile(_IS_PRINTABLE_LEAD_BYTE, 256)


def _find_split_bounds(
    data: bytes, text_offsets: np.ndarray, unmergeable: np.ndarray
) -> np.ndarray:
    """Return the byte offsets of text boundaries and of split points that no token can span."""
    values = np.frombuffer(data, np.uint8)
    ends_printable = (values > 0x20) & (values < 0x7F)
    ends_printable[1:] |= (values[:-1] >= 0xC3) & (values[:-1] < 0xE0)
    pairs = values[:-1].astype(np.uint16) << 8 | values[1:]
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = ends_printable[:-1] & (
        unmergeable.take(pairs) | (values[1:] == ord("\n"))
    )
    is_boundary[text_offsets] = True
    # A space followed by a printable character in the same text always starts a word.
    spaces = np.flatnonzero(values[:-1] == ord(" "))
    is_boundary[
        spaces[_IS_PRINTABLE_LEAD_BYTE[values[spaces + 1]] & ~is_boundary[spaces + 1]]
    ] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A tokenizer that packs each text's token ids, followed by ``end_id``, as unsigned integers.

    No special tokens are added; any that appear in a text get the library's default handling.
    The tokenizer file is read at construction time, so executors don't need access to it.
    Set ``whole_texts`` to disable splitting into segments.
    """

    def __init__(self, tokenizer_file: str, end_id: int, whole_texts: bool = False):
        self.definition = Path(tokenizer_file).read_text(encoding="utf-8")
        vocabulary = Tokenizer.from_str(self.definition).get_vocab()
        self.id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 2**16 else "<u4"
        )
        self._end = np.array([end_id], self.id_type).tobytes()
        can_split = not whole_texts and _is_plain_byte_level_bpe(
            json.loads(self.definition)
        )
        self._unmergeable = _find_unmergeable_pairs(vocabulary) if can_split else None
        self._loaded: Tokenizer | None = None

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text. Texts must be non-null, valid UTF-8.

        Larger batches benefit more from segment deduplication.
        """
        if self._unmergeable is None:
            encoded = (
                np.array(self._ids(text), self.id_type) for text in texts.to_pylist()
            )
            return [ids.tobytes() + self._end for ids in encoded]

        segments, segment_offsets = [], []
        for rows in arrays.slice_texts_by_size(texts):
            data, text_offsets = arrays.flatten_bytes(texts[rows])
            split_offsets = _find_split_bounds(data, text_offsets, self._unmergeable)
            segments.append(arrays.unflatten_bytes(data, split_offsets))
            segment_offsets.append(np.searchsorted(split_offsets, text_offsets))
        if not any(map(len, segments)):
            return [self._end] * len(texts)
        dict_array = pa.chunked_array(segments).dictionary_encode().combine_chunks()
        packed = self._encode_pieces(dict_array.dictionary)
        indices = dict_array.indices
        records = []
        for offsets in segment_offsets:
            ids, id_offsets = arrays.flatten_bytes(packed.take(indices[: offsets[-1]]))
            records += [
                ids[start:stop] + self._end
                for start, stop in pairwise(id_offsets[offsets])
            ]
            indices = indices[offsets[-1] :]
        return records

    def _encode_pieces(self, segments: pa.Array) -> pa.Array:
        """Return the packed token ids of each segment. Plain words bypass the pre-tokenizer."""
        data, offsets = arrays.flatten_bytes(segments)
        byte_chars, _ = codecs.charmap_decode(data, "strict", _build_byte_alphabet())
        is_word = pc.match_substring_regex(
            segments.view(pa.large_string()), _PLAIN_WORD_PATTERN
        )
        tokenize = self._tokenizer.model.tokenize
        ids = array("L")
        id_offsets = [0]
        for (start, stop), is_plain in zip(
            pairwise(offsets.tolist()), np.array(is_word).tolist()
        ):
            if is_plain:
                ids.fromlist([token.id for token in tokenize(byte_chars[start:stop])])
            else:
                ids.fromlist(self._ids(data[start:stop].decode()))
            id_offsets.append(len(ids))
        packed = np.array(ids, self.id_type)
        return arrays.unflatten_bytes(
            packed.tobytes(), np.array(id_offsets) * packed.itemsize
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @property
    def _tokenizer(self) -> Tokenizer:
        if self._loaded is None:
            self._loaded = Tokenizer.from_str(self.definition)
            self._loaded.no_truncation()
            self._loaded.no_padding()
        return self._loaded


def _is_plain_byte_level_bpe(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer with no added token that splitting could break."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_split_safe(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and all(
            "!" <= char <= "~" for char in token["content"]
        )

    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and set("".join(model["vocab"]))
        <= set(ByteLevel.alphabet())
        <= set(model["vocab"])
        and all(map(is_split_safe, config.get("added_tokens", ())))
    )
