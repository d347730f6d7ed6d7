"""Split a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

import unicodedata
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from casetrail.llm.batches import (
    strings_to_bytes,
    decode_code_points,
    is_character_start,
    bytes_to_strings,
)

# Letters and digits form runs. Classes from `_IDEOGRAPH` onwards produce single-character words.
_SPACE, _LETTER, _DIGIT, _IDEOGRAPH, _SIGN = range(5)
_CLASS_BY_CATEGORY = {"L": _LETTER, "M": _LETTER, "N": _DIGIT}
_CLASSIFIED_CODE_POINTS = 0x34000


class Words(NamedTuple):
    """Text `t` has the words `distinct[i]` for `i` in `indices[offsets[t] : offsets[t + 1]]`."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray


def make_word_splitter(keep_signs: bool) -> Callable[[pa.Array], Words]:
    """Build a tokenizer for letter runs, digit runs, single ideographs and, optionally, symbols."""
    class_table = _character_classes()
    return partial(
        _split,
        (
            class_table
            if keep_signs
            else np.where(class_table == _SIGN, _SPACE, class_table)
        ),
    )


def _split(class_table: np.ndarray, texts: pa.Array) -> Words:
    data, offsets = strings_to_bytes(texts)
    classes = class_table.take(data)
    non_ascii = np.flatnonzero(data >= 0x80)
    non_ascii_classes = class_table.take(
        decode_code_points(data[non_ascii]), mode="clip"
    )
    classes[non_ascii] = non_ascii_classes[
        np.cumsum(is_character_start(data[non_ascii])) - 1
    ]

    is_boundary = np.append((classes >= _IDEOGRAPH) & is_character_start(data), True)
    is_boundary[1:-1] |= classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    non_space = np.flatnonzero(classes[boundaries[:-1]] != _SPACE)
    words = bytes_to_strings(data, boundaries).take(non_space).dictionary_encode()
    return Words(
        words.dictionary,
        words.indices.to_numpy(),
        np.searchsorted(boundaries[non_space], offsets),
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across processes."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def to_numpy_mask(condition: pa.Array) -> np.ndarray:
    return condition.to_numpy(zero_copy_only=False)


def _character_classes() -> np.ndarray:
    def classify(character: str) -> int:
        category = unicodedata.category(character)
        if category == "Lo" and unicodedata.name(character, "").startswith("CJK"):
            return _IDEOGRAPH
        return (
            _SPACE
            if character.isspace()
            else _CLASS_BY_CATEGORY.get(category[0], _SIGN)
        )

    return np.array(
        [classify(chr(code)) for code in range(_CLASSIFIED_CODE_POINTS)], np.uint8
    )
