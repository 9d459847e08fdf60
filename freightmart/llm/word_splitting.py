r"""Pre-tokenise a batch of texts into the words that byte-level BPE encodes independently.

This is a vectorised equivalent of the following pattern, based on the classes of adjacent characters:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
from collections.abc import Collection

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from freightmart.llm.arrays import concat_ranges
from freightmart.llm.texts import Texts

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# One example per class: letter, number and other visible character. Anything that groups with none is whitespace.
_CHAR_CLASS_EXAMPLES = "a1!"
_BLANK, _UNKNOWN = 3, 4


class WordSplitter:
    """Splits texts using the pattern above, keeping each of the ``special_tokens`` as a single word."""

    def __init__(self, special_tokens: Collection[bytes]):
        self._whole = (
            re.compile(
                b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
            )
            if special_tokens
            else None
        )
        self._ascii_classes = bytes(
            _classify_code_point(code) if code < 0x80 else _UNKNOWN
            for code in range(256)
        )
        self._wide_classes: dict[int, int] = {}

    def split(self, texts: Texts) -> Texts:
        """Split all texts into a flat sequence of words backed by the same bytes."""
        data = texts.data
        classes = self._classes(texts.data)
        starts, ends = self._find_whole(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[starts] = is_boundary[ends] = True
        is_split = is_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        # Split off the last character of a whitespace run. If it is a space, attach it to the next word.
        is_last_whitespace = (
            (classes[:-1] == _BLANK) & (classes[1:] != _BLANK) & ~is_boundary[1:-1]
        )
        is_split[1:-1] &= ~(is_last_whitespace & (data[:-1] == ord(" ")))
        is_split[:-2] |= is_last_whitespace & (data[:-1] < 0x80)
        multibyte_ends = np.flatnonzero(is_last_whitespace & (data[:-1] >= 0x80))
        is_split[
            np.where(
                data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
            )
        ] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[~is_boundary[matches + offset]]
                matches = matches[data[matches + offset] == letter]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True

        is_split[concat_ranges(starts + 1, ends - starts - 1)] = False
        return Texts(data, np.flatnonzero(is_split))

    def _find_whole(self, texts: Texts) -> np.ndarray:
        content, spans = texts.data.tobytes(), []
        if self._whole and self._whole.search(content):
            bounds = zip(texts.offsets[:-1].tolist(), texts.offsets[1:].tolist())
            spans = [
                match.span()
                for start, end in bounds
                for match in self._whole.finditer(content, start, end)
            ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        classes = np.frombuffer(
            bytearray(data).translate(self._ascii_classes), np.uint8
        )
        non_ascii = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        distinct = np.flatnonzero(np.bincount(code_points)).tolist()
        self._wide_classes.update(
            {
                code: _classify_code_point(code)
                for code in distinct
                if code not in self._wide_classes
            }
        )
        class_lookup = np.zeros(code_points.max(initial=0) + 1, np.uint8)
        class_lookup[distinct] = [self._wide_classes[code] for code in distinct]
        classes[non_ascii] = class_lookup[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return classes


def _classify_code_point(code: int) -> int:
    """Classify a code point using the tokenizers library, whose Unicode version may differ from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            class_id
            for class_id, example in enumerate(_CHAR_CLASS_EXAMPLES)
            if len(split(example + chr(code))) == 1
        ),
        _BLANK,
    )
