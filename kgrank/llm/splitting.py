"""Pre-tokenize text with a tokenizer's regex, using tiktoken's Unicode character classes.

Each Unicode version adds letters and digits, and regex libraries support different versions. Token
ids must not depend on which one is installed, so the pattern's Unicode classes are expanded to the
explicit ranges that tiktoken's engine matches. This pinned pattern is slower, so it is used only
for the rare texts containing a character that the two libraries classify differently.
"""

from __future__ import annotations

import re
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken

_UNICODE_CLASS_PATTERN = r"\\[pP]\{\w+\}"


class Splitter(NamedTuple):
    """The original and pinned patterns, and a class of the characters they disagree on, if any."""

    plain: regex.Pattern
    pinned: regex.Pattern
    disputed: str | None

    def split(self, strings: pa.Array) -> pa.Array:
        """Return the list of matches in each string."""
        needs_pinning = np.zeros(len(strings), bool)
        if self.disputed:
            needs_pinning = np.asarray(pc.match_substring_regex(strings, self.disputed))
        matches = [
            (self.pinned if use_pinned else self.plain).findall(string)
            for string, use_pinned in zip(strings.to_pylist(), needs_pinning)
        ]
        return pa.array(matches, pa.list_(pa.string()))


def compile_splitter(pattern: str) -> Splitter:
    """Compile a split pattern, resolving its Unicode classes with tiktoken."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    byte_ranks = {bytes([byte]): byte for byte in range(256)}

    pinned, mismatches = pattern, code_points[:0]
    for char_class in set(re.findall(_UNICODE_CLASS_PATTERN, pattern)):
        # An encoding drops text that its pattern does not match, so a round trip acts as a filter.
        encoding = tiktoken.Encoding(
            char_class,
            pat_str=char_class,
            mergeable_ranks=byte_ranks,
            special_tokens={},
        )
        tiktoken_members = _code_points(
            encoding.decode(encoding.encode_ordinary(all_chars))
        )
        regex_members = _code_points(
            "".join(regex.findall(f"{char_class}+", all_chars))
        )
        mismatches = np.union1d(
            mismatches, np.setxor1d(tiktoken_members, regex_members)
        )
        pinned = pinned.replace(char_class, _build_character_class(tiktoken_members))
    # VERSION1 is required for nested character sets.
    compiled = regex.compile(pattern), regex.compile(pinned, regex.VERSION1)
    return Splitter(
        *compiled, _build_character_class(mismatches) if len(mismatches) else None
    )


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _build_character_class(code_points: np.ndarray) -> str:
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    ranges = (f"{re.escape(chr(run[0]))}-{re.escape(chr(run[-1]))}" for run in runs)
    return f"[{''.join(ranges)}]"
