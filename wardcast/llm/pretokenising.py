"""Vectorised pre-tokenisation: split texts into the words within which byte-level BPE merges apply."""

import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers

from wardcast.llm.arrays import run_start_mask
from wardcast.llm.texts import binary_array, text_blocks

CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Split pattern for vocabularies with end-of-word suffixes. It drops whitespace and splits digits individually.
# The plain ByteLevel pre-tokenizer instead keeps whitespace and allows one leading space per word.
WORD_END_PATTERN = "|".join(CONTRACTIONS) + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

_UNKNOWN, _SPACE, _LETTER, _NUMBER, _OTHER, _ADDED, _END = range(7)
_KIND_PATTERNS = {_SPACE: r"\s", _LETTER: r"\p{L}", _NUMBER: r"\p{N}"}

# Surrogates never occur in valid text, so they are safe sentinels for added tokens and end of text.
_FIRST_ADDED, _TEXT_END = 0xD800, 0xDFFF

# The only character that lowercases to more than one code point.
_DOTTED_CAPITAL_I = "İ"


class WordSplitter:
    """Apply a tokenizer config's added tokens, normaliser and pre-tokenizer to arrays of code points.

    Python and the ``tokenizers`` library use different Unicode versions, so each character's category
    and lowercase form are looked up in the library on first use and cached.
    """

    def __init__(self, settings: dict):
        unsupported = (
            "single_word",
            "lstrip",
            "rstrip",
            *(["normalized"] if settings["normalizer"] else []),
        )
        if any(
            token[option]
            for token in settings["added_tokens"]
            for option in unsupported
        ):
            raise ValueError("added tokens must match the raw text as they are written")
        self.added_tokens = sorted(
            (token["content"] for token in settings["added_tokens"]),
            key=len,
            reverse=True,
        )
        if len(self.added_tokens) > _TEXT_END - _FIRST_ADDED:
            raise ValueError(
                f"at most {_TEXT_END - _FIRST_ADDED} added tokens are supported"
            )
        self._added = re.compile(
            "(" + ("|".join(map(re.escape, self.added_tokens)) or r"\A(?!)") + ")"
        )
        self._keeps_spaces = _keeps_spaces(
            _get_steps(settings["pre_tokenizer"], "pretokenizers")
        )
        self._normalisers = _normalisers(
            _get_steps(settings["normalizer"], "normalizers"), self._keeps_spaces
        )
        self._kinds = np.zeros(0x110000, np.uint8)
        self._kinds[_FIRST_ADDED:_TEXT_END], self._kinds[_TEXT_END] = _ADDED, _END
        self._normal = np.arange(0x110000, dtype="<u4")

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of UTF-8 encoded words and the word count of each text."""
        words, counts = zip(
            *[
                self._split_block(texts[block].to_pylist())
                for block in text_blocks(texts)
            ]
        )
        return pa.concat_arrays(words), np.concatenate(counts)

    def added_among(self, words: pa.Array) -> Iterator[tuple[int, int]]:
        """Yield ``(index in words, index in added_tokens)`` for each added-token sentinel."""
        for index in pc.indices_nonzero(
            pc.match_substring_regex(words, r"^\xed[\xa0-\xbf]")
        ).to_pylist():
            yield index, ord(
                words[index].as_py().decode(errors="surrogatepass")
            ) - _FIRST_ADDED

    def _split_block(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        joined = "".join(self._compose(text) + chr(_TEXT_END) for text in texts)
        codepoints, categories = self._look_up(
            np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), "<u4")
        )
        keep_mask = (categories != _END) & (self._keeps_spaces | (categories != _SPACE))
        is_start = self._word_starts(codepoints, categories) & keep_mask
        utf8 = (
            codepoints[keep_mask]
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
            .encode(errors="surrogatepass")
        )
        data = np.frombuffer(utf8, np.uint8)
        byte_starts = np.flatnonzero((data & 0xC0) != 0x80).take(
            np.flatnonzero(is_start[keep_mask])
        )
        cumulative_counts = np.flatnonzero(is_start).searchsorted(
            np.flatnonzero(categories == _END)
        )
        return binary_array(data, np.diff(byte_starts, append=len(data))), np.diff(
            cumulative_counts, prepend=0
        )

    def _compose(self, text: str) -> str:
        """Replace added tokens with sentinels and, if configured, NFC-normalise the rest of the text."""
        parts = self._added.split(text)
        parts[1::2] = [
            chr(_FIRST_ADDED + self.added_tokens.index(token)) for token in parts[1::2]
        ]
        if "NFC" in self._normalisers and not all(
            unicodedata.is_normalized("NFC", part) for part in parts[::2]
        ):
            parts[::2] = map(normalizers.NFC().normalize_str, parts[::2])
        return "".join(parts).replace(_DOTTED_CAPITAL_I, self._lower(_DOTTED_CAPITAL_I))

    def _lower(self, character: str) -> str:
        return (
            normalizers.Lowercase().normalize_str(character)
            if "Lowercase" in self._normalisers
            else character
        )

    def _look_up(self, codepoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the normalised code points and their character categories."""
        codepoints = codepoints.astype(np.intp)
        for codepoint in np.unique(
            codepoints[self._kinds.take(codepoints) == _UNKNOWN]
        ).tolist():
            normalised = self._lower(chr(codepoint))
            self._normal[codepoint], self._kinds[codepoint] = ord(
                normalised
            ), _classify_character(normalised)
        return self._normal.take(codepoints), self._kinds.take(codepoints)

    def _word_starts(
        self, codepoints: np.ndarray, categories: np.ndarray
    ) -> np.ndarray:
        is_start = run_start_mask(categories) | (categories == _ADDED)
        if self._keeps_spaces:
            last_spaces = np.flatnonzero(
                (categories[:-1] == _SPACE)
                & (categories[1:] > _SPACE)
                & (categories[1:] <= _OTHER)
            )
            is_start[last_spaces] = True
            is_start[last_spaces + 1] = codepoints[last_spaces] != ord(" ")
        else:
            is_start |= categories == _NUMBER
        apostrophes = np.flatnonzero(is_start & (codepoints == ord("'")))
        for contraction in CONTRACTIONS:
            matches = apostrophes
            for offset, character in enumerate(contraction):
                matches = matches[codepoints[matches + offset] == ord(character)]
            is_start[matches + 1], is_start[matches + len(contraction)] = False, True
        return is_start


def _classify_character(character: str) -> int:
    for category, pattern in _KIND_PATTERNS.items():
        if not normalizers.Replace(Regex(pattern), "").normalize_str(character):
            return category
    return _OTHER


def _get_steps(component: dict | None, sequence_key: str) -> list[dict]:
    return [] if component is None else component.get(sequence_key, [component])


def _keeps_spaces(steps: list[dict]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False} as step] if step.get(
            "use_regex", True
        ):
            return True
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            pattern == WORD_END_PATTERN
        ):
            return False
    raise ValueError(
        "the pre-tokenizer must be ByteLevel, alone or after the usual split into words"
    )


def _normalisers(steps: list[dict], keeps_spaces: bool) -> list[str]:
    """Validate and return the normaliser types, skipping whitespace collapsing if the split drops whitespace."""
    collapse_step = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
    names = [step["type"] for step in steps if keeps_spaces or step != collapse_step]
    if names != [name for name in ("NFC", "Lowercase") if name in names]:
        raise ValueError("the normaliser may only compose (NFC) and then lower-case")
    return names
