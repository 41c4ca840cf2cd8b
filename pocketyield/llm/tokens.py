"""Token ids of texts, from the vocabulary files of the tokenizers library.

A vocabulary file is named by its path, which every executor must be able to
open; ``default_vocabulary`` looks in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import json
import os
import re
import string
import unicodedata
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD_VOCABULARY = "word_bpe_49k.json"
# Splitting at white space takes these for spaces; vocabularies may take them for ordinary characters.
_ODD_SPACES = re.compile(rb"[\x1c-\x1f]"), re.compile(rb"\xc2\x85")
# ASCII marks without the apostrophe, which can begin a contraction.
_MARKS = string.punctuation.replace("'", "")


MOST_WORDS, MOST_MARKS = 500_000, 20_000


def default_vocabulary(name: str = WORD_VOCABULARY) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_characters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


class _ByteText(dict):
    """Translation table from characters to the characters of their UTF-8 bytes, filled as needed."""

    def __init__(self) -> None:
        super().__init__()
        self.bytes = _byte_characters()

    def __missing__(self, code: int) -> str:
        self[code] = "".join(self.bytes[b] for b in chr(code).encode())
        return self[code]


class _Words:
    """Ids of white-space-separated words: runs of letters are encoded at first sight, then looked up."""

    def __init__(self, tokenizer, most_words: int) -> None:
        self.tokenizer, self.most_words = tokenizer, most_words
        self.letters: dict[str, bytes] = {}
        self.marks: dict[str, bytes] = {}
        self.byte_text = _ByteText()

    def ids(self, word: str) -> bytes:
        """Little-endian unsigned 32-bit ids of one word."""
        letters = word.rstrip(_MARKS)
        if not letters.isalpha():
            return self._whole(word)
        marks = word[len(letters) :]
        ids = self._run(letters)
        if ids is None:
            # Lower-casing such letters can leave a mark of its own, which joins those that follow.
            return self._whole(word)
        if not marks:
            return ids
        if marks not in self.marks:
            if len(self.marks) >= MOST_MARKS:
                self.marks.clear()
            self.marks[marks] = self._whole(marks)
        return ids + self.marks[marks]

    def column(self, words: list[str]) -> list[bytes]:
        """Ids of many words. Most are runs of letters seen before, which need no more than a look-up."""
        seen = self.letters.get
        return [seen(word.lower()) or self.ids(word) for word in words]

    def _run(self, letters: str) -> bytes | None:
        """Ids of a run of letters, which is one unit of the vocabulary's model; None if it has to be encoded in place."""
        lower = letters.lower()
        ids = self.letters.get(lower)
        if ids is None:
            if lower.isascii():
                ids = self._unit(lower)
            elif self._plain_letters(lower):
                ids = self._unit(lower.translate(self.byte_text))
            else:
                return None
            if len(self.letters) >= self.most_words:
                self.letters.clear()
            self.letters[lower] = ids
        return ids

    @staticmethod
    def _plain_letters(lower: str) -> bool:
        """Composed letters of the older scripts that lower-case one by one.

        Python chooses between the two small sigmas by position, and the
        splitting pattern may not know the letters of later scripts.
        """
        return (
            lower.isalpha()
            and max(lower) < "\u0590"
            and not ("\u03c2" in lower or "\u03c3" in lower)
            and unicodedata.is_normalized("NFC", lower)
        )

    def _unit(self, characters: str) -> bytes:
        return array("I", [t.id for t in self.tokenizer.model.tokenize(characters)]).tobytes()

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


def _by_words(config: dict) -> bool:
    """Whether the vocabulary lower-cases, drops white space and splits letters from all else."""
    steps = (config.get("normalizer") or {}).get("normalizers", [])
    splits = (config.get("pre_tokenizer") or {}).get("pretokenizers", [])
    return (
        [s["type"] for s in steps] == ["NFC", "Replace", "Lowercase"]
        and [s["type"] for s in splits] == ["Split", "ByteLevel"]
        and splits[0]["pattern"] == {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}
    )


def _characters(texts: pa.StringArray) -> memoryview:
    """The UTF-8 bytes of all texts, without copying them."""
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return memoryview(b"")
    bounds = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    return memoryview(data)[bounds[0] : bounds[-1]]


class TokenEncoder:
    """Encodes columns of texts, without special tokens.

    Where the vocabulary drops white space, each distinct word of a batch is
    looked up or encoded once, and the ids of the texts are put together from
    those; ``most_words`` bounds the words remembered, some 200 bytes each.
    """

    def __init__(self, vocabulary: str, most_words: int = MOST_WORDS) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        with open(vocabulary, encoding="utf-8") as file:
            self.by_words = _by_words(json.load(file))
        self.words = _Words(self.tokenizer, most_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids start (with the end appended).

        A null text has no ids.
        """
        texts = pc.fill_null(texts.cast(pa.string()), "")
        if not self.by_words or any(space.search(_characters(texts)) for space in _ODD_SPACES):
            return self._by_texts(texts.to_pylist())
        split = pc.utf8_split_whitespace(texts)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = pa.array(self.words.column(words), pa.large_binary())
        # Arrow lines up the ids of all words in one buffer, and the ends of the words with them.
        found = known.take(coded.indices)
        _, bounds, data = found.buffers()
        ends = np.frombuffer(bounds, np.int64, len(found) + 1) // 4 if len(found) else np.zeros(1, np.int64)
        ids = np.frombuffer(data, np.uint32, ends[-1]) if ends[-1] else np.zeros(0, np.uint32)
        starts = np.asarray(split.offsets).astype(np.int64) - split.offsets[0].as_py()
        return ids, ends[starts]

    def _by_texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(self.tokenizer.encode(t, add_special_tokens=False).ids, np.uint32) for t in texts]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.cumsum([0, *map(len, found)])


@lru_cache(maxsize=4)
def encoder(vocabulary: str) -> TokenEncoder:
    """The encoder of a vocabulary file; a Python worker keeps it between tasks."""
    return TokenEncoder(vocabulary)
