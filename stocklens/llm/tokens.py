"""Whole texts to token ids with a vocabulary file of the tokenizers library.

The library needs about a microsecond a character, but a corpus has far
fewer distinct words than words. So every distinct word is encoded once per
worker and texts are put together from those ids. This equals encoding the
whole text for vocabularies that never merge across white space and drop it
(``can_split`` checks the file); other files are encoded text by text.
"""

from __future__ import annotations

import json
import os
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# Marks that close a word are encoded apart from it. The apostrophe starts contractions and
# the bar is part of special tokens, so both stay out.
CLOSING_MARKS = rf"([{LETTERS}])([!-&(-/:-@\[-`{{}}~]+)(\s|$)"
MOST_WORDS = 400_000  # bounds a worker's memory, not what is encoded
TEXTS = 1000  # encoded at a time
LINE_WORDS = 100  # words of letters that the library encodes as one line


def can_split(spec: dict) -> bool:
    """Whether the file's texts can be encoded word by word."""
    text = json.dumps(spec.get("pre_tokenizer") or {})
    return (r"[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+" in text and '"Removed"' in text
            and all("|" in t["content"] for t in spec.get("added_tokens") or [])
            and not spec.get("post_processor") and "Lowercase" in json.dumps(spec["normalizer"]))


class TextEncoder:
    """Encodes texts to little-endian ids of ``dtype``, without special tokens."""

    def __init__(self, file: bytes, dtype: str = "<u4"):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file.decode())
        self.dtype = np.dtype(dtype)
        self.split = can_split(json.loads(file))
        self.closing = np.zeros(self.tokenizer.get_vocab_size(), bool)  # ids that end a word
        for token, i in self.tokenizer.get_vocab().items():
            self.closing[i] = token.endswith("</w>")
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # used again, a word moves to ``words``

    def _ids(self, texts: list[str]) -> list[bytes]:
        kind = "H" if self.dtype.itemsize == 2 else "I"  # machines here are little-endian
        return [array(kind, e.ids).tobytes() for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _letter_ids(self, words: list[str]) -> list[bytes]:
        """The ids of words of plain letters, encoded as lines and cut after closing ids."""
        lines = [" ".join(words[i:i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)]
        ids = b"".join(self._ids(lines))
        size = self.dtype.itemsize
        ends = ((np.flatnonzero(self.closing[np.frombuffer(ids, self.dtype)]) + 1) * size).tolist()
        if len(ends) != len(words):  # a vocabulary without word ends
            return self._ids(words)
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    def _learn(self, words: list[str], letters: np.ndarray) -> None:
        """Add the ids of words that ``words`` lacks; ``letters`` tells those of plain letters."""
        if len(self.words) > MOST_WORDS:
            self.older, self.words = self.words, {}
        plain, other = [], []
        for word, is_plain in zip(words, letters.tolist()):
            if word not in self.words:
                if word in self.older:
                    self.words[word] = self.older[word]
                else:
                    (plain if is_plain else other).append(word)
        self.words.update(zip(plain, self._letter_ids(plain)))
        self.words.update(zip(other, self._ids(other)))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each whole text."""
        if not self.split:
            return self._ids(texts)
        out = []
        for at in range(0, len(texts), TEXTS):
            spaced = pc.replace_substring_regex(
                pa.array(texts[at:at + TEXTS], pa.large_string()), CLOSING_MARKS, r"\1 \2\3")
            split = pc.split_pattern(pc.replace_substring(spaced, "\n", " "), " ")
            coded = split.values.dictionary_encode()
            letters = pc.match_substring_regex(coded.dictionary, f"^[{LETTERS}]+$")
            words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
            self._learn(words, letters.to_numpy(zero_copy_only=False))
            ids = pa.array(map(self.words.__getitem__, words), pa.large_binary()).take(coded.indices)
            _, places, data = ids.buffers()
            ends = np.frombuffer(places, np.int64)[split.offsets.to_numpy()].tolist()
            data = memoryview(data or b"")
            out += [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
        return out


_encoders: dict[tuple, TextEncoder] = {}


def encoder(file: bytes, dtype: str = "<u4") -> TextEncoder:
    """The worker's encoder for a file; tasks of one worker share its words."""
    key = (hash(file), dtype)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = TextEncoder(file, dtype)
    return _encoders[key]
