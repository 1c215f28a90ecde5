"""Token ids of whole texts, encoded word by word."""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: A space after anything but white space always starts a new piece of the byte-level split.
WORD_START = re.compile(r"(?<=\S) ")
#: Marks that the split always separates from a letter before them.
MARKS = ".,;:!?"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 800_000
END = np.zeros(1, "<u4").tobytes()


def tokenizer_file(folder: str | None = None) -> str:
    """The byte-level vocabulary in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Uneven(Exception):
    """White space stands beside a space, so that the pieces there depend on both."""


class Words(dict):
    """The ids of words that all follow the same text, each encoded when first met."""

    def __init__(self, encoder: Encoder, before: str):
        super().__init__()
        self.encoder, self.before = encoder, before

    def __missing__(self, word: str) -> bytes:
        if not word or word[0].isspace() or word[-1].isspace():
            raise Uneven
        if "\n" in word:
            first, *lines = word.split("\n")
            bare = self.encoder.bare
            return b"".join([self[first], *(part for line in lines for part in (self.encoder.newline, bare[line]))])
        core = word.rstrip(MARKS)
        if core != word and core and core[-1].isalpha():
            found = self[core] + self.encoder.bare[word[len(core) :]]
        else:
            found = self.encoder.ids(self.before + word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found


class Encoder:
    """Encodes texts as little-endian 32-bit ids, each different word once.

    Byte-level BPE merges never cross the pieces that its pattern splits a text
    into, so the ids of a text are those of its words in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.bare, self.spaced = Words(self, ""), Words(self, " ")
        self.newline = self.ids("\n")

    def ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of a text and the end id, 0."""
        try:
            first, *rest = text.split(" ")
            return b"".join([self.bare[first], *map(self.spaced.__getitem__, rest), END])
        except Uneven:
            first, *rest = WORD_START.split(text)
            return b"".join([self.ids(first), *(self.ids(" " + word) for word in rest), END])

    def texts(self) -> list[str]:
        """The text of every id of the vocabulary."""
        return self.tokenizer.decode_batch([[i] for i in range(self.tokenizer.get_vocab_size())], skip_special_tokens=False)


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """The encoder of this worker process, kept from task to task with the words it knows."""
    return Encoder(path)
