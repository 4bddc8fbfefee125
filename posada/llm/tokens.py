"""Token numbers of texts by public tokenizers, each different word encoded only once by a task."""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable, Iterable
from itertools import accumulate, chain, compress, pairwise

from tokenizers import Tokenizer

from posada.llm.common import ship

#: Characters of words that a task remembers before it starts anew.
REMEMBERED = 32_000_000

ship(__name__)


class Numbered(dict):
    """Numbers words as they first appear; what ``encode`` makes of new words is put at the end of ``made``, in that order."""

    def __init__(self, encode: Callable[[list[str]], Iterable], most: int = REMEMBERED) -> None:
        super().__init__()
        self.encode, self.most, self.held, self.new, self.made = encode, most, 0, [], []

    def __missing__(self, word: str) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number

    def numbers(self, texts: Iterable[list[str]]) -> list[list[int]]:
        """The numbers of each text's words."""
        found = [list(map(self.__getitem__, words)) for words in texts]
        if self.new:
            self.held += sum(map(len, self.new))
            self.made += self.encode(self.new)
            self.new = []
        return found

    def full(self) -> bool:
        """Whether the words have more than ``most`` characters, so that it is time to forget them."""
        return self.held > self.most

    def forget(self) -> None:
        """Starts anew; numbers given before mean nothing from then on."""
        self.clear()
        self.made.clear()
        self.held = 0


def tokenizer_text(path: str) -> str:
    """The definition of a tokenizer, read where the job starts so that no other machine needs the file."""
    return Tokenizer.from_file(path).to_str()


def tokenizer(definition: str, special: bool) -> Tokenizer:
    """A tokenizer for one task; without ``special``, special tokens written in a text are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    found = Tokenizer.from_str(definition)
    found.encode_special_tokens = not special
    found.no_truncation()
    found.no_padding()
    return found


def packed_ids(ids: Iterable[int]) -> bytes:
    """Token numbers as unsigned 32-bit little-endian numbers."""
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


def byte_values() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, then from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


_CHARACTERS = {byte: character for character, byte in byte_values().items()}


def merged_ids(model, words: Iterable[str], before: str = "") -> list[list[int]]:
    """The token numbers that a byte-level model's merges alone give for words of letters, with ``before`` put before each."""
    return [[token.id for token in model.tokenize(
        before + (word if word.isascii() else word.encode().decode("latin-1").translate(_CHARACTERS)))] for word in words]


#: A mark after a letter or digit begins a token, so it may as well stand apart.
_MARK = re.compile("[.,;:!?](?<=[a-z0-9].)")


def is_latin(text: str) -> bool:
    """Whether all characters are below U+0100."""
    if text.isascii():
        return True
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return False
    return True


def lower_case_words(text: str) -> list[str]:
    """A text in parts that a lower-casing tokenizer with word ends encodes one by one as it does the whole.

    The parts of Latin texts are lower-cased, so that fewer are different.
    """
    if "<|" not in text and is_latin(text):
        text = text.lower()
    return _MARK.sub(r" \g<0>", text.replace("\n", " ")).split(" ")


class WordEncoder:
    """Encodes the parts of :func:`lower_case_words`; lower-case Latin words skip all but the merges."""

    def __init__(self, definition: str) -> None:
        self.whole = tokenizer(definition, special=True)
        self.model = self.whole.model

    def __call__(self, words: list[str]) -> list[bytes]:
        plain = [word.isalpha() and word.islower() and is_latin(word) for word in words]
        others = iter(self.whole.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        merged = iter(merged_ids(self.model, compress(words, plain)))
        ids = [next(merged) if p else next(others).ids for p in plain]
        packed, ends = packed_ids(chain.from_iterable(ids)), accumulate((4 * len(found) for found in ids), initial=0)
        return [packed[a:b] for a, b in pairwise(ends)]
