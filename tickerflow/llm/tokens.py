"""Fast encoding of whole texts with a public tokenizer file, for use inside tasks."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable
from functools import lru_cache

END_OF_TEXT = 0
# Control characters that tokenizers and Python do not all take for the same kind of character.
_ODD = re.compile(r"[\x00-\x08\x0b-\x1f\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff]")


def _as_bytes(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _KnownWords(dict):
    """The ids of words, which ``encode`` finds once each."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.encode(word)
        return ids


class TextEncoder:
    """Encodes texts to little-endian 32-bit ids, remembering the ids of words seen before.

    A byte-pair tokenizer never merges across the border between a word and the white
    space after it, so a text's ids are those of its words in order. Texts with
    unusual white space, control characters or special tokens are encoded as a whole.
    With ``plain``, special tokens in a text are ordinary text.

    Most tokenizers take a run of letters for one piece and a mark after it for another. Then a word
    and the mark behind it are remembered apart, and words of Latin, Greek and Cyrillic letters go
    straight to the tokenizer's model, in the form that the tokenizer gives to each of their letters.
    """

    def __init__(self, path: str, most_words: int = 900_000, plain: bool = False):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain
        self.special = [] if plain else [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.most_words = most_words
        self.keeps_space = self._ids(" a") != self._ids("a")
        self.model = self.tokenizer.model
        self.letters = self._letters()
        letters = "".join(map(chr, self.letters)).strip()
        self.simple = re.compile(f"( ?[{letters}]+)([!-&(-/:-@[-`{{-~]*)") if letters else None
        self.known = _KnownWords(self._word)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _pieces(self, text: str) -> list[str]:
        """The parts of ``text`` that the tokenizer hands to its model one by one."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _letters(self) -> dict[int, str]:
        """The form in which the model gets each letter, and a space before letters; empty if it depends on neighbours."""
        space = self._pieces(" a")[0].removesuffix("a")
        if self._pieces(" AbCDe.*") not in ([space + "AbCDe", ".*"], [space + "abcde", ".*"]):
            return {}
        alone = {c: self._pieces(f"{chr(c)}a") for c in range(0x530) if chr(c).isalpha()}
        return {ord(" "): space} | {c: pieces[0][:-1] for c, pieces in alone.items() if len(pieces) == 1}

    def _split(self, text: str) -> list[str] | None:
        """The words of ``text``, with the white space before them if the tokenizer keeps it."""
        if _ODD.search(text) or any(token in text for token in self.special):
            return None
        if not self.keeps_space:
            return text.split()
        if "  " in text or "\n\n" in text or " \n" in text or "\n " in text or "\t" in text:
            return None
        return text.replace("\n", "\x01\n").replace(" ", "\x01 ").split("\x01")

    def _word(self, word: str) -> bytes:
        """The ids of a word that was not seen before."""
        simple = self.simple and self.simple.fullmatch(word)
        if not simple:
            return _as_bytes(self._ids(word))
        letters, mark = simple.groups()
        if mark:
            return self.known[letters] + self.known[mark]
        return _as_bytes([token.id for token in self.model.tokenize(letters.translate(self.letters))])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of every text, without special tokens; null texts are empty."""
        if len(self.known) > self.most_words:
            self.known.clear()
        split = [self._split(t or "") for t in texts]
        whole = [t for t, w in zip(texts, split) if w is None]
        rest = iter(self.tokenizer.encode_batch_fast(whole, add_special_tokens=False)) if whole else iter(())
        get = self.known.__getitem__
        return [_as_bytes(next(rest).ids) if w is None else b"".join(map(get, w)) for w in split]


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file, so that its words serve later tasks as well."""
    return TextEncoder(path)


def chunks(texts, most_chars: int = 200_000):
    """Ranges of a list of texts that hold about ``most_chars`` characters each, few enough for a core's cache."""
    start = size = 0
    for i, t in enumerate(texts):
        size += len(t or "")
        if size >= most_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)
