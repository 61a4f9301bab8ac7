"""Encode single words with a byte-level tokenizer, without its work on whole texts.

The tokenizer first cuts a text where letters, digits, marks and line breaks meet, and then
merges the bytes of each part.  Words of plain parts are cut here, and only merged by its
model; all other words go through the whole tokenizer.
"""

from __future__ import annotations

import re

# Apostrophes are left out, as "'s" is a part of its own kind.
PART = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+|[0-9]+|[!-&(-/:-@\[-`{-~]+|\n")


def byte_alphabet() -> dict[str, int]:
    """The character by which a byte-level vocabulary writes each byte: its own if visible, else one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


LETTERS = {b: c for c, b in byte_alphabet().items()}
SPACE = LETTERS[32]


def parts_of(word: str) -> list[str]:
    """The word cut into letters, digits, marks and single line breaks; nothing if it has anything else."""
    parts = PART.findall(word)
    return parts if word[:1] != "\n" and "\n\n" not in word and sum(map(len, parts)) == len(word) else []


def written(part: str) -> str:
    """A part as the vocabulary writes its bytes."""
    return part if part.isascii() and part != "\n" else part.encode().decode("latin-1").translate(LETTERS)


class WordEncoder:
    """The ids of words that follow a space, as what ``codes`` has for each id."""

    def __init__(self, tokenizer, codes: list):
        self.tokenizer, self.merge, self.codes = tokenizer, tokenizer.model.tokenize, codes
        # Parts of one or two characters are few and return often.
        self.short: dict[str, list] = {}

    def first(self, word: str) -> list:
        """A space and a word that is a single part, or any other word as a whole."""
        codes = self.codes
        if word.isascii() and word.isalpha():
            return [codes[token.id] for token in self.merge(SPACE + word)]
        if word != "\n" and PART.fullmatch(word):
            return [codes[token.id] for token in self.merge(SPACE + written(word))]
        return [codes[i] for i in self.tokenizer.encode(" " + word, add_special_tokens=False).ids]

    def later(self, part: str) -> list:
        """A part that follows another one."""
        found = self.short.get(part)
        if found is None:
            found = [self.codes[token.id] for token in self.merge(written(part))]
            if len(part) < 3:
                self.short[part] = found
        return found

    def encode(self, word: str) -> list:
        parts = [] if word.isalpha() else parts_of(word)
        if len(parts) < 2:
            return self.first(word)
        return [*self.first(parts[0]), *(code for part in parts[1:] for code in self.later(part))]
