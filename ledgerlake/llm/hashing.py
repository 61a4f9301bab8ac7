"""Word hashes of whole texts, in numpy."""

from __future__ import annotations

import re

import numpy as np
from xxhash import xxh64_intdigest

# Longer texts are split in pieces of about this many bytes, so that memory stays bounded.
PIECE_BYTES = 1 << 22
SPACE = re.compile(rb"[\x20\x09-\x0D]")
# For bytes.translate: A-Z become a-z, all else stays.
ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def pieces(text: bytes) -> list[bytes]:
    """The text cut at white space into pieces of about PIECE_BYTES; no word is cut."""
    if len(text) <= PIECE_BYTES:
        return [text]
    found, at = [], 0
    while at < len(text):
        cut = SPACE.search(text, at + PIECE_BYTES)
        end = cut.start() if cut else len(text)
        found.append(text[at:end])
        at = end
    return found


def word_hashes(text: str | None) -> np.ndarray:
    """One 64-bit hash per word; ``bytes.split`` cuts at exactly the ASCII white space."""
    parts = []
    for piece in pieces((text or "").encode("utf-8", "surrogatepass")):
        words = piece.split()
        parts.append(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)))
    return parts[0] if len(parts) == 1 else np.concatenate(parts) if parts else np.empty(0, np.uint64)


def mixed(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread the bits of 64-bit values (a different way for each seed)."""
    x = x + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
