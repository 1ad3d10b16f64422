"""Word and n-gram helpers for one text at a time, used inside Arrow tasks."""

from __future__ import annotations

from zlib import crc32

import numpy as np

from ..functions.shipping import ship_by_value

_MIX = np.uint64(0x9E3779B97F4A7C15)


def encode(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 32-bit code per word, equal on every machine and in every run."""
    return np.fromiter(map(crc32, words), np.uint32, len(words)).astype(np.uint64)


def window_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit code for each run of ``width`` neighbouring codes."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(n, np.uint64)
    for k in range(width):
        out = (out + codes[k:k + n] + np.uint64(1)) * _MIX
        out ^= out >> np.uint64(29)
    return out


def shingle_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Sorted distinct codes of ``width``-word shingles.

    A text shorter than ``width`` words is one shingle; one without words has none.
    """
    return np.unique(window_codes(codes, min(width, len(codes)))) if len(codes) else codes


def repeated_words(codes: np.ndarray, width: int = 8) -> int:
    """Words lying in a ``width``-word window that occurs twice or more."""
    windows = window_codes(codes, width)
    if len(windows) < 2:
        return 0
    order = np.argsort(windows, kind="stable")
    same = np.diff(windows[order]) == 0
    repeated = order[np.r_[same, False] | np.r_[False, same]]
    if not len(repeated):
        return 0
    edges = np.zeros(len(codes) + 1, np.int64)
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + width, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def code_points_in_words(text: str) -> int:
    return len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))


def char_gram_codes(data: bytes, width: int, bits: int) -> np.ndarray:
    """A ``bits``-bit bucket for each run of ``width`` bytes."""
    raw = np.frombuffer(data, np.uint8)
    n = len(raw) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    out = np.zeros(n, np.uint32)
    for k in range(width):
        out = out * np.uint32(0x01000193) + raw[k:k + n]
    return (out * np.uint32(0x9E3779B1) >> np.uint32(32 - bits)).astype(np.int64)


ship_by_value(__name__)
