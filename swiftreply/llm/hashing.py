"""Vectorised hashing of the words of whole Arrow text columns.

A word is a run of ASCII letters and digits or non-ASCII characters, with A-Z read as a-z.
Scripts written without spaces (Chinese, Japanese, Thai, Lao, Khmer, Burmese) and characters
beyond U+FFFF give one word per character.  The text column's own buffer is hashed in blocks,
so no text becomes Python objects and the working memory does not grow with the length of a
text; where a word begins and ends depends on its own text alone.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """A full-avalanche permutation of 64-bit integers."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _tables(separators: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which bytes belong to words, a random value per byte, and the powers of an odd base and of its inverse."""
    byte = np.arange(256)
    upper = (byte >= 65) & (byte <= 90)
    if separators is None:
        in_word = upper | ((byte >= 48) & (byte <= 57)) | ((byte >= 97) & (byte <= 122)) | (byte >= 128)
    else:
        in_word = ~np.isin(byte, list(separators))
    values = mix(np.where(upper, byte + 32, byte).astype(np.uint64) + np.uint64(1))
    powers, inverse = np.full(BLOCK + 1, _BASE, np.uint64), np.full(BLOCK + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[0] = inverse[0] = 1
    return in_word, values, np.multiply.accumulate(powers), np.multiply.accumulate(inverse)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offsets of its texts; nulls are empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def _unspaced(part: np.ndarray) -> np.ndarray:
    """Where characters of scripts without spaces begin and end, read from their first two UTF-8 bytes."""
    lead = np.flatnonzero(part >= 0xE0)
    if not len(lead):
        return lead
    first, second = part[lead], part[np.minimum(lead + 1, len(part) - 1)]
    alone = (first >= 0xF0) | ((first >= 0xE3) & (first <= 0xE9))  # beyond U+FFFF; U+3000 to U+9FFF
    alone |= (first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)  # Thai and Lao
    alone |= (first == 0xE1) & (((second >= 0x80) & (second <= 0x82)) | (second == 0x9E) | (second == 0x9F))  # Burmese, Khmer
    start = lead[alone]
    return np.unique(np.concatenate((start, start + np.where(first[alone] >= 0xF0, 4, 3))))


def words(column: pa.Array, separators: bytes | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in order: text number, hash, first byte and end byte within the column's bytes.

    With ``separators``, words are instead the runs without these ASCII characters.  A word may be of any length.
    """
    in_word, values, powers, inverse = _tables(separators)
    data, offsets = buffers(column)
    hashes, firsts, ends, parted, at = [], [], [], [], 0
    while at < len(data):
        part = data[at:at + BLOCK]
        inside = in_word[part]
        begins = offsets[np.searchsorted(offsets, at, "right"):np.searchsorted(offsets, at + len(part), "left")] - at
        if separators is None:
            begins = np.concatenate((begins, _unspaced(part)))
            begins = begins[(begins > 0) & (begins < len(part))]
        if at + len(part) < len(data):  # the last word may go on: leave it to the next block, unless it fills this one
            outside = np.flatnonzero(~inside)
            stop = max(outside[-1] + 1 if len(outside) else 0, begins.max(initial=0))
            if not stop:
                stop = len(part)
                parted.append(at + stop)
            part, inside, begins = part[:stop], inside[:stop], begins[begins < stop]
        follows = np.concatenate(([False], inside[:-1]))
        follows[begins] = False
        goes_on = np.concatenate((inside[1:], [False]))
        goes_on[begins - 1] = False
        first, end = np.flatnonzero(inside & ~follows), np.flatnonzero(inside & ~goes_on) + 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values[part] * powers[:len(part)])))
        hashes.append(mix((sums[end] - sums[first]) * inverse[first]))
        firsts.append(first + at)
        ends.append(end + at)
        at += len(part)
    if not hashes:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    word, first, end = map(np.concatenate, (hashes, firsts, ends))
    whole = np.ones(len(word), bool)
    for at in parted:  # a word that fills blocks goes on where the next part starts right after it, in the same text
        i = np.searchsorted(first, at)
        if i < len(first) and first[i] == at and at not in offsets:
            word[i] = mix(word[i - 1:i] * np.uint64(3) + word[i:i + 1])[0]
            first[i], whole[i - 1] = first[i - 1], False
    first = first[whole]
    return np.searchsorted(offsets, first, "right") - 1, word[whole], first, end[whole]


def shingles(text: np.ndarray, word: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of each run of ``size`` words; a shorter text is one shingle of all its words."""
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    if not len(word):
        return text, word
    n = max(len(word) - size + 1, 0)
    whole = text[:n] == text[size - 1:size - 1 + n]
    joined = np.zeros(n, np.uint64)
    for k in range(size):
        joined += word[k:k + n] * weights[k]
    first = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
    length = np.diff(np.append(first, len(text)))
    first, length = first[length < size], length[length < size]
    short = length.astype(np.uint64)
    for k in range(size - 1):
        there = k < length
        short[there] += word[first[there] + k] * weights[k]
    return np.concatenate((text[:n][whole], text[first])), mix(np.concatenate((joined[whole], short)))


def bags(text: np.ndarray, element: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, element) pairs: a key unique to the pair, text, element and how often it occurs."""
    keys, at, counts = np.unique(mix(element ^ mix(text.astype(np.uint64) + np.uint64(1))),
                                 return_index=True, return_counts=True)
    return keys, text[at], element[at], counts
