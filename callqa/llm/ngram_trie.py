"""A two-level n-gram trie in compact arrays: contexts, pointers, next words and quantised probabilities."""

from __future__ import annotations

import os

import numpy as np

_ONE = np.uint64(1)


class EliasFano:
    """Rising numbers in about two bits each beside their low bits, with search for the next one.

    Low bits stand side by side in 64-bit words.  High parts are written in
    unary: a one for each number, a zero at each step of the high part.
    """

    def __init__(self, low_bits: int, size: int, low: np.ndarray, high: np.ndarray):
        self.low_bits, self.size, self.low, self.high = low_bits, size, low, high
        zeros = 64 - np.bitwise_count(high).astype(np.int64)
        self.zeros_before = np.concatenate([[0], np.cumsum(zeros)])

    @staticmethod
    def pack(values: np.ndarray) -> EliasFano:
        """From rising unsigned 64-bit numbers."""
        size, top = len(values), int(values[-1]) + 1 if len(values) else 1
        low_bits = max(0, (top // max(size, 1)).bit_length() - 1)
        low = np.zeros(size * low_bits // 64 + 2, np.uint64)
        if low_bits:
            part = values & np.uint64((1 << low_bits) - 1)
            bit = np.arange(size, dtype=np.uint64) * np.uint64(low_bits)
            word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
            np.bitwise_or.at(low, word, part << shift)
            over = shift + np.uint64(low_bits) > 64
            np.bitwise_or.at(low, word[over] + 1, part[over] >> (np.uint64(64) - shift[over]))
        place = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(size)
        length = (int(place[-1]) if size else 0) + 2
        bits = np.zeros((length + 63) // 64 * 64, np.uint8)
        bits[place] = 1
        return EliasFano(low_bits, size, low, np.packbits(bits, bitorder="little").view(np.uint64))

    def _lows(self, index: np.ndarray) -> np.ndarray:
        if not self.low_bits:
            return np.zeros(len(index), np.uint64)
        bit = index.astype(np.uint64) * np.uint64(self.low_bits)
        word, shift = (bit >> np.uint64(6)).astype(np.int64), bit & np.uint64(63)
        upper = np.where(shift > 0, self.low[word + 1] << ((np.uint64(64) - shift) & np.uint64(63)), np.uint64(0))
        return (self.low[word] >> shift | upper) & np.uint64((1 << self.low_bits) - 1)

    def _after_zero(self, count: np.ndarray) -> np.ndarray:
        """How many numbers stand before the ``count``-th zero; for 0, none."""
        count = np.minimum(count, self.zeros_before[-1])
        word = np.maximum(np.searchsorted(self.zeros_before, count) - 1, 0)
        left, bits, place = count - self.zeros_before[word], ~self.high[word], np.zeros(len(count), np.int64)
        for step in (32, 16, 8, 4, 2, 1):  # halve the word until the zero is found
            inside = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            skip = inside < left
            left, place = left - inside * skip, place + step * skip
            bits = np.where(skip, bits >> np.uint64(step), bits)
        return np.where(count > 0, word * 64 + place - count + 1, 0)

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first number that is not below each value; the size if there is none."""
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        start, stop = self._after_zero(high), np.minimum(self._after_zero(high + 1), self.size)
        start = np.minimum(start, stop)
        low = values & np.uint64((1 << self.low_bits) - 1)
        while (active := start < stop).any():
            middle = (start + stop) // 2
            below = active & (self._lows(np.minimum(middle, self.size - 1)) < low)
            start, stop = np.where(below, middle + 1, start), np.where(active & ~below, middle, stop)
        return start

    def at(self, index: np.ndarray) -> np.ndarray:
        """The numbers at some places."""
        ones = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high).astype(np.int64))])
        word = np.searchsorted(ones, index, side="right") - 1
        left, bits, place = index - ones[word] + 1, self.high[word], np.zeros(len(index), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            inside = np.bitwise_count(bits & np.uint64((1 << step) - 1)).astype(np.int64)
            skip = inside < left
            left, place = left - inside * skip, place + step * skip
            bits = np.where(skip, bits >> np.uint64(step), bits)
        return ((word * 64 + place - index).astype(np.uint64) << np.uint64(self.low_bits)) | self._lows(index)


class NgramTrie:
    """Which words follow which contexts, and their log10 probabilities in 8 bits.

    The next words of one context form a rising run.  Each run is written
    relative to its context's number, so that all runs are one rising list.
    """

    LEVELS = ("contexts", "pointers", "words")

    def __init__(self, contexts: EliasFano, pointers: EliasFano, words: EliasFano, codes: np.ndarray, scale: tuple[float, float]):
        self.contexts, self.pointers, self.words, self.codes, self.scale = contexts, pointers, words, codes, scale

    @staticmethod
    def build(contexts: np.ndarray, words: np.ndarray, log_probabilities: np.ndarray) -> NgramTrie:
        """From pairs in order of context (64 bits) and word (32 bits)."""
        new = np.flatnonzero(np.r_[True, contexts[1:] != contexts[:-1]]) if len(contexts) else np.zeros(0, np.int64)
        number = np.repeat(np.arange(len(new), dtype=np.uint64), np.diff(np.r_[new, len(contexts)]))
        low, high = (float(log_probabilities.min()), float(log_probabilities.max())) if len(words) else (0.0, 0.0)
        step = (high - low) / 255 or 1.0
        codes = np.rint((log_probabilities - low) / step).astype(np.uint8)
        levels = (contexts[new], np.r_[new, len(contexts)].astype(np.uint64), (number << np.uint64(32)) | words.astype(np.uint64))
        return NgramTrie(*map(EliasFano.pack, levels), codes, (low, step))

    def save(self, folder: str) -> None:
        for name in self.LEVELS:
            level = getattr(self, name)
            np.save(os.path.join(folder, f"{name}.low.npy"), level.low)
            np.save(os.path.join(folder, f"{name}.high.npy"), level.high)
        np.save(os.path.join(folder, "codes.npy"), self.codes)
        np.save(os.path.join(folder, "shape.npy"), [*((x.low_bits, x.size) for x in map(self.__getattribute__, self.LEVELS)), self.scale])

    @staticmethod
    def open(folder: str) -> NgramTrie:
        """A saved trie whose levels stay on disk and are mapped into memory."""
        read = lambda name: np.load(os.path.join(folder, f"{name}.npy"), mmap_mode="r")
        *shapes, scale = np.load(os.path.join(folder, "shape.npy"))
        levels = [EliasFano(int(bits), int(size), read(f"{name}.low"), read(f"{name}.high")) for name, (bits, size) in zip(NgramTrie.LEVELS, shapes, strict=True)]
        return NgramTrie(*levels, read("codes"), tuple(scale))

    def find(self, contexts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each word was seen after its context, and its log10 probability if so."""
        found, log = np.zeros(len(words), bool), np.zeros(len(words))
        if not self.words.size or not len(words):
            return found, log
        number = np.minimum(self.contexts.successor(contexts), self.contexts.size - 1)
        value = (number.astype(np.uint64) << np.uint64(32)) | words.astype(np.uint64)
        place = np.minimum(self.words.successor(value), self.words.size - 1)
        inside = (self.contexts.at(number) == contexts) & (place < self.pointers.at(number + 1).astype(np.int64))
        found[inside] = self.words.at(place[inside]) == value[inside]
        log[found] = self.scale[0] + self.scale[1] * self.codes[place[found]]
        return found, log
