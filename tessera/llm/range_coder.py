"""Adaptive range coder for sequences of token ids below 65,536.

The ids are cut into blocks. Each block starts with a fresh model, so any block is read without
the others, and all blocks are coded side by side as lanes of numpy arrays.

An id is coded as one symbol, followed by plain bits if needed: it is what last followed the same
two ids (order 2), what last followed the same id (order 1), the id seen two places before
(order 0), or an escape for its number of bits. The chance of each symbol mixes two adaptive
counts: one for the whole block, and one for the kind of symbol before. Chances are renewed every
``RENEWAL`` ids.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK_IDS = 2048
SLOT_BITS = 12
PREDICTED = 3
SYMBOLS = PREDICTED + 17
RENEWAL = 64
# The chances of all symbols add up to 2**CHANCE_BITS. The counts by kind weigh more in the mix.
CHANCE_BITS = 12
OWN_WEIGHT = 6
# An interval below SMALL gives off its top 32 of 63 bits.
U = np.uint64
TOP_BITS, SMALL, WORD = U(31), U(1 << 31), U(32)
# Plain bits after each symbol, and the value they are added to.
EXTRA_BITS = np.maximum(np.arange(SYMBOLS) - PREDICTED - 1, 0).astype(U)
ESCAPE_BASE = np.where(np.arange(SYMBOLS) > PREDICTED, 1 << EXTRA_BITS.astype(np.int64), 0).astype(np.uint16)
# The symbol before matters by its kind: each prediction, or an escape for a short, middling or long number.
KIND = np.array([0, 1, 2, *np.digitize(np.arange(17), (9, 13)) + 3])
KINDS = 6
BIT_LENGTH = np.frexp(np.arange(1 << 16, dtype=np.float64))[1].astype(np.uint8)


class Model:
    """Predicted ids and chances of the symbols in all lanes.

    Counts and sums are kept by symbol, then by row: a lane for each kind of symbol that may precede.
    """

    def __init__(self, lanes: int) -> None:
        self.slots = np.arange(lanes) << SLOT_BITS
        self.after_one, self.after_two = np.full((2, lanes << SLOT_BITS), 0, np.uint16)
        self.lane, self.rows = np.arange(lanes), lanes * KINDS
        self.counts = np.zeros((SYMBOLS, KINDS, lanes))
        self.sums = np.zeros((SYMBOLS + 1, self.rows), np.uint16)
        self.renew()

    def renew(self) -> None:
        """Chances as sums: those of the symbols before each one, for each kind of symbol that may precede."""
        mixed = OWN_WEIGHT * self.counts + (self.counts.sum(1)[:, None] + 1)
        for symbol in range(1, SYMBOLS):
            mixed[symbol] += mixed[symbol - 1]
        total = mixed[-1].copy()
        mixed *= (1 << CHANCE_BITS) - SYMBOLS
        mixed /= total
        # Parts of a unit are dropped, and every symbol keeps a chance of at least one.
        self.sums[1:] = mixed.reshape(SYMBOLS, -1)
        self.sums[1:] += np.arange(1, SYMBOLS + 1, dtype=np.uint16)[:, None]

    def count(self, places: np.ndarray) -> None:
        """Take in the symbols of some steps, given by their places among the sums."""
        self.counts += np.bincount(places.ravel(), minlength=self.counts.size).reshape(self.counts.shape)
        self.renew()

    def contexts(self, one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the ids are kept that last followed the id before, and the two ids before."""
        mixed = one * np.uint32(0x9E3779B1)
        shift = np.uint32(32 - SLOT_BITS)
        return self.slots + (mixed >> shift), self.slots + ((mixed ^ two) * np.uint32(0x85EBCA6B) >> shift)


def encode(ids: np.ndarray) -> tuple[list[bytes], list[int]]:
    """Coded bytes and checksum (CRC-32 of the ids) of each block of the sequence."""
    count = -(-len(ids) // BLOCK_IDS)
    if not count:
        return [], []
    table = np.zeros((count, BLOCK_IDS), np.uint16)
    table.ravel()[:len(ids)] = ids
    # Two zeros stand before each block.
    table = np.concatenate([np.zeros((2, count), np.uint16), table.T])
    model = Model(count)
    low, size = np.zeros(count, U), np.full(count, (1 << 63) - 1, U)
    words = np.full((BLOCK_IDS + 2, count), 0, U)
    flat, end, kind = words.ravel(), model.lane.copy(), np.zeros((1, count), np.int64)
    for first in range(0, BLOCK_IDS, RENEWAL):
        # All but the predictions and the intervals is worked out for many steps at once.
        two, one, now = (table[first + back:first + back + RENEWAL] for back in range(3))
        by_one, by_two = np.empty((2, *now.shape), np.uint16)
        for step, (slot_one, slot_two) in enumerate(zip(*model.contexts(one, two))):
            by_one[step], by_two[step] = model.after_one.take(slot_one), model.after_two.take(slot_two)
            model.after_one[slot_one] = model.after_two[slot_two] = now[step]
        symbol = np.where(by_two == now, 0, np.where(by_one == now, 1, np.where(two == now, 2, PREDICTED + BIT_LENGTH.take(now))))
        kinds = np.concatenate([kind, KIND.take(symbol)])
        kind = kinds[-1:]
        places = symbol.astype(np.int64) * model.rows + kinds[:-1] * count + model.lane
        start = model.sums.take(places)
        chance = (model.sums.take(places + model.rows) - start).astype(U)
        extra = EXTRA_BITS.take(symbol)
        rest = np.where(symbol > PREDICTED, now - ESCAPE_BASE.take(symbol), 0).astype(U)
        for begin, share, bits, plain in zip(start.astype(U), chance, extra, rest):
            unit = size >> U(CHANCE_BITS)
            low += unit * begin
            size = unit * share >> bits
            low += size * plain
            # The word after the last full one is written again until it is full.
            top = low >> TOP_BITS
            flat[end] = top
            full = size < SMALL
            end += full * count
            shift = full * WORD
            low -= (top << TOP_BITS) * full
            low <<= shift
            size <<= shift
        model.count(places)
    flat[end] = low >> TOP_BITS
    flat[end + count] = (low & (SMALL - U(1))) << U(1)
    carry = words >> WORD
    while carry.any():  # a sum that passed 32 bits belongs to the word before
        words &= U((1 << 32) - 1)
        words[:-1] += carry[1:]
        carry = words >> WORD
    blocks = [row[:n + 2].astype("<u4").tobytes() for row, n in zip(words.T, end // count)]
    return blocks, [zlib.crc32(ids[at:at + BLOCK_IDS].astype("<u4").tobytes()) for at in range(0, len(ids), BLOCK_IDS)]


def decode(blocks: list[bytes], checksums: list[int], length: int) -> np.ndarray:
    """The ids of some blocks; raises ValueError if a block doesn't match its checksum."""
    count = len(blocks)
    if not count:
        return np.zeros(0, np.uint32)
    words = np.full((count, max(BLOCK_IDS, *(len(block) // 4 for block in blocks)) + 4), 0, np.uint32)
    for row, block in zip(words, blocks):
        row[:len(block) // 4] = np.frombuffer(block, "<u4", len(block) // 4)
    table = np.zeros((BLOCK_IDS + 2, count), np.uint16)
    model = Model(count)
    # ``code`` is the distance from the interval's start. It begins with 63 bits; ``following`` holds the next 32 each time.
    code, size = words[:, 0].astype(U) << TOP_BITS | words[:, 1] >> U(1), np.full(count, (1 << 63) - 1, U)
    following = np.ascontiguousarray((words[:, 1:-1] << np.uint32(31) | words[:, 2:] >> np.uint32(1)).T).ravel()
    at, kind, seen = model.lane.copy(), np.zeros(count, np.int64), np.zeros((RENEWAL, count), np.int64)
    for step in range(BLOCK_IDS):
        two, one = table[step], table[step + 1]
        slot_one, slot_two = model.contexts(one, two)
        unit = size >> U(CHANCE_BITS)
        value = np.minimum(code // unit, U((1 << CHANCE_BITS) - 1)).astype(np.uint16)
        row = kind * count + model.lane
        # The last sum that is not above the value.
        symbol = (model.sums[1:].take(row, 1) <= value).view(np.uint8).sum(0, np.uint8).astype(np.int64)
        place = symbol * model.rows + row
        start = model.sums.take(place)
        code -= unit * start
        size = unit * (model.sums.take(place + model.rows) - start) >> EXTRA_BITS.take(symbol)
        rest = code // size
        rest *= symbol > PREDICTED
        code -= rest * size
        now = ESCAPE_BASE.take(symbol) + rest.astype(np.uint16)
        for order, guess in enumerate((model.after_two.take(slot_two), model.after_one.take(slot_one), two)):
            np.copyto(now, guess, where=symbol == order)
        table[step + 2] = model.after_one[slot_one] = model.after_two[slot_two] = now
        full = size < SMALL
        shift = full * WORD
        code <<= shift
        code += following.take(at) * full
        size <<= shift
        at += full * count
        seen[step % RENEWAL], kind = place, KIND.take(symbol)
        if (step + 1) % RENEWAL == 0:
            model.count(seen)
    ids = np.ascontiguousarray(table[2:].T).ravel()[:length].astype("<u4")
    if [zlib.crc32(ids[at:at + BLOCK_IDS].tobytes()) for at in range(0, length, BLOCK_IDS)] != list(checksums):
        raise ValueError("a block of token ids does not match its checksum")
    return ids
