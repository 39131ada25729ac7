"""Adaptive range coder for token ids.

Ids are cut into blocks of equal length. Each block starts from the same state, so
it can be checked and decoded by itself, and all blocks of a segment advance
together, one id at a time. In a block, three orders of prediction share the coding
range: the id that last followed the same two ids, the id that last followed the
same id, and the frequencies of the whole segment. How much of the range each of the
first two gets adapts to how often that guess was right.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
MAX_ID = 1 << 22
SHARE_BITS = 12  # of the range, dealt to the orders of prediction
COUNT_BITS = 20  # of what is left, dealt to the ids of the segment
SLOTS = 256  # remembered contexts of a block and order
STREAK_BITS = 3
STREAK = (1 << STREAK_BITS) - 1
# Of the range, for a guess that was right so many times in a row, less 1; without a guess, next to nothing.
SHARES = np.array([1, *((1 << SHARE_BITS) * (k + 0.3) / (k + 1.5) for k in range(STREAK))], np.int32)
MAGIC = 0x53544B31
U = np.uint64
# Where the shares of order 2 and of order 1 end, by the streak of the first (times 8) plus that of the second.
END_TWO = np.repeat(SHARES, STREAK + 1)
END_ONE = END_TWO + (np.tile(SHARES, STREAK + 1) * ((1 << SHARE_BITS) - END_TWO) >> SHARE_BITS)
BOUNDS = np.stack([0 * END_TWO, END_TWO, END_ONE, 0 * END_TWO + (1 << SHARE_BITS)], 1).astype(U)
BLOCKS_AT_ONCE = 64  # whose guesses the encoder works out together


class Predictor:
    """Guesses of order 2 and 1 for the next symbol of every block.

    A slot holds the symbol, plus 1, that last followed a context, and in its low bits how
    often in a row the guess was right. The more often, the larger its share.
    """

    def __init__(self, blocks: int):
        self.lane = np.arange(blocks)
        self.base = self.lane * SLOTS
        self.after_one = np.zeros(blocks * SLOTS, np.int32)
        self.after_two = np.zeros(blocks * SLOTS, np.int32)
        self.last = self.before = np.zeros(blocks, np.int32)
        self.bounds = np.zeros((4, blocks), U)
        self.bounds[3] = 1 << SHARE_BITS

    def guess(self) -> None:
        """Set ``two`` and ``one``, the guesses plus 1 (0: none), and the ``bounds`` of the three orders' shares."""
        self.at_one = (self.last >> 3 & SLOTS - 1) + self.base
        self.at_two = (self.last + self.before >> 4 & SLOTS - 1) + self.base
        self.slot_two, self.slot_one = self.after_two[self.at_two], self.after_one[self.at_one]
        self.two, self.one = self.slot_two >> STREAK_BITS, self.slot_one >> STREAK_BITS
        streaks = (self.slot_two & STREAK) << STREAK_BITS | self.slot_one & STREAK
        self.bounds[1] = END_TWO[streaks]
        self.bounds[2] = END_ONE[streaks]

    def pick(self, rows: np.ndarray, order: np.ndarray) -> np.ndarray:
        """For each block, the entry of ``rows`` for the order that codes its symbol."""
        return rows.ravel()[order * len(self.lane) + self.lane]

    def learn(self, symbol: np.ndarray) -> None:
        """Take the true symbols."""
        fresh = (symbol + 1 << STREAK_BITS) + 1
        for table, at, slot, guess in ((self.after_two, self.at_two, self.slot_two, self.two), (self.after_one, self.at_one, self.slot_one, self.one)):
            right = guess == symbol + 1
            table[at] = fresh + right * np.minimum(slot & STREAK, STREAK - 1)
        self.before = self.last >> 1
        self.last = symbol * 2053


def guesses(symbols: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What :class:`Predictor` finds in the slot of each symbol, for blocks whose symbols are all known.

    Returns how often in a row the guess was right (0: no guess), and whether it is the symbol.
    """
    by = (np.argsort(slots, axis=1, kind="stable") + np.arange(len(slots))[:, None] * BLOCK).ravel()
    slot, symbol, place = slots.ravel()[by], symbols.ravel()[by], np.arange(len(by))
    seen = np.append(False, slot[1:] == slot[:-1])
    seen[::BLOCK] = False
    right = seen & np.append(False, symbol[1:] == symbol[:-1])
    run = np.minimum(place - np.maximum.accumulate(np.where(right, 0, place)) + 1, STREAK)
    streaks, hits = np.zeros(len(by), np.int16), np.zeros(len(by), bool)
    streaks[by], hits[by] = np.append(0, run[:-1]) * seen, right
    return streaks.reshape(slots.shape), hits.reshape(slots.shape)


def foresee(symbols: np.ndarray) -> np.ndarray:
    """For each symbol of the blocks, the place in ``BOUNDS`` where the share of the order that codes it begins."""
    found = np.zeros(symbols.shape, np.uint8)
    for k in range(0, len(symbols), BLOCKS_AT_ONCE):
        some = symbols[k : k + BLOCKS_AT_ONCE]
        last, before = np.zeros_like(some), np.zeros_like(some)
        last[:, 1:] = some[:, :-1] * 2053
        before[:, 1:] = last[:, :-1] >> 1
        two, at_two = guesses(some, (last + before >> 4 & SLOTS - 1).astype(np.uint8))
        one, at_one = guesses(some, (last >> 3 & SLOTS - 1).astype(np.uint8))
        found[k : k + BLOCKS_AT_ONCE] = (two << STREAK_BITS | one) * 4 + np.where(at_two, 0, np.where(at_one, 1, 2))
    return found


def frequencies(symbols: np.ndarray, kinds: int) -> np.ndarray:
    """Counts scaled to a sum of 2 to the power ``COUNT_BITS``, each at least 1."""
    counts = np.bincount(symbols, minlength=kinds)
    scaled = 1 + counts * ((1 << COUNT_BITS) - kinds) // max(1, int(counts.sum()))
    scaled[counts.argmax()] += (1 << COUNT_BITS) - int(scaled.sum())
    return scaled


def intervals(scaled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Size and start of each symbol's interval; a last entry, the whole range, serves symbols that were guessed."""
    return np.append(scaled, 1 << COUNT_BITS).astype(U), np.append(np.cumsum(scaled) - scaled, 0).astype(U)


def checksums(ids: np.ndarray) -> list[int]:
    """The checksum of each block, the filling of the last one included."""
    return [zlib.crc32(ids[k : k + BLOCK].astype("<u4")) for k in range(0, len(ids), BLOCK)]


def encode(ids: np.ndarray) -> bytes:
    """Encode ids below ``MAX_ID``. An empty array gives a segment without blocks."""
    n = len(ids)
    if n and int(ids.max()) >= MAX_ID:
        raise ValueError(f"ids must be below {MAX_ID}")
    seen = np.bincount(ids, minlength=1) > 0 if n else np.zeros(1, bool)
    alphabet = np.flatnonzero(seen).astype("<u4")
    if len(alphabet) > 1 << COUNT_BITS - 1:
        raise ValueError("too many distinct ids in a segment")
    head = np.array([MAGIC, n, len(alphabet)], "<u4").tobytes()
    if not n:
        return head
    blocks = -(-n // BLOCK)
    symbols = np.zeros(blocks * BLOCK, np.int32)
    symbols[:n] = (np.cumsum(seen) - 1)[ids]
    scaled = frequencies(symbols[:n], len(alphabet))
    size, start = intervals(scaled)
    checks = np.array(checksums(alphabet[symbols]), "<u4")

    low, width = np.zeros(blocks, U), np.full(blocks, 2**64 - 1, U)
    out = np.zeros((BLOCK + 3, blocks), U)
    flat, at = out.ravel(), np.arange(blocks) + blocks
    places = foresee(symbols.reshape(blocks, BLOCK))
    symbols[places.ravel() % 4 < 2] = len(alphabet)
    begins, sizes = BOUNDS.ravel(), np.diff(BOUNDS, append=U(0)).ravel()
    for inner, place in zip(np.ascontiguousarray(symbols.reshape(blocks, BLOCK).T), np.ascontiguousarray(places.T)):
        width >>= U(SHARE_BITS)
        add = width * begins[place]
        width *= sizes[place]
        width >>= U(COUNT_BITS)
        add += width * start[inner]
        width *= size[inner]
        low += add
        carried = np.flatnonzero(low < add)
        flat[at[carried] - blocks] += U(1)
        full = np.flatnonzero(width < U(2**32))
        ready, end = low[full], at[full]
        flat[end] = ready >> U(32)
        at[full] = end + blocks
        low[full] = ready << U(32)
        width[full] <<= U(32)
    for shift in (32, 0):
        flat[at] = low >> U(shift) & U(2**32 - 1)
        at += blocks
    for k in range(len(out) - 1, 0, -1):
        out[k - 1] += out[k] >> U(32)
    used = at // blocks - 1
    words = out[1:].astype("<u4").T[np.arange(BLOCK + 2) < used[:, None]]
    table = zlib.compress(np.concatenate([np.diff(alphabet, prepend=0), scaled]).astype("<u4").tobytes(), 1)
    return b"".join([head, np.array([len(table)], "<u4").tobytes(), table, checks.tobytes(), used.astype("<u4").tobytes(), words.tobytes()])


def decode(data: bytes) -> np.ndarray:
    """The ids of a segment. Raises ``ValueError`` when a block fails its checksum."""
    magic, n, kinds = np.frombuffer(data, "<u4", 3).tolist()
    if magic != MAGIC:
        raise ValueError("not a segment of token ids")
    if not n:
        return np.zeros(0, np.uint32)
    blocks, at = -(-n // BLOCK), 16 + int(np.frombuffer(data, "<u4", 1, 12)[0])
    table = np.frombuffer(zlib.decompress(data[16:at]), "<u4").astype(np.int64)
    alphabet, scaled = np.cumsum(table[:kinds]).astype(np.uint32), table[kinds:]
    size, start = intervals(scaled)
    owner = np.repeat(np.arange(kinds, dtype=np.int32), scaled)
    checks = np.frombuffer(data, "<u4", blocks, at)
    used = np.frombuffer(data, "<u4", blocks, at + 4 * blocks).astype(np.int64)
    words = np.concatenate([np.frombuffer(data, "<u4", offset=at + 8 * blocks), [0]]).astype(U)

    next_word = np.cumsum(used) - used
    code = words[next_word] << U(32) | words[next_word + 1]
    next_word += 2
    width = np.full(blocks, 2**64 - 1, U)
    symbols = np.zeros((BLOCK, blocks), np.int32)
    predictor = Predictor(blocks)
    for symbol in symbols:
        predictor.guess()
        width >>= U(SHARE_BITS)
        order = (code >= width * predictor.bounds[1]).astype(np.int64) + (code >= width * predictor.bounds[2])
        first = predictor.pick(predictor.bounds, order)
        code -= width * first
        width *= predictor.pick(predictor.bounds, order + 1) - first
        width >>= U(COUNT_BITS)
        found = owner.take((code // np.maximum(width, U(1))).view(np.int64), mode="clip")
        symbol[:] = predictor.pick(np.stack([predictor.two - 1, predictor.one - 1, found]), order)
        inner = kinds + (order == 2) * (found - kinds)
        code -= width * start[inner]
        width *= size[inner]
        full = np.flatnonzero(width < U(2**32))
        code[full] = code[full] << U(32) | words[np.minimum(next_word[full], len(words) - 1)]
        next_word[full] += 1
        width[full] <<= U(32)
        predictor.learn(symbol)
    ids = alphabet[symbols.T.ravel()]
    damaged = np.flatnonzero(checks != checksums(ids))
    if len(damaged):
        raise ValueError(f"blocks {damaged.tolist()} are damaged")
    return ids[:n]
