"""Lossless compression of token ids using a range coder with adaptive order-0, order-1 and order-2 context mixing.

Every block starts from a fresh model and has its own checksums, so it can be decoded independently and corruption is
limited to one block. Range coding is sequential, so a block is split into lanes of consecutive ids that are vectorized.
Each lane has its own context and range, and all update a shared model. Integer-only arithmetic keeps decoding portable.

Block format (little-endian):

    4 bytes   CRC-32 of the rest of the block
    4 bytes   ``TKB2``
    4 bytes   number of ids
    4 bytes   CRC-32 of the ids as unsigned 32-bit integers
    4 bytes   length of the alphabet
    ...       the alphabet: a zlib-compressed bitmap of the ids that occur
    ...       the first 8 bytes of each lane's code
    ...       the remaining digits of all lanes, 4 bytes each, interleaved in decoding order
"""

import struct
import zlib

import numpy as np

MAX_BLOCK_IDS = 1 << 21
MAX_ID = (1 << 24) - 1

_MAGIC = b"TKB2"
_HEADER = "<4sIII"

_IDS_PER_LANE = 1000
_ORDER2_SLOTS = 1 << 18
_CONFIDENCE_LEVELS = 4
_MIXER_CONTEXTS = _CONFIDENCE_LEVELS**2

# Mixer weights sum to this value. Order 0 always has a weight of at least 1, so any id can be encoded.
_MIXER_WEIGHT_SCALE = 128
_MIXER_UPDATE_INTERVAL = 16

# A range narrower than _MIN_RANGE is renormalized by shifting it one digit.
_DIGIT_BITS = 32
_MIN_RANGE = 1 << 31
_MAX_RANGE = (_MIN_RANGE << _DIGIT_BITS) - 1


class CorruptBlockError(ValueError):
    """Raised when a block fails an integrity check."""


class _MixingModel:
    """Models each lane's next-symbol probabilities, scaled to ``total``. A symbol is an id's rank in the alphabet.

    Order 0 uses symbol frequencies. Orders 1 and 2 each predict the symbol that last followed their context, with a
    confidence that increases on every hit. For each pair of confidence levels, the mixer weights the predictions by
    hit rate and gives the remaining weight to order 0. Two-row arrays have one row each for orders 1 and 2.
    """

    def __init__(self, alphabet_size: int, num_lanes: int):
        self.counts = np.ones(alphabet_size, np.int32)
        self.uncounted = []
        self.steps = 0
        self._recount()

        # One table stores ``predicted symbol * 4 + confidence``: hashed order-2 contexts first, then order-1 contexts.
        self.predictions = np.zeros(_ORDER2_SLOTS + alphabet_size, np.int32)
        self.slots = np.stack(
            (np.full(num_lanes, _ORDER2_SLOTS), np.zeros(num_lanes, np.int64))
        )

        # Outcome counts per mixer context (both missed, only order 1 hit, order 2 hit), initialized with a prior.
        confidences = np.divmod(np.arange(_MIXER_CONTEXTS), _CONFIDENCE_LEVELS)
        self.tally = np.stack((np.full(_MIXER_CONTEXTS, 4), *np.square(confidences)))
        self.outcomes = []
        self._remix()

    def _recount(self) -> None:
        if self.uncounted:
            self.counts += np.bincount(
                np.concatenate(self.uncounted), minlength=len(self.counts)
            )
        self.before = np.cumsum(self.counts, dtype=np.int32) - self.counts
        self.total = _MIXER_WEIGHT_SCALE * int(self.counts.sum())
        self.uncounted, self.symbol_at = [], None

    def _remix(self) -> None:
        if self.outcomes:
            self.tally += np.bincount(
                np.concatenate(self.outcomes), minlength=self.tally.size
            ).reshape(3, -1)
        weights = (
            self.tally[1:] * _MIXER_WEIGHT_SCALE // self.tally.sum(axis=0)
        ).astype(np.int32)
        self.mixes = np.vstack(
            (
                weights * (self.total // _MIXER_WEIGHT_SCALE),
                _MIXER_WEIGHT_SCALE - weights[0] - weights[1],
            )
        )
        self.outcomes = []

    def predict(self) -> None:
        """Look up the predictions and mixer weights for the next symbol in each lane."""
        entry = self.predictions.take(self.slots)
        self.guess, self.trust = entry >> 2, entry & 3
        self.situation = self.trust[0] * _CONFIDENCE_LEVELS + self.trust[1]
        weights = self.mixes.take(self.situation, axis=1)
        self.weight, self.per_count = weights[:2], weights[2]

    def locate(self, target: np.ndarray) -> np.ndarray:
        """Return the symbol whose interval contains each lane's target."""
        if self.symbol_at is None:
            self.symbol_at = np.repeat(
                np.arange(len(self.counts), dtype=np.int32), self.counts
            )
        # A prediction's weight occupies the start of its symbol's interval. Subtract it to get the order-0 position.
        offset = target - self.before.take(self.guess) * self.per_count
        order2_is_lower = self.guess[1] < self.guess[0]
        offset[0] -= self.weight[1] * order2_is_lower
        offset[1] -= self.weight[0] * ~order2_is_lower
        weight_below = np.minimum(offset * (offset > 0), self.weight)
        return self.symbol_at.take(
            (target - weight_below[0] - weight_below[1]) // self.per_count, mode="clip"
        )

    def observe(self, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model and return the start and size of each symbol's interval before the update."""
        hit = self.guess == symbol
        symbol_index = symbol.astype(np.int64)
        weight_below = self.weight * (self.guess < symbol)
        hit_weight = self.weight * hit
        start = (
            self.before.take(symbol_index) * self.per_count
            + weight_below[0]
            + weight_below[1]
        )
        size = (
            self.counts.take(symbol_index) * self.per_count
            + hit_weight[0]
            + hit_weight[1]
        )

        # If several lanes share a context, the last write wins.
        self.predictions[self.slots.ravel()] = (
            (self.trust - (self.trust == 3)) * hit + (symbol * 4 + 1)
        ).ravel()
        self.slots[1] = self.slots[0] * 40503 + symbol_index & _ORDER2_SLOTS - 1
        self.slots[0] = symbol_index + _ORDER2_SLOTS
        self.outcomes.append(
            self.situation
            + ((hit[0] | hit[1]).view(np.int8) + hit[1].view(np.int8)) * _MIXER_CONTEXTS
        )
        self.uncounted.append(symbol)
        self.steps += 1
        # Refresh order-0 counts only when the history doubles, so the total cost is at most one pass.
        if has_doubled := self.steps.bit_count() == 1:
            self._recount()
        if has_doubled or self.steps % _MIXER_UPDATE_INTERVAL == 0:
            self._remix()
        return start, size


class _RangeEncoder:
    """Multi-lane range encoder. Buffers lower-bound increments to defer carry propagation until ``finish``."""

    def __init__(self, num_lanes: int):
        self.width = np.full(num_lanes, _MAX_RANGE)
        self.history = []

    def narrow(self, total: int, start: np.ndarray, size: np.ndarray) -> None:
        """Encode one interval per lane."""
        unit = self.width // total
        self.width = unit * size
        renorm_lanes = np.flatnonzero(self.width < _MIN_RANGE)
        self.width[renorm_lanes] <<= _DIGIT_BITS
        self.history.append((unit * start, renorm_lanes))

    def finish(self) -> bytes:
        """Propagate carries from the last digit to the first and return the encoded bytes for all lanes."""
        low, digits = np.zeros_like(self.width), []
        for increment, renorm_lanes in reversed(self.history):
            digits.append(emitted := low.take(renorm_lanes))
            low[renorm_lanes] = emitted >> _DIGIT_BITS
            low += increment
        return (
            low.astype("<i8").tobytes()
            + np.concatenate(digits[::-1]).astype("<u4").tobytes()
        )


class _RangeDecoder:
    """Multi-lane range decoder. ``ahead`` is the code's offset from each range's lower bound."""

    def __init__(self, num_lanes: int, code: bytes):
        self.width = np.full(num_lanes, _MAX_RANGE)
        self.ahead = np.frombuffer(code, "<i8", num_lanes).astype(np.int64)
        self.digits = np.frombuffer(code[self.ahead.nbytes :], "<u4").astype(np.int64)

    def target(self, total: int) -> np.ndarray:
        """Return each lane's code as a cumulative frequency in ``[0, total)``."""
        self.unit = self.width // total
        return (self.ahead // self.unit).astype(np.int32)

    def narrow(self, start: np.ndarray, size: np.ndarray) -> None:
        """Narrow each lane's range to the given interval and renormalize."""
        self.ahead -= self.unit * start
        self.width = self.unit * size
        renorm_lanes = np.flatnonzero(self.width < _MIN_RANGE)
        self.width[renorm_lanes] <<= _DIGIT_BITS
        self.ahead[renorm_lanes] = (
            self.ahead.take(renorm_lanes) << _DIGIT_BITS
            | self.digits[: len(renorm_lanes)]
        )
        self.digits = self.digits[len(renorm_lanes) :]


def ids_checksum(ids: np.ndarray) -> int:
    """Return the CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4"))


def _prepend_checksum(body: bytes) -> bytes:
    return zlib.crc32(body).to_bytes(4, "little") + body


def _lanes_and_steps(num_ids: int) -> tuple[int, int]:
    num_lanes = -(-num_ids // _IDS_PER_LANE)
    return num_lanes, -(-num_ids // num_lanes)


def encode_block(ids: np.ndarray) -> bytes:
    """Compress ids into a self-contained block."""
    if not 0 < len(ids) <= MAX_BLOCK_IDS or ids.min() < 0 or ids.max() > MAX_ID:
        raise ValueError(f"A block holds 1 to {MAX_BLOCK_IDS} ids from 0 to {MAX_ID}.")
    is_present, (num_lanes, num_steps) = np.bincount(ids) > 0, _lanes_and_steps(
        len(ids)
    )
    symbols = np.zeros(num_lanes * num_steps, np.int32)
    symbols[: len(ids)] = (np.cumsum(is_present, dtype=np.int32) - 1).take(ids)

    model = _MixingModel(np.count_nonzero(is_present), num_lanes)
    encoder = _RangeEncoder(num_lanes)
    for step_symbols in symbols.reshape(num_lanes, num_steps).T.copy():
        model.predict()
        encoder.narrow(model.total, *model.observe(step_symbols))

    alphabet = zlib.compress(np.packbits(is_present))
    return _prepend_checksum(
        struct.pack(_HEADER, _MAGIC, len(ids), ids_checksum(ids), len(alphabet))
        + alphabet
        + encoder.finish()
    )


def decode_block(block: bytes) -> np.ndarray:
    """Decompress a block into ids. Raises ``CorruptBlockError`` if an integrity check fails."""
    body = block[4:]
    if block != _prepend_checksum(body) or not body.startswith(_MAGIC):
        raise CorruptBlockError("A block does not match its checksum.")
    _, num_ids, checksum, alphabet_bytes = struct.unpack_from(_HEADER, body)
    payload, (num_lanes, num_steps) = body[
        struct.calcsize(_HEADER) :
    ], _lanes_and_steps(num_ids)
    is_present = np.unpackbits(
        np.frombuffer(zlib.decompress(payload[:alphabet_bytes]), np.uint8)
    )

    model = _MixingModel(np.count_nonzero(is_present), num_lanes)
    decoder = _RangeDecoder(num_lanes, payload[alphabet_bytes:])
    symbols = np.empty((num_steps, num_lanes), np.int32)
    for step_symbols in symbols:
        model.predict()
        step_symbols[:] = model.locate(decoder.target(model.total))
        decoder.narrow(*model.observe(step_symbols))

    ids = np.flatnonzero(is_present).astype(np.int32).take(symbols.T.ravel()[:num_ids])
    if ids_checksum(ids) != checksum:
        raise CorruptBlockError("Decoded ids do not match their checksum.")
    return ids
