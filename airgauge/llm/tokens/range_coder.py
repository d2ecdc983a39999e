"""Arithmetic coding of one block of token ids under an adaptive mix of order-0, order-1 and order-2 predictions.

A block is split into lanes of consecutive ids. Each lane has its own range coder, and all lanes advance in lockstep
and update one shared model, so each step is a few vectorized operations. The model is reset for every block and uses
only integer arithmetic, so blocks decode independently and deterministically on every machine.

The payload is little-endian: a 16-bit word count for each lane, followed by each lane's 32-bit words.
"""

import numpy as np

MAX_VOCABULARY = 1 << 16

_IDS_PER_LANE = 512
_ORDER0_TOTAL = 1 << 20
_MAX_BONUS = 1 << 27
_ORDER2_BITS = 18
_NUM_CONFIDENCE_LEVELS = 8
_NUM_MIXER_CONTEXTS = 2 * _NUM_CONFIDENCE_LEVELS**2
_WORD_BITS = np.uint64(32)
_WORD_MASK = np.uint64(0xFFFFFFFF)
_FULL_RANGE = np.uint64(0xFFFFFFFFFFFFFFFF)

# Confidence transition table, indexed by current confidence: first half after a miss, second half after a hit.
_NEXT_CONFIDENCE = np.array([0, 0, 1, 2, 3, 4, 5, 6, 2, 3, 4, 5, 6, 7, 7, 7])


class _NextTokenPredictor:
    """Predicts the next token id for each context. A prediction is replaced when it misses at zero confidence."""

    def __init__(self, num_contexts: int):
        self._table = np.zeros(num_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts = contexts
        entries = self._table.take(contexts).astype(np.int64)
        self.guess, self.confidence = entries >> 3, entries & 7

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        prediction = self.guess + (ids - self.guess) * (self.confidence == 0)
        entries = (prediction << 3) + _NEXT_CONFIDENCE.take(
            self.confidence + (hit << 3)
        )
        self._table[self._contexts] = entries.astype(np.int32)


class _ContextMixer:
    """Mixes the order-0 frequencies of all ids with a bonus for each of the order-1 and order-2 predictions.

    The bonuses are the mixing weights. They are learned separately for each mixer context, defined by the two
    confidence levels and whether the predictions agree. Frequencies and weights are refreshed at increasing intervals.
    """

    def __init__(self, vocabulary: int, num_lanes: int):
        self._order1 = _NextTokenPredictor(vocabulary)
        self._order2 = _NextTokenPredictor(1 << _ORDER2_BITS)
        self._last = self._second_last = np.zeros(num_lanes, np.int64)
        self._id_counts = np.zeros(vocabulary, np.int64)
        self._outcome_counts = np.zeros(_NUM_MIXER_CONTEXTS * 4, np.int64)
        self._unlearned: list[tuple[np.ndarray, np.ndarray]] = []
        self._learned_steps = 0
        self._refresh()

    def predict(self) -> np.ndarray:
        """Compute each lane's next-token distribution and return its total frequency."""
        order1, order2 = self._order1, self._order2
        order1.predict(self._last)
        order2.predict(
            ((self._second_last * 0x9E3779B1 >> 7) + self._last)
            & ((1 << _ORDER2_BITS) - 1)
        )
        self._situation = (
            (order2.confidence << 4)
            + (order1.confidence << 1)
            + (order1.guess == order2.guess)
        )
        self._bonus1, self._bonus2 = self._weights1.take(
            self._situation
        ), self._weights2.take(self._situation)
        return (self._bonus1 + self._bonus2 + self._starts[-1]).view(np.uint64)

    def locate(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets. Each bonus occupies the start of its id's interval."""
        if self._id_at is None:
            self._id_at = np.repeat(
                np.arange(len(self._widths), dtype=np.uint16), self._widths
            )
        prediction1 = self._order1.guess
        prediction2 = self._order2.guess
        is_order1_first = prediction1 <= prediction2
        offset1 = (
            targets - self._starts.take(prediction1) - self._bonus2 * ~is_order1_first
        )
        offset2 = (
            targets - self._starts.take(prediction2) - self._bonus1 * is_order1_first
        )
        cumulative_bonus = np.minimum(
            np.maximum(offset1, 0), self._bonus1
        ) + np.minimum(np.maximum(offset2, 0), self._bonus2)
        return self._id_at.take(targets - cumulative_bonus, mode="clip").astype(
            np.int64
        )

    def observe(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Update the model with ``ids`` and return each id's interval start and width from before the update."""
        order1, order2 = self._order1, self._order2
        hit1 = (order1.guess == ids).astype(np.int64)
        hit2 = (order2.guess == ids).astype(np.int64)
        start = (
            self._starts.take(ids)
            + self._bonus1 * (order1.guess < ids)
            + self._bonus2 * (order2.guess < ids)
        )
        width = self._widths.take(ids) + self._bonus1 * hit1 + self._bonus2 * hit2
        order1.learn(ids, hit1)
        order2.learn(ids, hit2)
        self._second_last, self._last = self._last, ids
        self._unlearned.append((ids, (self._situation << 2) + (hit2 << 1) + hit1))
        if len(self._unlearned) >= min(2 * self._learned_steps, 128):
            self._count_unlearned()
            self._refresh()
        return start.view(np.uint64), width.view(np.uint64)

    def _count_unlearned(self) -> None:
        ids, outcomes = map(np.concatenate, zip(*self._unlearned))
        self._id_counts += np.bincount(
            ids[(outcomes & 3) == 0], minlength=len(self._id_counts)
        )
        self._outcome_counts += np.bincount(
            outcomes, minlength=len(self._outcome_counts)
        )
        self._learned_steps += len(self._unlearned)
        self._unlearned = []

    def _refresh(self) -> None:
        smoothed_counts = 32 * self._id_counts + 1
        self._widths = (
            1
            + smoothed_counts
            * (_ORDER0_TOTAL - len(smoothed_counts))
            // smoothed_counts.sum()
        )
        self._starts = np.concatenate([[0], np.cumsum(self._widths)])
        self._id_at = None
        misses, only_order1_hits, only_order2_hits, joint_hits = (
            self._outcome_counts.reshape(-1, 4).T
        )
        self._weights1 = np.minimum(
            _ORDER0_TOTAL * (4 * only_order1_hits + 1) // (4 * misses + 8), _MAX_BONUS
        )
        self._weights2 = np.minimum(
            _ORDER0_TOTAL
            * (4 * (only_order2_hits + joint_hits) + 1)
            // (4 * misses + 8),
            _MAX_BONUS,
        )


def _get_lanes_and_steps(num_ids: int) -> tuple[int, int]:
    """Return the number of lanes and steps needed for ``num_ids`` token ids."""
    num_lanes = max(1, -(-num_ids // _IDS_PER_LANE))
    return num_lanes, -(-num_ids // num_lanes)


def encode_block(ids: np.ndarray, vocabulary: int) -> bytes:
    """Encode a block of token ids into a payload. All ids must be less than ``vocabulary``."""
    num_lanes, num_steps = _get_lanes_and_steps(len(ids))
    ids_by_step = (
        np.pad(ids, (0, num_lanes * num_steps - len(ids)))
        .reshape(num_lanes, num_steps)
        .T.copy()
    )
    model = _ContextMixer(vocabulary, num_lanes)
    low = np.zeros(num_lanes, np.uint64)
    range_size = np.full(num_lanes, _FULL_RANGE)
    words = np.zeros((num_steps + 2) * num_lanes, np.uint32)
    cursor = np.arange(num_lanes)
    for step_ids in ids_by_step:
        scale = range_size // model.predict()
        start, width = model.observe(step_ids.astype(np.int64))
        new_low = low + scale * start
        range_size = scale * width
        carry_indices = cursor[new_low < low]
        while len(carry_indices):
            carry_indices -= num_lanes
            words[carry_indices] += 1
            carry_indices = carry_indices[words[carry_indices] == 0]
        low = new_low
        renorm_lanes = np.flatnonzero(range_size <= _WORD_MASK)
        words[cursor[renorm_lanes]] = low[renorm_lanes] >> _WORD_BITS
        cursor[renorm_lanes] += num_lanes
        low[renorm_lanes] <<= _WORD_BITS
        range_size[renorm_lanes] <<= _WORD_BITS
    words[cursor], words[cursor + num_lanes] = low >> _WORD_BITS, low & _WORD_MASK
    word_counts = cursor // num_lanes + 2
    words_by_lane = words.reshape(-1, num_lanes)[: word_counts.max()].T
    used_words = words_by_lane[np.arange(word_counts.max()) < word_counts[:, None]]
    return word_counts.astype("<u2").tobytes() + used_words.astype("<u4").tobytes()


def decode_block(payload: bytes, num_ids: int, vocabulary: int) -> np.ndarray:
    """Decode ``num_ids`` token ids. A corrupt payload yields wrong ids or raises ValueError, so verify a checksum."""
    num_lanes, num_steps = _get_lanes_and_steps(num_ids)
    word_counts = np.frombuffer(payload, "<u2", num_lanes).astype(np.int64)
    words = np.frombuffer(payload, "<u4", offset=2 * num_lanes).astype(np.uint32)
    if word_counts.sum() != len(words) or word_counts.min() < 2:
        raise ValueError("the lengths of the lanes do not fit the payload")
    cursor = np.cumsum(word_counts) - word_counts + 2
    code = (words[cursor - 2].astype(np.uint64) << _WORD_BITS) | words[cursor - 1]
    range_size = np.full(num_lanes, _FULL_RANGE)
    model = _ContextMixer(vocabulary, num_lanes)
    ids_by_step = np.empty((num_steps, num_lanes), np.uint16)
    for step in range(num_steps):
        scale = range_size // model.predict()
        ids_by_step[step] = ids = model.locate((code // scale).view(np.int64))
        start, width = model.observe(ids)
        code = code - scale * start
        range_size = scale * width
        renorm_lanes = np.flatnonzero(range_size <= _WORD_MASK)
        code[renorm_lanes] = (code[renorm_lanes] << _WORD_BITS) | words.take(
            cursor[renorm_lanes], mode="clip"
        )
        cursor[renorm_lanes] += 1
        range_size[renorm_lanes] <<= _WORD_BITS
    return ids_by_step.T.ravel()[:num_ids]
