"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

Words are grouped by frequency into a class hierarchy, and a word's probability is the product of one small softmax
per ancestor class. In each softmax, a member's logit is its log frequency (the optimal unigram weight) plus one weight
for each n-gram or skip-gram feature of the context. All feature weights share one hashed table.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import imul

import numpy as np

from lotwise.llm.batches import sizes_to_offsets, positions_in_runs
from lotwise.llm.bits import mix64

CLASS_SIZE = 16

_TOKEN_BATCH_SIZE = 16_384
# The forward pass quantizes a weight w to the byte 64 exp(w / 4): steps of 0.06 near zero, clipped to about +/-5.5.
_NEUTRAL_BYTE = 64


@dataclass(frozen=True)
class WordClasses:
    """A class tree with branching factor `CLASS_SIZE`. Nodes are numbered words first, then classes, the root last.

    `parents` and `slots` give each node's parent class and its index in that class. `log_shares[class, slot]` is the
    log of the node's relative frequency within the class.
    """

    words: int
    parents: np.ndarray
    slots: np.ndarray
    log_shares: np.ndarray

    @classmethod
    def by_frequency(cls, frequencies: np.ndarray) -> "WordClasses":
        """Build a Huffman tree by repeatedly merging the least frequent nodes, so frequent words get short paths."""
        n_words = len(frequencies)
        n_classes = max(1, -(-(n_words - 1) // (CLASS_SIZE - 1)))
        node_freqs = frequencies.astype(np.float64).tolist()
        word_queue = deque(np.argsort(frequencies, kind="stable").tolist())
        class_queue = deque()
        parents = np.full(n_words + n_classes, -1, np.int32)
        slots = np.zeros(n_words + n_classes, np.int8)
        for class_id in range(n_classes):
            members = []
            for _ in range(
                CLASS_SIZE if class_id else n_words - (n_classes - 1) * (CLASS_SIZE - 1)
            ):
                queues = filter(None, (word_queue, class_queue))
                members.append(
                    min(queues, key=lambda queue: node_freqs[queue[0]]).popleft()
                )
            parents[members], slots[members] = class_id, range(len(members))
            node_freqs.append(sum(node_freqs[member] for member in members))
            class_queue.append(n_words + class_id)
        log_freqs = np.log(node_freqs)
        log_shares = np.full((n_classes, CLASS_SIZE), -np.inf, np.float32)
        log_shares[parents[:-1], slots[:-1]] = (
            log_freqs[:-1] - log_freqs[n_words + parents[:-1]]
        )
        return cls(n_words, parents, slots, log_shares)


@dataclass(frozen=True)
class _SoftmaxBatch:
    """One softmax per token in a batch: its features' weight rows, the target slot, and unnormalized probabilities."""

    tokens: np.ndarray
    rows: np.ndarray
    chosen: np.ndarray
    odds: np.ndarray


@dataclass(frozen=True)
class MaxEntModel:
    """A model over word ids. Each of `features` lists context offsets: (1, 2) is a trigram, and (2,) is a skip-gram.

    A feature's context words and a class hash to a row of `weights`, which has one weight per class member.
    """

    classes: WordClasses
    features: Sequence[Sequence[int]]
    weights: np.ndarray

    def log_probabilities(self, ids: np.ndarray, text_sizes: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each token in the concatenated texts."""
        log_probs = np.zeros(len(ids), np.float32)
        for batch in self._choices(ids, text_sizes):
            target_odds = batch.odds.take(
                CLASS_SIZE * np.arange(len(batch.chosen)) + batch.chosen
            )
            np.add.at(
                log_probs,
                batch.tokens,
                np.log(target_odds / np.einsum("ij->i", batch.odds)),
            )
        return log_probs.astype(np.float64)

    def add_feature_counts(
        self, ids: np.ndarray, text_sizes: np.ndarray, counts: np.ndarray
    ) -> None:
        """Add the observed feature counts to `counts[0]`, and counts sampled from the model to `counts[1]`.

        Samples are drawn from the model's softmaxes, so the difference is an unbiased estimate of the log-likelihood
        gradient. Sampling is seeded by each text's content, so the totals do not depend on partitioning.
        """
        # With uint16, both counts of a row fit in one cache line. A total mismatch means overflow: retry with uint64.
        for dtype in (np.uint16, np.uint64):
            interleaved = np.zeros((len(self.weights), 2, CLASS_SIZE), dtype)
            if (
                self._count_choices(ids, text_sizes, interleaved.ravel())
                == interleaved.sum()
            ):
                break
        np.add(counts, interleaved.transpose(1, 0, 2), out=counts, casting="unsafe")

    def _count_choices(
        self, ids: np.ndarray, text_sizes: np.ndarray, counters: np.ndarray
    ) -> int:
        """Count observed and sampled slots in alternating rows of `counters`, and return the number of increments."""
        one, n_increments = counters.dtype.type(1), 0
        text_hashes = np.add.reduceat(
            mix64(ids.astype(np.uint64)), sizes_to_offsets(text_sizes)[:-1]
        )
        seeds = mix64(
            np.repeat(text_hashes, text_sizes)
            + positions_in_runs(text_sizes).astype(np.uint64)
        )
        cumsum_matrix = np.tri(CLASS_SIZE, dtype=np.float32)
        for batch in self._choices(ids, text_sizes):
            uniform = (
                mix64(seeds.take(batch.tokens) + batch.rows[0].view(np.uint64))
                >> np.uint64(40)
            ) / 2**24
            cumulative = cumsum_matrix @ batch.odds.T
            sampled_slots = (
                cumulative[:-1] <= uniform.astype(np.float32) * cumulative[-1]
            ).sum(axis=0, dtype=np.uint8)
            for row_offsets in 2 * CLASS_SIZE * batch.rows:
                np.add.at(counters, row_offsets + batch.chosen, one)
                np.add.at(counters, row_offsets + (CLASS_SIZE + sampled_slots), one)
            n_increments += 2 * batch.rows.size
        return n_increments

    @cached_property
    def _exponentials(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the priors and byte-quantized weights. Row access is random, so a small table is much faster."""
        quantized_weights = np.clip(
            np.rint(_NEUTRAL_BYTE * np.exp(self.weights / 4)), _NEUTRAL_BYTE // 4, 255
        )
        return np.exp(self.classes.log_shares), quantized_weights.astype(np.uint8)

    def _choices(
        self, ids: np.ndarray, text_sizes: np.ndarray
    ) -> Iterator[_SoftmaxBatch]:
        """Yield the softmaxes on each token's path from leaf to root, in batches of one tree level at a time."""
        classes = self.classes
        context_hashes = self._histories(ids, text_sizes)
        shift = np.uint64(65 - len(self.weights).bit_length())
        multipliers = mix64(
            np.arange(1, len(classes.log_shares) + 1, dtype=np.uint64)
        ) | np.uint64(1)
        priors, quantized_weights = self._exponentials
        for start in range(0, len(ids), _TOKEN_BATCH_SIZE):
            node_ids = ids[start : start + _TOKEN_BATCH_SIZE].astype(np.intp)
            token_indices = np.arange(start, start + len(node_ids))
            while len(token_indices):
                class_ids = classes.parents.take(node_ids).astype(np.intp)
                rows = context_hashes.take(token_indices, axis=1)
                rows *= multipliers.take(class_ids)
                rows >>= shift
                factors = (
                    quantized_weights.take(indices, axis=0).astype(np.float32)
                    for indices in rows.view(np.intp)
                )
                odds = reduce(imul, factors)
                odds *= _NEUTRAL_BYTE ** -len(rows)
                np.square(np.square(odds, out=odds), out=odds)
                odds *= priors.take(class_ids, axis=0)
                yield _SoftmaxBatch(
                    token_indices,
                    rows.view(np.intp),
                    classes.slots.take(node_ids),
                    odds,
                )
                non_root = np.flatnonzero(class_ids < len(multipliers) - 1)
                token_indices = token_indices.take(non_root)
                node_ids = classes.words + class_ids.take(non_root)

    def _histories(self, ids: np.ndarray, text_sizes: np.ndarray) -> np.ndarray:
        """Hash each feature's context words for every token. Positions before the start of a text are padded with 0."""
        positions = positions_in_runs(text_sizes)
        words = ids.astype(np.uint64) + np.uint64(1)
        context_hashes = np.empty((len(self.features), len(ids)), np.uint64)
        for i, offsets in enumerate(self.features):
            context_hashes[i] = i + 1 << 32
            for offset in offsets:
                context_hashes[i] = mix64(
                    context_hashes[i] + np.roll(words, offset) * (positions >= offset)
                )
        return context_hashes
