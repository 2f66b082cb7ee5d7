"""A small convolutional network that classifies windows of bytes.

The network consists of a byte embedding, convolution filters of several widths, global max pooling, and a softmax
layer that outputs class probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lotwise.llm.batches import positions_in_runs

PADDING = 256

_WINDOW_BATCH_SIZE = 512
# Decay rates for Adam's first and second moment estimates (beta1 and beta2).
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class NetworkSettings:
    """Network architecture and training hyperparameters."""

    window_bytes: int = 96
    embedding_size: int = 8
    widths: Sequence[int] = (2, 3, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_size: int = 96
    learning_rate: float = 0.02
    seed: int = 42


def split_into_windows(
    data: np.ndarray, offsets: np.ndarray, settings: NetworkSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded windows that overlap to fit the widest filter. Return the windows and text indices."""
    stride = settings.window_bytes - max(settings.widths) + 1
    window_counts = np.maximum(1, -(-np.diff(offsets) // stride))
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    starts = offsets[text_indices] + stride * positions_in_runs(window_counts)
    all_windows = sliding_window_view(
        np.pad(data, (0, settings.window_bytes)), settings.window_bytes
    )
    windows = all_windows[starts].astype(np.int16)
    windows[(windows >= ord("A")) & (windows <= ord("Z"))] += ord("a") - ord("A")
    windows[
        np.arange(settings.window_bytes)
        >= (offsets[text_indices + 1] - starts)[:, None]
    ] = PADDING
    return windows, text_indices


@dataclass(frozen=True)
class ByteNetwork:
    """Network weights. Each filter bank covers one width and has shape (filters, width * embedding size)."""

    embedding: np.ndarray
    banks: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def random(cls, num_classes: int, settings: NetworkSettings) -> "ByteNetwork":
        """Return a randomly initialized network."""
        rng = np.random.default_rng(settings.seed)

        def init_weights(num_rows: int, fan_in: int) -> np.ndarray:
            return (rng.standard_normal((num_rows, fan_in)) / np.sqrt(fan_in)).astype(
                np.float32
            )

        banks = [
            init_weights(settings.filters_per_width, width * settings.embedding_size)
            for width in settings.widths
        ]
        num_filters = settings.filters_per_width * len(banks)
        embedding = init_weights(PADDING + 1, settings.embedding_size)
        output = init_weights(num_classes, num_filters)
        return cls(
            embedding,
            banks,
            np.zeros(num_filters, np.float32),
            output,
            np.zeros(num_classes, np.float32),
        )

    @classmethod
    def train(
        cls,
        windows: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        num_classes: int,
        settings: NetworkSettings,
    ) -> "ByteNetwork":
        """Minimise cross-entropy with Adam on mini-batches of windows sampled in proportion to `weights`."""
        network = cls.random(num_classes, settings)
        shape = (settings.steps, settings.batch_size)
        batches = np.random.default_rng(settings.seed).choice(
            len(windows), shape, p=weights / weights.sum()
        )
        first_moments = [np.zeros_like(param) for param in network.parameters]
        second_moments = [np.zeros_like(param) for param in network.parameters]
        for step, batch in enumerate(batches, start=1):
            bias_correction = (1 - _SCALE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            step_size = (
                settings.learning_rate
                * (1 - (step - 1) / settings.steps)
                * bias_correction
            )
            gradients = network.gradients(windows[batch], labels[batch])
            for param, grad, m, v in zip(
                network.parameters, gradients, first_moments, second_moments
            ):
                m += (1 - _MOMENTUM) * (grad - m)
                v += (1 - _SCALE_MOMENTUM) * (grad**2 - v)
                param -= step_size * m / (np.sqrt(v) + 1e-8)
        return network

    @property
    def parameters(self) -> list[np.ndarray]:
        """Return all weight arrays."""
        return [
            self.embedding,
            *self.banks,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return a row of class probabilities for each window."""
        starts = range(0, len(windows), _WINDOW_BATCH_SIZE)
        return self._classify(
            np.vstack(
                [
                    self._pool(windows[start : start + _WINDOW_BATCH_SIZE])
                    for start in starts
                ]
            )
        )[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each array in `parameters`."""
        embed_dim = self.embedding.shape[1]
        rows = np.arange(len(windows))
        embedded = self.embedding[windows].reshape(len(windows), -1)
        # Gradients flow only through the bytes at each filter's max activation: (window, filter, byte) per bank.
        argmax_ids = []
        for bank in self.banks:
            patches = sliding_window_view(embedded, bank.shape[1], axis=1)[
                :, ::embed_dim
            ]
            argmax = (bank @ np.ascontiguousarray(patches).transpose(0, 2, 1)).argmax(
                axis=2
            )
            argmax_ids.append(
                windows[
                    rows[:, None, None],
                    argmax[:, :, None] + np.arange(bank.shape[1] // embed_dim),
                ]
            )
        inputs = [
            self.embedding[ids].reshape(len(windows), *bank.shape)
            for ids, bank in zip(argmax_ids, self.banks)
        ]
        hidden, logit_grad = self._classify(
            np.hstack([(x * bank).sum(axis=2) for x, bank in zip(inputs, self.banks)])
        )
        logit_grad[rows, labels] -= 1
        logit_grad /= len(windows)

        pooled_grad = (logit_grad @ self.output) * (hidden > 0)
        embedding_grad = np.zeros_like(self.embedding)
        bank_grads = []
        for bank, ids, x, upstream_grad in zip(
            self.banks, argmax_ids, inputs, np.hsplit(pooled_grad, len(self.banks))
        ):
            bank_grads.append((upstream_grad[:, :, None] * x).sum(axis=0))
            flat_indices = embed_dim * ids[..., None].astype(np.intp) + np.arange(
                embed_dim
            )
            np.add.at(
                embedding_grad.ravel(),
                flat_indices.ravel(),
                (upstream_grad[:, :, None] * bank).ravel(),
            )
        return [
            embedding_grad,
            *bank_grads,
            pooled_grad.sum(axis=0),
            logit_grad.T @ hidden,
            logit_grad.sum(axis=0),
        ]

    def _pool(self, windows: np.ndarray) -> np.ndarray:
        """Return each filter's max-pooled activation for each window."""
        # With windows as columns, a filter's input at each position is a contiguous block of rows, avoiding a copy.
        embed_dim = self.embedding.shape[1]
        stacked = (
            self.embedding.take(windows.T, axis=0)
            .transpose(0, 2, 1)
            .reshape(-1, len(windows))
        )
        pooled = []
        for bank in self.banks:
            max_activations = bank @ stacked[: bank.shape[1]]
            for start in range(embed_dim, len(stacked) - bank.shape[1] + 1, embed_dim):
                np.maximum(
                    max_activations,
                    bank @ stacked[start : start + bank.shape[1]],
                    out=max_activations,
                )
            pooled.append(max_activations)
        return np.vstack(pooled).T

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        logits = hidden @ self.output.T + self.output_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)
