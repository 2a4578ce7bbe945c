"""A small convolutional network over byte windows, implemented in NumPy.

Filters of several widths are convolved over one-hot encoded bytes, followed by global max pooling,
a ReLU and a softmax layer. A convolution over one-hot input is a sum of table lookups, one per
kernel position, so the one-hot matrix is never materialized.
"""

from dataclasses import dataclass

import numpy as np

WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)

# Pads a window after the end of a text. This byte never occurs in UTF-8.
PADDING = b"\xff"

_WINDOWS_PER_STEP = 64
_LEARNING_RATE = 0.02
_MOMENTUM, _SQUARE_MOMENTUM = 0.9, 0.999
# Fraction of training windows that are truncated so the model also learns short texts.
_TRUNCATION_RATE = 0.3


def to_byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded, ASCII-lowercased byte windows, and the window count per text."""
    counts = [max(1, -(-len(text) // WINDOW_BYTES)) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, PADDING) for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded.lower(), np.uint8).reshape(-1, WINDOW_BYTES), np.array(
        counts
    )


@dataclass
class ByteNetwork:
    """A byte-level CNN. ``kernels`` holds one (width, 256, filters) array per filter width."""

    kernels: list[np.ndarray]
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def train(
        cls, windows: np.ndarray, labels: np.ndarray, filters: int, steps: int
    ) -> "ByteNetwork":
        """Minimize the cross-entropy loss with Adam. Training is deterministic."""
        rng = np.random.default_rng(0)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.1, shape).astype(np.float32)

        num_classes = labels.max() + 1
        kernels = [init_weights(width, 256, filters) for width in FILTER_WIDTHS]
        network = cls(
            kernels,
            init_weights(len(kernels) * filters, num_classes),
            init_weights(num_classes),
        )
        params = [*kernels, network.weights, network.biases]
        moments = [np.zeros((2, *param.shape), np.float32) for param in params]
        for step in range(1, steps + 1):
            batch_idx = rng.integers(len(windows), size=_WINDOWS_PER_STEP)
            gradients = network.gradients(
                _randomly_truncate(windows[batch_idx], rng), labels[batch_idx]
            )
            learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
            learning_rate *= (1 - _SQUARE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
            for param, gradient, (first_moment, second_moment) in zip(
                params, gradients, moments
            ):
                first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
                second_moment += (1 - _SQUARE_MOMENTUM) * (gradient**2 - second_moment)
                param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        return network

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities per window, computed in batches that fit in the CPU cache."""
        batches = np.array_split(windows, len(windows) // _WINDOWS_PER_STEP + 1)
        return self._softmax(
            np.concatenate([_max_pool(self._responses(batch)) for batch in batches])
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the mean cross-entropy gradients for each kernel, the weights and the biases."""
        feature_maps = self._responses(windows)
        features = _max_pool(feature_maps)
        logit_grads = (
            self._softmax(features) - np.eye(len(self.biases))[labels]
        ) / len(windows)
        feature_grads = np.split(
            logit_grads @ self.weights.T * (features > 0), len(self.kernels), axis=1
        )

        kernel_grads = [np.zeros_like(kernel) for kernel in self.kernels]
        for kernel_grad, feature_map, feature_grad in zip(
            kernel_grads, feature_maps, feature_grads
        ):
            # Max pooling backpropagates only to the bytes under each filter's maximum activation.
            max_positions = feature_map.argmax(axis=0)
            for offset, offset_grad in enumerate(kernel_grad):
                input_bytes = np.take_along_axis(
                    windows, max_positions + offset, axis=1
                )
                np.add.at(
                    offset_grad,
                    (input_bytes, np.arange(offset_grad.shape[1])),
                    feature_grad,
                )
        return [*kernel_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Return one feature map of shape (positions, windows, filters) per filter width."""
        by_position = np.ascontiguousarray(windows.T, np.intp)
        feature_maps = []
        for kernel in self.kernels:
            out_len = len(by_position) - len(kernel) + 1
            feature_map = kernel[0].take(by_position[:out_len], axis=0)
            for offset in range(1, len(kernel)):
                feature_map += kernel[offset].take(
                    by_position[offset : offset + out_len], axis=0
                )
            feature_maps.append(feature_map)
        return feature_maps

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features.astype(np.float64) @ self.weights + self.biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _max_pool(feature_maps: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(
        [feature_map.max(axis=0) for feature_map in feature_maps], axis=1
    ).clip(min=0)


def _randomly_truncate(windows: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    lengths = rng.integers(4, WINDOW_BYTES // 2, len(windows))
    lengths[rng.random(len(windows)) >= _TRUNCATION_RATE] = WINDOW_BYTES
    return np.where(
        np.arange(WINDOW_BYTES) < lengths[:, None], windows, np.uint8(PADDING[0])
    )
