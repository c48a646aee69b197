"""A small causal self-attention model (Vaswani et al., 2017) with manual backpropagation.

Each text is split into blocks. A block's attention window covers the previous block and itself, so windows overlap by
half and each token is predicted once, in its own block. The causal mask lets a position attend to itself and the
previous `block` positions.

The output uses a class-factored softmax (Goodman, 2001): the network predicts a token's class, and corpus counts give
the token's probability within that class. Frequent tokens get their own class. This makes the softmax cheap enough to
run over a whole corpus.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cartilha.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Tokens per matrix multiplication and gradient step, small enough for all intermediate results to fit in CPU cache.
STEP_TOKENS = 960

_SMOOTHING_COUNT = 0.1
_MAX_EXPONENT = np.float32(44 * np.log(2))


class ModelShape(NamedTuple):
    """Model dimensions. The `inputs` most frequent tokens have their own embedding; the rest share one per class."""

    width: int = 16
    block: int = 8
    classes: int = 64
    inputs: int = 448


class Weights(NamedTuple):
    """Views into a flat parameter vector. Embeddings serve as keys and values; row 0 of `output` is its bias."""

    embeddings: np.ndarray
    query: np.ndarray
    distance: np.ndarray
    mix: np.ndarray
    output: np.ndarray


class _Activations(NamedTuple):
    current: np.ndarray
    windows: np.ndarray
    keys: np.ndarray
    queries: np.ndarray
    attention: np.ndarray
    scale: np.ndarray
    context: np.ndarray
    hidden: np.ndarray
    odds: np.ndarray


def _sliding_windows(rows: np.ndarray, block_size: int) -> np.ndarray:
    """Return a strided view in which each window spans one block of rows and the next."""
    shape = (len(rows) // block_size - 1, 2 * block_size, rows.shape[1])
    return np.ndarray(
        shape, rows.dtype, rows, strides=(block_size * rows.strides[0], *rows.strides)
    )


def _exp_in_place(exponents: np.ndarray) -> np.ndarray:
    """Clip and exponentiate in place. NumPy vectorizes `exp` on more processors than `exp2`."""
    return np.exp(
        exponents.clip(-_MAX_EXPONENT, _MAX_EXPONENT, out=exponents), out=exponents
    )


def _assign_classes_by_frequency(
    counts_desc: np.ndarray, num_classes: int
) -> np.ndarray:
    """Assign tokens to classes, giving each class an equal share of the remaining counts and at least one token."""
    cumulative = np.cumsum(counts_desc)
    class_ids = np.zeros(len(counts_desc), np.intp)
    start = 0
    for class_id in range(num_classes):
        class_ids[start:] = class_id
        assigned_count = cumulative[start - 1] if start else 0
        end = np.searchsorted(
            cumulative,
            assigned_count
            + (cumulative[-1] - assigned_count) / (num_classes - class_id),
            "right",
        )
        start = min(
            max(start + 1, end), len(counts_desc) - (num_classes - class_id - 1)
        )
    return class_ids


def _assign_classes_by_word_start(
    counts_desc: np.ndarray, is_word_start: np.ndarray, num_classes: int
) -> np.ndarray:
    """Assign classes like `_assign_classes_by_frequency`, keeping word-start and continuation tokens separate.

    Context is a strong predictor of whether a word continues, and the network can only express that through classes.
    """
    if is_word_start.all() or not is_word_start.any():
        return _assign_classes_by_frequency(counts_desc, num_classes)
    start_counts = counts_desc[is_word_start]
    continuation_counts = counts_desc[~is_word_start]
    proportional_classes = round(num_classes * start_counts.sum() / counts_desc.sum())
    num_start_classes = min(
        max(proportional_classes, 1, num_classes - len(continuation_counts)),
        num_classes - 1,
        len(start_counts),
    )
    class_ids = np.empty(len(counts_desc), np.intp)
    class_ids[is_word_start] = _assign_classes_by_frequency(
        start_counts, num_start_classes
    )
    class_ids[~is_word_start] = num_start_classes + _assign_classes_by_frequency(
        continuation_counts, num_classes - num_start_classes
    )
    return class_ids


class AttentionModel:
    """Next-token model over token IDs below `len(counts)`, where `openers` lists the IDs that start a word.

    The last ID is the end-of-text token, which also left-pads the context at the start of a text.
    """

    def __init__(
        self,
        counts: np.ndarray,
        shape: ModelShape = ModelShape(),
        seed: int = 0,
        openers: Sequence[int] = (),
    ):
        self.shape = shape
        self.end = len(counts) - 1
        smoothed = counts + _SMOOTHING_COUNT
        by_frequency = np.argsort(-smoothed, kind="stable")
        rank = np.argsort(by_frequency)
        self.class_of = _assign_classes_by_word_start(
            smoothed[by_frequency], np.isin(by_frequency, openers), shape.classes
        )[rank]
        self.row_of = np.where(rank < shape.inputs, rank, shape.inputs + self.class_of)
        class_counts = np.bincount(self.class_of, smoothed)
        self.log_share = np.log(smoothed / class_counts[self.class_of]).astype(
            np.float32
        )

        distances = (
            shape.block + np.arange(shape.block)[:, None] - np.arange(2 * shape.block)
        )
        self._visible = (distances >= 0) & (distances <= shape.block)
        self._apart = np.where(self._visible, distances, 0)
        self._ones = np.ones(
            (max(shape.width, 2 * shape.block, shape.classes),) * 2, np.float32
        )

        # Output weights start at zero apart from the bias, so the initial model is the unigram distribution.
        rng = np.random.default_rng(seed)
        square_shape = (shape.width, shape.width)
        initial_weights = Weights(
            embeddings=rng.normal(
                0.2, 0.5, (shape.inputs + shape.classes, shape.width)
            ),
            query=rng.normal(0, 0.05, square_shape),
            distance=-np.log1p(np.abs(np.arange(shape.block + 1) - 1)),
            mix=rng.normal(0, shape.width**-0.5, square_shape),
            output=np.zeros((shape.width, shape.classes)),
        )
        initial_weights.output[0] = np.log(class_counts / class_counts.sum())
        self._embedding_cells = np.arange(initial_weights.embeddings.size).reshape(
            -1, shape.width
        )
        self._shapes = [part.shape for part in initial_weights]
        self.parameters = np.concatenate(
            [part.ravel() for part in initial_weights], dtype=np.float32
        )

    def views(self, flat_params: np.ndarray) -> Weights:
        """Split a vector with the same layout as `parameters` into named views."""
        parts = np.split(
            flat_params, np.cumsum([np.prod(shape) for shape in self._shapes[:-1]])
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self._shapes))
        )

    def lay_out(self, texts: Ragged) -> tuple[np.ndarray, Ragged]:
        """Pack texts into a block-aligned stream. Return it with the positions of each text's tokens and end token."""
        block_size = self.shape.block
        lengths = texts.lengths
        offsets = lengths_to_offsets((lengths // block_size + 2) * block_size)
        stream = np.full(offsets[-1] + 1, self.end, np.int32)
        positions = Ragged(
            concat_ranges(offsets[:-1] + block_size + 1, lengths + 1),
            lengths_to_offsets(lengths + 1),
        )
        stream[positions.values] = np.insert(texts.values, texts.offsets[1:], self.end)
        return stream, positions

    def steps(self, stream: np.ndarray) -> Iterator[tuple[np.ndarray, slice]]:
        """Yield the input tokens and the target slice for each batch of windows in the stream."""
        block_size = self.shape.block
        batch_size = max(1, STEP_TOKENS // block_size) * block_size
        for start in range(block_size + 1, len(stream), batch_size):
            stop = min(start + batch_size, len(stream))
            yield stream[start - block_size - 1 : stop - 1], slice(start, stop)

    def _row_sums(self, matrix: np.ndarray, num_columns: int) -> np.ndarray:
        """Return row sums repeated across `num_columns`. For short rows, matmul is much faster than sum or broadcast."""
        return matrix @ self._ones[: matrix.shape[1], :num_columns]

    def _forward(self, weights: Weights, embedding_ids: np.ndarray) -> _Activations:
        width = self.shape.width
        block_size = self.shape.block
        embedded = weights.embeddings.take(embedding_ids, axis=0)
        current = embedded[block_size:]
        windows = _sliding_windows(embedded, block_size)
        # Small matrix multiplications are much faster when the right operand is row-major.
        keys = _sliding_windows(np.asfortranarray(embedded), block_size).transpose(
            0, 2, 1
        )
        queries = (current @ weights.query).reshape(-1, block_size, width)

        # Defer normalization of both softmaxes: dividing their smaller downstream results is cheaper.
        attention = _exp_in_place(queries @ keys)
        attention *= np.exp(weights.distance)[self._apart] * self._visible
        scale = np.reciprocal(
            self._row_sums(attention.reshape(-1, 2 * block_size), width)
        )
        context = (attention @ windows).reshape(-1, width)
        context *= scale

        hidden = context @ weights.mix
        hidden += current
        hidden.clip(0, np.inf, out=hidden)
        hidden[:, 0] = 1
        exp_logits = _exp_in_place(hidden @ weights.output)
        return _Activations(
            current,
            windows,
            keys,
            queries,
            attention,
            scale,
            context,
            hidden,
            exp_logits,
        )

    def _cells(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target's class in the flattened `odds` (exponentiated logits)."""
        return np.arange(
            0, len(targets) * self.shape.classes, self.shape.classes
        ) + self.class_of.take(targets)

    def log10_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the log10 probability of each text, including its end-of-text token."""
        stream, positions = self.lay_out(texts)
        weights = self.views(self.parameters)
        log_probs = self.log_share.take(stream)
        ones = self._ones[0, : self.shape.classes]
        for tokens, target_slice in self.steps(stream):
            exp_logits = self._forward(weights, self.row_of.take(tokens)).odds
            log_probs[target_slice] += np.log(
                exp_logits.take(self._cells(stream[target_slice])) / (exp_logits @ ones)
            )
        return positions.totals(log_probs) / np.log(10)

    def gradient(
        self,
        weights: Weights,
        tokens: np.ndarray,
        targets: np.ndarray,
        loss_mask: np.ndarray,
    ) -> np.ndarray:
        """Return the gradient of the cross-entropy summed over targets in `loss_mask`, laid out like `parameters`."""
        width = self.shape.width
        block_size = self.shape.block
        embedding_ids = self.row_of.take(tokens)
        activations = self._forward(weights, embedding_ids)

        normalizer = activations.odds @ self._ones[0, : self.shape.classes]
        d_logits_unscaled = activations.odds
        grad_scale = np.repeat(loss_mask / normalizer, width).reshape(-1, width)
        d_logits_unscaled.ravel()[self._cells(targets)] -= normalizer
        d_hidden = d_logits_unscaled @ weights.output.T.copy()
        d_hidden *= grad_scale
        d_hidden *= activations.hidden > 0
        d_hidden[:, 0] = 0
        d_context = d_hidden @ weights.mix.T.copy()
        d_context *= activations.scale
        d_blocks = d_context.reshape(-1, block_size, width)

        d_scores = d_blocks @ activations.keys
        d_scores -= self._row_sums(
            d_context * activations.context, 2 * block_size
        ).reshape(d_scores.shape)
        d_scores *= activations.attention
        d_queries = (d_scores @ activations.windows).reshape(-1, width)
        d_windows = activations.attention.transpose(0, 2, 1) @ d_blocks
        d_windows += d_scores.transpose(0, 2, 1) @ activations.queries

        d_embedded = np.zeros((len(d_windows) + 1, block_size, width), d_windows.dtype)
        d_embedded[1:] = d_windows[:, block_size:]
        d_embedded[:-1] += d_windows[:, :block_size]
        d_embedded[1:] += (d_queries @ weights.query.T.copy() + d_hidden).reshape(
            -1, block_size, width
        )
        flat_indices = self._embedding_cells.take(embedding_ids, axis=0)
        grads = Weights(
            embeddings=np.bincount(
                flat_indices.ravel(), d_embedded.ravel(), weights.embeddings.size
            ),
            query=activations.current.T @ d_queries,
            distance=np.bincount(self._apart.ravel(), d_scores.sum(axis=0).ravel()),
            mix=activations.context.T @ d_hidden,
            output=(activations.hidden * grad_scale).T @ d_logits_unscaled,
        )
        return np.concatenate(
            [grad.ravel() for grad in grads], dtype=d_logits_unscaled.dtype
        )


class Trainer:
    """Train a copy of a model's parameters with RMSprop, decaying the learning rate with the number of tokens seen."""

    RATE = 0.03
    HALVED_AFTER_TOKENS = 150_000
    MEMORY = 0.99

    def __init__(self, model: AttentionModel, tokens_before: int = 0):
        self.model = model
        self.parameters = model.parameters.copy()
        self.tokens = 0
        self._tokens_before = tokens_before
        self._squares = np.zeros_like(self.parameters)
        self._steps = 0

    def learn(self, texts: Ragged) -> None:
        """Run one training pass over every token in the texts."""
        stream, positions = self.model.lay_out(texts)
        loss_mask = np.zeros(len(stream), np.float32)
        loss_mask[positions.values] = 1
        weights = self.model.views(self.parameters)
        for tokens, target_slice in self.model.steps(stream):
            gradient = self.model.gradient(
                weights, tokens, stream[target_slice], loss_mask[target_slice]
            )
            self._steps += 1
            self.tokens += int(loss_mask[target_slice].sum())
            # The epsilon keeps unused weights' moving averages from decaying into subnormals, which are very slow.
            self._squares += (gradient * gradient + 1e-4 - self._squares) * max(
                1 - self.MEMORY, 1 / self._steps
            )
            learning_rate = (
                self.RATE
                * (
                    1
                    + 3 * (self._tokens_before + self.tokens) / self.HALVED_AFTER_TOKENS
                )
                ** -0.5
            )
            self.parameters -= learning_rate * gradient / np.sqrt(self._squares)
