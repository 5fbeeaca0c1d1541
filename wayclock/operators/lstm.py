"""NumPy implementation of the forecasting network, run on small batches within a Spark task.

The network is a two-layer bidirectional LSTM (Hochreiter and Schmidhuber 1997; Schuster and
Paliwal 1997) whose output at the last step feeds a 64-32-1 ReLU head. Its weights are stored as
one flat vector, with matrices in row-major order and one row per output:

1. the cells layer 1 forward, layer 1 backward, layer 2 forward and layer 2 backward, each as
   input matrix, recurrent matrix and two biases, with gates in the order i, f, g, o;
2. the matrix and bias of each head layer.

Activations are laid out as (step, unit, sample), so that every gate is one contiguous block.
"""

import math
from collections.abc import Iterator
from itertools import cycle

import numpy as np

FEATURE_COUNT = 8
HEAD_SIZES = (64, 32, 1)

# Samples per pass through the network. This bounds task memory regardless of a route's row count.
MAX_PASS_SAMPLES = 512
# Without dropout, small networks use larger passes, sized to this many samples times hidden units.
HIDDEN_UNITS_PER_PASS = 8192
CACHE_LINE_BYTES = 64
# Activation derivatives are computed in chunks of steps holding this many bytes of gate values.
SLOPE_BYTES = 128 * 1024
# Up to this many samples times hidden units, training runs both directions of layer 1 as one cell.
PAIRED_UNITS = 2048

# Adam's decay rates and numerical stability term (Kingma and Ba 2015).
ADAM_BETAS = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# tanh(z) = 2 / (1 + 2 ** (TANH_EXPONENT * z)) - 1, which is the faster form in double precision.
TANH_EXPONENT = -2 / math.log(2)
# Stored as an array so that NumPy does not convert a Python scalar at every step.
_HALF = np.array(0.5, np.float32)


def get_samples_per_pass(hidden_size: int) -> int:
    """Return the samples per pass, reduced for wide networks so that a step fits in CPU cache."""
    return MAX_PASS_SAMPLES if hidden_size <= 16 else MAX_PASS_SAMPLES // 2


def get_unmasked_samples_per_pass(hidden_size: int) -> int:
    """Like `get_samples_per_pass`, for when no dropout masks depend on the pass size."""
    return max(
        get_samples_per_pass(hidden_size), HIDDEN_UNITS_PER_PASS // max(hidden_size, 4)
    )


def _layer_shapes(hidden_size: int) -> list[list[tuple[int, int]]]:
    gate_dim = 4 * hidden_size
    cell_in_dims = (FEATURE_COUNT, FEATURE_COUNT, 2 * hidden_size, 2 * hidden_size)
    cell_shapes = [
        [(gate_dim, in_dim), (gate_dim, hidden_size), (gate_dim, 1), (gate_dim, 1)]
        for in_dim in cell_in_dims
    ]
    head_in_dims = (2 * hidden_size, *HEAD_SIZES[:-1])
    return cell_shapes + [
        [(size, in_dim), (size, 1)] for size, in_dim in zip(HEAD_SIZES, head_in_dims)
    ]


def weight_count(hidden_size: int) -> int:
    return sum(
        math.prod(shape) for shapes in _layer_shapes(hidden_size) for shape in shapes
    )


def _unflatten_weights(flat: np.ndarray, hidden_size: int) -> list[list[np.ndarray]]:
    """Return the tensors of the four cells and three head layers as (network, row, column) views."""
    layers, offset = [], 0
    for shapes in _layer_shapes(hidden_size):
        layers.append([])
        for shape in shapes:
            layers[-1].append(
                flat[..., offset : offset + math.prod(shape)].reshape(-1, *shape)
            )
            offset += math.prod(shape)
    return layers


def init_weights(hidden_size: int, rng: np.random.Generator) -> np.ndarray:
    """Draw uniform weights within 1/sqrt(hidden_size) for cells and 1/sqrt(fan-in) for the head."""
    parts = []
    for shapes in _layer_shapes(hidden_size):
        is_cell = len(shapes) == 4
        bound = (hidden_size if is_cell else shapes[0][1]) ** -0.5
        parts.append(rng.uniform(-bound, bound, sum(map(math.prod, shapes))))
    return np.concatenate(parts).astype(np.float32)


class _BufferPool(dict):
    """Named scratch buffers, aligned to cache lines and reused across passes."""

    def __call__(self, name: str, dtype: np.dtype, *shape: int) -> np.ndarray:
        num_bytes = math.prod(shape) * dtype.itemsize
        if len(self.get(name, ())) < num_bytes:
            raw_buffer = np.empty(num_bytes + CACHE_LINE_BYTES, np.uint8)
            self[name] = raw_buffer[-raw_buffer.ctypes.data % CACHE_LINE_BYTES :]
        return self[name][:num_bytes].view(dtype).reshape(shape)


def _split_by_network(x: np.ndarray, num_networks: int) -> np.ndarray:
    """View (..., unit, sample) as (..., network, unit, sample within network)."""
    return x.reshape(*x.shape[:-1], num_networks, -1).swapaxes(-3, -2)


def _random_uint16(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    size = math.prod(shape)
    return (
        rng.bit_generator.random_raw(size // 4 + 1)
        .view(np.uint16)[:size]
        .reshape(shape)
    )


def _logistic(top: float, exponents: np.ndarray, out: np.ndarray) -> np.ndarray:
    np.exp2(exponents, out=out)
    out += 1.0
    return np.divide(top, out, out=out)


def _tanh(z: np.ndarray, out: np.ndarray) -> np.ndarray:
    if z.dtype == np.float32:
        return np.tanh(z, out=out)
    return np.subtract(
        _logistic(2.0, np.multiply(z, TANH_EXPONENT, out=out), out), 1.0, out=out
    )


def _gates(sums: np.ndarray, out: np.ndarray) -> np.ndarray:
    """Apply three sigmoids and a tanh to pre-activations from a cell's `prescaled` matrix."""
    if sums.dtype == np.float32:
        sigmoids = np.tanh(sums, out=out)[:3]
        sigmoids *= _HALF
        sigmoids += _HALF
    else:
        candidate = _logistic(1.0, sums, out)[3]
        candidate *= 2.0
        candidate -= 1.0
    return out


class _Cell:
    """One direction of one LSTM layer.

    `backward` uses the activations cached by the last `forward` call with `remember` set.
    """

    def __init__(self, units: int):
        self.units, self.buffer = units, _BufferPool()
        # Swap the last two gates so that the three sigmoid gates are contiguous.
        self.swap = np.arange(4 * units).reshape(4, units)[[0, 1, 3, 2]].ravel()

    def load(self, w_input, w_recurrent, bias, recurrent_bias):
        self.matrix = np.dstack([w_recurrent, w_input, bias + recurrent_bias]).take(
            self.swap, axis=1
        )
        # sigmoid(z) = (1 + tanh(z / 2)) / 2, so one tanh call computes all four gates.
        self.prescaled = self.matrix * (
            1 if w_input.dtype == np.float32 else TANH_EXPONENT
        )
        self.prescaled[:, : 3 * self.units] *= 0.5

    def combine(self, *cells: "_Cell"):
        """Stack the weights of several cells. Samples are split evenly across their networks."""
        self.matrix = np.concatenate([cell.matrix for cell in cells])
        self.prescaled = np.concatenate([cell.prescaled for cell in cells])

    def forward(self, inputs, remember, mask=None):
        """Concatenate `inputs` on the feature axis, apply `mask` and return each step's output."""
        h, dtype, (steps, _, samples) = self.units, self.matrix.dtype, inputs[0].shape
        num_networks, _, width = self.matrix.shape
        self.stacked = stacked = self.buffer(
            "stacked", dtype, steps + 1, width, samples
        )
        stacked[0, :h], stacked[:, -1] = 0, 1
        self.inputs = np.concatenate(inputs, axis=1, out=stacked[:-1, h:-1])
        if mask is not None:
            self.inputs *= mask
        self.gates = self.buffer(
            "gates", dtype, steps if remember else 1, 4, h, samples
        )
        self.memory = self.buffer("memory", dtype, len(self.gates), h, samples)
        self.squashed = self.buffer("squashed", dtype, *self.memory.shape)
        preactivations = self.buffer("sums", dtype, 4, h, samples)
        step_inputs = _split_by_network(stacked, num_networks)
        matmul_out = _split_by_network(
            preactivations.reshape(4 * h, samples), num_networks
        )
        step_buffers = cycle(
            zip(self.gates, *self.gates.swapaxes(0, 1), self.memory, self.squashed)
        )
        prev_state, scratch = 0, preactivations[0]
        # Overflow in exp2 means a saturated gate, and the division yields its exact limit.
        with np.errstate(over="ignore"):
            for step_input, output, buffers in zip(
                step_inputs, stacked[1:, :h], step_buffers
            ):
                gates, i, f, o, g, cell_state, cell_tanh = buffers
                np.matmul(self.prescaled, step_input, out=matmul_out)
                _gates(preactivations, gates)
                prev_state = np.multiply(f, prev_state, out=cell_state)
                cell_state += np.multiply(i, g, out=scratch)
                np.multiply(o, _tanh(cell_state, cell_tanh), out=output)
        return stacked[1:, :h]

    def _slopes(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the derivatives of the gates and of tanh(cell state), in reverse step order.

        For an activation s, these are s - s**2 for sigmoid and 1 - s**2 for tanh. NumPy call
        overhead dominates for small batches, so each call processes several steps.
        """
        dtype = self.gates.dtype
        chunk_size = max(SLOPE_BYTES // self.gates[0].nbytes, 1)
        gate_derivs = self.buffer("sums", dtype, *self.gates[:chunk_size].shape)
        tanh_derivs = self.buffer("slopes", dtype, *self.squashed[:chunk_size].shape)
        for end in range(len(self.gates), 0, -chunk_size):
            gates = self.gates[:end][-chunk_size:]
            cell_tanh = self.squashed[:end][-chunk_size:]
            gate_derivs = np.square(gates, out=gate_derivs[:end])
            np.subtract(gates[:, :3], gate_derivs[:, :3], out=gate_derivs[:, :3])
            np.subtract(1, gate_derivs[:, 3], out=gate_derivs[:, 3])
            tanh_derivs = np.square(cell_tanh, out=tanh_derivs[:end])
            np.subtract(1, tanh_derivs, out=tanh_derivs)
            yield from zip(gate_derivs[::-1], tanh_derivs[::-1])

    def backward(self, d_outputs, *gradients, to_inputs):
        """Accumulate each direction's four `gradients`; return the input gradient if `to_inputs`.

        `d_outputs` may omit leading steps whose outputs were not used.
        """
        matrix, (steps, _, h, samples) = self.matrix, self.gates.shape
        num_networks = len(matrix)
        dtype = matrix.dtype
        unused_steps = steps - len(d_outputs)
        transposed = np.ascontiguousarray(matrix[..., : -1 if to_inputs else h].mT)
        d_matrix = np.zeros_like(matrix)
        d_step = self.buffer("step", dtype, *matrix.shape)
        d_i, d_f, d_o, d_g = d_gates = self.buffer("d_gates", dtype, 4, h, samples)
        d_gates_flat = _split_by_network(d_gates.reshape(4 * h, samples), num_networks)
        step_inputs, (i, f, o, g) = _split_by_network(
            self.stacked, num_networks
        ), self.gates.swapaxes(0, 1)
        # A processed step's inputs are no longer needed, so their gradient overwrites them.
        step_inputs, d_step_inputs = (
            step_inputs.mT,
            step_inputs[:, :, : transposed.shape[1]],
        )
        d_cell_state, d_hidden = np.zeros((2, h, samples), dtype)
        # For a single sample, matmul would take a slow path to the same outer product.
        outer_product = np.multiply if samples == num_networks else np.matmul
        for t, (gate_derivs, tanh_deriv) in zip(reversed(range(steps)), self._slopes()):
            if t >= unused_steps:
                d_hidden += d_outputs[t - unused_steps]
            tanh_deriv *= np.multiply(d_hidden, o[t], out=d_o)
            d_cell_state += tanh_deriv
            # Chain rule per gate: upstream gradient * gated value * activation derivative.
            np.multiply(d_cell_state, g[t], out=d_i)
            np.multiply(d_cell_state, self.memory[t - 1] if t else 0, out=d_f)
            np.multiply(d_hidden, self.squashed[t], out=d_o)
            np.multiply(d_cell_state, i[t], out=d_g)
            d_gates *= gate_derivs
            d_cell_state *= f[t]
            d_matrix += outer_product(d_gates_flat, step_inputs[t], out=d_step)
            np.matmul(transposed, d_gates_flat, out=d_step_inputs[t])
            d_hidden = self.stacked[t, :h]
        for gradient, d_weights in zip(
            gradients, np.split(d_matrix[:, self.swap], len(gradients))
        ):
            d_w_recurrent = d_weights[..., :h]
            d_w_input = d_weights[..., h:-1]
            d_bias = d_weights[..., -1:]
            for tensor, part in zip(
                gradient, (d_w_input, d_w_recurrent, d_bias, d_bias)
            ):
                tensor += part
        return self.inputs if to_inputs else None


class Network:
    """A bidirectional LSTM with a dense head. Computation uses the dtype of the loaded weights."""

    def __init__(self, hidden_size: int):
        self.hidden = hidden_size
        self.buffer = _BufferPool()
        self.cells = [_Cell(hidden_size) for _ in range(4)]
        self.pair = _Cell(hidden_size)

    def load(self, weights: np.ndarray) -> "Network":
        """Load `weights` for one or more stacked networks. Samples are split evenly across them."""
        layers = _unflatten_weights(weights, self.hidden)
        for cell, tensors in zip(self.cells, layers):
            cell.load(*tensors)
        self.weights, self.head = weights, layers[4:]
        return self

    def _mask(self, name, shape, rate, rng, axis):
        """Build an inverted dropout mask: zero with probability `rate`, else 1 / (1 - rate).

        `rng` may be a list with one generator per network, each filling its slice along `axis`.
        """
        mask = self.buffer(name, self.weights.dtype, *shape)
        generators = rng if isinstance(rng, list) else [rng]
        for generator, mask_slice in zip(
            generators, np.split(mask, len(generators), axis)
        ):
            keep_mask = _random_uint16(generator, mask_slice.shape) >= round(
                rate * 2**16
            )
            np.multiply(keep_mask, mask.dtype.type(1 / (1 - rate)), out=mask_slice)
        return mask

    def _is_paired(self, samples: int) -> bool:
        """Return whether both directions of layer 1 run as one cell.

        Pairing is skipped with one sample per network, so that sample stays a contiguous vector.
        """
        return len(self.cells[0].matrix) < samples <= PAIRED_UNITS // self.hidden

    def _lower_outputs(self, x, remember):
        """Return the layer 1 outputs for both directions, each in the step order of `x`."""
        fwd_cell, bwd_cell = self.cells[:2]
        if not (remember and self._is_paired(x.shape[-1])):
            return [
                fwd_cell.forward([x], remember),
                bwd_cell.forward([x[::-1]], remember)[::-1],
            ]
        self.pair.combine(fwd_cell, bwd_cell)
        fwd_out, bwd_out = np.dsplit(
            self.pair.forward([np.dstack([x, x[::-1]])], remember), 2
        )
        return [fwd_out, bwd_out[::-1]]

    def forward(self, x, dropout=0.0, rng=None, remember=False):
        """Return one prediction per sample of `x`, which has shape (step, feature, sample)."""
        upper_fwd, upper_bwd = self.cells[2:]
        ((w1, b1), (w2, b2), (w3, b3)), (steps, _, samples) = self.head, x.shape
        lower_outputs = self._lower_outputs(x, remember)
        shape = steps, 2 * self.hidden, samples
        self.lower_mask = (
            self._mask("lower", shape, dropout, rng, axis=-1) if dropout else None
        )
        # Only the last step feeds the head, and layer 2's backward cell processes that step first.
        fwd_out = upper_fwd.forward(lower_outputs, remember, self.lower_mask)[-1]
        bwd_out = upper_bwd.forward([upper_fwd.inputs[-1:]], remember)[0]
        lstm_out = _split_by_network(np.concatenate([fwd_out, bwd_out]), len(w1))
        dense1_out = np.maximum(w1 @ lstm_out + b1, 0)
        if dropout:
            dense1_out *= self._mask("wide", dense1_out.shape, dropout, rng, axis=0)
        dense2_out = np.maximum(w2 @ dense1_out + b2, 0)
        self.head_inputs = lstm_out, dense1_out, dense2_out
        return (w3 @ dense2_out + b3).ravel()

    def _squared(self, errors: np.ndarray) -> np.ndarray:
        return (
            np.square(errors, dtype=np.float64)
            .reshape(*self.weights.shape[:-1], -1)
            .sum(-1)
        )

    def error(self, x, labels, counted=True) -> np.ndarray:
        """Return each network's sum of squared errors over the samples selected by `counted`."""
        return self._squared((self.forward(x) - labels) * counted)

    def gradient(
        self, x, labels, dropout=0.0, rng=None, counted=True
    ) -> tuple[np.ndarray, ...]:
        """Return the loss (see `error`) and its gradient, shaped like the weights."""
        errors = (self.forward(x, dropout, rng, remember=True) - labels) * counted
        flat_gradient = np.zeros_like(self.weights)
        h = self.hidden
        layer_grads = _unflatten_weights(flat_gradient, h)
        _, dense1_out, dense2_out = self.head_inputs
        activation_derivs = (1, (dense1_out > 0) / (1 - dropout), dense2_out > 0)
        delta = 2 * errors.reshape(len(dense1_out), 1, -1)
        for n in (2, 1, 0):
            d_matrix, d_bias = layer_grads[4 + n]
            d_matrix += delta @ self.head_inputs[n].mT
            d_bias += delta.sum(axis=-1, keepdims=True)
            delta = self.head[n][0].mT @ delta
            delta *= activation_derivs[n]
        delta = np.hstack(delta)[None]

        backprop_fwd, backprop_bwd, backprop_upper_fwd, backprop_upper_bwd = (
            cell.backward for cell in self.cells
        )
        d_lower = backprop_upper_fwd(delta[:, :h], layer_grads[2], to_inputs=True)
        d_lower[-1:] += backprop_upper_bwd(delta[:, h:], layer_grads[3], to_inputs=True)
        if dropout:
            d_lower *= self.lower_mask
        d_fwd, d_bwd = d_lower[:, :h], d_lower[::-1, h:]
        if self._is_paired(x.shape[-1]):
            self.pair.backward(
                np.dstack([d_fwd, d_bwd]), *layer_grads[:2], to_inputs=False
            )
        else:
            backprop_fwd(d_fwd, layer_grads[0], to_inputs=False)
            backprop_bwd(d_bwd, layer_grads[1], to_inputs=False)
        return self._squared(errors), flat_gradient


def build_input_windows(
    series: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Build input windows of `length` rows from `series`, one ending at each index in `ends`."""
    return series.take(ends + np.arange(1 - length, 1)[:, None], axis=0).mT.copy()


def init_adam_state(weights: np.ndarray) -> np.ndarray:
    """Stack the weights and Adam's two zero-initialised moment estimates as three rows."""
    return np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])


def adam_step(
    state: np.ndarray, gradient: np.ndarray, step: int, learning_rate: float
) -> None:
    """Apply one Adam update to `state` in place. `step` is 1-based."""
    weights, first_moment, second_moment = state
    first_moment += (1 - ADAM_BETAS[0]) * (gradient - first_moment)
    second_moment += (1 - ADAM_BETAS[1]) * (gradient * gradient - second_moment)
    denominator = np.sqrt(second_moment / (1 - ADAM_BETAS[1] ** step)) + ADAM_EPSILON
    weights -= learning_rate / (1 - ADAM_BETAS[0] ** step) * first_moment / denominator
