"""Small networks with hand-written gradients, trained by ``loom.operators.training``.

All weights of a network lie in one flat array. A network turns a batch of rows into class
scores and back-propagates the error of these scores; loss, accuracy and their weighting are
the same for all.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

Weights = dict[str, np.ndarray]


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=-1, keepdims=True, initial=-np.inf))
    return powers / powers.sum(axis=-1, keepdims=True)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def lists(column: pa.Array) -> list[np.ndarray]:
    """The lists of a column as arrays."""
    return [v.values.to_numpy(zero_copy_only=False) for v in column]


def sums_by_id(ids: np.ndarray, values: np.ndarray, cells: int) -> np.ndarray:
    """The sum of the rows of ``values`` for each of the ids from 0 to ``cells``."""
    width = values.shape[1]
    at = (ids[:, None] * width + np.arange(width)).ravel()
    return np.bincount(at, values.ravel(), cells * width).reshape(cells, width)


class Network:
    """Base of all networks. ``shapes`` names the weights.

    Rows have a ``label``, one class or a list with a class per item, and may have a ``weight``.
    """

    output = {"probabilities": "array<double>"}

    def __init__(self, shapes: dict[str, tuple[int, ...]]):
        self.shapes = shapes
        self.size = sum(int(np.prod(s)) for s in shapes.values())

    def start(self, seed: int) -> np.ndarray:
        """Random weights scaled by the number of inputs; vectors start at zero."""
        draw = np.random.default_rng(seed)
        return np.concatenate([draw.normal(size=s).ravel() / np.sqrt(s[0] if n[0] != "_" else 10) if len(s) > 1 else np.zeros(s)
                               for n, s in self.shapes.items()])

    def named(self, flat: np.ndarray) -> Weights:
        """Views of the flat array, by name."""
        ends = np.cumsum([int(np.prod(s)) for s in self.shapes.values()])
        return {n: part.reshape(s) for (n, s), part in zip(self.shapes.items(), np.split(flat, ends[:-1]))}

    def forward(self, w: Weights, batch: pa.RecordBatch) -> tuple[np.ndarray, object]:
        """Class scores, and what ``backward`` needs to know."""
        raise NotImplementedError

    def backward(self, w: Weights, known: object, error: np.ndarray) -> Weights:
        """Gradient of the weights from that of the class scores."""
        raise NotImplementedError

    def totals(self, flat: np.ndarray, batch: pa.RecordBatch, learn: bool) -> np.ndarray:
        """Sums over a batch: rows, weights, weighted loss, correct ones, and the gradient."""
        w = self.named(flat)
        scores, known = self.forward(w, batch)
        column = batch.column("label")
        labels = (column.flatten() if pa.types.is_list(column.type) else column).to_numpy(zero_copy_only=False)
        weights = batch.column("weight").to_numpy() if "weight" in batch.schema.names else np.ones(len(labels))
        shares, rows = softmax(scores), np.arange(len(labels))
        loss = -(weights * np.log(np.maximum(shares[rows, labels], 1e-300))).sum()
        sums = np.array([len(labels), weights.sum(), loss, (scores.argmax(axis=1) == labels).sum()])
        if not learn:
            return sums
        shares[rows, labels] -= 1
        gradient = self.backward(w, known, shares * weights[:, None])
        return np.concatenate([sums, *[gradient[n].ravel() for n in self.shapes]])

    def found(self, flat: np.ndarray, batch: pa.RecordBatch) -> list[pa.Array]:
        """The columns ``output`` for a batch: by default the probability of each class."""
        shares = softmax(self.forward(self.named(flat), batch)[0])
        return [pa.ListArray.from_arrays(np.arange(len(shares) + 1, dtype=np.int32) * shares.shape[1], shares.ravel())]


class DenseNetwork(Network):
    """Classes from the array column ``x``, through hidden layers of the given widths.

    With ``levels``, ``x`` holds bytes, and -128 to 127 stand for these 256 numbers in turn, so that
    pictures stay small where rows are stored and dealt.
    """

    def __init__(self, inputs: int, hidden: tuple[int, ...], classes: int, levels: np.ndarray | None = None):
        self.levels = levels
        widths = [inputs, *hidden, classes]
        self.depth = len(widths) - 1
        super().__init__({k: v for i in range(self.depth) for k, v in ((f"w{i}", (widths[i], widths[i + 1])), (f"b{i}", (widths[i + 1],)))})

    def forward(self, w: Weights, batch: pa.RecordBatch) -> tuple[np.ndarray, object]:
        x = np.stack(lists(batch.column("x")))
        layers = [x.astype(np.float64) if self.levels is None else self.levels[x.astype(np.int16) + 128]]
        for i in range(self.depth):
            made = layers[-1] @ w[f"w{i}"] + w[f"b{i}"]
            layers.append(np.maximum(made, 0) if i < self.depth - 1 else made)
        return layers[-1], layers

    def backward(self, w: Weights, known: object, error: np.ndarray) -> Weights:
        found = {}
        for i in reversed(range(self.depth)):
            found |= {f"w{i}": known[i].T @ error, f"b{i}": error.sum(axis=0)}
            error = (error @ w[f"w{i}"].T) * (known[i] > 0)
        return found


class RecurrentNetwork(Network):
    """Classes from the id lists ``ids``, read item by item in both directions.

    With ``gated`` the cells have long short-term memory, else they are plain. A row is judged by
    the mean of its states, so that long rows teach all their items. Rows are sorted by length and
    each step works on those that still have items, so nothing is padded. A row without items
    is judged by the bias alone.
    """

    def __init__(self, words: int, size: int, hidden: int, classes: int, gated: bool):
        self.hidden, self.gated = hidden, gated
        width = hidden * (4 if gated else 1)
        sides = {k: v for s in "fb" for k, v in ((f"in_{s}", (size, width)), (f"again_{s}", (hidden, width)), (f"bias_{s}", (width,)))}
        super().__init__({"_words": (words, size), **sides, "out": (2 * hidden, classes), "bias": (classes,)})

    def read(self, made: np.ndarray, again: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The sum of each row's states in both directions, and what ``unread`` needs. ``made`` holds
        the inputs step by step and is overwritten, ``active`` says how many rows each step has."""
        size, gated = self.hidden, self.gated
        states, memories, shown = (np.empty((2, made.shape[1], size)) for _ in range(3)) if gated else (made, None, None)
        state, memory, total = np.zeros((3, 2, active[0] if len(active) else 0, size))
        if gated:  # a gate is (1 + tanh(x / 2)) / 2
            made[..., :3 * size] *= 0.5
            again = np.concatenate([again[..., :3 * size] * 0.5, again[..., 3 * size:]], axis=2)
        at = 0
        for rows in active:
            now = made[:, at:at + rows]
            now += state[:, :rows] @ again
            np.tanh(now, out=now)
            if gated:
                gates = now[..., :3 * size]
                gates += 1
                gates *= 0.5
                memory = np.multiply(gates[..., :size], memory[:, :rows], out=memories[:, at:at + rows])
                memory += gates[..., size:2 * size] * now[..., 3 * size:]
                seen = np.tanh(memory, out=shown[:, at:at + rows])
                state = np.multiply(gates[..., 2 * size:], seen, out=states[:, at:at + rows])
            else:
                state = now
            total[:, :rows] += state
            at += rows
        return total, (active, made, states, memories, shown)

    def unread(self, known: tuple, again: np.ndarray, error: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of ``inputs`` and ``again`` from that of the sums of states."""
        active, made, states, memories, shown = known
        size, of_sum, error, back = self.hidden, error, np.zeros_like(error), again.transpose(0, 2, 1)
        ends = np.cumsum(active)
        # Where each item's row had its item before; the first step has none.
        before = np.arange(active[0] if len(active) else 0, made.shape[1]) - np.repeat(active[:-1], active[1:])

        def earlier(values: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros((2, made.shape[1] - len(before), size)), values[:, before]], axis=1)

        if self.gated:
            keep, take, show, fresh = (made[..., i * size:(i + 1) * size] for i in range(4))
            slopes = np.stack([earlier(memories) * keep * (1 - keep), fresh * take * (1 - take), shown * show * (1 - show), take * (1 - fresh**2)], axis=2)
            of_memory, memory = show * (1 - shown**2), np.zeros_like(error)
        else:
            slopes = 1 - states**2
        for rows, end in zip(active[::-1], ends[::-1]):
            step = slopes[:, end - rows:end]
            own = error[:, :rows] + of_sum[:, :rows]
            if self.gated:
                held = memory[:, :rows]
                held += own * of_memory[:, end - rows:end]
                step[:, :, :2] *= held[:, :, None]
                step[:, :, 2] *= own
                step[:, :, 3] *= held
                held *= keep[:, end - rows:end]
            else:
                step *= own
            np.matmul(step.reshape(2, rows, -1), back, out=error[:, :rows])
        found = slopes.reshape(2, -1, again.shape[2]) if made.size else made
        return found, earlier(states).transpose(0, 2, 1) @ found

    def forward(self, w: Weights, batch: pa.RecordBatch) -> tuple[np.ndarray, object]:
        ids = lists(batch.column("ids"))
        lengths = np.array([len(i) for i in ids])
        order = np.argsort(-lengths, kind="stable")
        order = order[lengths[order] > 0]
        there = np.arange(lengths.max(initial=0))[:, None] < lengths[order]
        items = np.zeros((2, there.sum()), np.int64)
        for side in range(2):
            table = np.zeros(there.shape[::-1], np.int64)
            table[there.T] = np.concatenate([ids[i][::-1] if side else ids[i] for i in order]) if len(order) else 0
            items[side] = table.T[there]
        inputs = np.stack([(w["_words"] @ w[f"in_{s}"] + w[f"bias_{s}"])[i] for s, i in zip("fb", items)])
        total, states = self.read(inputs, np.stack([w["again_f"], w["again_b"]]), there.sum(axis=1))
        ends = np.zeros((len(ids), 2 * self.hidden))
        ends[order] = np.concatenate(list(total / lengths[order, None]), axis=1)
        return ends @ w["out"] + w["bias"], (ends, items, states, order, np.maximum(lengths, 1)[:, None])

    def backward(self, w: Weights, known: object, error: np.ndarray) -> Weights:
        ends, items, states, order, lengths = known
        found = {"out": ends.T @ error, "bias": error.sum(axis=0), "_words": np.zeros_like(w["_words"])}
        back = (error @ w["out"].T / lengths)[order]
        made, again = self.unread(states, np.stack([w["again_f"], w["again_b"]]), np.stack([back[:, :self.hidden], back[:, self.hidden:]]))
        for side, name in enumerate("fb"):
            by_word = sums_by_id(items[side], made[side], len(w["_words"]))
            found |= {f"again_{name}": again[side], f"bias_{name}": made[side].sum(axis=0), f"in_{name}": w["_words"].T @ by_word}
            found["_words"] += by_word @ w[f"in_{name}"].T
        return found


class AttentionNetwork(Network):
    """A class for every item of the lists ``words`` and ``endings``, two ids per item.

    Items are the sum of both embeddings and a fixed code of their position. Each gathers from
    all items of its own row by attention with several heads, adds that to itself and is
    classified. Only the attention is computed row by row, so nothing is padded.
    """

    output = {"classes": "array<int>", "attention": "array<array<double>>"}

    def __init__(self, words: int, endings: int, size: int, heads: int, classes: int):
        self.width, self.heads = size, heads
        square = {n: (size, size) for n in ("ask", "key", "value", "join")}
        super().__init__({"_words": (words, size), "_endings": (endings, size), **square, "out": (size, classes), "bias": (classes,)})

    def positions(self, n: int) -> np.ndarray:
        angles = np.arange(n)[:, None] / 1000 ** (np.arange(self.width // 2) / (self.width // 2))
        return 0.1 * np.concatenate([np.sin(angles), np.cos(angles)], axis=1)

    def split(self, items: np.ndarray) -> np.ndarray:
        """``(head, item, component)``"""
        return items.reshape(len(items), self.heads, self.width // self.heads).transpose(1, 0, 2)

    def joined(self, items: np.ndarray) -> np.ndarray:
        return items.transpose(1, 0, 2).reshape(items.shape[1], self.width)

    def forward(self, w: Weights, batch: pa.RecordBatch) -> tuple[np.ndarray, object]:
        words, endings = lists(batch.column("words")), lists(batch.column("endings"))
        ends = np.cumsum([0, *map(len, words)])
        words, endings, places = np.concatenate(words), np.concatenate(endings), self.positions(max(map(len, words)))
        x = w["_words"][words] + w["_endings"][endings] + places[np.arange(ends[-1]) - np.repeat(ends[:-1], np.diff(ends))]
        ask, key, value = (self.split(x @ w[n]) for n in ("ask", "key", "value"))
        rows = [slice(a, b) for a, b in zip(ends, ends[1:])]
        shares = [softmax(ask[:, r] @ key[:, r].transpose(0, 2, 1) / np.sqrt(self.width / self.heads)) for r in rows]
        gathered = self.joined(np.concatenate([s @ value[:, r] for s, r in zip(shares, rows)], axis=1))
        y = x + gathered @ w["join"]
        return y @ w["out"] + w["bias"], (words, endings, x, ask, key, value, rows, shares, gathered, y)

    def backward(self, w: Weights, known: object, error: np.ndarray) -> Weights:
        words, endings, x, ask, key, value, rows, all_shares, gathered, y = known
        back = error @ w["out"].T
        found = {"bias": error.sum(axis=0), "out": y.T @ error, "join": gathered.T @ back}
        inner = self.split(back @ w["join"].T)
        parts = {n: np.empty(ask.shape) for n in ("ask", "key", "value")}
        for r, shares in zip(rows, all_shares):
            of_shares = inner[:, r] @ value[:, r].transpose(0, 2, 1)
            of_scores = shares * (of_shares - (of_shares * shares).sum(axis=2, keepdims=True)) / np.sqrt(self.width / self.heads)
            parts["ask"][:, r] = of_scores @ key[:, r]
            parts["key"][:, r] = of_scores.transpose(0, 2, 1) @ ask[:, r]
            parts["value"][:, r] = shares.transpose(0, 2, 1) @ inner[:, r]
        for name, part in parts.items():
            part = self.joined(part)
            found[name] = x.T @ part
            back = back + part @ w[name].T
        return found | {"_words": sums_by_id(words, back, len(w["_words"])), "_endings": sums_by_id(endings, back, len(w["_endings"]))}

    def found(self, flat: np.ndarray, batch: pa.RecordBatch) -> list[pa.Array]:
        scores, (*_, rows, shares, _, _) = self.forward(self.named(flat), batch)
        tags = scores.argmax(axis=1)
        classes, attention = [tags[r] for r in rows], [s.mean(axis=0).tolist() for s in shares]
        return [pa.array([c.tolist() for c in classes], pa.list_(pa.int32())), pa.array(attention, pa.list_(pa.list_(pa.float64())))]
