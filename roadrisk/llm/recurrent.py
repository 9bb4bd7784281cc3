"""Scoring whole documents with a gated recurrent language model.

The model reads words. Its output softmax is factored: first a class, then the
word within it. It is trained in numpy by truncated backpropagation: each partition
trains a copy on all its documents, and the copies are averaged. It scores
documents of any length in windows that hand their state on. Words outside its vocabulary share one symbol
and are told apart by corpus counts; all words that the training texts lack are
one event, so the probabilities of all words sum to one."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrisk.llm.storage import stored

#: Classes, words per class and size of the state.
CLASSES, MEMBERS, STATE = 32, 32, 16
UNKNOWN, END = 0, 1
#: Words that every worker holds the counts of; the others are counted by a join.
FREQUENT = 50_000
#: Rounds, streams and steps of training.
ROUNDS, STREAMS, STEPS, RATE = 1, 128, 16, 0.05
_WINDOW_TOKENS = 200_000
#: Slices of the parameters that are averaged apart from each other.
_SLICES = 16
_END_WORD = b"\n"  # no word holds white space


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, and the end."""
    return [*(text or "").encode("utf-8", "surrogatepass").lower().split(), _END_WORD]


def count_words(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` over all rows; each text has an end token."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for text in batch.column(0):
                counts.update(text_words(text.as_py()))
            yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], names=["word", "n"])

    return docs.select(F.col(text_col)).mapInArrow(count, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


def _log_chance(x: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the softmax of each row at its chosen column."""
    x = x - x.max(axis=1, keepdims=True)
    return x[np.arange(len(x)), chosen] - np.log(np.exp(x).sum(axis=1))


class GatedModel:
    """A gated recurrent unit with a class-factored softmax; word w is member
    w % MEMBERS of class w // MEMBERS."""

    def __init__(self, weights: dict[str, np.ndarray] | None = None):
        random = np.random.default_rng(0)
        sizes = {
            "inputs": (CLASSES * MEMBERS, 3 * STATE), "state": (STATE, 3 * STATE),
            "classes": (STATE, CLASSES), "class_bias": (CLASSES,), "members": (CLASSES, STATE, MEMBERS), "member_bias": (CLASSES, MEMBERS),
        }
        self.w = weights or {k: random.normal(0, 0 if "bias" in k else 0.1, s).astype(np.float32) for k, s in sizes.items()}
        self.squares = {k: np.full_like(v, 0.01) for k, v in self.w.items()}

    def start_from(self, counts: np.ndarray) -> None:
        """Sets the biases so that the untrained network gives words their corpus frequency."""
        n = counts.reshape(CLASSES, MEMBERS) + 0.1
        self.w["class_bias"] = np.log(n.sum(1) / n.sum()).astype(np.float32)
        self.w["member_bias"] = np.log(n / n.sum(1, keepdims=True)).astype(np.float32)

    def step(self, words: np.ndarray, h: np.ndarray) -> tuple:
        """The next state, and what its gradient needs."""
        x, s = self.w["inputs"][words], h @ self.w["state"]
        gates = _sigmoid(x[:, : 2 * STATE] + s[:, : 2 * STATE])
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        new = np.tanh(x[:, 2 * STATE :] + reset * s[:, 2 * STATE :])
        return new + keep * (h - new), (words, h, keep, reset, new, s[:, 2 * STATE :])

    def log_chances(self, h: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Natural logarithm of the probability of each word after each state."""
        classes = words // MEMBERS
        out = _log_chance(h @ self.w["classes"] + self.w["class_bias"], classes)
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(CLASSES + 1))
        for k in range(CLASSES):
            rows = order[bounds[k] : bounds[k + 1]]
            if len(rows):
                out[rows] += _log_chance(h[rows] @ self.w["members"][k] + self.w["member_bias"][k], words[rows] % MEMBERS)
        return out

    def score(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Log-probability of each document; ``words`` holds them one after the
        other. All advance together, and their states pass from window to window."""
        order = np.argsort(-lengths, kind="stable")
        starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
        total = np.zeros(len(lengths))
        h = np.zeros((len(lengths), STATE), dtype=np.float32)
        before = np.full(len(lengths), END)
        active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), side="left")
        states, targets, rows, held = [], [], [], 0
        for t, n in enumerate(active):
            h, _ = self.step(before[:n], h[:n])
            before = words[starts[:n] + t]
            states.append(h)
            targets.append(before)
            rows.append(order[:n])
            held += n
            if t == len(active) - 1 or held > _WINDOW_TOKENS or len(rows) == 1024:
                chances = self.log_chances(np.concatenate(states), np.concatenate(targets))
                total += np.bincount(np.concatenate(rows), chances, len(total))
                states, targets, rows, held = [], [], [], 0
        return total

    def train(self, words: np.ndarray) -> None:
        """One pass of truncated backpropagation over a run of words, cut into
        parallel streams; the state is carried on, the gradient is not. The last
        stream is filled up with words from the beginning."""
        streams = min(STREAMS, max(1, len(words) // (STEPS + 1)))
        shape = streams, -(-len(words) // streams)
        inputs, targets = np.resize(np.append(END, words[:-1]), shape), np.resize(words, shape)
        h = np.zeros((streams, STATE), dtype=np.float32)
        for a in range(0, shape[1], STEPS):
            memory, states = [], []
            for word in inputs[:, a : a + STEPS].T:
                h, kept = self.step(word, h)
                memory.append(kept)
                states.append(h)
            for k, g in self._gradients(memory, np.stack(states, 1), targets[:, a : a + STEPS]).items():
                g = np.clip(g / streams, -1, 1)
                self.squares[k] += g * g
                self.w[k] = (self.w[k] - RATE * g / np.sqrt(self.squares[k])).astype(np.float32)

    def _gradients(self, memory: list[tuple], states: np.ndarray, targets: np.ndarray) -> dict[str, np.ndarray]:
        w, g = self.w, {k: np.zeros_like(v) for k, v in self.w.items()}
        flat, words = states.reshape(-1, STATE), targets.reshape(-1)
        classes, own = words // MEMBERS, np.arange(len(words))
        d_class = np.exp(_log_softmax(flat @ w["classes"] + w["class_bias"]))
        d_class[own, classes] -= 1
        g["classes"], g["class_bias"] = flat.T @ d_class, d_class.sum(0)
        d_states = d_class @ w["classes"].T
        # Sorted by class, the words of a class are one product of matrices.
        order = np.argsort(classes, kind="stable")
        found, starts = np.unique(classes[order], return_index=True)
        spans = [(k, slice(a, b)) for k, a, b in zip(found, starts, [*starts[1:], len(order)], strict=True)]
        by_class = flat[order]
        d_member = w["member_bias"][classes[order]]
        for k, rows in spans:
            d_member[rows] += by_class[rows] @ w["members"][k]
        d_member = np.exp(_log_softmax(d_member))
        d_member[own, words[order] % MEMBERS] -= 1
        g["member_bias"][found] = np.add.reduceat(d_member, starts)
        through_members = np.empty_like(by_class)
        for k, rows in spans:
            g["members"][k] = by_class[rows].T @ d_member[rows]
            through_members[rows] = d_member[rows] @ w["members"][k].T
        d_states[order] += through_members
        d_states = d_states.reshape(states.shape)
        d_inputs = []
        dh = np.zeros_like(states[:, 0])
        for t in reversed(range(len(memory))):
            words, before, keep, reset, new, s = memory[t]
            dh = dh + d_states[:, t]
            d_new = dh * (1 - keep) * (1 - new * new)
            d_gates = np.concatenate([dh * (before - new) * keep * (1 - keep), d_new * s * reset * (1 - reset)], axis=1)
            through = np.concatenate([d_gates, d_new * reset], axis=1)
            d_inputs.append(np.concatenate([d_gates, d_new], axis=1))
            g["state"] += before.T @ through
            dh = dh * keep + through @ w["state"].T
        read = np.concatenate([m[0] for m in reversed(memory)])
        order = np.argsort(read, kind="stable")
        found, starts = np.unique(read[order], return_index=True)
        g["inputs"][found] = np.add.reduceat(np.concatenate(d_inputs)[order], starts)
        return g


class Vocabulary:
    """Frequent words with their counts. The first ones are the network's own
    words; ``given_unknown`` turns the frequency of any other word (log10) into
    its probability once the network has said that it doesn't know the word."""

    def __init__(self, counts: list[tuple[bytes, int]], tokens: int, distinct: int):
        listed = [w for w in counts if w[0] != _END_WORD]
        ends = sum(n for w, n in counts if w == _END_WORD)
        self.number = {_END_WORD: END} | {w: i + 2 for i, (w, _) in enumerate(listed)}
        n = np.array([0, ends, *(n for _, n in listed)], dtype=float)
        self.all = np.log10(tokens + 0.5 * (distinct + 1))
        self.base = np.log10(n + 0.5) - self.all
        own = n[: CLASSES * MEMBERS]
        others = tokens - own.sum()
        self.given_unknown = self.all - np.log10(others + 0.5 * (distinct - np.count_nonzero(own) + 1))
        self.own_counts = np.pad(own, (0, CLASSES * MEMBERS - len(own)))
        self.own_counts[UNKNOWN] = others

    def read(self, text: str | None) -> tuple[np.ndarray, list[bytes]]:
        """Numbers of the words, 0 if not listed, and the words that are not."""
        words = text_words(text)
        numbers = np.fromiter((self.number.get(w, UNKNOWN) for w in words), dtype=np.int64, count=len(words))
        return numbers, [words[i] for i in np.flatnonzero(numbers == UNKNOWN)]


def _network_words(numbers: np.ndarray) -> np.ndarray:
    return np.where(numbers < CLASSES * MEMBERS, numbers, UNKNOWN)


def _runs(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[np.ndarray]:
    """The network's words of all texts, a bounded number of texts at a time."""
    held, size = [], 0
    for batch in batches:
        for text in batch.column(0):
            held.append(_network_words(vocabulary.read(text.as_py())[0]).astype(np.int32))
            size += len(held[-1])
            if size >= _WINDOW_TOKENS:
                yield np.concatenate(held)
                held, size = [], 0
    if held:
        yield np.concatenate(held)


def _sum_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, tuple] = {}
    for batch in batches:
        for at, n, w in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            seen, total = sums.get(at, (0, 0))
            sums[at] = seen + n, total + np.frombuffer(w)
    if sums:
        yield pa.RecordBatch.from_pydict({"slice": pa.array(sums, pa.int32()), "n": [n for n, _ in sums.values()], "w": [w.tobytes() for _, w in sums.values()]})


def fit(training: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> GatedModel:
    """Trains the network on all texts. In each round every partition trains its
    own copy, and a copy weighs as much as the words it has read. Without any
    text the network stays as it began."""
    model = GatedModel()
    model.start_from(vocabulary.own_counts)
    schema = "slice int, n bigint, w binary"
    for _ in range(ROUNDS):

        def train(batches: Iterator[pa.RecordBatch], weights: dict = model.w) -> Iterator[pa.RecordBatch]:
            own, n = GatedModel({k: v.copy() for k, v in weights.items()}), 0
            for words in _runs(batches, vocabulary):
                own.train(words)
                n += len(words)
            if n:
                slices = np.array_split(n * np.concatenate([v.ravel() for v in own.w.values()]).astype(float), _SLICES)
                yield pa.RecordBatch.from_pydict({"slice": pa.array(range(_SLICES), pa.int32()), "n": [n] * _SLICES, "w": [w.tobytes() for w in slices]})

        copies = training.select(text_col).mapInArrow(train, schema)
        means = {r["slice"]: np.frombuffer(r["w"]) / r["n"] for r in copies.repartition(_SLICES, "slice").mapInArrow(_sum_slices, schema).collect()}
        if means:
            flat = np.concatenate([means[k] for k in range(_SLICES)]).astype(np.float32)
            parts = np.split(flat, np.cumsum([v.size for v in model.w.values()])[:-1])
            model = GatedModel({k: part.reshape(v.shape) for (k, v), part in zip(model.w.items(), parts, strict=True)})
    return model


def score_documents(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``doc``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 under smoothed corpus counts) and
    ``score`` (log10 probability of the text under the network). Both count a
    word that no training text has as one event, whichever word it is.

    Counts cover every row where ``training`` holds. A null text is empty and
    has the end token only."""
    learned = docs.where(training)
    counts = stored(count_words(learned, text_col), "counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("distinct")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    vocabulary = Vocabulary([(bytes(r["word"]), r["n"]) for r in frequent], total["tokens"], total["distinct"])
    model = fit(learned, vocabulary, text_col)
    kind = docs.schema[id_col].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            read = [vocabulary.read(text.as_py()) for text in batch.column(1)]
            if not read:
                continue
            lengths = np.array([len(numbers) for numbers, _ in read])
            words = np.concatenate([numbers for numbers, _ in read])
            own = _network_words(words)
            starts = np.cumsum(lengths) - lengths
            listed = np.where(words == UNKNOWN, 0, vocabulary.base[words])
            base = np.add.reduceat(listed, starts)
            scores = model.score(own, lengths) / np.log(10) + np.add.reduceat(np.where(own == UNKNOWN, listed + vocabulary.given_unknown, 0), starts)
            known = np.add.reduceat((words != UNKNOWN).astype(np.int64), starts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(range(row, row + len(read))), pa.array(lengths), pa.array(known), pa.array(base), pa.array(scores), pa.array([r for _, r in read], pa.list_(pa.binary()))],
                names=["doc", "row", "n_tokens", "n_listed", "listed_score", "score", "rare"],
            )
            row += len(read)

    schema = f"doc {kind}, row bigint, n_tokens bigint, n_listed bigint, listed_score double, score double, rare array<binary>"
    scored = stored(docs.select(id_col, text_col).mapInArrow(score, schema), "scores")
    n = F.coalesce("n", F.lit(0))
    rare = (
        scored.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row")
        .agg(F.sum(F.log10(n + 0.5) - float(vocabulary.all)).alias("rare_score"), F.count_if(n > 0).alias("n_rare"))
    )
    rare_score = F.coalesce("rare_score", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc", "n_tokens", (F.col("n_listed") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total["tokens"]).cast("long").alias("train_tokens"),
        (F.col("listed_score") + rare_score).alias("base_score"), (F.col("score") + rare_score).alias("score"),
    )
