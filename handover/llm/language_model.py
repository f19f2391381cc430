"""Scoring whole documents with a gated recurrent language model.

Texts are lower-cased (A-Z) and end with one end token. Three steps cover the corpus:

1. `token_counts` counts every token of the training documents.
2. `train` fits a gated recurrent unit by truncated backpropagation. Each task trains on
   its own documents from common weights, and the weights are averaged by tokens.
3. `score` reads every document to its end, the state carried from window to window.

The network knows every word that occurs `LEAST` times, so its vocabulary grows with the
corpus, up to `MOST_WORDS`, since every task sends its weights. The output is factored into
classes: these words, in order of frequency, form classes that get larger as words get rarer.
All other words fall into `TAILS` classes by their last letters. Classes that follow each
other form groups. The network picks the group, the class in it and then the word; in the
classes of other words, a word's share comes from the counts, with room for words never seen.
The probabilities of all words add up to one, so a score can be held against that of a unigram
model.

The `KNOWN` most frequent words travel to the tasks with their counts; the counts of the
rarer ones are joined. So what is broadcast has a bound.

Texts may be of any length: they are read window by window, and memory depends on the bytes
read at once and the longest text, not on the two multiplied.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from handover.llm.arrow import slices
from handover.sources.storage import cut_lineage

END = b""
LEAST, MOST_WORDS, TAILS = 8, 1 << 16, 32
UNITS = 16
KNOWN = 1 << 19
SMOOTHING = 0.1
WINDOW = 16
STRETCH = 512  # tokens trained on in a row, which keeps the streams of a group alike in length
STREAMS = 1024
BLOCK = 1 << 15  # numbers in a block of a softmax
ROWS = 1 << 12  # of a table, changed at once
SCORED_AT_ONCE = 1 << 15  # tokens of a window when scoring
PIECE_BYTES = 32 << 20
MERGED_AT_ONCE = 16
LEARNED_BY_A_TASK = 1 << 21  # tokens, at least; its weights are then smaller than its texts


def held_out(doc_id: str = "doc_id") -> Column:
    """A tenth of the documents, by a checksum of their ID, never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 10 == 0


def tail_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % TAILS


def tokens(column: pa.Array) -> pa.ListArray:
    """Words of each text, lower-cased (A-Z), and the end token, the empty word."""
    trimmed = pc.ascii_ltrim_whitespace(pc.ascii_lower(pc.fill_null(column, "")))
    # White space at the end of a text leaves one empty word there, as an empty text does.
    ended = pc.if_else(pc.equal(trimmed, ""), "", pc.binary_join_element_wise(trimmed, "", " "))
    return pc.ascii_split_whitespace(ended)


def token_counts(docs: DataFrame) -> DataFrame:
    """word, tail (its class if it is rare) and count over all texts; the end token is the
    empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in slices(batches, PIECE_BYTES):
            words, n = pc.value_counts(tokens(piece.column(0)).flatten()).flatten()
            words = words.cast(pa.binary())
            yield pa.RecordBatch.from_arrays([words, pa.array(map(tail_class, words.to_pylist()), pa.int32()), n], ["word", "tail", "n"])

    partial = docs.select("text").mapInArrow(count, "word binary, tail int, n long")
    return partial.groupBy("word", "tail").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The known words in order of frequency and the totals of the training tokens."""

    words: pa.Array
    counts: np.ndarray
    head: int  # how many of them the network knows
    total: int
    distinct: int
    tail_total: np.ndarray
    tail_distinct: np.ndarray
    symbol: np.ndarray | None = None

    def prepare(self) -> None:
        """Look-up tables by rank: output symbol, part of the tail class, unigram score."""
        tails = np.array([tail_class(w) for w in self.words.to_pylist()], np.int64)
        at = np.arange(len(self.counts))
        self.symbol = np.where(at < self.head, at, self.head + tails).astype(np.int32)
        logs = np.log10(self.counts + SMOOTHING)
        self.in_tail = np.where(at < self.head, 0.0, logs - self.tail_norm()[tails])
        self.unigram = logs - self.norm()

    def norm(self) -> float:
        return float(np.log10(self.total + SMOOTHING * (self.distinct + 1)))

    def tail_norm(self) -> np.ndarray:
        return np.log10(self.tail_total + SMOOTHING * (self.tail_distinct + 1))


def vocabulary(counts: DataFrame) -> Vocabulary:
    """From `token_counts`. The end token ranks first, then words by count and bytes."""
    order = [(F.col("word") == F.lit(END)).desc(), F.col("n").desc(), F.col("word")]
    top = counts.orderBy(*order).limit(KNOWN).select("word", "n").toArrow()
    by_tail = {r.tail: (r.n, r.v) for r in counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect()}
    total = np.array([by_tail.get(k, (0, 0)) for k in range(TAILS)], float)
    words, n = top["word"].to_pylist(), top["n"].to_numpy().astype(float)
    if words[:1] != [END]:
        words, n = [END, *words], np.append(0.0, n)
    whole, distinct = int(total[:, 0].sum()), int(total[:, 1].sum())
    head = min(MOST_WORDS, 1 + int((n[1:] >= LEAST).sum()))
    for word, count in zip(words[:head], n):
        total[tail_class(word)] -= count, min(count, 1)
    return Vocabulary(pa.array(words, pa.binary()), n, head, whole, distinct, total[:, 0], total[:, 1])


# ---------------------------------------------------------------------------
# the network

Weights = dict[str, np.ndarray]
TABLES = ("embedding", "words", "word_bias")  # one row for each word


@lru_cache(4)
def class_starts(head: int) -> np.ndarray:
    """Ranks at which the classes of the `head` known words start, and `head` itself. A class
    has four times the square root of its first rank, so most tokens fall into small ones."""
    starts = [0]
    while starts[-1] < head:
        starts.append(min(head, starts[-1] + max(32, 4 * math.isqrt(starts[-1]))))
    return np.array(starts)


@lru_cache(4)
def group_starts(classes: int) -> np.ndarray:
    """First classes of groups of like size, about as many as each has classes, and the end."""
    return np.linspace(0, classes, math.isqrt(classes) + 1).astype(int)


def first_weights(vocab: Vocabulary) -> Weights:
    """Small random weights, and biases that give every word its unigram share."""
    rng = np.random.default_rng(7)
    head = vocab.counts[: vocab.head] + SMOOTHING
    starts = class_starts(vocab.head)[:-1]
    within = np.add.reduceat(head, starts)
    classes = np.concatenate([within, vocab.tail_total + SMOOTHING])
    first = group_starts(len(classes))
    groups = np.add.reduceat(classes, first[:-1])

    def small(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.1, shape).astype(np.float32)

    return {
        "embedding": small(vocab.head + TAILS, UNITS) * 3,
        "input": small(UNITS, 3 * UNITS) * 3,
        "state": small(UNITS, 3 * UNITS) * 2,
        "groups": small(len(groups), UNITS) / 10,
        "group_bias": np.log(groups / groups.sum()).astype(np.float32),
        "classes": small(len(classes), UNITS) / 10,
        "class_bias": np.log(classes / np.repeat(groups, np.diff(first))).astype(np.float32),
        "words": small(vocab.head, UNITS) / 10,
        "word_bias": np.log(head / np.repeat(within, np.diff(starts, append=vocab.head))).astype(np.float32),
    }


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _by_gate(matrix: np.ndarray) -> np.ndarray:
    """The blocks of a matrix for both gates and the new state, each in one piece."""
    return np.ascontiguousarray(matrix.reshape(UNITS, 3, UNITS).swapaxes(0, 1))


def run_window(w: Weights, inputs: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States after each step of a window (steps, streams, UNITS), and what going back needs."""
    states, kept, state = np.empty((*inputs.shape, UNITS), np.float32), [], _by_gate(w["state"])
    given = (w["embedding"][inputs.ravel()] @ _by_gate(w["input"])).reshape(3, *inputs.shape, UNITS)
    for t in range(len(inputs)):
        from_state = h @ state
        keep, reset = _sigmoid(given[:2, t] + from_state[:2])
        new = np.tanh(given[2, t] + reset * from_state[2])
        kept.append((h, keep, reset, new, from_state[2]))
        h = new + keep * (h - new)
        states[t] = h
    return states, kept


def _pick(h: np.ndarray, vectors: np.ndarray, bias: np.ndarray, chosen: np.ndarray, grads: tuple[np.ndarray, np.ndarray] | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each row's chosen vector under a softmax; with `grads`, adds the
    gradients of the summed loss by vectors and bias to them and returns that by h as well.
    The last column of h is 1 and goes with the bias. Blocks of rows are small enough to stay
    in a processor's cache; what is left of them is divided by a row's total, not each cell."""
    logs, back = np.empty(len(h), h.dtype), None if grads is None else np.empty((len(h), UNITS), h.dtype)
    table, ones = np.empty((UNITS + 1, len(bias)), h.dtype), np.ones(len(bias), h.dtype)
    table[:UNITS], table[UNITS] = vectors.T, bias
    size = max(64, BLOCK // len(bias))
    for at in range(0, len(h), size):
        rows = slice(at, at + size)
        mine = h[rows]
        x = mine @ table
        place, flat = np.arange(0, x.size, len(bias)) + chosen[rows], x.ravel()
        picked = flat[place]
        np.exp(x, out=x)
        total = x @ ones
        if not (total.min() > 1e-20 and total.max() < 1e20):  # too near to what a number can hold
            np.matmul(mine, table, out=x)
            x -= x.max(axis=1, keepdims=True)
            picked = flat[place]
            np.exp(x, out=x)
            total = x @ ones
        logs[rows] = picked - np.log(total)
        if grads is not None:
            flat[place] -= total
            share = 1 / total
            grads[0][:] += x.T @ (mine[:, :UNITS] * share[:, None])
            grads[1][:] += share @ x
            np.multiply(x @ vectors, share[:, None], out=back[rows])
    return logs, back


def outputs(w: Weights, h: np.ndarray, targets: np.ndarray, grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None]:
    """Natural log-probability of each target symbol; with `grads`, adds the gradients of
    the summed loss to them and returns its gradient by h as well."""
    starts = class_starts(len(w["words"]))
    n_classes = len(starts) - 1
    groups = group_starts(n_classes + TAILS)
    cls = np.where(targets < starts[-1], np.searchsorted(starts, targets, "right") - 1, targets - starts[-1] + n_classes)
    order = np.argsort(cls.astype(np.uint16), kind="stable")
    targets, cls = targets[order], cls[order]
    mine = np.ones((len(h), UNITS + 1), h.dtype)
    mine[:, :UNITS] = h[order]
    ends = np.searchsorted(cls, np.arange(n_classes + TAILS + 1))
    group = np.repeat(np.arange(len(groups) - 1), np.diff(ends[groups]))
    levels = (
        ("groups", "group_bias", group, np.array([0, len(groups) - 1]), np.array([0, len(h)])),
        ("classes", "class_bias", cls, groups, ends[groups]),
        ("words", "word_bias", targets, starts, ends[: n_classes + 1]),
    )
    logs, back = np.zeros(len(h)), None if grads is None else np.zeros_like(h)
    with np.errstate(over="ignore"):
        for vectors, bias, chosen, firsts, bounds in levels:
            for k in np.flatnonzero(np.diff(bounds)):
                own, members = slice(bounds[k], bounds[k + 1]), slice(firsts[k], firsts[k + 1])
                of_part = grads and (grads[vectors][members], grads[bias][members])
                found, more = _pick(mine[own], w[vectors][members], w[bias][members], chosen[own] - firsts[k], of_part)
                logs[own] += found
                if back is not None:
                    back[own] += more
    given = np.empty_like(order)
    given[order] = np.arange(len(order))
    return logs[given], None if back is None else back[given]


def go_back(w: Weights, inputs: np.ndarray, kept: list[tuple], d_states: np.ndarray, grads: Weights) -> tuple[np.ndarray, np.ndarray]:
    """Add the gradients of a window, which stop at its start. Those of the embeddings are
    returned, with the symbols that they belong to."""
    d_given = np.empty((3, *inputs.shape, UNITS), np.float32)
    d_from, dh = np.empty_like(d_given[:, 0]), np.zeros_like(d_states[0])
    to_state, to_input, d_state = (_by_gate(m) for m in (w["state"], w["input"], np.zeros_like(w["state"])))
    for t in reversed(range(len(inputs))):
        h, keep, reset, new, from_state = kept[t]
        dh = dh + d_states[t]
        d_new = dh * (1 - keep)
        d_from[0] = d_new * keep * (h - new)
        d_new *= 1 - new * new
        d_from[2] = d_new * reset
        d_from[1] = d_from[2] * from_state * (1 - reset)
        d_given[:2, t], d_given[2, t] = d_from[:2], d_new
        d_state += h.T @ d_from
        dh = dh * keep + (d_from @ to_state.swapaxes(1, 2)).sum(0)
    flat, rows = inputs.ravel(), d_given.reshape(3, -1, UNITS)
    grads["state"] += d_state.swapaxes(0, 1).reshape(UNITS, -1)
    grads["input"] += (w["embedding"][flat].T @ rows).swapaxes(0, 1).reshape(UNITS, -1)
    by_input = (rows @ to_input.swapaxes(1, 2)).sum(0)
    order = np.argsort(flat, kind="stable")
    seen, first = np.unique(flat[order], return_index=True)
    return seen, np.add.reduceat(by_input[order], first, axis=0)


class Optimiser:
    """Gradient steps, taken once enough tokens are summed. Shared weights follow running
    moments (Adam); rows of single words, most of which are rarely met, follow the sum of
    their squared gradients (Adagrad)."""

    def __init__(self, w: Weights, rate: float = 0.03, row_rate: float = 0.1, tokens: int = 2048):
        self.w, self.rate, self.row_rate, self.least = w, rate, row_rate, tokens
        self.grads = {k: np.zeros_like(v) for k, v in w.items() if k != "embedding"}
        self.mean = {k: np.zeros_like(v) for k, v in w.items() if k not in TABLES}
        self.square = {k: np.zeros_like(v) for k, v in w.items()}
        self.steps = self.tokens = 0

    def embed(self, seen: np.ndarray, grads: np.ndarray) -> None:
        square = self.square["embedding"][seen] + grads * grads
        self.square["embedding"][seen] = square
        self.w["embedding"][seen] -= self.row_rate * grads / (np.sqrt(square) + 1e-3)

    def step(self, tokens: int) -> None:
        self.tokens += tokens
        if self.tokens < self.least:
            return
        self.steps += 1
        rate = self.rate * np.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        for k, g in self.grads.items():
            if k in TABLES:
                for at in range(0, len(g), ROWS):  # a few rows stay in a processor's cache
                    own = slice(at, at + ROWS)
                    part, square = g[own], self.square[k][own]
                    square += part * part
                    part /= np.sqrt(square) + 1.0
                    part *= self.row_rate
                    self.w[k][own] -= part
            else:
                g /= self.tokens
                self.mean[k] += 0.1 * (g - self.mean[k])
                self.square[k] += 0.01 * (g * g - self.square[k])
                self.w[k] -= rate * self.mean[k] / (np.sqrt(self.square[k]) + 1e-6)
            g[:] = 0
        self.tokens = 0


def streams(sequences: list[np.ndarray], width: int) -> Iterator[np.ndarray]:
    """Positions of the sequences in groups of like length, longest first in each."""
    order = np.argsort([-len(s) for s in sequences], kind="stable")
    for start in range(0, len(order), width):
        yield order[start : start + width]


def windows(sequences: list[np.ndarray], steps: int, tokens: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(inputs, targets, valid), steps x streams, of successive windows over sequences sorted
    longest first; ended ones are left out. The input is the symbol before; a text starts
    after an end token, symbol 0. Windows get longer while they hold fewer than `tokens`."""
    flat, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
    firsts = np.cumsum(lengths) - lengths
    start, live = 0, len(sequences)
    while start < lengths[0]:
        live = int((lengths[:live] > start).sum())
        size = min(max(steps, tokens // live), lengths[0] - start)
        at = np.arange(start, start + size)[:, None]
        valid = at < lengths[:live]
        place = firsts[:live] + np.minimum(at, lengths[:live] - 1)
        inputs = np.where(at > 0, flat[np.maximum(place - 1, 0)], 0)
        yield inputs, flat[place], valid
        start += size


def learn(w: Weights, sequences: list[np.ndarray], optimiser: Optimiser) -> None:
    """One pass of truncated backpropagation over all tokens, the groups in random order.
    A long text is learned as several stretches, each of which starts from an empty state."""
    stretches = [s[at : at + STRETCH] for s in sequences for at in range(0, len(s), STRETCH)]
    groups = list(streams(stretches, STREAMS))
    for i in np.random.default_rng(len(sequences)).permutation(len(groups)):
        h = np.zeros((len(groups[i]), UNITS), np.float32)
        for inputs, targets, valid in windows([stretches[j] for j in groups[i]], WINDOW):
            states, kept = run_window(w, inputs, h[: inputs.shape[1]])
            d_states = np.zeros_like(states)
            _, d_states[valid] = outputs(w, states[valid], targets[valid], optimiser.grads)
            optimiser.embed(*go_back(w, inputs, kept, d_states, optimiser.grads))
            h = states[-1]
            optimiser.step(int(valid.sum()))


def log_likelihoods(w: Weights, sequences: list[np.ndarray]) -> np.ndarray:
    """Natural log-probability of the symbols of each whole text."""
    found = np.zeros(len(sequences))
    for own in streams(sequences, 2 * STREAMS):
        h = np.zeros((len(own), UNITS), np.float32)
        for inputs, targets, valid in windows([sequences[i] for i in own], WINDOW, SCORED_AT_ONCE):
            states, _ = run_window(w, inputs, h[: inputs.shape[1]])
            logs = np.zeros(targets.shape)
            logs[valid], _ = outputs(w, states[valid], targets[valid])
            found[own[: inputs.shape[1]]] += logs.sum(0)
            h = states[-1]
    return found


# ---------------------------------------------------------------------------
# on Spark

def _ready(shared) -> Vocabulary:
    """A broadcast vocabulary; its tables are made once per worker process."""
    vocab = shared.value
    if vocab.symbol is None:
        vocab.prepare()
    return vocab


def ranks_and_symbols(vocab: Vocabulary, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Rank (-1: not known) and output symbol of every token of all texts, the place of each
    text's first token and the end of the last, and the words not known."""
    split = tokens(column)
    words, starts = split.flatten().cast(pa.binary()), split.offsets.to_numpy()
    found = pc.index_in(words, value_set=vocab.words)
    ranks, rare = pc.fill_null(found, -1).to_numpy(), words.filter(found.is_null())
    symbols = vocab.symbol[ranks]
    symbols[ranks < 0] = [vocab.head + tail_class(w) for w in rare.to_pylist()]
    return ranks, symbols, starts - starts[0], rare


def _flat(w: Weights) -> np.ndarray:
    return np.concatenate([v.ravel() for v in w.values()])


def _shaped(flat: np.ndarray, like: Weights) -> Weights:
    cuts = np.cumsum([v.size for v in like.values()])[:-1]
    return {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(like.items(), np.split(flat, cuts))}


def train(docs: DataFrame, shared, start: Weights) -> Weights:
    """Weights after every task has learned from its documents once, averaged by tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab, w, learned = _ready(shared), {k: v.copy() for k, v in start.items()}, 0
        optimiser = Optimiser(w)
        for piece in slices(batches, PIECE_BYTES):
            if piece.num_rows:
                _, symbols, starts, _ = ranks_and_symbols(vocab, piece.column(0))
                learn(w, np.split(symbols, starts[1:-1]), optimiser)
                learned += len(symbols)
        if learned:
            part = TaskContext.get().partitionId() // MERGED_AT_ONCE
            columns = [pa.array([part], pa.int64()), pa.array([_flat(w).tobytes()]), pa.array([float(learned)])]
            yield pa.RecordBatch.from_arrays(columns, ["part", "weights", "tokens"])

    def average(key: tuple, rows: pa.Table) -> pa.Table:
        share = rows["tokens"].to_numpy()
        whole = sum(np.frombuffer(b.as_py(), np.float32) * float(t) for b, t in zip(rows["weights"], share)) / share.sum()
        part = key[0].as_py() // MERGED_AT_ONCE
        return pa.table({"part": [part], "weights": [whole.astype(np.float32).tobytes()], "tokens": [share.sum()]})

    schema = "part long, weights binary, tokens double"
    tasks = max(1, shared.value.total // LEARNED_BY_A_TASK)
    merged = docs.select("text").coalesce(tasks).mapInArrow(run, schema)
    for _ in range(5):  # ends in one row for up to MERGED_AT_ONCE ** 5 tasks
        merged = merged.groupBy("part").applyInArrow(average, schema)
    found = merged.collect()
    if not found:
        return start
    flat = sum(np.frombuffer(r.weights, np.float32) * r.tokens for r in found) / sum(r.tokens for r in found)
    return _shaped(flat, start)


PARTIAL = "row long, n_tokens long, n_known long, base_score double, score double, rare array<binary>"


def score(docs: DataFrame, shared, w: Weights, counts: DataFrame) -> DataFrame:
    """doc_id, n_tokens, n_known, base_score and score (log10) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = _ready(shared)
        norm, tail_norm, seen = vocab.norm(), vocab.tail_norm(), vocab.counts > 0
        for piece in slices(batches, PIECE_BYTES):
            if not piece.num_rows:
                continue
            ranks, symbols, starts, rare = ranks_and_symbols(vocab, piece.column(2))
            unknown = ranks < 0
            base = np.where(unknown, -norm, vocab.unigram[ranks])
            tail = np.where(unknown, -tail_norm[np.maximum(symbols - vocab.head, 0)], vocab.in_tail[ranks])
            n_known, n_rare, base, tail = (
                np.add.reduceat(x, starts[:-1]) for x in ((seen[ranks] & ~unknown).astype(int), unknown.astype(int), base, tail)
            )
            total = tail + log_likelihoods(w, np.split(symbols, starts[1:-1])) / np.log(10)
            rare_column = pa.ListArray.from_arrays(pa.array(np.append(0, n_rare.cumsum()), pa.int32()), rare)
            columns = [piece.column(0), piece.column(1), pa.array(np.diff(starts).astype(int)), pa.array(n_known), pa.array(base), pa.array(total), rare_column]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n_tokens", "n_known", "base_score", "score", "rare"])

    numbered = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    scored = cut_lineage(numbered.mapInArrow(run, "doc_id long, " + PARTIAL), docs.sparkSession, "partial-scores")
    rare = scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word", "left")
    logs = rare.groupBy("row").agg(
        F.sum(F.log10(F.coalesce(F.col("n"), F.lit(0)) + SMOOTHING)).alias("logs"), F.count("n").alias("found")
    )
    more = F.coalesce(F.col("logs"), F.lit(0.0))
    return scored.join(logs, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce(F.col("found"), F.lit(0))).alias("n_known"),
        (F.col("base_score") + more).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )


def score_documents(docs: DataFrame) -> DataFrame:
    """Learn from nine tenths of the documents and score all of them.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (unigram model)
    and score. A null text is empty and scores its end token. With nothing to learn from,
    every token counts as unseen."""
    spark = docs.sparkSession
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = narrow.where(~F.coalesce(held_out(), F.lit(False)))
    counts = cut_lineage(token_counts(known), spark, "token-counts")
    vocab = vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocab)
    w = first_weights(vocab)
    # A first round on an eighth of the documents brings all tasks near common weights.
    first = F.pmod(F.xxhash64("doc_id"), F.lit(8)) == 0
    for part in (first, ~first):
        w = train(known.where(part), shared, w)
    return score(narrow, shared, w, counts).select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(vocab.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )
