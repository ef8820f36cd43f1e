"""Toxicity scoring with a small recurrent network over words.

Each word enters as a learned vector of the whole word and the mean of learned
vectors of its character n-grams, so unseen forms of a known stem still count.
A gated recurrent layer reads each window of words in both directions, attention
pools its states, and a logistic layer scores the window. A document's score is
that of its highest window; windows overlap and cover the whole text.

Training runs in numpy on a bounded sample of labelled texts. Labels belong to
documents, so a toxic document teaches only through its window that scores
highest at the time, and a clean one through all of its sampled windows.
"""

from __future__ import annotations

from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import text as tx
from tidemark.llm.sampling import LONGEST_TRAINING_TEXT, held_out, sample_rows

WINDOW = 32
STRIDE = 24
WORD_BITS = 14
GRAM_BITS = 14
ORDERS = (3, 4, 5)
WORD_SIZE = 8
GRAM_SIZE = 12
HIDDEN = 8
TOXIC_ROWS = 1500
CLEAN_ROWS = 2500
TOXIC_FROM = 0.5

#: Word characters are letters, digits and everything beyond ASCII.
BREAKS = np.ones(256, bool)
BREAKS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False


class Words:
    """The words of a chunk: a number for each occurrence, and the features of each distinct word."""

    def __init__(self, chunk: tx.Chunk, hasher: tx.SpanHasher) -> None:
        folded = tx.Chunk(tx.FOLD[chunk.data], chunk.offsets)
        starts, ends, self.firsts = tx.word_spans(folded, BREAKS)
        hasher.load(folded.data)
        hashes, at, self.ids = np.unique(hasher.spans(starts, ends), return_index=True, return_inverse=True)
        self.buckets = (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        starts, ends = starts[at], ends[at]
        # Every distinct word once more between blanks, so that n-grams show where words begin and end.
        sizes = ends - starts + 2
        firsts = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(firsts[-1]) - np.repeat(firsts[:-1], sizes) + np.repeat(starts - 1, sizes)
        spaced = folded.data[np.clip(at, 0, max(0, len(folded.data) - 1))] if len(at) else np.zeros(0, np.uint8)
        spaced[firsts[:-1]] = 0x20
        spaced[firsts[1:] - 1] = 0x20
        grams, owners = [], []
        word = np.repeat(np.arange(len(sizes)), sizes)
        for n in ORDERS:
            g = tx.ngrams(spaced, n, GRAM_BITS)
            whole = word[: len(g)] == word[n - 1 :][: len(g)]
            grams.append(g[whole])
            owners.append(word[: len(g)][whole])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        self.grams = np.concatenate(grams)[order].astype(np.int64)
        self.gram_firsts = np.searchsorted(owner[order], np.arange(len(sizes) + 1))

    def only(self, used: np.ndarray) -> SimpleNamespace:
        """The features of some distinct words."""
        n = np.diff(self.gram_firsts)[used]
        firsts = np.concatenate([[0], np.cumsum(n)])
        at = np.arange(firsts[-1]) + np.repeat(self.gram_firsts[used] - firsts[:-1], n)
        return SimpleNamespace(buckets=self.buckets[used], grams=self.grams[at], gram_firsts=firsts)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """First word of each window, and each text's first window. A text without words has none."""
        n = np.diff(self.firsts)
        k = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
        first = np.concatenate([[0], np.cumsum(k)])
        nth = np.arange(first[-1]) - np.repeat(first[:-1], k)
        return np.repeat(self.firsts[:-1], k) + nth * STRIDE, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def new_network(seed: int = 5) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    size = WORD_SIZE + GRAM_SIZE
    draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
    net = {
        "words": draw(1 << WORD_BITS, WORD_SIZE, scale=0.1),
        "grams": draw(1 << GRAM_BITS, GRAM_SIZE, scale=0.3),
        "attend": draw(2 * HIDDEN, HIDDEN, scale=0.3),
        "query": draw(HIDDEN, scale=0.3),
        "out": draw(2 * HIDDEN, scale=0.3),
        "bias": np.zeros(1, np.float32),
    }
    for way in ("ahead", "back"):
        net[f"{way}_in"] = draw(size, 3 * HIDDEN, scale=size**-0.5)
        net[f"{way}_bias"] = np.zeros(3 * HIDDEN, np.float32)
        net[f"{way}_gates"] = draw(HIDDEN, 2 * HIDDEN, scale=HIDDEN**-0.5)
        net[f"{way}_state"] = draw(HIDDEN, HIDDEN, scale=HIDDEN**-0.5)
    return net


def word_vectors(net: dict[str, np.ndarray], words: Words) -> np.ndarray:
    # Between its two blanks even the shortest word has an n-gram.
    grams = np.add.reduceat(net["grams"][words.grams], words.gram_firsts[:-1])
    grams /= np.diff(words.gram_firsts)[:, None]
    return np.concatenate([net["words"][words.buckets], grams], axis=1)


def read_windows(net: dict[str, np.ndarray], way: str, inputs: np.ndarray, ids: np.ndarray, there: np.ndarray, keep: bool = False):
    """States after each word. ``ids`` and ``there`` are words by windows; a missing word leaves the state as it is."""
    gates_w, state_w = net[f"{way}_gates"], net[f"{way}_state"]
    steps, n = ids.shape
    states, kept = np.zeros((steps, n, HIDDEN), np.float32), {}
    h = np.zeros((n, HIDDEN), np.float32)
    for t in range(steps) if way == "ahead" else range(steps - 1, -1, -1):
        x = inputs[ids[t]]
        gates = _sigmoid(x[:, : 2 * HIDDEN] + h @ gates_w)
        update, reset = gates[:, :HIDDEN] * there[t][:, None], gates[:, HIDDEN:]
        fresh = np.tanh(x[:, 2 * HIDDEN :] + (reset * h) @ state_w)
        if keep:
            kept[t] = (h, gates, update, reset, fresh)
        h = h + update * (fresh - h)
        states[t] = h
    return (states, kept) if keep else states


def pool(net: dict[str, np.ndarray], states: np.ndarray, there: np.ndarray):
    """Attention over each window's words, and the window's logit."""
    seen = np.tanh(states @ net["attend"])
    weight = np.exp(np.clip(seen @ net["query"], -30, 30)) * there
    weight /= np.maximum(weight.sum(0), 1e-9)
    pooled = (weight[:, :, None] * states).sum(0)
    return seen, weight, pooled, pooled @ net["out"] + net["bias"][0]


def lay_out(words: Words, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = starts + np.arange(WINDOW)[:, None]
    there = at < ends
    return words.ids[np.where(there, at, starts)], there


def score_windows(net: dict[str, np.ndarray], words: Words, starts: np.ndarray, ends: np.ndarray, block: int = 2048) -> np.ndarray:
    vectors = word_vectors(net, words)
    inputs = {way: vectors @ net[f"{way}_in"] + net[f"{way}_bias"] for way in ("ahead", "back")}
    logits = [np.zeros(0, np.float32)]
    for a in range(0, len(starts), block):
        ids, there = lay_out(words, starts[a : a + block], ends[a : a + block])
        states = np.concatenate([read_windows(net, way, inputs[way], ids, there) for way in inputs], axis=2)
        logits.append(pool(net, states, there)[3])
    return np.concatenate(logits)


def _sum_at(shape: tuple[int, ...], at: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Zeros of ``shape`` with each of ``values`` added at its row."""
    order = np.argsort(at, kind="stable")
    rows, first = np.unique(at[order], return_index=True)
    out = np.zeros(shape, np.float32)
    out[rows] = np.add.reduceat(values[order], first)
    return out


def gradients(net: dict[str, np.ndarray], words: Words, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray) -> tuple[dict, float]:
    """Gradient of the mean log loss of these windows, by parameter, and the loss."""
    ids, there = lay_out(words, starts, ends)
    used, ids = np.unique(ids, return_inverse=True)
    ids = ids.reshape(there.shape)
    words = words.only(used)
    vectors = word_vectors(net, words)
    ways, states, kept = ("ahead", "back"), [], {}
    for way in ways:
        s, kept[way] = read_windows(net, way, vectors @ net[f"{way}_in"] + net[f"{way}_bias"], ids, there, keep=True)
        states.append(s)
    states = np.concatenate(states, axis=2)
    seen, weight, pooled, logit = pool(net, states, there)
    p = _sigmoid(logit)
    loss = float(-np.mean(labels * np.log(p + 1e-7) + (1 - labels) * np.log(1 - p + 1e-7)))
    d_logit = ((p - labels) / len(labels)).astype(np.float32)
    g = {"bias": np.array([d_logit.sum()]), "out": pooled.T @ d_logit}
    d_pooled = d_logit[:, None] * net["out"]
    d_states = weight[:, :, None] * d_pooled
    d_weight = (states * d_pooled).sum(2)
    d_raw = weight * (d_weight - (weight * d_weight).sum(0))
    g["query"] = np.einsum("tnh,tn->h", seen, d_raw)
    d_seen = d_raw[:, :, None] * net["query"] * (1 - seen * seen)
    g["attend"] = np.einsum("tni,tnh->ih", states, d_seen)
    d_states = d_states + d_seen @ net["attend"].T
    d_vectors = np.zeros_like(vectors)
    order = np.argsort(ids, axis=None, kind="stable")
    first = np.searchsorted(ids.ravel()[order], np.arange(len(used)))
    for k, way in enumerate(ways):
        own = d_states[:, :, k * HIDDEN : (k + 1) * HIDDEN]
        gates_w, state_w = net[f"{way}_gates"], net[f"{way}_state"]
        g_gates, g_state = np.zeros_like(gates_w), np.zeros_like(state_w)
        d_steps = np.empty((*ids.shape, 3 * HIDDEN), np.float32)
        d_h = np.zeros_like(own[0])
        for t in range(WINDOW - 1, -1, -1) if way == "ahead" else range(WINDOW):
            h, gates, update, reset, fresh = kept[way][t]
            d_h = d_h + own[t]
            d_fresh = d_h * update * (1 - fresh * fresh)
            d_gates = np.empty_like(gates)
            d_gates[:, :HIDDEN] = d_h * (fresh - h) * there[t][:, None]
            d_reset_h = d_fresh @ state_w.T
            d_gates[:, HIDDEN:] = d_reset_h * h
            d_gates *= gates * (1 - gates)
            g_state += (reset * h).T @ d_fresh
            g_gates += h.T @ d_gates
            d_steps[t, :, : 2 * HIDDEN], d_steps[t, :, 2 * HIDDEN :] = d_gates, d_fresh
            d_h = d_h * (1 - update) + d_reset_h * reset + d_gates @ gates_w.T
        d_inputs = np.add.reduceat(d_steps.reshape(-1, 3 * HIDDEN)[order], first)
        g[f"{way}_gates"], g[f"{way}_state"] = g_gates, g_state
        g[f"{way}_in"], g[f"{way}_bias"] = vectors.T @ d_inputs, d_inputs.sum(0)
        d_vectors += d_inputs @ net[f"{way}_in"].T
    n = np.diff(words.gram_firsts)
    g["words"] = _sum_at(net["words"].shape, words.buckets, d_vectors[:, :WORD_SIZE])
    g["grams"] = _sum_at(net["grams"].shape, words.grams, np.repeat(d_vectors[:, WORD_SIZE:] / n[:, None], n, axis=0))
    return g, loss


def train(texts: pa.Array, labels: np.ndarray, least_steps: int = 250, rate: float = 0.02, seed: int = 5) -> dict[str, np.ndarray]:
    """Fit the network by Adam. Each round uses every toxic text's top window and a few times as many clean ones.

    Few texts make small batches and many rounds, so that the network gets enough steps.
    """
    net = new_network(seed)
    rng = np.random.default_rng(seed)
    whole = tx.chunks(texts, 1 << 40)
    words = Words(next(whole), tx.SpanHasher())
    starts, first = words.windows()
    text_of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    ends = words.firsts[1:][text_of]
    toxic = np.flatnonzero((np.asarray(labels) == 1) & (np.diff(first) > 0))
    clean = np.flatnonzero(np.asarray(labels)[text_of] == 0)
    mean = {k: np.zeros_like(v) for k, v in net.items()}
    square = {k: np.zeros_like(v) for k, v in net.items()}
    windows = 5 * max(1, len(toxic))
    batch = int(np.clip(windows // 12, 16, 128))
    epochs = int(np.clip(least_steps * batch / windows, 8, 60))
    step = 0
    for epoch in range(epochs):
        if epoch == 0:
            top = first[toxic] + (rng.random(len(toxic)) * np.diff(first)[toxic]).astype(np.int64)
        else:
            logits = score_windows(net, words, starts, ends)
            top = np.array([first[i] + np.argmax(logits[first[i] : first[i + 1]]) for i in toxic], np.int64)
        other = rng.permutation(clean)[: 3 * max(1, len(top))]
        if epoch:
            hard = clean[np.argsort(-logits[clean])[: max(1, len(top))]]
            other = np.concatenate([other, hard])
        chosen = rng.permutation(np.concatenate([top, other]).astype(np.int64))
        for a in range(0, len(chosen), batch):
            own = chosen[a : a + batch]
            g, _ = gradients(net, words, starts[own], ends[own], (np.asarray(labels)[text_of[own]] == 1).astype(np.float32))
            step += 1
            for k in net:
                mean[k] += 0.1 * (g[k] - mean[k])
                square[k] += 0.01 * (g[k] * g[k] - square[k])
                fixed = mean[k] / (1 - 0.9**step)
                net[k] -= (rate * fixed / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
    toxic_rows: int = TOXIC_ROWS, clean_rows: int = CLEAN_ROWS,
) -> dict[str, np.ndarray] | None:
    """Learn from a bounded number of labelled texts of each kind; None if either kind is missing."""
    known = labels.where(labels[label].isin(0, 1)).select(labels[key].alias("key"), labels[label].cast("int").alias("label"))
    chosen = sample_rows(known.where("label = 1"), F.col("key"), toxic_rows).unionByName(
        sample_rows(known.where("label = 0"), F.col("key"), clean_rows)
    )
    owned = docs.where(F.octet_length(docs[text]) <= LONGEST_TRAINING_TEXT).select(docs[key].alias("key"), docs[text].alias("text"))
    # The sample is bounded, so it may travel to every task that scans the texts.
    found = owned.join(F.broadcast(chosen), "key").toArrow()
    if len(set(found["label"].to_pylist())) < 2:
        return None
    return train(found["text"], found["label"].to_numpy())


def toxicity_of(text: Column, net: dict[str, np.ndarray] | None) -> Column:
    """Probability that a text is toxic, from 0 to 1: that of its highest window.

    A text that is NULL or has no word scores 0, and so does every text if
    there was nothing to learn from.
    """
    if net is None:
        return F.lit(0.0)
    shared = SparkSession.active().sparkContext.broadcast(net)

    def score(texts: pa.Array) -> pa.Array:
        hasher, found = tx.SpanHasher(), [np.zeros(0)]
        for chunk in tx.chunks(texts):
            words = Words(chunk, hasher)
            starts, first = words.windows()
            ends = words.firsts[1:][np.repeat(np.arange(len(chunk)), np.diff(first))]
            highest = np.zeros(len(chunk))
            has = np.diff(first) > 0
            if len(starts):
                highest[has] = np.maximum.reduceat(_sigmoid(score_windows(shared.value, words, starts, ends)), first[:-1][has])
            found.append(highest)
        return pa.array(np.concatenate(found))

    return F.arrow_udf(score, "double")(text)


def score_document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw labels of the held-out fifth."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    net = train_toxicity_model(docs, labels.where(~held_out(labels["doc_id"])))
    scored = docs.select("doc_id", held_out(docs["doc_id"]).alias("held_out"), toxicity_of(docs["text"], net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
