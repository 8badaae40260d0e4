"""Toxicity scores from a small recurrent network over overlapping windows.

Every word enters the network as the sum of embeddings of the word itself and
of its opening characters, so unseen forms of a known word are recognised. A
gated recurrent layer reads each window in both directions, attention pools
its states, and a document scores as its most toxic window does.

The network is fitted in numpy, by one task, on a bounded sample of labelled
documents. A label says that a document is toxic, not where. Training therefore
starts from the window with the most telling words, and then follows the window
that the network itself scores highest.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.storage import table
from tallyspark.llm.wordhash import hash_powers, mixed

WINDOW, STRIDE = 48, 32
#: Labelled documents used for fitting, and the longest text among them in bytes.
SAMPLE_DOCUMENTS = 4000
SAMPLE_BYTES = 20_000

_BUCKET_BITS = 15
#: Opening bytes of a word that are inputs of their own, beside the whole word.
_PREFIXES = (3, 4, 5, 6, 7, 8, 10)
_INPUTS = len(_PREFIXES) + 1
_EMBEDDING, _STATE, _ATTENTION = 8, 8, 8
_STEPS, _BATCH, _RATE = 550, 128, 0.01
#: Inputs that fewer documents have stay without effect, or the network would learn documents by heart.
_LEAST_DOCUMENTS = 5
#: Passes before the network itself chooses the window to learn from.
_GUIDED = 3

_BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER = np.array([chr(b).isalnum() and b < 128 or b >= 128 for b in range(256)])
_FOLDED = np.array([b + 32 if ord("A") <= b <= ord("Z") else b for b in range(256)], np.uint8)


def word_inputs(texts: pa.Array, most: int = 1 << 20) -> Iterator[np.ndarray]:
    """Per text a row of input buckets for each word; 0 stands for no input.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A to Z and accented Latin capitals in lower case.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        last = min(last, len(texts))
        bounds = offsets[first : last + 1] - offsets[first]
        starts, inputs = _slice_inputs(data[offsets[first] : offsets[last]], bounds)
        cuts = np.searchsorted(starts, bounds)
        for at in range(last - first):
            yield inputs[cuts[at] : cuts[at + 1]]
        first = last


def _slice_inputs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    letters = _LETTER[data]
    folded = _FOLDED[data]
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] < 0x9F)
    folded[capital] += 32
    begins = letters.copy()
    begins[1:] &= ~letters[:-1]
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[heads] = letters[heads]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, np.zeros((0, _INPUTS), np.uint16)
    stops = np.flatnonzero(np.concatenate([letters[:-1] & (~letters[1:] | begins[1:]), letters[-1:]])) + 1
    up, down = hash_powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[folded] * up, out=sums[1:])
    inputs = np.zeros((len(starts), _INPUTS), np.uint16)
    low, scale = sums[starts], down[starts]
    for column, length in enumerate((None, *_PREFIXES)):
        ends = stops if length is None else np.minimum(starts + length, stops)
        buckets = mixed((sums[ends] - low) * scale + np.uint64(column)) >> np.uint64(64 - _BUCKET_BITS)
        inputs[:, column] = np.maximum(buckets, np.uint64(1)).astype(np.uint16)
        if length is not None:
            inputs[starts + length > stops, column] = 0
    return starts, inputs


def windows_of(words: int) -> np.ndarray:
    """First words of the windows that cover a text, each overlapping the next."""
    if words <= WINDOW:
        return np.zeros(1, np.int64)
    starts = np.arange(0, words - WINDOW + STRIDE, STRIDE)
    starts[-1] = words - WINDOW
    return starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


@dataclass
class Network:
    """Weights by name, and the shift that puts the decision at a score of one half."""

    weights: dict[str, np.ndarray]
    shift: float = 0.0

    @classmethod
    def fresh(cls, rng: np.random.Generator) -> Network:
        def random(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        weights = {"embedding": 0.1 * random(_INPUTS << _BUCKET_BITS, _EMBEDDING) * np.sqrt(_INPUTS << _BUCKET_BITS).astype(np.float32)}
        for way in ("ahead", "back"):
            weights[f"{way}_in"] = random(_EMBEDDING, 3 * _STATE)
            weights[f"{way}_state"] = random(_STATE, 3 * _STATE)
            weights[f"{way}_bias"] = np.zeros(3 * _STATE, np.float32)
        weights |= {"look": random(2 * _STATE, _ATTENTION), "look_out": random(_ATTENTION), "out": random(2 * _STATE), "out_bias": np.zeros(1, np.float32)}
        return cls({k: v.astype(np.float32) for k, v in weights.items()})

    def embed(self, inputs: np.ndarray) -> np.ndarray:
        """The vector of each word."""
        total = np.zeros((*inputs.shape[:-1], _EMBEDDING), np.float32)
        for column in range(_INPUTS):
            total += np.take(self.weights["embedding"], inputs[..., column].astype(np.int32) + (column << _BUCKET_BITS), axis=0)
        return total

    def _read(self, way: str, x: np.ndarray, keep: list | None) -> np.ndarray:
        """States of one gated recurrent layer; x is (time, window, embedding)."""
        projected = x @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]
        state, states = np.zeros((x.shape[1], _STATE), np.float32), np.empty((*x.shape[:2], _STATE), np.float32)
        recurrent, n = self.weights[f"{way}_state"], _STATE
        for t in range(len(x)) if way == "ahead" else range(len(x) - 1, -1, -1):
            own = state @ recurrent
            gates = _sigmoid(projected[t, :, : 2 * n] + own[:, : 2 * n])
            update, reset = gates[:, :n], gates[:, n:]
            new = np.tanh(projected[t, :, 2 * n :] + reset * own[:, 2 * n :])
            if keep is not None:
                keep.append((t, state, update, reset, new, own[:, 2 * n :]))
            state = states[t] = state + update * (new - state)
        return states

    def logits(self, x: np.ndarray, real: np.ndarray, kept: dict | None = None) -> np.ndarray:
        """Score of each window before squashing; ``real`` marks the words that are not padding."""
        steps = {way: None if kept is None else [] for way in ("ahead", "back")}
        states = np.concatenate([self._read(way, x, steps[way]) for way in steps], axis=2)
        looked = np.tanh(states @ self.weights["look"])
        attention = np.where(real, looked @ self.weights["look_out"], -1e9)
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        if kept is not None:
            kept |= {"steps": steps, "states": states, "looked": looked, "attention": attention, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["out_bias"][0]

    def gradients(self, inputs: np.ndarray, real: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross entropy; the embedding's come as rows and their places."""
        w, kept = self.weights, {}
        x = self.embed(inputs)
        slope = (_sigmoid(self.logits(x, real, kept)) - labels) / len(labels)
        states, looked, attention = kept["states"], kept["looked"], kept["attention"]
        grads = {"out": kept["pooled"].T @ slope, "out_bias": np.array([slope.sum()])}
        d_pooled = slope[:, None] * w["out"]
        d_states = attention[..., None] * d_pooled
        d_attention = np.einsum("tbh,bh->tb", states, d_pooled)
        d_attention = attention * (d_attention - (attention * d_attention).sum(axis=0))
        grads["look_out"] = np.einsum("tb,tba->a", d_attention, looked)
        d_looked = d_attention[..., None] * w["look_out"] * (1 - looked**2)
        grads["look"] = np.einsum("tbh,tba->ha", states, d_looked)
        d_states = d_states + d_looked @ w["look"].T
        d_x = np.zeros_like(x)
        for side, way in enumerate(("ahead", "back")):
            d_x += self._unroll(way, x, kept["steps"][way], d_states[..., side * _STATE : (side + 1) * _STATE], grads)
        grads["embedding"] = d_x
        return grads

    def _unroll(self, way: str, x: np.ndarray, steps: list, d_states: np.ndarray, grads: dict) -> np.ndarray:
        recurrent, n = self.weights[f"{way}_state"], _STATE
        d_projected = np.zeros((*x.shape[:2], 3 * n), np.float32)
        d_recurrent, d_state = np.zeros_like(recurrent), np.zeros((x.shape[1], n), np.float32)
        for t, before, update, reset, new, own in reversed(steps):
            d_state = d_state + d_states[t]
            d_new = d_state * update * (1 - new**2)
            d_update = d_state * (new - before) * update * (1 - update)
            d_reset = d_new * own * reset * (1 - reset)
            d_projected[t] = np.concatenate([d_update, d_reset, d_new], axis=1)
            d_own = np.concatenate([d_update, d_reset, d_new * reset], axis=1)
            d_recurrent += before.T @ d_own
            d_state = d_state * (1 - update) + d_own @ recurrent.T
        grads[f"{way}_state"] = d_recurrent
        grads[f"{way}_in"] = np.einsum("tbe,tbg->eg", x, d_projected)
        grads[f"{way}_bias"] = d_projected.sum(axis=(0, 1))
        return d_projected @ self.weights[f"{way}_in"].T

    def window_logits(self, documents: list[np.ndarray]) -> list[np.ndarray]:
        """Scores of all windows of each document, from its word inputs."""
        starts = [windows_of(len(d)) for d in documents]
        lengths = np.array([len(d) for d in documents])
        # One row of zeros stands for the padding of texts shorter than a window.
        vectors = np.concatenate([self.embed(np.concatenate(documents)), np.zeros((1, _EMBEDDING), np.float32)])
        counts = [len(s) for s in starts]
        firsts = np.repeat(np.cumsum(lengths) - lengths, counts) + np.concatenate(starts)
        sizes = np.repeat(np.minimum(lengths, WINDOW), counts)
        scores = []
        for at in range(0, len(firsts), 2048):
            words = firsts[at : at + 2048] + np.arange(WINDOW)[:, None]
            real = np.arange(WINDOW)[:, None] < sizes[at : at + 2048]
            scores.append(self.logits(vectors[np.where(real, words, len(vectors) - 1)], real))
        return np.split(np.concatenate(scores), np.cumsum(counts)[:-1])

    def all_windows(self, documents: list[np.ndarray]) -> list[np.ndarray]:
        """:meth:`window_logits` for many documents, some at a time to bound memory."""
        return [w for at in range(0, len(documents), 200) for w in self.window_logits(documents[at : at + 200])]

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        """Probability that each document is toxic, from its worst window; 0 without words."""
        worst = np.array([w.max() for w in self.window_logits(documents)])
        return np.where([len(d) > 0 for d in documents], _sigmoid(worst - self.shift), 0.0)


class _Adam:
    def __init__(self, weights: dict[str, np.ndarray]) -> None:
        self.weights, self.step = weights, 0
        self.means = {k: np.zeros_like(v) for k, v in weights.items()}
        self.squares = {k: np.zeros_like(v) for k, v in weights.items()}

    def apply(self, name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        mean, square = self.means[name], self.squares[name]
        mean[rows] = 0.9 * mean[rows] + 0.1 * gradient
        square[rows] = 0.99 * square[rows] + 0.01 * gradient**2
        ahead = mean[rows] / (1 - 0.9**self.step)
        self.weights[name][rows] -= _RATE * ahead / (np.sqrt(square[rows] / (1 - 0.99**self.step)) + 1e-6)


def _telling(documents: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each input, how much more often toxic documents have it (a smoothed log ratio), and whether enough documents do."""
    counts = np.zeros((2, _INPUTS << _BUCKET_BITS))
    for inputs, label in zip(documents, labels):
        counts[int(label), np.unique((inputs + (np.arange(_INPUTS) << _BUCKET_BITS))[inputs > 0])] += 1
    share = labels.mean()
    ratio = np.log((counts[1] + 5 * share) / (counts[0] + 5 * (1 - share)) * (1 - share) / share).astype(np.float32)
    return ratio, counts.sum(axis=0) >= _LEAST_DOCUMENTS


def fit(documents: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> Network:
    """Fit the network to labelled documents, given as word inputs.

    A fifth of them takes no part in the steps: it sets the decision's threshold
    and tells after which pass the network was best. With labels of one kind
    alone there is nothing to learn, and all documents get scores below (or,
    if all are toxic, above) one half.
    """
    rng = np.random.default_rng(seed)
    network = Network.fresh(rng)
    known = [i for i in range(len(documents)) if len(documents[i])]
    documents, labels = [documents[i] for i in known], np.asarray(labels, np.float32)[known]
    if len(set(labels.tolist())) < 2:
        network.weights = {k: np.zeros_like(v) for k, v in network.weights.items()}
        network.shift = -4.0 if len(labels) and labels[0] else 4.0
        return network
    order = rng.permutation(len(documents))
    apart = max(1, len(order) // 5)
    aside, used = order[:apart], order[apart:]
    telling, common = _telling([documents[i] for i in used], labels[used])
    network.weights["embedding"][:, 0] = 0.3 * telling
    network.weights["embedding"][~common] = 0
    network.weights["embedding"][:: 1 << _BUCKET_BITS] = 0
    adam = _Adam(network.weights)
    epoch, best = -1, None
    while adam.step < _STEPS:
        epoch += 1
        chosen = []
        scored = network.all_windows([documents[i] for i in used]) if epoch >= _GUIDED else None
        for at, i in enumerate(used):
            starts = windows_of(len(documents[i]))
            if scored is not None:
                worst = int(np.argmax(scored[at]))
            else:
                weight = np.where(documents[i] > 0, telling[documents[i] + (np.arange(_INPUTS) << _BUCKET_BITS)], -9).max(axis=1)
                worst = int(np.argmax([weight[s : s + WINDOW].max() for s in starts]))
            chosen.append((i, starts[worst]))
            if not labels[i] and len(starts) > 1:
                chosen.append((i, starts[rng.integers(len(starts))]))
        rng.shuffle(chosen)
        for at in range(0, len(chosen), _BATCH):
            batch = chosen[at : at + _BATCH]
            inputs, real = np.zeros((WINDOW, len(batch), _INPUTS), np.int32), np.zeros((WINDOW, len(batch)), bool)
            for column, (i, start) in enumerate(batch):
                words = documents[i][start : start + WINDOW]
                inputs[: len(words), column], real[: len(words), column] = words, True
            grads = network.gradients(inputs, real, labels[[i for i, _ in batch]])
            adam.step += 1
            d_x = grads.pop("embedding")
            for name, gradient in grads.items():
                adam.apply(name, gradient)
            used_rows = (inputs + (np.arange(_INPUTS) << _BUCKET_BITS))[inputs > 0]
            rows, place = np.unique(used_rows, return_inverse=True)
            gradient = np.zeros((len(rows), _EMBEDDING), np.float32)
            np.add.at(gradient, place, np.broadcast_to(d_x[..., None, :], (*inputs.shape, _EMBEDDING))[inputs > 0])
            adam.apply("embedding", gradient[common[rows]], rows[common[rows]])
        worst = np.array([w.max() for w in network.all_windows([documents[i] for i in aside])])
        shift = _threshold(worst, labels[aside])
        # Wrong decisions first; among equals the pass whose scores lie furthest from the cut.
        quality = (np.mean((worst > shift) == labels[aside]), np.mean(np.abs(np.tanh(worst - shift))))
        if best is None or quality > best[0]:
            best = quality, {k: v.copy() for k, v in network.weights.items()}, shift
    return Network(*best[1:])


def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest wrong decisions; of equally good ones the middle one."""
    order = np.argsort(scores)
    ranked = labels[order]
    wrong = np.concatenate([[0], np.cumsum(ranked)]) + (1 - ranked).sum() - np.concatenate([[0], np.cumsum(1 - ranked)])
    ends = np.concatenate([[scores.min() - 1], scores[order], [scores.max() + 1]])
    best = np.flatnonzero(wrong == wrong.min())
    cut = best[len(best) // 2]
    return float((ends[cut] + ends[cut + 1]) / 2)


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row, the fitted network's arrays as a numpy archive, from all rows of the sample."""
    sample = pa.Table.from_batches([b.cast(_SAMPLE) for b in batches], _SAMPLE).sort_by("draw").combine_chunks()
    texts = sample["text"].chunk(0) if len(sample) else pa.array([], pa.string())
    network = fit([w.copy() for w in word_inputs(texts)], sample["label"].to_numpy().astype(np.float32))
    packed = io.BytesIO()
    np.savez(packed, shift=network.shift, **network.weights)
    yield pa.RecordBatch.from_arrays([pa.array([packed.getvalue()], pa.binary())], ["network"])


_SAMPLE = pa.schema([("draw", pa.int64()), ("label", pa.bool_()), ("text", pa.string())])


def train(docs: DataFrame, labels: DataFrame) -> Network:
    """Fit on :data:`SAMPLE_DOCUMENTS` labelled documents at most, chosen by a hash of their ids.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1). Half of
    the places go to toxic documents if there are as many. The sample is drawn
    from the labels alone, so texts of other documents are not moved. Rows
    without a label or text, and texts above :data:`SAMPLE_BYTES` bytes, are
    not used; of rows that repeat an id, only the one whose text sorts first is.
    """
    known = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") > 0).alias("label"))
    drawn = known.withColumn("draw", F.xxhash64("doc_id"))
    toxic = drawn.filter("label").orderBy("draw").limit(SAMPLE_DOCUMENTS // 2).collect()
    clean = drawn.filter("not label").orderBy("draw").limit(SAMPLE_DOCUMENTS - len(toxic)).collect()
    chosen = docs.sparkSession.createDataFrame([tuple(r) for r in toxic + clean], drawn.schema)
    sample = docs.join(F.broadcast(chosen), "doc_id").filter(F.octet_length("text") <= SAMPLE_BYTES)
    # The sample is bounded, so one task can hold it; the driver only receives the weights.
    fitted = sample.groupBy("draw", "label").agg(F.min("text").alias("text")).repartition(1).mapInArrow(_fit_sample, "network binary").collect()
    if not fitted:
        return fit([], np.empty(0, np.float32))
    weights = dict(np.load(io.BytesIO(fitted[0].network)))
    return Network(weights, float(weights.pop("shift")))


def score_toxicity(docs: DataFrame, network: Network, text_col: str = "text") -> DataFrame:
    """``record`` (the whole input row as a struct) and ``score``, from 0 to 1, for every row.

    All windows of the whole text count. Null texts and texts without words
    score 0. Only the text decides, so equal texts have equal scores.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"), F.col(text_col).alias("text"))
    shipped = docs.sparkSession.sparkContext.broadcast((network.weights, network.shift))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Network(*shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                scores = own.scores(list(word_inputs(part.column("text"))))
                yield pa.RecordBatch.from_arrays([part.column("record"), pa.array(scores, pa.float64())], ["record", "score"])

    return packed.mapInArrow(score, f"record {packed.schema['record'].dataType.simpleString()}, score double")


def held_out(id_col: str = "doc_id") -> F.Column:
    """A fixed fifth of the documents from which no label is learned."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def learn_from(docs: DataFrame, labels: DataFrame) -> Network:
    """Train on the labelled documents that are not held out."""
    return train(docs.select("doc_id", "text"), labels.filter(~held_out()).select("doc_id", "toxic"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document, with the fifth that was not learned from marked."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, learn_from(docs, table(spark, folder, "labels")))
    return scored.select(
        "record.doc_id", held_out("record.doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
