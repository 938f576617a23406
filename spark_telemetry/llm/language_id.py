"""Language of whole texts from a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in windows, once forwards and once backwards,
and gives every position a probability for each language; a document's
probabilities are the mean over all its positions.  It is trained here, in numpy,
by backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Bytes the network reads in one go, and windows it reads side by side.
WINDOW, SIDE_BY_SIDE = 96, 512
HIDDEN = 16
#: The language of a text that has no letter.
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteNetwork:
    """Two gated recurrent layers, one per direction, and a softmax per position.

    ``enter`` holds what each byte adds to the update gate, the reset gate and
    the candidate state, ``again`` what the previous state adds.  Byte 0 fills
    windows up and is never labelled.
    """

    def __init__(self, languages: list[str], seed: int = 1):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.weights = {
            "enter": rng.normal(0, 0.3, (2, 256, 3 * HIDDEN)).astype(np.float32),
            "again": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, 3 * HIDDEN)).astype(np.float32),
            "leave": rng.normal(0, HIDDEN**-0.5, (2, HIDDEN, len(languages))).astype(np.float32),
            "bias": np.zeros(len(languages), np.float32),
        }

    def _states(self, windows: np.ndarray, keep: list) -> np.ndarray:
        """States (direction, position, window, unit) after every byte; ``keep`` takes what the way back needs."""
        enter, again = self.weights["enter"], self.weights["again"]
        count, length = windows.shape
        read = np.ascontiguousarray(np.stack([windows.T, windows.T[::-1]]))
        states = np.empty((2, length, count, HIDDEN), np.float32)
        state = np.zeros((2, count, HIDDEN), np.float32)
        for t in range(length):
            new = np.stack([enter[0].take(read[0, t], 0), enter[1].take(read[1, t], 0)])
            old = state @ again
            gates = _sigmoid(new[..., :2 * HIDDEN] + old[..., :2 * HIDDEN])
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            candidate = np.tanh(new[..., 2 * HIDDEN:] + reset * old[..., 2 * HIDDEN:])
            keep.append((state, update, reset, candidate, old[..., 2 * HIDDEN:]))
            state = candidate + update * (state - candidate)
            states[:, t] = state
        states[1] = states[1, ::-1].copy()  # both directions by position
        return states

    def _probabilities(self, states: np.ndarray) -> np.ndarray:
        leave = self.weights["leave"]
        scores = states[0] @ leave[0] + states[1] @ leave[1] + self.weights["bias"]
        np.exp(scores - scores.max(-1, keepdims=True), out=scores)
        return scores / scores.sum(-1, keepdims=True)

    def position_probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probabilities (position, language, window), without what training keeps.

        Windows come last, so every step works on whole rows of memory in place;
        halved gate weights turn the sigmoid into a plain hyperbolic tangent.
        """
        halved = np.repeat(np.float32([0.5, 0.5, 1]), HIDDEN)
        enter, again, leave = (np.ascontiguousarray(w.transpose(0, 2, 1)) for w in (
            self.weights["enter"] * halved, self.weights["again"] * halved, self.weights["leave"]))
        count, length = windows.shape
        read = np.ascontiguousarray(np.stack([windows.T, windows.T[::-1]]))
        scores = np.empty((2, length, len(self.languages), count), np.float32)
        state = np.zeros((2, HIDDEN, count), np.float32)
        new, old = np.empty((2, 2, 3 * HIDDEN, count), np.float32)
        gates, candidate = new[:, :2 * HIDDEN], new[:, 2 * HIDDEN:]
        for t in range(length):
            for way in (0, 1):
                np.take(enter[way], read[way, t], axis=1, out=new[way], mode="clip")
            np.matmul(again, state, out=old)
            gates += old[:, :2 * HIDDEN]
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += old[:, 2 * HIDDEN:] * gates[:, HIDDEN:]
            np.tanh(candidate, out=candidate)
            state -= candidate
            state *= gates[:, :HIDDEN]
            state += candidate
            np.matmul(leave, state, out=scores[:, t])
        found = scores[0] + scores[1, ::-1] + self.weights["bias"][:, None]
        np.exp(found - found.max(1, keepdims=True), out=found)
        return found / found.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss over all labelled positions and its gradient by every weight."""
        keep: list = []
        states = self._states(windows, keep)
        probabilities = self._probabilities(states)
        real = (windows.T > 0)[..., None]
        wanted = np.eye(len(self.languages), dtype=np.float32)[labels]
        loss = -float((np.log((probabilities * wanted).sum(-1, keepdims=True) + 1e-9) * real).sum() / real.sum())
        wrong = ((probabilities - wanted) * real / real.sum()).astype(np.float32)
        leave, again = self.weights["leave"], self.weights["again"]
        found = {"leave": np.einsum("dtbh,tbk->dhk", states, wrong, optimize=True), "bias": wrong.sum((0, 1)),
                 "again": np.zeros_like(again), "enter": np.zeros_like(self.weights["enter"])}
        outer = np.stack([wrong @ leave[0].T, (wrong @ leave[1].T)[::-1]])  # in reading order
        back = np.zeros_like(keep[0][0])
        entered = np.empty((2, len(keep), len(windows), 3 * HIDDEN), np.float32)
        for t in reversed(range(len(keep))):
            state, update, reset, candidate, recalled = keep[t]
            back = back + outer[:, t]
            to_candidate = back * (1 - update) * (1 - candidate**2)
            to_update = back * (state - candidate) * update * (1 - update)
            to_reset = to_candidate * recalled * reset * (1 - reset)
            entered[:, t] = np.concatenate([to_update, to_reset, to_candidate], -1)
            through = np.concatenate([to_update, to_reset, to_candidate * reset], -1)
            found["again"] += state.transpose(0, 2, 1) @ through
            back = back * update + through @ again.transpose(0, 2, 1)
        for way, read in enumerate((windows.T, windows.T[::-1])):
            chosen = np.eye(256, dtype=np.float32)[read.reshape(-1)]
            found["enter"][way] = chosen.T @ entered[way].reshape(-1, 3 * HIDDEN)
        return loss, found

    def train(self, windows: np.ndarray, labels: np.ndarray, steps: int = 600, batch: int = 96, seed: int = 2) -> None:
        """Adam steps over random batches; some windows are cut short, as a text's last one is."""
        rng = np.random.default_rng(seed)
        first = {k: np.zeros_like(w) for k, w in self.weights.items()}
        second = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = rng.integers(0, len(windows), batch)
            shown = windows[chosen].copy()
            shown[np.arange(WINDOW) >= np.where(rng.random(batch) < 0.3, rng.integers(2, WINDOW, batch), WINDOW)[:, None]] = 0
            _, found = self.gradients(shown, labels[chosen])
            rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
            steep = max(1.0, np.sqrt(sum(float((slope**2).sum()) for slope in found.values())))
            for name, slope in found.items():
                slope = slope / steep
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope**2 - second[name])
                self.weights[name] -= (rate * (first[name] / (1 - 0.9**step))
                                       / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean probability of each language over all positions of every text; zeros for an empty one."""
        windows, counts = as_windows(texts)
        sums = np.zeros((len(windows) + 1, len(self.languages)))
        for at in range(0, len(windows), SIDE_BY_SIDE):
            some = windows[at:at + SIDE_BY_SIDE]
            some = some[:, :int((some > 0).any(0).sum())]
            sums[at:at + len(some)] = (self.position_probabilities(some) * (some.T > 0)[:, None]).sum(0).T
        pooled = np.add.reduceat(sums, np.minimum(np.cumsum(counts) - counts, len(windows)), axis=0) if len(texts) else sums[:0]
        pooled[counts == 0] = 0
        return pooled / np.maximum(pooled.sum(1, keepdims=True), 1e-12)


def as_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of all texts in windows filled up with zeros, and each text's number of windows."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts], np.int64)
    joined = b"".join([t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, counts.tolist())])
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), counts


def train_network(labelled: DataFrame, texts_per_language: int = 400, stretch: int = 960, text_col: str = "text",
                  lang_col: str = "lang") -> ByteNetwork | None:
    """Train on at most ``texts_per_language`` different texts of every language, a
    stretch of at most ``stretch`` characters from anywhere in each.

    The driver receives that bounded sample only.  A text's hash says which of a
    language's places it competes for and where its stretch begins, so copies
    count once and the same table gives the same network.  Rows without text or
    language are left out; without any row there is no network.
    """
    start = F.pmod("hash", F.greatest(F.length("text") - stretch, F.lit(1))) + 1
    sample = (labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .where("lang is not null and trim(text) != ''").withColumn("hash", F.xxhash64("text"))
              .select("lang", "hash", F.substr("text", start, F.lit(stretch)).alias("text"))
              .groupBy("lang", F.pmod("hash", F.lit(texts_per_language)).alias("place"))
              .agg(F.min_by("text", "hash").alias("text")).collect())
    if not sample:
        return None
    sample.sort()
    languages = sorted({r.lang for r in sample})
    windows, counts = as_windows([r.text.lower().encode() for r in sample])
    network = ByteNetwork(languages)
    labels = np.repeat([languages.index(r.lang) for r in sample], counts)
    # as many windows of every language, whatever its share
    even = np.concatenate([np.resize(np.flatnonzero(labels == k), np.bincount(labels).max()) for k in range(len(languages))])
    network.train(windows[even], labels[even])
    return network


def identify_language(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Every row as (doc, lang_pred, score).

    ``doc`` is the whole input row, whatever its columns are named.  ``score`` is
    the document probability of the predicted language.  A null text, one without
    a letter, and any text when there is no network are undetermined, with score 0.
    """

    @F.arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        shown = [t if t and any(map(str.isalpha, t)) else "" for t in texts.to_pylist()]
        if network is None:
            return pa.StructArray.from_arrays([pa.array([UNDETERMINED] * len(shown), pa.string()),
                                               pa.array([0.0] * len(shown))], ["lang", "score"])
        found = network.document_probabilities([t.replace("\0", " ").lower().encode() for t in shown])
        best = found.argmax(1)
        names = [network.languages[k] if t else UNDETERMINED for k, t in zip(best, shown)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(found[np.arange(len(best)), best])],
                                          ["lang", "score"])

    return (docs.select(F.struct(*docs.columns).alias("doc"), predict(F.col(text_col)).alias("found"))
            .select("doc", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))


def held_out(id_: Column) -> Column:
    """A third of all documents, by a checksum of the id: never learned from."""
    return F.coalesce(F.crc32(id_.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of every document; a third of them is held out from training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    network = train_network(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), network).select(
        "doc.doc_id", held_out(F.col("doc.doc_id")).alias("held_out"), "lang_pred", "score")
