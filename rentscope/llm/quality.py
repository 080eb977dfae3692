"""Document quality scores from labelled documents, by attention over passages."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.session import read_table

PASSAGE_WORDS = 64
#: Characters counted one by one; others count as lower case, upper case, digit, space or non-ASCII byte.
SINGLE = b"\n\t.,;:!?'\"-|#%&*$@<>/\\()[]{}_=+~^`"
PAIR_BINS = 64


def _classes() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for number, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", bytes(range(128, 256)))):
        table[list(members)] = number + 1
    for number, octet in enumerate(SINGLE):
        table[octet] = number + 6
    return table


CLASS = _classes()
N_CLASSES = int(CLASS.max()) + 1
PAIR_BIN = np.random.default_rng(0).integers(0, PAIR_BINS, N_CLASSES * N_CLASSES)
N_FEATURES = N_CLASSES + PAIR_BINS + 4


def passage_features(text: str | None) -> np.ndarray:
    """One row of character and repetition features per passage of 64 words; an empty text has one row."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(1, -(-len(words) // PASSAGE_WORDS))
    out = np.zeros((n, N_FEATURES), np.float32)
    if not words:
        return out
    octets = np.frombuffer(data, np.uint8)
    blank = (octets == 32) | ((octets >= 9) & (octets <= 13))
    starts = ~blank
    starts[1:] &= blank[:-1]
    passage = np.maximum(np.cumsum(starts) - 1, 0) // PASSAGE_WORDS
    kind = CLASS[octets]
    singles = np.bincount(passage * N_CLASSES + kind, minlength=n * N_CLASSES).reshape(n, -1)
    pairs = np.bincount(passage[1:] * PAIR_BINS + PAIR_BIN[kind[:-1] * N_CLASSES + kind[1:]], minlength=n * PAIR_BINS).reshape(n, -1)
    size = singles.sum(axis=1, keepdims=True)
    out[:, :N_CLASSES] = singles / size
    out[:, N_CLASSES:-4] = pairs / size
    repeats = np.fromiter(map(eq, words, words[1:]), bool, len(words) - 1)
    first = np.arange(0, len(words), PASSAGE_WORDS)
    count = np.minimum(PASSAGE_WORDS, len(words) - first)
    out[:, -4] = np.bincount(np.flatnonzero(repeats) // PASSAGE_WORDS, minlength=n) / count
    out[:, -3] = [len(set(words[i : i + PASSAGE_WORDS])) for i in first.tolist()] / count
    out[:, -2] = size[:, 0] / count / 10
    out[:, -1] = count / PASSAGE_WORDS
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Gated attention over encoded passages.

    Each passage is encoded as ``h = tanh(x W)``; its weight in the document is
    the softmax of ``w . (tanh(h V) * sigmoid(h U))``; the weighted sum of the
    encodings gives the score.
    """

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, rows: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """All steps for passages ``rows``; ``starts`` has the first row of each document."""
        p = self.weights
        x = np.clip((rows - self.mean) / self.scale, -8, 8)
        owner = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
        h = np.tanh(x @ p["W"] + p["b"])
        g, s = np.tanh(h @ p["V"]), _sigmoid(h @ p["U"])
        e = (g * s) @ p["w"]
        e = np.exp(e - np.maximum.reduceat(e, starts)[owner])
        a = e / np.add.reduceat(e, starts)[owner]
        z = np.add.reduceat(a[:, None] * h, starts)
        return {"x": x, "owner": owner, "h": h, "g": g, "s": s, "a": a, "z": z, "score": _sigmoid(z @ p["c"] + p["c0"])}

    def gradients(self, rows: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        p, f = self.weights, self.forward(rows, starts)
        error = (f["score"] - labels) / len(labels)
        from_z = (error[:, None] * p["c"])[f["owner"]]
        h, g, s, a = f["h"], f["g"], f["s"], f["a"]
        on_a = (h * from_z).sum(axis=1)
        on_e = a * (on_a - np.add.reduceat(a * on_a, starts)[f["owner"]])
        on_gate = on_e[:, None] * p["w"]
        on_g, on_s = on_gate * s * (1 - g * g), on_gate * g * s * (1 - s)
        on_h = (a[:, None] * from_z + on_g @ p["V"].T + on_s @ p["U"].T) * (1 - h * h)
        return {
            "W": f["x"].T @ on_h, "b": on_h.sum(axis=0), "V": h.T @ on_g, "U": h.T @ on_s,
            "w": (g * s).T @ on_e, "c": f["z"].T @ error, "c0": error.sum(keepdims=True),
        }

    def scores(self, texts: list[str | None]) -> np.ndarray:
        bags = [passage_features(text) for text in texts]
        starts = np.cumsum([0, *map(len, bags[:-1])])
        return self.forward(np.concatenate(bags), starts)["score"]


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, steps: int = 1500, batch: int = 64, rate: float = 0.01, seed: int = 0) -> AttentionModel:
    """Fit the model with Adam on one passage matrix and one 0/1 label per document."""
    random = np.random.default_rng(seed)
    rows = np.concatenate(bags)
    shapes = {"W": (N_FEATURES, hidden), "b": (hidden,), "V": (hidden, hidden), "U": (hidden, hidden), "w": (hidden,), "c": (hidden,), "c0": (1,)}
    weights = {k: random.normal(0, shape[0] ** -0.5, shape) * (k not in ("b", "c0")) for k, shape in shapes.items()}
    model = AttentionModel(rows.mean(axis=0), rows.std(axis=0) + 0.01, weights)
    moments = {k: (np.zeros(shape), np.zeros(shape)) for k, shape in shapes.items()}
    for step in range(1, steps + 1):
        some = random.integers(0, len(bags), batch)
        chosen = [bags[i] for i in some]
        slopes = model.gradients(np.concatenate(chosen), np.cumsum([0, *map(len, chosen[:-1])]), labels[some])
        for k, slope in slopes.items():
            slope = slope + 1e-4 * weights[k]
            first, second = moments[k]
            first += 0.1 * (slope - first)
            second += 0.001 * (slope * slope - second)
            pace = rate * (1 - step / (steps + 1))
            weights[k] -= pace * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return model


def _spread(rows: np.ndarray, most: int) -> np.ndarray:
    """At most so many rows, at even distances."""
    return rows if len(rows) <= most else rows[np.linspace(0, len(rows) - 1, most).astype(np.int64)]


def train_quality_model(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_passages: int = 256) -> AttentionModel | float:
    """Learn from at most ``max_documents`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); rows with a NULL in
    either are ignored. Where only one label occurs, or none, the result is that
    label's smoothed share instead of a model. Features are made on the
    executors; only those of the chosen documents come to the driver, for at
    most ``max_passages`` passages spread evenly over a longer text.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_documents)

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: _spread(passage_features(text), max_passages).tobytes())

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", features("text").alias("passages")).collect()
    rows.sort(key=lambda row: (row.doc_id, bytes(row.passages)))
    target = np.array([row.quality for row in rows], float)
    if len(set(target)) < 2:
        return float((target.sum() + 1) / (len(target) + 2))
    return fit([np.frombuffer(row.passages, np.float32).reshape(-1, N_FEATURES) for row in rows], target)


def quality_score(model: AttentionModel | float, text: str | Column = "text") -> Column:
    """Score of a text between 0 and 1: how likely its label is 1. NULL counts as empty."""
    if isinstance(model, float):
        return F.lit(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [model.scores(texts.iloc[i : i + 128].tolist()) for i in range(0, len(texts), 128)]
        return pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))


def keep_good_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the documents that the model finds bad; columns stay as they are."""
    score = quality_score(train_quality_model(docs, labels))
    return docs.where(score >= threshold)


def held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document belongs to the third of all ids that training never sees."""
    return F.crc32(F.encode(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), "UTF-8")) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels outside the held-out third."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = train_quality_model(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
