"""A toxicity classifier that mentions of social groups can't tip.

Features are words and the beginnings of words that a document holds.  Spark
counts them over the training rows, and those that toxic and clean documents
differ in most go into a ridge logistic regression.  Besides the labels it
fits counterfactuals: every training document that names a social group is
paired with a copy that names another group instead, and the squared change of
the score between the two is penalised.

Null and empty texts get the score of a text without any feature.  Rows without
a label don't train.  Training uses at most 20,000 labelled rows, chosen by a
hash of doc_id; without toxic rows among them every score is near 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from .decontamination import words_of
from .tables import stored

TRAINING_ROWS = 20_000
FEATURES = 1024
LEAST_ROWS = 5
BEGINNINGS = range(3, 12)  # bytes
RIDGE = 1.0
COUNTERFACTUAL = 100.0
#: Terms that stand for groups of people; a counterfactual takes the next one of its line.
IDENTITIES = [
    "women men",
    "woman man",
    "girls boys",
    "black white asian latino",
    "muslim christian jewish hindu buddhist atheist",
    "muslims christians jews hindus buddhists atheists",
    "gay straight lesbian bisexual transgender",
    "immigrant native refugee foreigner",
    "immigrants natives refugees foreigners",
    "disabled deaf blind",
    "old young",
]
SWAPS = {a: b for line in IDENTITIES for a, b in zip(line.split(), [*line.split()[1:], line.split()[0]])}
IDENTITY = re.compile(rf"\b({'|'.join(sorted(SWAPS, key=len, reverse=True))})\b", re.IGNORECASE)


def counterfactual(text: str) -> str:
    """The text with every group it names swapped for another."""
    return IDENTITY.sub(lambda m: SWAPS[m[0].lower()], text)


def features_of(word: bytes) -> list[bytes]:
    """The word itself, marked by its end, and its beginnings."""
    return [word + b" ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


class Model:
    """Weights by feature."""

    def __init__(self, weights: dict[bytes, float], bias: float):
        self.weights, self.bias, self.known = weights, bias, {}

    def found(self, text: str | None) -> set[bytes]:
        """The model's features in a text."""
        out: set[bytes] = set()
        for word in set(words_of(text)):
            if word not in self.known:
                if len(self.known) > 300_000:
                    self.known.clear()
                self.known[word] = [f for f in features_of(word) if f in self.weights]
            out.update(self.known[word])
        return out

    def score(self, text: str | None) -> float:
        return float(np.exp(-np.logaddexp(0, -self.bias - sum(self.weights[f] for f in sorted(self.found(text))))))


def telling_features(training: DataFrame) -> list[bytes]:
    """The features that depend most on the label, by the chi-squared test."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(), Counter()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns)):
                seen[toxic].update({f for w in set(words_of(text)) if len(w) <= 64 for f in features_of(w)})
            for toxic, own in enumerate(seen):
                names = pa.array(own, pa.binary()), pa.array(own.values(), pa.int64())
                yield pa.RecordBatch.from_arrays([*names, pa.repeat(pa.scalar(toxic, pa.int32()), len(own))], ["feature", "n", "toxic"])

    counts = training.select("text", "toxic").mapInArrow(count, "feature binary, n long, toxic int")
    clean, toxic = (F.sum(F.when(F.col("toxic") == t, F.col("n")).otherwise(0)) for t in (0, 1))
    totals = training.groupBy().agg(F.count_if(F.col("toxic") == 0).alias("all_clean"), F.count_if(F.col("toxic") == 1).alias("all_toxic"))
    n, everything = F.col("of_toxic") + F.col("of_clean"), F.col("all_toxic") + F.col("all_clean")
    lean = F.col("of_toxic") / F.col("all_toxic") - F.col("of_clean") / F.col("all_clean")
    surprise = lean * lean / (n * (everything - n))  # chi-squared, but for a factor that all features share
    rows = (
        counts.groupBy("feature")
        .agg(clean.alias("of_clean"), toxic.alias("of_toxic"))
        .where(F.col("of_clean") + F.col("of_toxic") >= LEAST_ROWS)
        .join(F.broadcast(totals))  # one row
        .where(n < everything)
        .orderBy(F.desc(surprise), "feature")
        .limit(FEATURES)
    )
    return [bytes(r.feature) for r in rows.collect()]


def fit(labelled: DataFrame) -> Model:
    """Train on ``labelled`` (doc_id, text, toxic); at most 20,000 rows of up to 1,024 features reach the driver."""
    rows = labelled.where("toxic in (0, 1)").select(F.col("doc_id").alias("id"), F.col("text").cast("string"), F.col("toxic").cast("int"))
    chosen = rows.select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    training = stored(rows.join(chosen, "id", "left_semi").dropDuplicates(["id"]), "training")
    names = telling_features(training)
    places = {f: i for i, f in enumerate(names)}

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(dict.fromkeys(names, 0.0), 0.0)
        at = lambda text: sorted(places[f] for f in model.found(text))
        for batch in batches:
            texts = [t or "" for t in batch.column(0).to_pylist()]
            own = [at(t) for t in texts]
            other = [at(counterfactual(t)) if IDENTITY.search(t) else o for t, o in zip(texts, own)]
            lists = pa.array(own, pa.list_(pa.int32())), pa.array(other, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*lists, batch.column(1)], ["own", "other", "toxic"])

    examples = training.select("text", "toxic").mapInArrow(found, "own array<int>, other array<int>, toxic int").collect()
    weights, bias = ridge_regression([tuple(r) for r in examples], len(names))
    return Model({f: w for f, w in zip(names, weights.tolist())}, bias)


def ridge_regression(examples: list[tuple[list[int], list[int], int]], n: int) -> tuple[np.ndarray, float]:
    """Weights and bias by Newton's method; an example is (its features, its counterfactual's, label)."""
    x, change = np.zeros((len(examples), n + 1), np.int8), np.zeros((n + 1, n + 1))
    for row, (own, other, _) in zip(x, examples):
        row[own] = row[n] = 1
        if own != other:
            moved = np.zeros(n + 1)
            moved[other] += 1
            moved[own] -= 1
            change += np.outer(moved, moved)
    y = np.array([label for *_, label in examples], float)
    w = np.zeros(n + 1)
    w[n] = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 20))
    penalty = np.diag([RIDGE] * n + [1e-3]) + COUNTERFACTUAL * change
    start = np.append(np.zeros(n), w[n])
    parts = [slice(at, at + 2000) for at in range(0, len(y), 2000)]

    def loss(w: np.ndarray) -> float:
        margins = np.concatenate([x[p] @ w for p in parts] or [y])
        return float(np.sum(np.logaddexp(0, margins) - y * margins) + (w - start) @ penalty @ (w - start) / 2)

    now = loss(w)
    for _ in range(30):
        slope, curve = penalty @ (w - start), penalty.copy()
        for part in parts:
            own = x[part].astype(np.float64)
            p = np.exp(-np.logaddexp(0, -own @ w))
            slope += own.T @ (p - y[part])
            curve += own.T @ (own * (p * (1 - p))[:, None])
        step = np.linalg.solve(curve, slope)
        while (after := loss(w - step)) > now and np.abs(step).max() > 1e-9:
            step /= 2
        w, gain, now = w - step, now - after, after
        if gain < 1e-6 * now:
            break
    return w[:n], float(w[n])


def score(model: Model, text: Column) -> Column:
    """Probability that a text is toxic."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array((model.score(t.as_py()) for t in texts), pa.float64())

    return scores(text)
