"""Toxicity by a chain of linear classifiers.

The categories are predicted one after the other. Each model sees the text's
telling words and word beginnings and the probabilities of all categories before
it. While training, those probabilities come from models that never saw the row
(out-of-fold predictions), as they will for new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.llm.textbytes import ALNUM_WORDS, Words, slices, span_hashes

#: Labelled texts to learn from for each combination of labels.
SAMPLE = 1500
FOLDS = 3
#: Most telling features a model uses.
FEATURES = 400
_BEGINNINGS = (4, 5, 6)
_ROWS = 2048


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, hash) of the words, then of the words' first 4, 5 and 6 bytes."""
    w = Words(column, ALNUM_WORDS)
    yield w.rows, w.hashes
    for n in _BEGINNINGS:
        long = w.ends - w.starts > n
        yield w.rows[long], span_hashes(w.values, w.starts[long], w.starts[long] + n) ^ np.uint64(n)


@dataclass
class LinearModel:
    """Logistic regression on the presence of some features and on earlier probabilities."""

    hashes: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, rows: np.ndarray, hashes: np.ndarray, earlier: np.ndarray, target: np.ndarray, weight: np.ndarray) -> LinearModel:
        """``rows`` and ``hashes`` are distinct pairs; ``earlier`` has a column per category before this one.

        A text counts ``weight`` times.
        """
        if not len(target):
            return cls(np.zeros(0, np.uint64), np.append(np.zeros(earlier.shape[1]), -5.0))
        n, positive = weight.sum(), max((weight * target).sum(), 1e-9)
        known, place = np.unique(hashes, return_inverse=True)
        both = np.bincount(place, (weight * target)[rows], len(known))
        count = np.bincount(place, weight[rows], len(known))
        texts = np.bincount(place, minlength=len(known))
        # Chi-square of feature and label; a feature of fewer than five texts tells nothing.
        expected = count * positive / n
        score = np.where(texts >= 5, (both - expected) ** 2 / np.maximum(expected * (1 - positive / n), 1e-9), 0)
        best = np.argsort(-score, kind="stable")[:FEATURES]
        best = np.sort(best[score[best] > 15])
        model = cls(known[best], np.zeros(len(best) + earlier.shape[1] + 1))
        x = model._matrix(rows, hashes, earlier)
        penalty = np.append(np.full(x.shape[1] - 1, 0.3), 1e-6)
        for _ in range(12):  # Newton steps
            p = 1 / (1 + np.exp(-x @ model.weights))
            slope = x.T @ (weight * (target - p)) - penalty * model.weights
            step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + np.diag(penalty), slope)
            model.weights += step
            if np.abs(step).max() < 1e-6:
                break
        return model

    def _matrix(self, rows: np.ndarray, hashes: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        x = np.zeros((len(earlier), len(self.hashes)))
        if len(self.hashes):
            place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            known = self.hashes[place] == hashes
            x[rows[known], place[known]] = 1
        return np.hstack([x, earlier, np.ones((len(earlier), 1))])

    def predict(self, rows: np.ndarray, hashes: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._matrix(rows, hashes, earlier) @ self.weights, -50, 50)))


class ToxicityChain:
    def __init__(self, categories: list[str]):
        self.categories, self.models = categories, []
        self.seen = np.zeros(1 << 20, bool)

    def fit(self, rows: np.ndarray, hashes: np.ndarray, labels: np.ndarray, weight: np.ndarray) -> ToxicityChain:
        """``labels`` has a row per text and a column per category; a text counts ``weight`` times."""
        n = len(labels)
        fold = np.random.default_rng(0).permutation(n) % FOLDS
        earlier = np.zeros((n, 0))
        for c in range(len(self.categories)):
            self.models.append(LinearModel.fit(rows, hashes, earlier, labels[:, c], weight))
            unseen = np.zeros(n)
            for k in range(FOLDS):
                inside = fold != k
                number = np.cumsum(inside) - 1
                used = inside[rows]
                model = LinearModel.fit(number[rows[used]], hashes[used], earlier[inside], labels[inside, c], weight[inside])
                unseen[~inside] = model.predict(rows, hashes, earlier)[~inside]
            earlier = np.column_stack([earlier, unseen])
        for model in self.models:
            self.seen[model.hashes >> np.uint64(44)] = True
        return self

    def predict(self, column: pa.Array) -> np.ndarray:
        """Probability of each category (columns) for each text (rows)."""
        found = [(r[k], h[k]) for r, h in features(column) for k in [self.seen[h >> np.uint64(44)]]]
        rows, hashes = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        order = np.argsort(rows, kind="stable")
        rows, hashes = rows[order], hashes[order]
        blocks = [np.zeros((0, len(self.models)))]
        for at in range(0, len(column), _ROWS):
            a, b = np.searchsorted(rows, [at, at + _ROWS])
            chain = np.zeros((min(_ROWS, len(column) - at), 0))
            for model in self.models:
                chain = np.column_stack([chain, model.predict(rows[a:b] - at, hashes[a:b], chain)])
            blocks.append(chain)
        return np.concatenate(blocks)


def _distinct_features(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in columns:
        parts = [pa.array([], pa.binary())]
        for part in slices(pa.record_batch([column], ["text"]), "text"):
            rows, hashes = map(np.concatenate, zip(*features(part.column(0))))
            order = np.argsort(rows, kind="stable")
            cuts = np.searchsorted(rows[order], np.arange(1, part.num_rows))
            parts.append(pa.array([np.unique(h).tobytes() for h in np.split(hashes[order], cuts)], pa.binary()))
        yield pa.concat_arrays(parts)


def drawn_documents(documents: DataFrame, labels: DataFrame, categories: list[str], id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """Up to about ``sample`` documents of each combination of labels, drawn by a hash of ``id``, with its full count ``_n``.

    The draw is made among the labels, so only the texts of drawn documents are moved.
    """
    known = labels.select(id, *categories).dropna()
    counts = known.groupBy(*categories).count().withColumnRenamed("count", "_n")
    draw = F.pmod(F.xxhash64(id), F.lit(1 << 40)) / float(1 << 40)
    # A few thousand rows of numbers, whatever the size of the tables.
    chosen = known.join(F.broadcast(counts), categories).filter(draw * F.col("_n") < sample)
    return documents.select(id, text).dropna().join(F.broadcast(chosen), id)


def train(documents: DataFrame, labels: DataFrame, categories: list[str], id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> ToxicityChain:
    """Learn the chain from documents drawn by :func:`drawn_documents`.

    A drawn text stands for all of its combination, so a probability means the same however many texts
    there are. Rows with a null label or text teach nothing, nor do labels without a document. A category
    without any label is predicted as rare.
    """
    drawn = drawn_documents(documents, labels, categories, id, text, sample)
    table = drawn.select(*categories, "_n", F.arrow_udf(_distinct_features, "binary")(F.col(text).cast("string")).alias("features")).toArrow()
    sets = [np.frombuffer(f, np.uint64) for f in table["features"].to_pylist()]
    labels = np.column_stack([np.array(table[c].to_pylist(), float) for c in categories])
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, kind, number = np.unique(labels, axis=0, return_inverse=True, return_counts=True)
    weight = np.array(table["_n"].to_pylist(), float) / number[kind.ravel()]
    # One on average: the penalty of a model's weights then depends on the texts it has seen.
    weight *= len(weight) / max(weight.sum(), 1)
    return ToxicityChain(categories).fit(rows, np.concatenate([np.zeros(0, np.uint64), *sets]), labels, weight)


def with_toxicity(df: DataFrame, chain: ToxicityChain, text: str = "text") -> DataFrame:
    """Add ``p_<category>`` for each category of the chain. A null text counts as empty."""
    shared = df.sparkSession.sparkContext.broadcast(chain)

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [shared.value.predict(p.column(0)) for p in slices(pa.record_batch([column], ["text"]), "text")]
            yield pa.array([row for part in parts for row in part.tolist()], pa.list_(pa.float64()))

    scored = df.withColumn("_p", F.arrow_udf(predict, "array<double>")(F.col(text).cast("string")))
    return scored.withColumns({f"p_{c}": F.col("_p")[i] for i, c in enumerate(chain.categories)}).drop("_p")


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: the chance that it is of low quality and, given that, toxic; ``toxic`` is the verdict."""
    judged = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic").dropDuplicates(["doc_id"])
    texts = documents.select("doc_id", "text")
    chain = train(texts, judged, ["low_quality", "toxic"])
    return with_toxicity(texts, chain).select("doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("toxic"))
