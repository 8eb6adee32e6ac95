"""Language identification with string kernels.

Two texts are alike if they share many of the byte sequences of one to three
letters that occur in them, whatever their counts (a blended-spectrum presence
kernel, normalised to one for equal texts). A few labelled texts serve as
Nyström landmarks: every text is described by its kernel values with them, and
kernel ridge regression fits one score per language against the rest. Texts are
scored in blocks, as a presence matrix times the landmarks' matrix times the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripyard.llm.textbytes import LOWER, slices, text_buffer

#: Labelled texts per language to learn from, and how many of them are landmarks.
SAMPLE = 1000
LANDMARKS = 24
RIDGE = 0.1
UNKNOWN = "und"
_ROWS = 1024  # texts in one matrix product

# Six bits for a byte: 0 for anything that is no letter, 1-26 for a-z, 27-63 for the bytes of other characters.
_LETTER = np.zeros(256, np.int32)
_LETTER[0x61:0x7B] = np.arange(1, 27)
_LETTER[0x80:] = 27 + np.arange(128) % 37
_LETTER = _LETTER[LOWER]
_GRAMS = 64**3 + 64**2 + 64


def grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, gram) of every sequence of one, two and three letters, with repeats."""
    values, offsets = text_buffer(column)
    c = _LETTER[values]
    row = np.repeat(np.arange(len(column)), np.diff(offsets))
    n = len(c)
    two = np.flatnonzero(row[: max(n - 1, 0)] == row[1:])
    three = np.flatnonzero(row[: max(n - 2, 0)] == row[2:])
    ids = [64**3 + 64**2 + c, 64**3 + 64 * c[two] + c[two + 1], 64 * (64 * c[three] + c[three + 1]) + c[three + 2]]
    return np.concatenate([row, row[two], row[three]]), np.concatenate(ids)


@dataclass
class LanguageModel:
    """``places`` maps a gram to its column among those of the landmarks, 0 if none has it."""

    places: np.ndarray
    landmarks: np.ndarray
    languages: list[str]
    weights: np.ndarray | None = None

    @classmethod
    def of(cls, texts: list[str], languages: list[str]) -> LanguageModel:
        rows, ids = grams(pa.array(texts, pa.string()))
        used = np.unique(ids)
        places = np.zeros(_GRAMS, np.int32)
        places[used] = np.arange(1, len(used) + 1)
        model = cls(places, np.zeros((0, len(used) + 1), np.float32), languages)
        model.landmarks = model._presence(rows, ids, len(texts))
        return model

    def _presence(self, rows: np.ndarray, ids: np.ndarray, n: int) -> np.ndarray:
        """One row per text with equal values for the grams it has, of length one."""
        x = np.zeros((n, self.landmarks.shape[1]), np.float32)
        x[rows, self.places[ids]] = 1
        x[:, 0] = 0
        return x / np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))

    def kernel(self, column: pa.Array) -> np.ndarray:
        """Kernel values of each text with each landmark."""
        out = [np.zeros((0, len(self.landmarks)), np.float32)]
        for at in range(0, len(column), _ROWS):
            part = column.slice(at, _ROWS)
            out.append(self._presence(*grams(part), len(part)) @ self.landmarks.T)
        return np.concatenate(out)

    def fit(self, kernel: np.ndarray, languages: list[str], ridge: float = RIDGE) -> None:
        """Ridge regression of +1 for a language and -1 for the others, all languages weighing the same."""
        between = self.landmarks @ self.landmarks.T
        target = np.where(np.array(languages)[:, None] == np.array(self.languages), 1.0, -1.0)
        weight = (target > 0) @ (1 / np.maximum((target > 0).sum(0), 1))
        x = np.hstack([kernel, np.ones((len(kernel), 1))]).astype(float)
        penalty = np.zeros((x.shape[1],) * 2)
        penalty[:-1, :-1] = between + 1e-3 * np.eye(len(between))
        scale = ridge / len(self.landmarks)
        self.weights = np.linalg.solve((x * weight[:, None]).T @ x + scale * penalty, (x * weight[:, None]).T @ target)

    def predict(self, column: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) per text; UNKNOWN and 0 for one without letters."""
        margins = self.kernel(column) @ self.weights[:-1] + self.weights[-1]
        shares = np.exp(4 * (margins - margins.max(1, keepdims=True)))
        shares /= shares.sum(1, keepdims=True)
        best, values, offsets = margins.argmax(1), *text_buffer(column)
        latin = np.concatenate([[0], np.cumsum((_LETTER[values] > 0) & (_LETTER[values] < 27))])
        has = latin[offsets[1:]] > latin[offsets[:-1]]
        for i in np.flatnonzero(~has).tolist():
            has[i] = any(c.isalpha() for c in values[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace"))
        return [self.languages[b] if h else UNKNOWN for b, h in zip(best.tolist(), has.tolist())], np.where(has, shares.max(1), 0.0)


def _arrow_texts(df: DataFrame, text: str, label: str) -> tuple[pa.Array, list[str]]:
    table = df.select(F.col(text).cast("string").alias("text"), label).toArrow()
    return table["text"].combine_chunks(), table[label].to_pylist()


def train(labelled: DataFrame, id: str = "doc_id", text: str = "text", label: str = "lang", sample: int = SAMPLE, landmarks: int = LANDMARKS) -> LanguageModel | None:
    """Learn from up to ``sample`` texts of each language, drawn by a hash of ``id``; None without any.

    Only the landmarks' texts and the others' kernel values reach the driver.
    """
    known = labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    if not counts:
        return None
    draw = F.pmod(F.xxhash64(id), F.lit(1 << 40)) / float(1 << 40)
    of = F.create_map(*(F.lit(x) for language, n in counts.items() for x in (language, n)))
    drawn = known.filter(draw * of[F.col(label)] < sample).select(id, F.col(text).cast("string").alias(text), label, draw.alias("_draw"))
    first = drawn.filter(F.col("_draw") * of[F.col(label)] < landmarks)
    texts, languages = _arrow_texts(first, text, label)
    if not len(texts):  # a hash may leave out a few rows of a tiny table
        texts, languages = _arrow_texts(known.limit(landmarks), text, label)
        drawn = known.limit(sample)
    model = LanguageModel.of(texts.to_pylist(), sorted(counts))
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def values(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [shared.value.kernel(p.column(0)) for p in slices(pa.record_batch([column], ["text"]), "text")]
            yield pa.array([row for part in parts for row in part.tolist()], pa.list_(pa.float64()))

    rows = drawn.select(label, F.arrow_udf(values, "array<double>")(text).alias("kernel")).toArrow()
    kernel = np.array(rows["kernel"].to_pylist(), float).reshape(rows.num_rows, -1)
    model.fit(kernel, rows[label].to_pylist())
    return model


def with_language(df: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``; a text that is null or has no letter is UNKNOWN with score 0."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [pa.array([], kind)]
            for part in slices(pa.record_batch([column], ["text"]), "text"):
                texts = part.column(0)
                languages, scores = shared.value.predict(texts) if shared.value else ([UNKNOWN] * len(texts), np.zeros(len(texts)))
                parts.append(pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"]))
            yield pa.concat_arrays(parts)

    found = F.arrow_udf(predict, "lang string, score double")(F.col(text).cast("string"))
    return df.withColumn("_found", found).withColumns({"lang_pred": F.col("_found")["lang"], "score": F.col("_found")["score"]}).drop("_found")


def held_out(id: str = "doc_id") -> Column:
    """A fixed quarter of the rows, by the checksum of their id, that training never sees."""
    return F.crc32(F.col(id).cast("string")) % 4 == 2


def language_report(documents: DataFrame) -> DataFrame:
    """Per document: the predicted language, its score and whether it was held out of training."""
    model = train(documents.filter(~held_out()))
    return with_language(documents.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(documents: DataFrame, min_score: float = 0.3) -> DataFrame:
    """Documents whose language is recognised: with letters, and no tie between the languages. Their columns stay as they are."""
    found = with_language(documents.select(F.struct("*").alias("_row"), "text"), train(documents))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= min_score)).select("_row.*")
