"""Document quality by co-training two views.

One logistic model sees the text's content, the other only what is known about
the page: language, source, length and layout. Over some rounds each labels the
unlabelled documents it is surest of for the other. Held-out labels then
calibrate both, weigh them against each other and set the cut, and the combined
model scores every document.

In every round both models score all unlabelled documents, from measures that are
taken once and stored. A fit uses at most ``MAX_LABELLED`` labelled documents, chosen by
a hash of their id, and each round adds at most ``MAX_SURE`` of the surest ones, chosen alike.
Without labels of both kinds every document scores 1 and is kept. Null texts are
empty; null languages and sources are values of their own.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellcrest.functions.frames import materialise
from wellcrest.llm import rows, text_arrays

MAX_LABELLED, MAX_SURE = 8_000, 400
ROUNDS, SURE_SHARE = 4, 0.05
#: Share of good held-out documents that the cut may reject.
MAX_LOSS = 0.002
SOURCES = 32


def _letters(*ranges: tuple[int, int]) -> np.ndarray:
    return np.any([(np.arange(256) >= a) & (np.arange(256) <= b) for a, b in ranges], axis=0)


UPPER, LETTERS, DIGITS = _letters((65, 90)), _letters((65, 90), (97, 122)), _letters((48, 57))
MARKS = [np.arange(256) == ord(c) for c in "!.,|"]
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&<>=~^_{}[]@"))


def _distinct(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Distinct values per text."""
    owner = np.repeat(np.arange(len(of) - 1), np.diff(of))
    order = np.lexsort((values, owner))
    v, o = values[order], owner[order]
    new = np.ones(len(v), bool)
    new[1:] = (v[1:] != v[:-1]) | (o[1:] != o[:-1])
    return np.bincount(o[new], minlength=len(of) - 1)


def content_measures(column: pa.Array) -> np.ndarray:
    """Shares of letters, marks, symbols and distinct words in each text."""
    found = [np.zeros((0, 12))]
    for t in text_arrays.read(column, lower=False):
        n = np.maximum(np.diff(t.of), 1)
        size = np.maximum(np.diff(t.ends), 1)
        letters = t.count(LETTERS[t.data])
        per_word = [t.count(m[t.data]) / n for m in MARKS]
        found.append(np.column_stack([
            t.count(UPPER[t.data]) / np.maximum(letters, 1), letters / size, t.count(DIGITS[t.data]) / size,
            *(np.minimum(x, 3) for x in per_word), np.minimum(t.count(SYMBOLS[t.data]) / n, 5),
            _distinct(t.hashes, t.of) / n, np.log(size / n), np.diff(t.of) == 0, np.log1p(n) * _distinct(t.hashes, t.of) / n,
        ]))
    return np.concatenate(found)


def content(x: np.ndarray) -> np.ndarray:
    """The text view: measures of the content with their products."""
    a, b = np.triu_indices(x.shape[1])
    return np.column_stack([x, x[:, a] * x[:, b]])


def page_measures(batch: pa.RecordBatch) -> np.ndarray:
    """Length and layout of each text, and its language and source as small hashes."""
    texts = batch.column("text").to_pylist()
    size = np.array([len(t or "") for t in texts], float)
    lines = np.array([(t or "").count("\n") + 1 for t in texts], float)
    kinds = [[zlib.crc32(repr(v).encode()) % SOURCES for v in batch.column(c).to_pylist()] for c in ("lang", "source")]
    return np.column_stack([np.log1p(size), np.log(lines), np.log1p(size / lines), *map(np.array, kinds)])


def page(x: np.ndarray) -> np.ndarray:
    """The metadata view: length and layout, and a column for each hash of a language or source."""
    return np.column_stack([x[:, :3], *(x[:, k : k + 1] == np.arange(SOURCES) for k in (3, 4))])


class Logistic:
    """Ridge logistic regression on standardised columns, fitted by Newton steps."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12):
        self.mean, self.scale = x.mean(0), np.maximum(x.std(0), 1e-6)
        z = self._columns(x)
        self.w = np.zeros(z.shape[1])
        penalty = ridge * np.eye(len(self.w))
        penalty[0, 0] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(z @ self.w, -30, 30)))
            curve = np.maximum(p * (1 - p), 1e-5)
            self.w += np.linalg.solve((z * curve[:, None]).T @ z + penalty, z.T @ (y - p) - penalty @ self.w)

    def _columns(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -8, 8)])

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._columns(x) @ self.w, -30, 30)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class CoTrained:
    """Both views' models, their calibration and the cut."""

    def __init__(self, views: list[np.ndarray], y: np.ndarray, surest: Callable):
        held = np.arange(len(y)) % 4 == 0
        if len(set(y[held])) < 2:
            held = np.ones(len(y), bool)
        own = [(v[~held], y[~held]) if len(set(y[~held])) == 2 else (v, y) for v in views]
        share = y.mean()
        for step in range(ROUNDS):
            models = [Logistic(*o) for o in own]
            for other, (found, labels) in zip((1, 0), surest(models, share, step)):
                own[other] = np.concatenate([own[other][0], found[other]]), np.concatenate([own[other][1], labels])
        self.models = [Logistic(*o) for o in own]
        logits = [m.logit(v[held])[:, None] for m, v in zip(self.models, views)]
        self.calibrated = [Logistic(x, y[held]) for x in logits]
        self.both = Logistic(np.column_stack([c.logit(x) for c, x in zip(self.calibrated, logits)]), y[held])
        self.cut = min(0.5, float(np.quantile(self.scores([v[held] for v in views])[2][y[held] == 1], MAX_LOSS)))

    def scores(self, views: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by content, by metadata and by both."""
        logits = [c.logit(m.logit(v)[:, None]) for c, m, v in zip(self.calibrated, self.models, views)]
        return sigmoid(logits[0]), sigmoid(logits[1]), sigmoid(self.both.logit(np.column_stack(logits)))


def measure(docs: DataFrame) -> DataFrame:
    """Measures of both views per document (doc_id, text, lang, source): doc_id, content, page."""

    def run(batches):
        for batch in batches:
            found = [pa.array(list(x), pa.list_(pa.float64())) for x in (content_measures(batch.column("text")), page_measures(batch))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *found], ["doc_id", "content", "page"])

    return docs.select("doc_id", "text", "lang", "source").mapInArrow(run, "doc_id long, content array<double>, page array<double>")


def _views(found: pd.DataFrame) -> list[np.ndarray]:
    """Both views of collected measures."""
    return [view(np.stack(found[c].to_list())) for view, c in ((content, "content"), (page, "page"))]


def _surest(unlabelled: DataFrame) -> Callable:
    """For ``CoTrained``: what each model is surest of among all unlabelled documents, as both views and labels."""

    def surest(models: list[Logistic], share: float, step: int) -> list[tuple[list[np.ndarray], np.ndarray]]:
        def run(batches):
            for batch in batches:
                if batch.num_rows:
                    found = _views(batch.to_pandas())
                    for k, model in enumerate(models):
                        batch = batch.append_column(f"logit{k}", pa.array(model.logit(found[k])))
                    yield batch

        schema = "doc_id long, content array<double>, page array<double>, logit0 double, logit1 double"
        scored = unlabelled.mapInArrow(run, schema)
        ends = F.array(F.lit(float(SURE_SHARE * (1 - share))), F.lit(float(1 - SURE_SHARE * share)))
        limits = scored.agg(*[F.percentile_approx(f"logit{k}", ends) for k in range(2)]).first()
        out = []
        for k, limit in enumerate(limits):
            if limit is None or limit[0] >= limit[1]:  # nothing to learn from, or a model that tells nothing apart
                continue
            sure = scored.where((F.col(f"logit{k}") <= limit[0]) | (F.col(f"logit{k}") >= limit[1]))
            found = sure.orderBy(F.xxhash64("doc_id", F.lit(step)), "doc_id").limit(MAX_SURE).toPandas()
            out.append((_views(found), (found[f"logit{k}"] >= limit[1]).to_numpy(float)))
        return out if len(out) == 2 else []

    return surest


def fit(docs: DataFrame, labels: DataFrame) -> CoTrained | None:
    """Models from documents (doc_id, text, lang, source) and labels (doc_id, quality 0 or 1)."""
    measured = materialise(measure(docs), "measures")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED))
    found = measured.join(chosen, "doc_id").dropDuplicates(["doc_id"]).toPandas().sort_values("doc_id")
    if found.quality.nunique() < 2:
        return None
    unlabelled = materialise(measured.join(known, "doc_id", "left_anti"), "unlabelled")
    return CoTrained(_views(found), found.quality.to_numpy(float), _surest(unlabelled))


def score(docs: DataFrame, model: CoTrained | None) -> DataFrame:
    """Per row of ``docs``: row, doc_id, content_score, page_score, quality_score and kept."""

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            ones = np.ones(batch.num_rows)
            found = model.scores([content(content_measures(batch.column("text"))), page(page_measures(batch))]) if model else (ones, ones, ones)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *map(pa.array, found), pa.array(found[2] >= (model.cut if model else 0))],
                ["row", "doc_id", "content_score", "page_score", "quality_score", "kept"],
            )

    source = rows.keyed(docs).select("row", *(f"doc.{c}" for c in ("doc_id", "text", "lang", "source")))
    return source.mapInArrow(run, "row long, doc_id long, content_score double, page_score double, quality_score double, kept boolean")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality by both views, and whether it is kept."""
    docs = rows.table(spark, folder, "documents")
    return score(docs, fit(docs, rows.table(spark, folder, "labels"))).drop("row")


def drop_rejected(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier keeps, columns unchanged."""
    model = fit(docs, labels)

    def run(batches):
        for batch in batches:
            if model and batch.num_rows:
                batch = batch.filter(pa.array(model.scores([content(content_measures(batch.column("text"))), page(page_measures(batch))])[2] >= model.cut))
            yield batch

    return docs.mapInArrow(run, docs.schema)
