"""Document quality scores from a kernel ridge classifier over text statistics.

A document is described by a few statistics of its whole text: shares of
letters, capitals, digits and marks, word lengths, and how much of it repeats.
Random Fourier features of these numbers approximate a Gaussian kernel, so a
linear ridge fit on them is a kernel fit whose normal equations are sums over
rows: each partition adds up its share and only the sums travel. An isotonic
fit on other labelled documents turns the raw fit into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.corpus import held_out, read_table, staged
from fundledger.llm.labelled import training_texts
from fundledger.llm.source_mixing import uniform

#: About so many labelled documents are used for fitting, at most.
TRAINING_DOCUMENTS = 50_000
FOURIER_FEATURES = 256
RIDGE = 1e-3
#: The normal equations arrive at the driver as so many partial sums.
PARTIAL_SUMS = 16
ACCEPTED = 0.3

_GROUPS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "small": b"abcdefghijklmnopqrstuvwxyz",
    "digits": b"0123456789",
    "stops": b".,;:?",
    "shouts": b"!",
    "symbols": b"#*$%&|<>@^~=+_{}[]\\/",
    "spaces": b" \t\n\r\v\f",
}
_MEMBERS = np.array([[byte in group for byte in range(256)] for group in _GROUPS.values()], dtype=float)
STATISTICS = [*_GROUPS, "bytes", "words", "word_length", "distinct_words", "lines", "distinct_lines"]


def text_statistics(texts: pd.Series) -> np.ndarray:
    """One row of STATISTICS for each text; null is empty, and an empty text has zeros."""
    found = np.zeros((len(texts), len(STATISTICS)))
    for row, text in enumerate(texts):
        if not isinstance(text, str) or not text:
            continue
        data = text.encode("utf-8", "surrogatepass")
        counts = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256)
        words = text.split()
        lines = [line for line in text.split("\n") if line]
        found[row] = [
            *(_MEMBERS @ counts / len(data)),
            np.log1p(len(data)),
            np.log1p(len(words)),
            np.log1p(len(text) / (len(words) + 1)),
            len(set(words)) / max(len(words), 1),
            np.log1p(len(lines)),
            len(set(lines)) / max(len(lines), 1),
        ]
    return found


@dataclass
class QualityModel:
    """A fitted classifier; without labelled documents of both kinds it gives their mean label."""

    prior: float = 0.5
    mean: np.ndarray = field(default_factory=lambda: np.zeros(len(STATISTICS)))
    scale: np.ndarray = field(default_factory=lambda: np.ones(len(STATISTICS)))
    weights: np.ndarray | None = None
    bounds: np.ndarray | None = None
    levels: np.ndarray | None = None

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features of the standardised statistics, and a constant."""
        rng = np.random.default_rng(11)
        inputs = np.clip((statistics - self.mean) / self.scale, -6, 6)
        directions = rng.normal(0, 1 / np.sqrt(inputs.shape[1]), (inputs.shape[1], FOURIER_FEATURES))
        waves = np.cos(inputs @ directions + rng.uniform(0, 2 * np.pi, FOURIER_FEATURES))
        return np.hstack([waves * np.sqrt(2 / FOURIER_FEATURES), np.ones((len(inputs), 1))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, texts: pd.Series) -> np.ndarray:
        """Probability that each text is of good quality."""
        if self.weights is None:
            return np.full(len(texts), self.prior)
        raw = self.raw(text_statistics(texts))
        level = np.interp(raw, self.bounds, self.levels) if self.bounds is not None else np.clip(raw, 0, 1)
        return 0.999 * level + 0.001 * np.clip(raw, 0, 1)  # the second part orders texts within a level

    def column(self, text: str) -> Column:
        @F.pandas_udf("double")
        def quality(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(texts))

        return quality(F.col(text))


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        values = pd.DataFrame(text_statistics(rows["text"]), columns=STATISTICS)
        yield values.assign(label=rows["label"].to_numpy(), calibrates=rows["calibrates"].to_numpy())


def fit_quality(documents: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from the labelled ``documents``; a quarter of them only calibrates."""
    rows = training_texts(documents, labels, "quality", bound).withColumn("calibrates", uniform(7, "doc_id") < 0.25)
    schema = ", ".join(f"{name} double" for name in STATISTICS) + ", label int, calibrates boolean"
    rows = staged(rows.select("text", "label", "calibrates").mapInPandas(_described, schema), "quality-statistics")
    moments = rows.agg(
        F.avg("label").alias("prior"),
        F.count_if(~F.col("calibrates")).alias("fitted"),
        *(F.avg(name).alias(f"mean_{name}") for name in STATISTICS),
        *(F.stddev_pop(name).alias(f"scale_{name}") for name in STATISTICS),
    ).first()
    if moments["prior"] in (None, 0.0, 1.0) or not moments["fitted"]:
        return QualityModel(prior=0.5 if moments["prior"] is None else moments["prior"])
    model = QualityModel(
        prior=moments["prior"],
        mean=np.array([moments[f"mean_{name}"] for name in STATISTICS]),
        scale=np.array([moments[f"scale_{name}"] or 1.0 for name in STATISTICS]),
    )

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        size = FOURIER_FEATURES + 1
        total = np.zeros((size, size + 1))
        for batch in batches:
            inputs = model.features(batch[STATISTICS].to_numpy())
            total += inputs.T @ np.hstack([inputs, batch[["label"]].to_numpy()])
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = rows.filter(~F.col("calibrates")).repartition(PARTIAL_SUMS).mapInPandas(add_up, "sums binary").collect()
    total = sum(np.frombuffer(part["sums"]).reshape(FOURIER_FEATURES + 1, -1) for part in parts)
    ridge = RIDGE * moments["fitted"] * np.eye(FOURIER_FEATURES + 1)
    ridge[-1, -1] = 0
    model.weights = np.linalg.solve(total[:, :-1] + ridge, total[:, -1])

    def raw_scores(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"raw": model.raw(batch[STATISTICS].to_numpy()), "label": batch["label"].astype(float)})

    scored = staged(rows.filter("calibrates").mapInPandas(raw_scores, "raw double, label double"), "quality-scores")
    if not scored.isEmpty():
        levels = IsotonicRegression(featuresCol="raw").fit(scored)
        model.bounds, model.levels = levels.boundaries.toArray(), levels.predictions.toArray()
    return model


def quality_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``quality``. Other columns are ignored. Null texts score as empty ones and
    repeated rows alike; a row without an id is not held out.
    """
    score = fit_quality(documents, labels).column("text")
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPTED).cast("int")
    )


def keep_good_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``documents`` that the classifier accepts, all columns unchanged."""
    return documents.filter(fit_quality(documents, labels).column("text") >= ACCEPTED)


def quality_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
