"""Toxicity scores from how well two compression dictionaries fit a text.

One zstandard dictionary is trained on toxic text and one on ordinary text:
each holds the words that are widespread in its kind. A text is cut into
windows of a few words, and each window is compressed with either dictionary.
Windows that come out shorter with the toxic one speak for toxicity; how much
each difference in length weighs, and from where on a text counts as toxic, is
calibrated on labelled documents that the dictionaries have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundledger.llm.corpus import held_out, read_table, staged
from fundledger.llm.labelled import training_texts
from fundledger.llm.source_mixing import uniform

#: About so many labelled documents are used for fitting, at most.
TRAINING_DOCUMENTS = 20_000
DICTIONARY_WORDS = 2000
#: A toxic word follows so many different words in toxic text, and is so many times likelier there.
TOXIC_CONTEXTS, TOXIC_LIFT = 5, 12
WINDOW, STEP = 6, 3
#: Differences in compressed length are told apart from LOWEST to HIGHEST bytes.
LOWEST, HIGHEST = -3, 10
TOXIC = 0.5

#: The greedy strategy finds matches at every position, which short words need.
_PARAMETERS = dict(
    strategy=zstandard.STRATEGY_GREEDY, min_match=4, search_log=3, hash_log=15, chain_log=15, write_content_size=False, write_dict_id=False
)


def _compressor(words: list[str]) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(1, **_PARAMETERS)
    content = f" {' '.join(words)} ".encode("utf-8", "surrogatepass")
    dictionary = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


@dataclass
class ToxicityModel:
    """Words of the two dictionaries, the weight of each length difference, and the calibration."""

    toxic_words: list[str] = field(default_factory=list)
    ordinary_words: list[str] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros(HIGHEST - LOWEST + 1))
    calibration: np.ndarray = field(default_factory=lambda: np.zeros(4))

    def __getstate__(self) -> dict:
        return {name: value for name, value in self.__dict__.items() if name != "compressors"}

    def differences(self, texts: pd.Series) -> np.ndarray:
        """For each text, the number of windows by difference in compressed length."""
        if "compressors" not in self.__dict__:
            self.compressors = [_compressor(words) for words in (self.ordinary_words, self.toxic_words)]
        ordinary, toxic = (compressor.compress for compressor in self.compressors)
        found = np.zeros((len(texts), HIGHEST - LOWEST + 1))
        for row, text in enumerate(texts):
            words = text.lower().encode("utf-8", "surrogatepass").split() if isinstance(text, str) else []
            for start in range(0, max(len(words) - WINDOW, 0) + STEP if words else 0, STEP):
                window = b" %s " % b" ".join(words[start : start + WINDOW])
                difference = len(ordinary(window)) - len(toxic(window))
                found[row, min(max(difference, LOWEST), HIGHEST) - LOWEST] += 1
        return found

    def evidence(self, differences: np.ndarray) -> np.ndarray:
        """Inputs of the calibration: weight per window, total weight, number of windows, and one."""
        windows = differences.sum(axis=1)
        total = differences @ self.weights
        return np.column_stack([total / np.maximum(windows, 1) * 10, np.arcsinh(total), np.log1p(windows), np.ones(len(total))])

    def score(self, differences: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(differences) @ self.calibration, -30, 30)))

    def column(self, text: str) -> Column:
        @F.pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series(self.score(self.differences(texts)))

        return toxicity(F.col(text))


def dictionary_words(texts: DataFrame) -> tuple[list[str], list[str]]:
    """Words of the toxic and of the ordinary dictionary, most widespread last.

    A word counts once for each different word before it, so copied passages
    do not make their words widespread. Both dictionaries share the common
    words: ordinary windows come out alike, and only toxic words make a difference.
    """
    words = F.split(F.lower("text"), r"[\s.,;:!?]+")
    pairs = F.explode(F.arrays_zip(words.alias("word"), F.concat(F.array(F.lit("")), words).alias("before"))).alias("pair")
    kinds = F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary")
    spread = texts.select("label", pairs).select("label", "pair.*").filter("word != ''").distinct().groupBy("word").agg(*kinds)
    spread = staged(spread, "word-spread")
    total = spread.agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).first()
    lift = F.col("toxic") / max(total["toxic"] or 0, 1) / ((F.col("ordinary") + 0.5) / max(total["ordinary"] or 0, 1))
    telling = (F.col("toxic") >= TOXIC_CONTEXTS) & (lift > TOXIC_LIFT)
    toxic = spread.filter(telling).orderBy(F.desc("toxic"), "word").limit(DICTIONARY_WORDS).collect()
    common = spread.filter(~telling).orderBy(F.desc("ordinary"), "word").limit(DICTIONARY_WORDS).collect()
    ordinary = [row["word"] for row in reversed(common)]
    return ordinary + [row["word"] for row in reversed(toxic)], ordinary


def logistic_fit(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Coefficients of a logistic regression by Newton's method."""
    fitted = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ fitted, -30, 30)))
        slope = inputs.T @ (labels - chance) - ridge * fitted
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + ridge * np.eye(len(fitted))
        step = np.linalg.solve(curve, slope)
        fitted += step * min(1, 5 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return fitted


def fit_toxicity(documents: DataFrame, labels: DataFrame, bound: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from the labelled ``documents``: half for the dictionaries, half for the calibration.

    Without labels every score is a half.
    """
    texts = staged(training_texts(documents, labels, "toxic", bound), "toxicity-texts")
    half = uniform(23, "doc_id") < 0.5
    toxic_words, ordinary_words = dictionary_words(texts.filter(half))
    model = ToxicityModel(toxic_words, ordinary_words)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "differences": list(model.differences(batch["text"]))})

    # One short row per training document, whose number is bounded.
    rows = texts.filter(~half).select("text", "label").mapInPandas(compare, "label int, differences array<double>").toPandas()
    if not len(rows):
        return model
    differences, label = np.stack(rows["differences"]), rows["label"].to_numpy()
    shares = differences / np.maximum(differences.sum(axis=1, keepdims=True), 1)
    toxic, ordinary = ((shares[label == kind].sum(axis=0) + 1e-3) / (np.sum(label == kind) + 1e-3) for kind in (1, 0))
    model.weights = np.log((toxic + 1e-5) / (ordinary + 1e-5))
    model.calibration = logistic_fit(model.evidence(differences), label)
    return model


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for each row of ``documents``.

    ``documents`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and
    ``toxic``. Other columns are ignored. Null texts score as empty ones and
    repeated rows alike; a row without an id is not held out.
    """
    score = fit_toxicity(documents, labels).column("text")
    return documents.select("doc_id", held_out("doc_id").alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int")
    )


def toxicity_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
