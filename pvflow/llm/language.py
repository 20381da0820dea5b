"""Language identification in two steps: the family, then the language.

A text becomes counts of its byte trigrams, hashed into a fixed number of
buckets.  Linear support vector machines, one for each pair of families, vote
on the family; inside it, one machine for each pair of languages separates the
close relatives.  The machines are fitted on a bounded sample of labelled
rows; every text is then classified whole, in the tasks that read it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pvflow.llm.common import require

#: Families of written languages by ISO 639-1 code; any other label is a family of its own.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tk tr tt uz",
    "indic": "bn gu hi mr ne pa si ur",
    "semitic": "am ar he mt",
}
BUCKETS = 4096
UNKNOWN = "und"
_LETTER = re.compile(r"[^\W\d_]")


def family_of(lang: str) -> str:
    return next((f for f, langs in FAMILIES.items() if lang in langs.split()), lang)


def features(text: str) -> np.ndarray:
    """Square roots of the hashed trigram counts, scaled to length one; lengths of texts cancel out."""
    b = np.frombuffer(f" {text} ".encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    mixed = (b[:-2] * 7919 + b[1:-1] * 263 + b[2:] * 31) * np.uint32(2654435761)
    counts = np.sqrt(np.bincount(mixed >> 20, minlength=BUCKETS).astype(np.float32))
    return counts / np.linalg.norm(counts)


@dataclass
class Machine:
    """One linear machine: positive margins speak for ``yes``, negative ones for ``no``."""

    yes: str
    no: str
    weights: np.ndarray


@dataclass
class LanguageModel:
    families: dict[str, list[str]] = field(default_factory=dict)
    between: list[Machine] = field(default_factory=list)
    within: dict[str, list[Machine]] = field(default_factory=dict)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and a score from 0 to 1; ``und`` and 0 without letters or without training data."""
        if not self.families or text is None or not _LETTER.search(text):
            return UNKNOWN, 0.0
        x = features(text)
        family, sure = _vote(self.between, list(self.families), x)
        lang, surer = _vote(self.within[family], self.families[family], x)
        return lang, sure * surer


def _vote(machines: list[Machine], labels: list[str], x: np.ndarray) -> tuple[str, float]:
    """The label with most wins, ties by summed margins; its score is its weakest probability against another."""
    if len(labels) == 1:
        return labels[0], 1.0
    wins, total, least = dict.fromkeys(labels, 0), dict.fromkeys(labels, 0.0), dict.fromkeys(labels, 1.0)
    for m in machines:
        margin = float(m.weights[:-1] @ x + m.weights[-1])
        for label, value in ((m.yes, margin), (m.no, -margin)):
            wins[label] += value > 0
            total[label] += value
            least[label] = min(least[label], 1 / (1 + np.exp(-4 * value)))
    best = max(labels, key=lambda label: (wins[label], total[label], label))
    return best, float(least[best])


def fit_machine(x: np.ndarray, y: np.ndarray, rounds: int = 30, cost: float = 10.0) -> np.ndarray:
    """A linear support vector machine (squared hinge loss) by dual coordinate descent; y holds +1 and -1."""
    x = np.hstack([x, np.ones((len(x), 1), dtype=x.dtype)])
    weight, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    share = np.where(y > 0, len(y) / max(1, (y > 0).sum()), len(y) / max(1, (y < 0).sum())) / 2
    slack = 1 / (2 * cost * share)
    norms = (x.astype(np.float64) ** 2).sum(axis=1) + slack
    order = np.random.default_rng(5)
    for _ in range(rounds):
        for i in order.permutation(len(x)):
            new = max(0.0, alpha[i] - (y[i] * (weight @ x[i]) - 1 + slack[i] * alpha[i]) / norms[i])
            weight += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return weight.astype(np.float32)


def fit(labelled: DataFrame, per_language: int = 400, languages: int = 200) -> LanguageModel:
    """Fit on columns text and lang.

    At most ``per_language`` texts of each of the ``languages`` commonest
    labels reach the Spark driver, as trigram counts; they are chosen by hash
    of the text, so reruns agree.  Rows without label or letters are left out.
    """
    require(labelled, ["text", "lang"])
    rows = labelled.select("lang", "text").where("lang is not null and text is not null")
    rows = rows.withColumn("h", F.xxhash64("text"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("h"))
    # Pick by hash first; only the picked texts are then read in full.
    keep = rows.select("lang", "h").distinct().withColumn("n", nth).where(F.col("n") <= per_language)
    common = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).select("lang")
    keep = keep.join(F.broadcast(common), "lang").select("lang", "h")
    picked = rows.join(F.broadcast(keep), ["lang", "h"]).select("lang", "h", "text")

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = batch.to_pydict()
            good = [i for i, t in enumerate(cols["text"]) if _LETTER.search(t)]
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([cols["lang"][i] for i in good], pa.string()),
                "h": pa.array([cols["h"][i] for i in good], pa.int64()),
                "x": pa.array([features(cols["text"][i]).tobytes() for i in good], pa.binary())})

    found = picked.mapInArrow(vectors, "lang string, h long, x binary").dropDuplicates(["lang", "h"]).collect()
    found.sort(key=lambda r: (r["lang"], r["h"]))
    model = LanguageModel()
    if not found:
        return model
    langs = np.array([r["lang"] for r in found])
    x = np.stack([np.frombuffer(r["x"], dtype=np.float32) for r in found])
    groups = np.array([family_of(lang) for lang in langs])
    for lang in sorted(set(langs)):
        model.families.setdefault(family_of(lang), []).append(str(lang))

    def machines(names: list[str], labels: np.ndarray) -> list[Machine]:
        out = []
        for a, b in combinations(names, 2):
            own = (labels == a) | (labels == b)
            out.append(Machine(a, b, fit_machine(x[own], np.where(labels[own] == a, 1.0, -1.0))))
        return out

    model.between = machines(list(model.families), groups)
    model.within = {f: machines(own, langs) for f, own in model.families.items()}
    return model


def identify(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``df`` with ``lang_pred`` and ``score``; input columns of those names are replaced.

    Only the text decides.  Null texts and texts without letters get ``und``
    and score 0, as does everything if the model saw no labelled row.
    """
    require(df, [text])
    kept = [f for f in df.schema.fields if f.name.lower() not in ("lang_pred", "score")]
    source = df.select(*[F.col(f"`{f.name}`") for f in kept])
    at = [f.name for f in kept].index(text)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                names=[*batch.schema.names, "lang_pred", "score"])

    schema = source.withColumns({"lang_pred": F.lit(""), "score": F.lit(0.0)}).schema
    for f in schema.fields:
        f.nullable = True
    return source.mapInArrow(classify, schema)
