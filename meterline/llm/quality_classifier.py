"""Document classifiers by co-training two views: the text itself and the page's metadata.

Each view has a logistic model of its own. In every round, each model labels the
unlabelled documents that it is sure about, and the *other* model learns from them.
In the end both are calibrated on held-out labels and combined. Labels come from a
bounded sample; all unlabelled documents take part in every round, where the
executors sum up what a Newton step needs of them.
"""

from __future__ import annotations

import re
from typing import TYPE_CHECKING, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm.quality_rules import TextMeasures
from meterline.llm.storage import stored
from meterline.sources.tables import read_table

if TYPE_CHECKING:
    import numpy as np

WORD = re.compile(r"\w+")
TARGETS = ("quality", "toxic")
METADATA_BINS = 64
MEASURES = (7, 2)  # numbers at the end of the text's and the metadata's features; all before them are 0 or 1
MOST_SUMS = 64  # tasks that send sums to the driver at once


class CoTraining(NamedTuple):
    """Bounds and settings of the fit.

    At most ``labelled`` labelled documents are used, the first by a hash of their ids;
    every fifth one is held out for calibration.
    ``words`` is the most telling words kept for each target, ``sure`` the calibrated
    probability from which a view teaches the other.
    """

    labelled: int = 10_000
    words: int = 200
    rounds: int = 3
    sure: float = 0.98
    least_documents: int = 5
    least_chi_square: float = 20.0


class View(NamedTuple):
    """A logistic model: ``scale`` and ``shift`` calibrate its score."""

    weights: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    scale: float = 1.0
    shift: float = 0.0

    def score(self, features: np.ndarray) -> np.ndarray:
        raw = (features - self.mean) / self.spread @ self.weights[1:] + self.weights[0]
        return self.scale * raw + self.shift


def probability(score: np.ndarray) -> np.ndarray:
    import numpy as np

    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights (the constant first) by Newton steps with a ridge penalty, which keeps one-sided labels finite."""
    import numpy as np

    design = np.column_stack([np.ones(len(features)), features])
    ridge = np.full(design.shape[1], penalty)
    ridge[0] = 1e-2
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        p = probability(design @ weights)
        gradient = design.T @ (p - labels) + ridge * weights
        curvature = (design * (p * (1 - p))[:, None]).T @ design + np.diag(ridge)
        step = np.linalg.solve(curvature, gradient)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def newton_sums(weights: np.ndarray, design: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature of a logistic model, without its penalty; they add up over parts of the rows."""
    import numpy as np

    score = design @ weights
    p = probability(score)
    return (float(np.logaddexp(0, score).sum() - labels @ score), design.T @ (p - labels),
            (design * (p * (1 - p))[:, None]).T @ design)


def calibrated(view: View, features: np.ndarray, labels: np.ndarray) -> View:
    """``view`` with its score fitted to held-out ``labels``."""
    shift, scale = fit_logistic(view.score(features)[:, None], labels, 1e-2)
    return view._replace(scale=float(scale), shift=float(shift))


class Classifier(NamedTuple):
    text: View
    metadata: View
    combined: np.ndarray

    def probability(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        return probability(self.combined[0] + self.combined[1] * self.text.score(text)
                           + self.combined[2] * self.metadata.score(metadata))


def taught_labels(history: list[list[View]], views: tuple[np.ndarray, np.ndarray], sure: float) -> list[np.ndarray]:
    """What each view has learned from the other in all rounds so far; NaN where the other was never sure."""
    import numpy as np

    taught = [np.full(len(views[0]), np.nan) for _ in views]
    for models in history:
        for k, model in enumerate(models):
            p = probability(model.score(views[k]))
            certain = (p >= sure) | (p <= 1 - sure)
            taught[1 - k][certain] = p[certain] >= 0.5
    return taught


def design_of(view: View, features: np.ndarray) -> np.ndarray:
    import numpy as np

    return np.column_stack([np.ones(len(features)), (features - view.mean) / view.spread])


def taught_sums(features: DataFrame, history: dict[str, list[list[View]]], views: dict[tuple[str, int], View],
                n_words: int, sure: float) -> dict[tuple[str, int], tuple[float, np.ndarray, np.ndarray]]:
    """``newton_sums`` of ``views``, by target and view, over all documents without a label that they were taught."""
    def add_up(batches):
        import numpy as np
        import pandas as pd

        sums = {}
        for batch in batches:
            both = unpacked(batch, n_words)
            for target in {t for t, _ in views}:
                free = batch[target].isna().to_numpy()
                own = tuple(v[free] for v in both)
                for k, labels in enumerate(taught_labels(history[target], own, sure)):
                    rows = ~np.isnan(labels)
                    if (target, k) in views and rows.any():
                        view = views[target, k]
                        part = newton_sums(view.weights, design_of(view, own[k][rows]), labels[rows])
                        sums[target, k] = [a + b for a, b in zip(sums.get((target, k), (0, 0, 0)), part)]
        for (target, k), (loss, gradient, curvature) in sums.items():
            half = curvature[np.triu_indices(len(gradient))].astype("<f4")
            yield pd.DataFrame({"target": [target], "view": [k], "loss": [loss],
                                "gradient": [gradient.astype("<f8").tobytes()], "curvature": [half.tobytes()]})

    import numpy as np

    total = {}
    for row in features.coalesce(MOST_SUMS).mapInPandas(
            add_up, "target string, view int, loss double, gradient binary, curvature binary").collect():
        gradient = np.frombuffer(row.gradient, "<f8")
        upper = np.zeros((len(gradient), len(gradient)))
        upper[np.triu_indices(len(gradient))] = np.frombuffer(row.curvature, "<f4")
        part = row.loss, gradient, upper + np.triu(upper, 1).T
        total[row.target, row.view] = tuple(a + b for a, b in zip(total.get((row.target, row.view), (0, 0, 0)), part))
    return total


def fit_views(views: dict[tuple[str, int], View], known: dict[tuple[str, int], tuple[np.ndarray, np.ndarray]],
              others) -> dict[tuple[str, int], View]:
    """``views`` fitted to the ``known`` features and labels and to the rows whose sums ``others(views)`` returns.

    All take their Newton steps together; a step that makes the loss worse is halved.
    """
    import numpy as np

    trial, best, steps, done = dict(views), {}, {}, {}
    designs = {key: design_of(view, known[key][0]) for key, view in views.items()}
    for _ in range(25):
        shared = others(trial)
        for key, view in list(trial.items()):
            own = newton_sums(view.weights, designs[key], known[key][1])
            loss, gradient, curvature = (a + b for a, b in zip(own, shared.get(key, (0, 0, 0))))
            ridge = np.ones(len(view.weights))
            ridge[0] = 1e-2
            loss += ridge @ view.weights ** 2 / 2
            if key in best and loss > best[key][0] + 1e-6 * abs(best[key][0]):
                steps[key] = steps[key] / 2
            else:
                best[key] = loss, view.weights
                steps[key] = -np.linalg.solve(curvature + np.diag(ridge), gradient + ridge * view.weights)
            trial[key] = view._replace(weights=best[key][1] + steps[key])
            if np.abs(steps[key]).max() < 1e-3:
                done[key] = trial.pop(key)
        if not trial:
            break
    return done | {key: view._replace(weights=best[key][1]) for key, view in trial.items()}


def co_train(features: DataFrame, sample: tuple[np.ndarray, np.ndarray], labels: dict[str, np.ndarray],
             held_out: dict[str, np.ndarray], n_words: int, settings: CoTraining) -> dict[str, Classifier]:
    """Train both views for each target of ``labels``, which are NaN where unknown; ``held_out`` rows only calibrate."""
    import numpy as np

    known, check, views = {}, {}, {}
    for target, values in labels.items():
        for k, measured in enumerate(sample):
            for rows, chosen in ((known, ~held_out[target]), (check, held_out[target])):
                chosen = chosen & ~np.isnan(values)
                rows[target, k] = measured[chosen], values[chosen]
            mean, spread = known[target, k][0].mean(axis=0), known[target, k][0].std(axis=0)
            views[target, k] = View(np.zeros(len(mean) + 1), mean, np.where(spread > 1e-9, spread, 1.0))
    history: dict[str, list[list[View]]] = {target: [] for target in labels}
    for round_ in range(settings.rounds + 1 if labels else 0):
        views = fit_views(views, known, lambda trial: taught_sums(
            features, history, trial, n_words, settings.sure) if round_ else {})
        for target in labels:
            history[target].append([calibrated(views[target, k], *check[target, k]) for k in range(2)])
    models = {}
    for target in labels:
        last = history[target][-1]
        scores = np.column_stack([m.score(check[target, k][0]) for k, m in enumerate(last)])
        models[target] = Classifier(*last, fit_logistic(scores, check[target, 0][1], 1e-2))
    return models


def text_features(text: str | None, vocabulary: dict[str, int]) -> np.ndarray:
    """Which words of ``vocabulary`` the whole text holds, and measures of its form."""
    import numpy as np

    measures = TextMeasures(text)
    words = max(1, measures.n_words)
    found = np.zeros(len(vocabulary) + 7)
    for word in vocabulary.keys() & set(WORD.findall(measures.text.lower())):
        found[vocabulary[word]] = 1
    capitals = sum(map(str.isupper, measures.text.split()))
    repeats = sum(a == b for a, b in zip(measures.words, measures.words[1:]))
    found[-7:] = (min(1.0, measures.n_symbols / words), capitals / words, measures.n_repeat_words / words,
                  repeats / words, measures.n_dup_lines / max(1, len(measures.lines)),
                  min(30.0, measures.word_chars / words), np.log1p(measures.n_words))
    return found


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> np.ndarray:
    """Hashed source and language, and the stated length on a log scale."""
    import zlib

    import numpy as np

    found = np.zeros(METADATA_BINS + 2)
    for name, value in (("source", source), ("lang", lang)):
        found[zlib.crc32(f"{name}={value}".encode("utf-8", "surrogatepass")) % METADATA_BINS] = 1
    stated = 0.0 if n_chars is None or n_chars != n_chars else max(0.0, float(n_chars))
    found[-2:] = np.log1p(stated), stated == 0
    return found


def known_labels(labels: DataFrame) -> DataFrame:
    """One row for each document with a label for any target."""
    return (labels.select("doc_id", *(F.col(t).cast("double") for t in TARGETS))
            .where("doc_id is not null and (quality is not null or toxic is not null)").dropDuplicates(["doc_id"]))


def training_sample(docs: DataFrame, labels: DataFrame, settings: CoTraining) -> DataFrame:
    """The labelled documents that the classifier is fitted on, with their labels."""
    chosen = (labels.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(settings.labelled))
    return docs.join(F.broadcast(chosen), "doc_id")


def telling_words(sample: DataFrame, settings: CoTraining) -> dict[str, int]:
    """The words whose presence says most about a target, by the chi-square of document counts."""
    def words_of(batches):
        import pandas as pd

        for batch in batches:
            found = [sorted(set(WORD.findall((text or "").lower()))) for text in batch["text"]]
            yield pd.DataFrame({t: batch[t] for t in TARGETS} | {"words": found})

    labelled = sample.where("quality is not null or toxic is not null")
    words = labelled.mapInPandas(words_of, "quality double, toxic double, words array<string>").select(
        *TARGETS, F.explode("words").alias("word"))
    counts = words.groupBy("word").agg(*(F.count(F.when(F.col(t) == v, 1)).alias(f"{t}_{v}") for t in TARGETS for v in (0, 1)))
    totals = labelled.agg(*(F.count(F.when(F.col(t) == v, 1)).alias(f"{t}_{v}") for t in TARGETS for v in (0, 1))).first()
    chosen: set[str] = set()
    for target in TARGETS:
        no, yes = float(totals[f"{target}_0"]), float(totals[f"{target}_1"])
        if not no or not yes:
            continue
        a, b = F.col(f"{target}_1"), F.col(f"{target}_0")
        here = a + b
        square = (no + yes) * F.pow(a * (no - b) - b * (yes - a), 2) / (here * (no + yes - here) * no * yes)
        best = (counts.where(here >= settings.least_documents).withColumn("square", square)
                .where(F.col("square") >= settings.least_chi_square).orderBy(F.desc("square"), "word")
                .limit(settings.words))
        chosen |= {r["word"] for r in best.select("word").collect()}
    return {word: k for k, word in enumerate(sorted(chosen))}


def packed(batch, vocabulary):
    """The features of both views as bytes: a bit for each that is 0 or 1, then the measures."""
    import numpy as np

    text = np.stack([text_features(t, vocabulary) for t in batch["text"]])
    metadata = np.stack([metadata_features(*row) for row in zip(batch["source"], batch["lang"], batch["n_chars"])])
    return {name: [np.packbits(row[:-n].astype(bool)).tobytes() + row[-n:].astype("<f4").tobytes() for row in rows]
            for name, rows, n in (("text", text, MEASURES[0]), ("metadata", metadata, MEASURES[1]))}


def unpacked(batch, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    import numpy as np

    found = []
    for name, flags, n in (("text", n_words, MEASURES[0]), ("metadata", METADATA_BINS, MEASURES[1])):
        rows = np.frombuffer(b"".join(batch[name]), "u1").reshape(len(batch), (flags + 7) // 8 + 4 * n)
        measures = np.ascontiguousarray(rows[:, -4 * n:]).view("<f4")
        found.append(np.hstack([np.unpackbits(rows[:, :-4 * n], axis=1, count=flags), measures]).astype(float))
    return tuple(found)


def measured(docs: DataFrame, vocabulary: dict[str, int], *kept: str) -> DataFrame:
    """``doc_id``, the columns ``kept`` and the packed features of every document."""
    def measure(batches):
        import pandas as pd

        for batch in batches:
            if len(batch):
                yield pd.DataFrame({c: batch[c] for c in ("doc_id", *kept)} | packed(batch, vocabulary))

    columns = ["doc_id long", *(f"{c} double" for c in kept), "text binary", "metadata binary"]
    return docs.mapInPandas(measure, ", ".join(columns))


def fit_classifiers(docs: DataFrame, labels: DataFrame,
                    settings: CoTraining = CoTraining()) -> tuple[DataFrame, int, dict[str, Classifier]]:
    """The features of all documents, the size of their vocabulary and one classifier for each target.

    A target whose labels are all alike, or too few to hold any out, has none.
    """
    import numpy as np

    labels = known_labels(labels)
    sample = stored(training_sample(docs, labels, settings), "training-sample")
    vocabulary = telling_words(sample, settings)
    features = stored(measured(docs, vocabulary).join(labels, "doc_id", "left"), "document-features")
    rows = measured(sample, vocabulary, *TARGETS).orderBy("doc_id").toPandas()
    known, held_out = {}, {}
    for target in TARGETS:
        values = rows[target].to_numpy(float)
        held = np.zeros(len(rows), bool)
        held[np.flatnonzero(~np.isnan(values))[::5]] = True
        if all(len(np.unique(values[~np.isnan(values) & part])) == 2 for part in (held, ~held)):
            known[target], held_out[target] = values, held
    return features, len(vocabulary), co_train(
        features, unpacked(rows, len(vocabulary)), known, held_out, len(vocabulary), settings)


def classify_documents(docs: DataFrame, labels: DataFrame, settings: CoTraining = CoTraining()) -> DataFrame:
    """Score every document: ``doc_id, quality, toxicity, kept``.

    Takes ``doc_id, text, source, lang, n_chars`` from ``docs`` and ``doc_id, quality,
    toxic`` (0, 1 or null) from ``labels``. ``quality`` and ``toxicity`` are calibrated
    probabilities, null where the labels allow no model. A document is ``kept``
    unless it is probably of low quality or probably toxic. Null texts are empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.col("source").cast("string"),
                       F.col("lang").cast("string"), F.col("n_chars").cast("double"))
    features, n_words, models = fit_classifiers(docs, labels, settings)

    def score(batches):
        import numpy as np
        import pandas as pd

        for batch in batches:
            if len(batch):
                text, metadata = unpacked(batch, n_words)
                p = {t: models[t].probability(text, metadata) if t in models else np.full(len(batch), None)
                     for t in TARGETS}
                yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": p["quality"], "toxicity": p["toxic"]})

    kept = (F.coalesce("quality", F.lit(1.0)) >= 0.5) & (F.coalesce("toxicity", F.lit(0.0)) < 0.5)
    return features.select("doc_id", "text", "metadata").mapInPandas(score, "doc_id long, quality double, toxicity double").withColumn("kept", kept)


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality and toxicity of every document of the corpus, learned from its labels."""
    return classify_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
