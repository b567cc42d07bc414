"""A document classifier trained by co-training on two views.

The content view sees which words and signs a document has. The metadata view
sees where it comes from and how it is made: source, language, length, lines and
layout, not what it says. Each view is a logistic regression. It starts from a
bounded sample of labelled documents. In every round both views then score all
other documents, in Spark, and each learns from those that the other is sure of.
What they teach comes back as sums: counts of words for the content view, slope
and curvature of the loss for the metadata view. Both views are finally
calibrated, and combined, on labelled documents that neither was trained on.

Two properties are learned this way, ``quality`` and ``toxic``; a document is
kept if it is probably good and probably not toxic.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize

#: Labelled documents that training uses at most, chosen by a hash of their key; all other documents count as unlabelled.
LABELLED = 20_000
ROUNDS = 3
#: A view teaches the other what it is at least as sure of.
SURE = 0.98
#: Rows that the fit on the Spark driver works on at once.
BLOCK = 1024
#: One labelled document in so many is kept for calibration.
HELD_BACK = 4
#: Words count if as many documents have them, and their share differs by so many standard errors between the classes.
LEAST_DOCUMENTS, LEAST_DIFFERENCE = 5, 5.0
#: A word learned from unlabelled documents is in one of so many at least, which bounds how many such words there can be.
RARE = 10_000
TARGETS = ("quality", "toxic")
#: Columns that describe a document, where it has them, and the indicators that their values are spread over.
DESCRIBED_BY, INDICATORS = ("source", "lang"), 32

_TOKEN = re.compile(r"[^\W\d_]+|[^\w\s]+")


def content(text: str | None) -> np.ndarray:
    """Hashes of the distinct words, in lower case, and runs of signs."""
    words = set(_TOKEN.findall((text or "").lower()))
    return np.sort(np.fromiter((zlib.crc32(word.encode("utf-8", "surrogatepass")) for word in words), np.uint32, len(words)))


def metadata(text: str | None, descriptions: list[str]) -> list[float]:
    """Measures of a document's make-up, and indicators of its descriptions, such as ``source=news``."""
    indicators = [0.0] * INDICATORS
    for description in descriptions:
        indicators[zlib.crc32(description.encode("utf-8", "surrogatepass")) % INDICATORS] = 1.0
    given = text or ""
    words, lines = given.split(), given.split("\n")
    letters = sum(map(len, words)) or 1
    following = sum(a == b for a, b in zip(words, words[1:]))
    return [
        math.log1p(len(given)),
        math.log1p(len(words) / len(lines)),
        letters / (len(words) or 1),
        len(set(lines)) / len(lines),
        len(set(words)) / math.sqrt(len(words) or 1),
        following / (len(words) or 1),
        float(given.isupper()),
        sum(word.isupper() for word in words) / (len(words) or 1),
        sum(not word[-1].isalnum() for word in words) / (len(words) or 1),
        sum(not word[0].isalnum() for word in words) / (len(words) or 1),
        *indicators,
    ]


def _descriptions(documents: DataFrame) -> Column:
    present = [F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in DESCRIBED_BY if name in documents.columns]
    return F.array_compact(F.array(*present)).cast("array<string>")


@dataclass
class Lesson:
    """What one view learns from documents that the other labelled, as sums over all of them."""

    documents: float = 0
    words: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint32))  # hashes, ascending
    odds: np.ndarray = field(default_factory=lambda: np.zeros(0))
    at: np.ndarray | None = None  # weights at which slope and curve of the loss were taken
    slope: np.ndarray | None = None
    curve: np.ndarray | None = None

    def hints(self, documents: list[np.ndarray]) -> np.ndarray:
        """How far each document's words speak for the property."""
        return np.clip(_sums(documents, self.words, self.odds), -20, 20)


def _sums(documents: list[np.ndarray], words: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each document the sum of its words' values; ``words`` ascend, and others count nothing."""
    if not len(words) or not documents:
        return np.zeros(len(documents))
    given = np.concatenate(documents)
    places = np.minimum(np.searchsorted(words, given), len(words) - 1)
    known = words[places] == given
    owners = np.repeat(np.arange(len(documents)), [len(document) for document in documents])
    return np.bincount(owners[known], values[places[known]], minlength=len(documents))


def _rows(rows: np.ndarray) -> Callable[[int, int], np.ndarray]:
    """Reads a stretch of ``rows`` with an intercept."""
    return lambda start, end: np.column_stack([rows[start:end], np.ones(len(rows[start:end]))])


def _fit(rows: Callable[[int, int], np.ndarray], wanted: np.ndarray, ridge: float = 0.1, lesson: Lesson | None = None,
         start_at: np.ndarray | None = None) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last is the intercept, which isn't shrunk.

    ``rows`` gives a stretch of the documents' features, so that they are never all there at once. The loss over the documents of a ``lesson`` is added as a quadratic, with the
    weight that ``rows`` have together.
    """
    weights = np.zeros(rows(0, 1).shape[1]) if start_at is None else start_at.copy()
    penalty = np.full(len(weights), ridge)
    penalty[-1] = 1e-3
    taught = lesson is not None and lesson.at is not None and lesson.documents > 0
    share_of_lesson = min(1.0, len(wanted) / lesson.documents) if taught else 0.0
    for _ in range(25):
        slope, curve = penalty * weights, np.diag(penalty)
        for start in range(0, len(wanted), BLOCK):
            block = rows(start, min(start + BLOCK, len(wanted)))
            share = 1 / (1 + np.exp(-np.clip(block @ weights, -30, 30)))
            slope += block.T @ (share - wanted[start : start + BLOCK])
            curve += (block * (share * (1 - share))[:, None]).T @ block
        if taught:
            slope += share_of_lesson * (lesson.slope + lesson.curve @ (weights - lesson.at))
            curve += share_of_lesson * lesson.curve
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max() / 4)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _differences(totals: np.ndarray, positive: np.ndarray, share: float, documents: float) -> np.ndarray:
    """By how many standard errors the documents with each word differ from all in their share of positive ones."""
    spread = np.sqrt(totals * share * (1 - share) * np.maximum(1 - totals / documents, 0.05))
    return np.where(totals >= LEAST_DOCUMENTS, np.abs(positive - totals * share) / np.maximum(spread, 1e-9), 0)


@dataclass
class ContentView:
    """Weights of the words that tell the classes apart (``words`` holds their hashes in order), and of the hint from unlabelled documents."""

    words: np.ndarray
    weights: np.ndarray
    intercept: float
    lesson: Lesson
    trust: float

    @classmethod
    def train(cls, documents: list[np.ndarray], wanted: np.ndarray, lesson: Lesson, before: ContentView | None = None) -> ContentView:
        """``before`` is the view of the last round, trained on the same documents, from which the search goes on."""
        owners = np.repeat(np.arange(len(documents)), [len(document) for document in documents])
        words, places, totals = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
        positive = np.bincount(places, wanted[owners], minlength=len(words))
        chosen = np.flatnonzero(_differences(totals, positive, wanted.mean(), len(wanted)) >= LEAST_DIFFERENCE)
        column = np.full(len(words), -1, np.int32)
        column[chosen] = np.arange(len(chosen))
        used = column[places] >= 0
        owners, columns, hints = owners[used].astype(np.int32), column[places[used]], lesson.hints(documents)
        telling = words[chosen]
        del words, places, totals, positive, column, used

        def rows(start: int, end: int) -> np.ndarray:
            block = np.zeros((end - start, len(chosen) + 2))
            first, last = np.searchsorted(owners, (start, end))
            block[owners[first:last] - start, columns[first:last]] = 1
            block[:, -2], block[:, -1] = hints[start:end], 1
            return block

        weights = _fit(rows, wanted, start_at=np.array([*before.weights, before.trust, before.intercept]) if before else None)
        return cls(telling, weights[:-2], float(weights[-1]), lesson, float(weights[-2]))

    def scores(self, documents: list[np.ndarray]) -> np.ndarray:
        return self.intercept + _sums(documents, self.words, self.weights) + self.trust * self.lesson.hints(documents)


@dataclass
class MetadataView:
    """Weights of the standardised measures and of their squares."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def train(cls, measures: np.ndarray, wanted: np.ndarray, lesson: Lesson) -> MetadataView:
        view = cls(measures.mean(axis=0), measures.std(axis=0) + 1e-6, np.zeros(0))
        view.weights = _fit(_rows(view.rows(measures)), wanted, lesson=lesson)
        return view

    def rows(self, measures: np.ndarray) -> np.ndarray:
        standard = np.clip((measures - self.centre) / self.scale, -6, 6)
        return np.concatenate([standard, standard[..., :-INDICATORS] ** 2], axis=-1)

    def score(self, measures: np.ndarray) -> np.ndarray:
        return self.rows(measures) @ self.weights[:-1] + self.weights[-1]


@dataclass
class Classifier:
    """Both views of one property, and how their scores combine to a probability."""

    by_content: ContentView
    by_metadata: MetadataView
    combination: np.ndarray

    def probability(self, words: np.ndarray, measures: list[float]) -> float:
        scores = np.clip([self.by_content.scores([words])[0], float(self.by_metadata.score(np.array(measures)))], -12, 12)
        return float(1 / (1 + np.exp(-(scores @ self.combination[:-1] + self.combination[-1]))))


def _teach(unlabelled: DataFrame, views: dict[str, tuple[ContentView, MetadataView]]) -> dict[str, tuple[Lesson, Lesson]]:
    """Score all unlabelled documents by both views, and sum up what each view is to learn from the other's sure labels."""
    certain = math.log(SURE / (1 - SURE))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], np.ndarray] = {}
        for batch in batches:
            words = [np.frombuffer(one, np.uint32) for one in batch.column(0).to_pylist()]
            measures = np.array([np.frombuffer(one) for one in batch.column(1).to_pylist()])
            for target, (content_view, metadata_view) in views.items() if words else ():
                by_content = content_view.scores(words)
                by_metadata = metadata_view.score(measures)
                sure = np.flatnonzero(np.abs(by_metadata) > certain)
                if len(sure):
                    positive = by_metadata[sure] > 0
                    sizes = [len(words[at]) for at in sure]
                    found, places, totals = np.unique(np.concatenate([words[at] for at in sure]), return_inverse=True, return_counts=True)
                    yield rows(target, "words", found, totals, np.bincount(places, np.repeat(positive, sizes), minlength=len(found)))
                    yield rows(target, "labelled by metadata", [0], [len(sure)], [positive.sum()])
                sure = np.abs(by_content) > certain
                x = np.column_stack([metadata_view.rows(measures[sure]), np.ones(sure.sum())])
                share = 1 / (1 + np.exp(-np.clip(by_metadata[sure], -30, 30)))
                for name, value in (("slope", x.T @ (share - (by_content[sure] > 0))), ("curve", ((x * (share * (1 - share))[:, None]).T @ x).ravel()),
                                    ("labelled by content", np.array([float(sure.sum())]))):
                    held[target, name] = held.get((target, name), 0) + value
        for (target, name), value in held.items():
            yield rows(target, name, np.arange(len(value)), value, np.zeros(len(value)))

    def rows(target: str, name: str, cells, totals, positive) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([target] * len(cells)), pa.array([name] * len(cells)), pa.array(cells, pa.int64()),
                                           pa.array(np.asarray(totals, float)), pa.array(np.asarray(positive, float))],
                                          ["target", "name", "cell", "total", "positive"])

    summed = materialize(unlabelled.select("words", "measures").mapInArrow(sums, "target string, name string, cell long, total double, positive double")
                         .groupBy("target", "name", "cell").agg(F.sum("total").alias("total"), F.sum("positive").alias("positive")), "lessons")
    found: dict[tuple[str, str], list] = {}
    for row in summed.where("name != 'words'").orderBy("cell").collect():  # their number follows from the measures alone
        found.setdefault((row["target"], row["name"]), []).append((row["total"], row["positive"]))
    lessons = {}
    for target, (_, metadata_view) in views.items():
        for_content, for_metadata = Lesson(), Lesson()
        documents, positive = found.get((target, "labelled by metadata"), [(0, 0)])[0]
        if 0 < positive < documents:
            common = summed.where((F.col("target") == target) & (F.col("name") == "words") & (F.col("total") >= max(LEAST_DOCUMENTS, documents / RARE)))
            table = common.orderBy("cell").select("cell", "total", "positive").toPandas()
            totals, having = table["total"].to_numpy(), table["positive"].to_numpy()
            share = positive / documents
            telling = _differences(totals, having, share, documents) >= LEAST_DIFFERENCE
            odds = np.log((having + share) / (totals - having + 1 - share)) - math.log(share / (1 - share))
            for_content = Lesson(documents, table["cell"].to_numpy()[telling].astype(np.uint32), odds[telling])
        if (target, "slope") in found:
            slope, curve = (np.array([total for total, _ in found[target, name]]) for name in ("slope", "curve"))
            for_metadata = Lesson(found[target, "labelled by content"][0][0], at=metadata_view.weights, slope=slope, curve=curve.reshape(len(slope), -1))
        lessons[target] = for_content, for_metadata
    return lessons


def train(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> dict[str, Classifier]:
    """A classifier for each property that has labelled examples of both kinds.

    ``labels`` has the key, ``quality`` and ``toxic`` (0, 1 or NULL); of
    several labels of a key the greater counts. Features of all documents are
    stored once and read in every round.
    """
    known = labels.where(F.coalesce(*TARGETS).isNotNull()).groupBy(key).agg(*(F.max(target).cast("double").alias(target) for target in TARGETS))
    chosen = documents.select(key).distinct().join(known, key).orderBy(F.xxhash64(key), key).limit(LABELLED).withColumn("labelled", F.lit(True))
    features = F.udf(lambda given, descriptions: (content(given).tobytes(), np.array(metadata(given, descriptions)).tobytes()),
                     "struct<words:binary,measures:binary>")
    given = documents.select(F.col(key), features(F.col(text), _descriptions(documents)).alias("f")).join(F.broadcast(chosen), key, "left")
    stored = materialize(given.select(key, *TARGETS, "labelled", "f.*"), "classifier-features")
    rows = sorted(stored.where("labelled").collect(), key=lambda row: (row[0], row["words"]))
    words = [np.frombuffer(row["words"], np.uint32) for row in rows]
    measures = np.array([np.frombuffer(row["measures"]) for row in rows])
    first: dict[str, np.ndarray] = {}
    held: dict[str, np.ndarray] = {}
    wanted: dict[str, np.ndarray] = {}
    for target in TARGETS:
        wanted[target] = np.array([np.nan if row[target] is None else row[target] for row in rows], dtype=float)
        labelled = np.flatnonzero(~np.isnan(wanted[target]))
        if len({*wanted[target][labelled]}) == 2:
            held[target], first[target] = labelled[::HELD_BACK], np.delete(labelled, np.s_[::HELD_BACK])
            if any(len({*wanted[target][part]}) < 2 for part in (held[target], first[target])):
                held[target] = first[target] = labelled
    views: dict[str, tuple[ContentView, MetadataView]] = {}
    lessons = {target: (Lesson(), Lesson()) for target in first}
    for round_ in range(ROUNDS + 1 if first else 0):
        views = {target: (ContentView.train([words[at] for at in part], wanted[target][part], lessons[target][0],
                                            views[target][0] if views else None),
                          MetadataView.train(measures[part], wanted[target][part], lessons[target][1])) for target, part in first.items()}
        if round_ < ROUNDS:
            lessons = _teach(stored.where("labelled is null"), views)
    found = {}
    for target, (by_content, by_metadata) in views.items():
        part = held[target]
        both = np.column_stack([by_content.scores([words[at] for at in part]), by_metadata.score(measures[part])])
        found[target] = Classifier(by_content, by_metadata, _fit(_rows(np.clip(both, -12, 12)), wanted[target][part]))
    return found


def score(documents: DataFrame, classifiers: dict[str, Classifier], text: str = "text") -> DataFrame:
    """Add ``quality_score``, ``toxic_score`` (probabilities) and ``kept`` to every row.

    Rows are independent, so repeated rows score alike. A NULL text scores as
    an empty one. A property without a classifier scores 1 for quality and 0
    for toxicity. Columns with these names are replaced.
    """
    model = documents.sparkSession.sparkContext.broadcast(classifiers)

    def probabilities(given: str | None, descriptions: list[str]) -> tuple[float, float]:
        words, measures = content(given), metadata(given, descriptions)
        return tuple(model.value[target].probability(words, measures) if target in model.value else default
                     for target, default in zip(TARGETS, (1.0, 0.0)))

    names = ["quality_score", "toxic_score", "kept"]
    scored = documents.drop(*names).withColumn("_scores", F.udf(
        lambda given, descriptions: probabilities(given, descriptions), "struct<quality:double,toxic:double>")(text, _descriptions(documents)))
    return scored.withColumns({
        "quality_score": F.col("_scores.quality"), "toxic_score": F.col("_scores.toxic"),
        "kept": (F.col("_scores.quality") >= 0.5) & (F.col("_scores.toxic") < 0.5)}).drop("_scores")
