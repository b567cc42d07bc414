"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones. The vector of an
n-gram binds its letters: each is rotated by its place and they are multiplied.
A text is the sum of its n-grams' vectors, a language the sum of its texts, and
a text belongs to the language whose vector points most nearly the same way.

Sums don't care about order, so a language's n-grams are counted first and bound
once. Texts are compared many at a time: their counts form a matrix, which is
multiplied by the vectors of the n-grams that they have. A text of any length is
taken in pieces, and costs a few times its size in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 1024
NGRAM = 3
UNKNOWN = "und"
#: N-gram vectors that a task remembers.
REMEMBERED = 100_000
#: Characters and texts that are compared at once, and n-grams in one product of matrices.
STRETCH, TEXTS, GRAMS = 1 << 18, 256, 4096


_NO_LETTERS = re.compile(r"[\W\d_]+")


def ngrams(text: str | None) -> Iterator[np.ndarray]:
    """The letter n-grams of a text as numbers, a stretch at a time; words are apart by one space."""
    for start in range(0, len(text or ""), STRETCH):
        words = _NO_LETTERS.sub(" ", text[start : start + STRETCH].lower()).strip()
        if not words.replace(" ", "").isalpha():  # numbers such as superscripts are left
            words = " ".join("".join(char if char.isalpha() else " " for char in words).split())
        if words:
            codes = np.frombuffer(f" {words} ".encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.int64)
            yield sum(codes[place : len(codes) - NGRAM + 1 + place] << (21 * place) for place in range(NGRAM))


@lru_cache(maxsize=4096)
def _letter(code: int) -> np.ndarray:
    return np.random.default_rng(code).choice(np.array([-1, 1], dtype=np.int8), DIMENSIONS)


class Profiler:
    """Turns texts into vectors, remembering the n-grams that it has met."""

    def __init__(self):
        self._rows: dict[int, int] = {}
        self._vectors = np.zeros((0, DIMENSIONS), dtype=np.int8)

    def bound(self, grams: np.ndarray) -> np.ndarray:
        """The vectors of distinct n-grams."""
        new = [gram for gram in grams.tolist() if gram not in self._rows]
        if new:
            if len(self._rows) + len(new) > REMEMBERED:
                self.__init__()
                new = grams.tolist()
            if len(self._rows) + len(new) > len(self._vectors):
                self._vectors = np.concatenate([self._vectors, np.zeros((max(len(new), len(self._vectors)), DIMENSIONS), np.int8)])
            for gram in new:
                vector = np.ones(DIMENSIONS, dtype=np.int8)
                for place in range(NGRAM):
                    vector *= np.roll(_letter(gram >> (21 * place) & 0x1FFFFF), place)
                self._vectors[len(self._rows)] = vector
                self._rows[gram] = len(self._rows)
        return self._vectors[[self._rows[gram] for gram in grams.tolist()]].astype(np.float32)

    def vectors(self, texts: Sequence[str | None]) -> np.ndarray:
        """The vector of each text, with length one; zeros for a text without letters."""
        totals = np.zeros((len(texts), DIMENSIONS))
        waiting: dict[int, np.ndarray] = {}
        for owner, text in enumerate(texts):
            for piece in ngrams(text):
                if owner in waiting or len(waiting) >= TEXTS or sum(map(len, waiting.values())) >= STRETCH:
                    self._add(totals, waiting)
                    waiting = {}
                waiting[owner] = piece
        if waiting:
            self._add(totals, waiting)
        return totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1e-9)

    def _add(self, totals: np.ndarray, pieces: dict[int, np.ndarray]) -> None:
        grams, columns = np.unique(np.concatenate([*pieces.values()]), return_inverse=True)
        rows = np.repeat(np.arange(len(pieces)), [len(piece) for piece in pieces.values()])
        for start in range(0, len(grams), GRAMS):
            some = grams[start : start + GRAMS]
            here = slice(None) if len(some) == len(grams) else (columns >= start) & (columns < start + GRAMS)
            counts = np.bincount(rows[here] * len(some) + columns[here] - start, minlength=len(pieces) * len(some))
            totals[[*pieces]] += counts.reshape(len(pieces), -1).astype(np.float32) @ self.bound(some)

    def vector(self, text: str | None) -> np.ndarray:
        return self.vectors([text])[0]


@lru_cache(maxsize=1)
def _profiler() -> Profiler:
    """The profiler of this process, which keeps its n-grams from task to task."""
    return Profiler()


def learn(examples: DataFrame, text: str = "text", language: str = "lang") -> dict[str, np.ndarray]:
    """The vector of each language, from all examples with a text and a language.

    The n-grams of a text weigh one together, however long it is. Each task sums
    up what it reads, so a frequent language is no burden, and the result holds
    one vector per language. What all languages have in common is taken out of them.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, texts in batch.groupby("language")["text"]:
                pieces, weights, held = [], [], 0
                for given in texts:
                    own = [*ngrams(given)]
                    total = sum(map(len, own))
                    pieces += own
                    weights += [np.full(len(piece), 1 / total) for piece in own]
                    held += total
                    if held >= 4 * STRETCH:
                        yield summed(name, pieces, weights)
                        pieces, weights, held = [], [], 0
                if pieces:
                    yield summed(name, pieces, weights)

    def summed(name: str, pieces: list[np.ndarray], weights: list[np.ndarray]) -> pd.DataFrame:
        grams, places = np.unique(np.concatenate(pieces), return_inverse=True)
        return pd.DataFrame({"language": name, "gram": grams, "weight": np.bincount(places, np.concatenate(weights))})

    def bind(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, rows in batch.groupby("language"):
                value = np.zeros(DIMENSIONS)
                for start in range(0, len(rows), GRAMS):
                    some = rows.iloc[start : start + GRAMS]
                    value += some["weight"].to_numpy() @ _profiler().bound(some["gram"].to_numpy())
                yield pd.DataFrame({"language": name, "at": np.arange(DIMENSIONS, dtype=np.int32), "value": value})

    known = examples.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    grams = known.mapInPandas(count, "language string, gram long, weight double").groupBy("language", "gram").agg(F.sum("weight").alias("weight"))
    sums = grams.mapInPandas(bind, "language string, at int, value double").groupBy("language", "at").agg(F.sum("value").alias("value"))
    vectors: dict[str, np.ndarray] = {}
    for row in sums.collect():
        vectors.setdefault(row["language"], np.zeros(DIMENSIONS))[row["at"]] = row["value"]
    units = {name: vector / np.linalg.norm(vector) for name, vector in sorted(vectors.items())}
    common = sum(units.values()) / len(units) if len(units) > 1 else 0
    return {name: (vector - common) / max(np.linalg.norm(vector - common), 1e-9) for name, vector in units.items()}


def identify(text: Column, languages: dict[str, np.ndarray]) -> Column:
    """``language`` and ``score`` (the cosine, at least 0) of a text.

    A text that is NULL or has no letter, or any text if no language was
    learned, is ``und`` with score 0. Ties go to the first name.
    """
    names = np.array([*languages, UNKNOWN], dtype=object)
    directions = np.array([*languages.values()]).reshape(-1, DIMENSIONS)

    @F.pandas_udf("language string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        best, scores = np.full(len(texts), len(languages)), np.zeros(len(texts))
        for start in range(0, len(texts) if languages else 0, TEXTS):
            vectors = _profiler().vectors(texts.iloc[start : start + TEXTS].tolist())
            cosines = vectors @ directions.T
            found = np.flatnonzero(vectors.any(axis=1))
            best[start + found] = cosines[found].argmax(axis=1)
            scores[start + found] = np.clip(cosines[found].max(axis=1), 0, 1)
        return pd.DataFrame({"language": names[best], "score": scores})

    return of(text)
