"""Language of a text: its family first, then the language within the family.

A text is described by how often pairs and triples of its lower-case bytes occur. Linear
support vector machines, one for every two classes, vote first between the families and
then between the languages of the chosen family, where related languages differ only in a
few letter groups that a single many-way model would weigh too little.

The machines are fitted with NumPy on a bounded sample of labelled texts; the executors
apply them to whole texts, block by block.

Edge cases: a null text or one without a letter is ``und`` with score 0. A language
without a known family forms one of its own. With a single learned language every text
with a letter gets it; with none, every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Families of common languages, by ISO 639-1 code.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "uralic": "et fi hu",
    "turkic": "az kk ky tr uz",
    "indo-aryan": "bn gu hi mr ne pa ur",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
BUCKETS = 4096
SAMPLE_ROWS = 4000
BLOCK = 1 << 16
LETTER = regex.compile(r"\p{L}")  # not number signs such as one half


def profile(text: str) -> np.ndarray:
    """Shares of hashed byte pairs and triples, square-rooted to damp the commonest."""
    data = text.lower().encode("utf-8", "replace")
    counts = np.zeros(BUCKETS, np.int64)
    for start in range(0, max(len(data) - 1, 1), BLOCK):
        b = np.frombuffer(data, np.uint8)[start:start + BLOCK + 2].astype(np.int32)
        pairs = b[:-1] * 257 + b[1:]
        triples = pairs[:-1] * 7919 + b[2:] * 31
        counts += np.bincount(pairs[:BLOCK] % (BUCKETS // 4), minlength=BUCKETS)
        counts += np.bincount(BUCKETS // 4 + triples[:BLOCK] % (BUCKETS - BUCKETS // 4), minlength=BUCKETS)
    return np.sqrt(counts / max(counts.sum(), 1)).astype(np.float32)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, steps: int = 150) -> np.ndarray:
    """Weights, the last one constant, of a linear support vector machine for labels -1 and 1.

    Accelerated gradient descent on the squared hinge loss; both classes weigh the same.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)).astype(np.float32)
    rate = 1 / (2 * float((share * (x * x).sum(1)).sum()) + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for k in range(steps):
        short = np.maximum(1 - y * (x @ ahead), 0)
        new = ahead - rate * (penalty * ahead - 2 * ((share * short * y) @ x))
        ahead = new + k / (k + 3) * (new - w)
        w = new
    return w


@dataclass
class Duel:
    """Machines for every two of ``classes``; a positive value speaks for the first of the two."""

    classes: list[str]
    weights: np.ndarray = field(default_factory=lambda: np.zeros((0, BUCKETS + 1), np.float32))

    @classmethod
    def fitted(cls, x: np.ndarray, names: np.ndarray) -> Duel:
        classes = sorted(set(names))
        machines = []
        for a, b in combinations(classes, 2):
            rows = (names == a) | (names == b)
            machines.append(fit_machine(x[rows], np.where(names[rows] == a, 1, -1).astype(np.float32)))
        return cls(classes, np.array(machines, np.float32).reshape(-1, BUCKETS + 1))

    def winner(self, x: np.ndarray) -> tuple[str, float]:
        """The class with most votes, the sum of margins deciding ties, and how sure its closest duel is."""
        margins = self.weights[:, :-1] @ x + self.weights[:, -1]
        votes, closest = np.zeros(len(self.classes)), np.full(len(self.classes), 30.0)
        for (a, b), m in zip(combinations(range(len(self.classes)), 2), margins, strict=True):
            votes[a if m >= 0 else b] += 1
            votes[a] += np.tanh(m) * 1e-3
            votes[b] -= np.tanh(m) * 1e-3
            closest[a], closest[b] = min(closest[a], m), min(closest[b], -m)
        best = int(votes.argmax())
        return self.classes[best], float(1 / (1 + np.exp(-3 * closest[best])))


@dataclass
class LanguageModel:
    families: Duel
    languages: dict[str, Duel]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not text or not self.families.classes or not LETTER.search(text):
            return "und", 0.0
        x = profile(text)
        family, sure = self.families.winner(x)
        language, surer = self.languages[family].winner(x)
        return language, sure * surer


def fit(texts: Sequence[str], languages: Sequence[str]) -> LanguageModel:
    names = np.array(languages, object)
    kin = np.array([FAMILY_OF.get(n, n) for n in names], object)
    x = np.array([profile(t) for t in texts], np.float32).reshape(-1, BUCKETS)
    return LanguageModel(Duel.fitted(x, kin), {k: Duel.fitted(x[kin == k], names[kin == k]) for k in set(kin)})


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted language (``lang``) and the certainty (``score``, 0 to 1)."""
    @F.pandas_udf("lang string, score double")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])

    return apply(F.coalesce(text, F.lit("")))
