"""Document quality from a conditional random field over the lines of a text.

Every line with a visible character is a step of a chain with two states, good and
bad. Its features describe the line itself and its neighbours. Forward-backward gives
each line's probability of being bad; weighted by length, these make the document's
share of bad text, which a logistic curve turns into the score.

Documents carry labels, lines don't, so in fitting all lines take their document's
label. The fit runs on a bounded sample: so many labelled documents, and from longer ones
so many lines in a row. Scoring reads every text in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import stretches

SAMPLE = 6000
LINES = 100  # of each sampled document
PROSE_MARKS = ".,;:'\"()-?!¿¡«»„“”’‘–—"
KINDS = 6  # lower-case and other letters, upper case, digits, white space, marks of prose, all else


def _kind_table() -> np.ndarray:
    def kind(c: str) -> int:
        if c.isupper():
            return 1
        if c.isalpha():
            return 0
        if c.isdigit():
            return 2
        if c.isspace():
            return 3
        return 4 if c in PROSE_MARKS else 5

    return np.array([kind(chr(i)) for i in range(0x10000)] + [5], np.uint8)  # the last is for all beyond


def line_features(texts: Sequence[str | None], kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, length, number of lines per text) of all lines with a visible character."""
    lines, per_text, repeats, again = [], [], [], []
    for text in texts:
        own = [x for x in (text or "").split("\n") if x and not x.isspace()]
        per_text.append(len(own))
        lines += own
        seen: set[str] = set()
        for line in own:
            words = line.split()
            repeats.append((sum(map(eq, words, words[1:])) + 0.0) / len(words))
            again.append(line in seen)
            seen.add(line)
    count = np.array(per_text, np.int64)
    if not lines:
        return np.zeros((0, 1 + 3 * 9 + 2)), np.zeros(0), count
    length = np.fromiter(map(len, lines), np.int64, len(lines))
    starts = np.cumsum(length) - length
    kind = kinds[np.minimum(np.frombuffer("".join(lines).encode("utf-32-le", "surrogatepass"), "<u4"), 0x10000)]
    shares = np.stack([np.add.reduceat(kind == k, starts, dtype=np.int64) / length for k in range(1, KINDS)], axis=1)
    doubled = np.zeros(len(kind), bool)
    doubled[1:] = (kind[1:] == 4) & (kind[:-1] == 4)  # marks of prose in a row
    own = np.column_stack([np.sqrt(shares), np.sqrt(np.add.reduceat(doubled, starts, dtype=np.int64) / length), np.sqrt(repeats), again, np.log(length) / 5])
    first = np.zeros(len(lines), bool)
    first[(np.cumsum(count) - count)[count > 0]] = True
    last = np.roll(first, -1)
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = 0, 0
    return np.column_stack([np.ones(len(lines)), own, before, after, first, last]), length.astype(float), count


def _chains(count: np.ndarray) -> Iterator[np.ndarray]:
    """For each step the rows of all chains that reach it, longest chain first."""
    order = np.argsort(-count, kind="stable")
    start, length = (np.cumsum(count) - count)[order], count[order]
    for step in range(int(length[0]) if len(length) else 0):
        yield start[: np.searchsorted(-length, -step, "left")] + step


def marginals(odds: np.ndarray, moves: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(probability of bad per line, expected moves between states, log-partition sum).

    ``odds``: log-odds of bad per line; ``moves``: 2 x 2 scores of neighbouring states.
    """
    weight = np.column_stack([np.ones(len(odds)), np.exp(np.clip(odds, -30, 30))])
    move = np.exp(moves)
    ahead, behind, total = np.empty_like(weight), np.ones_like(weight), 0.0
    steps = list(_chains(count))
    for t, rows in enumerate(steps):
        now = weight[rows] * (ahead[steps[t - 1][: len(rows)]] @ move if t else 1)
        size = now.sum(axis=1, keepdims=True)
        ahead[rows] = now / size
        total += np.log(size).sum()
    seen = np.zeros((2, 2))
    for t in reversed(range(1, len(steps))):
        rows, earlier = steps[t], steps[t - 1][: len(steps[t])]
        after = weight[rows] * behind[rows]
        pair = ahead[earlier][:, :, None] * move * after[:, None, :]
        seen += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        back = after @ move.T
        behind[earlier] = back / back.sum(axis=1, keepdims=True)
    both = ahead * behind
    return both[:, 1] / both.sum(axis=1), seen, total


@dataclass(frozen=True)
class QualityModel:
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    moves: np.ndarray
    slope: float
    offset: float

    def bad_share(self, features: np.ndarray, length: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Length-weighted probability of bad per text; half for texts without a line."""
        bad = marginals((features - self.mean) / self.spread @ self.weights, self.moves, count)[0]
        text = np.repeat(np.arange(len(count)), count)
        size = np.bincount(text, length, len(count))
        return np.where(size > 0, np.bincount(text, bad * length, len(count)) / np.maximum(size, 1), 0.5)

    def scores(self, features: np.ndarray, length: np.ndarray, count: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(np.clip(self.slope * _logit(self.bad_share(features, length, count)) + self.offset, -500, 500)))


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


def _ascend(gradient, x: np.ndarray, steps: int, rate: float) -> np.ndarray:
    """Gradient ascent with step sizes adapted to each parameter's past gradients."""
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, steps + 1):
        g = gradient(x)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        x = x + rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.99**t)) + 1e-9)
    return x


def fit_quality(features: np.ndarray, length: np.ndarray, count: np.ndarray, good: np.ndarray, *, steps: int = 120, penalty: float = 1.0) -> QualityModel:
    """Fit on texts with labels ``good``; without any text, every score is one half."""
    width = features.shape[1]
    if not len(features):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), np.zeros((2, 2)), 1.0, 0.0)
    mean, spread = features.mean(axis=0), features.std(axis=0) + 1e-3
    mean[0], spread[0] = 0, 1
    x = (features - mean) / spread
    bad = np.repeat(1.0 - good, count)
    bad_texts = (1.0 - good) * np.maximum(count - 1, 0)
    labelled = np.array([[np.maximum(count - 1, 0).sum() - bad_texts.sum(), 0], [0, bad_texts.sum()]])

    def gradient(p: np.ndarray) -> np.ndarray:
        likely, seen, _ = marginals(x @ p[:width], p[width:].reshape(2, 2), count)
        return np.r_[x.T @ (bad - likely), (labelled - seen).ravel()] / len(x) - penalty * p / len(x)

    p = _ascend(gradient, np.zeros(width + 4), steps, 0.1)
    model = QualityModel(mean, spread, p[:width], p[width:].reshape(2, 2), 1.0, 0.0)
    share = _logit(model.bad_share(features, length, count))

    def curve(q: np.ndarray) -> np.ndarray:
        off = (1.0 - good) - 1 / (1 + np.exp(-np.clip(q[0] * share + q[1], -500, 500)))
        return np.array([off @ share, off.sum()]) / len(share) - 1e-3 * q

    slope, offset = _ascend(curve, np.array([1.0, 0.0]), 400, 0.05)
    return QualityModel(mean, spread, model.weights, model.moves, float(slope), float(offset))


def learn_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", sample: int = SAMPLE, lines: int = LINES) -> QualityModel:
    """Fit on about ``sample`` documents whose label is 0 or 1, chosen by the hash of their id.

    Of a document with more than ``lines`` lines, that many in a row are used, from a place
    that depends on its id. So the driver gets at most ``sample`` x ``lines`` lines'
    features, some 75 MB. Documents labelled both 0 and 1 are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id"))
    usable = known.agg(F.min(label_col).cast("int").alias("_good"), F.max(label_col).cast("int").alias("_most")).where("_good = _most").drop("_most")
    some = usable.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_003)) < 1_000_003 * sample / max(1, usable.count()))
    chosen = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(some), "_id")  # about ``sample`` rows

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kinds = _kind_table()
        for batch in batches:
            for part in stretches(batch["_text"].tolist()):
                texts = batch.iloc[part]
                x, length, count = line_features(texts["_text"].tolist(), kinds)
                used = np.minimum(count, lines)
                start = np.cumsum(count) - count + texts["_place"].to_numpy() % (count - used + 1)
                yield pd.DataFrame(
                    {
                        "id": texts["_id"].astype(str),
                        "good": texts["_good"],
                        "lines": used,
                        "x": [x[s : s + n].astype(np.float32).ravel() for s, n in zip(start, used)],
                        "length": [length[s : s + n] for s, n in zip(start, used)],
                    }
                )

    chosen = chosen.withColumn("_place", F.pmod(F.xxhash64("_id"), F.lit(1_000_000_007)))
    rows = chosen.mapInPandas(features, "id string, good int, lines long, x array<float>, length array<double>").toPandas().sort_values("id")
    width = 1 + 3 * 9 + 2
    x = np.concatenate([np.zeros(0), *rows["x"]]).reshape(-1, width)
    return fit_quality(x, np.concatenate([np.zeros(0), *rows["length"]]), rows["lines"].to_numpy(np.int64), rows["good"].to_numpy(float))


def with_quality(docs: DataFrame, model: QualityModel, *, text_col: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with ``name``: the probability, 0 to 1, that the text's label is 1.

    Null and empty texts, and those of white space only, get the score of a text that
    is bad by one half.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kinds = _kind_table()
        for batch in batches:
            texts = batch.tolist()
            parts = [known.value.scores(*line_features(texts[part], kinds)) for part in stretches(texts)]
            yield pd.Series(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(name, score(F.col(text_col)))
