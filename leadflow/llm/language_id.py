"""Language of a text from unigram probabilities of vocabulary pieces.

Each language gives every piece of a public tokenizer's vocabulary a probability. The
probability of a word is the sum over all its segmentations into pieces, which a
forward pass over the word's characters computes; that of a text is the product over
its words. The piece probabilities are learnt by expectation maximisation: expected
piece counts over all segmentations of the training words, summed by Spark over all
partitions, give the probabilities of the next round.

Words are runs of letters in lower case, of any length. Probabilities of long ones are
below the smallest double, so the forward pass takes out a factor every few letters.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .batches import stretches

UNKNOWN = 1e-8  # probability of a letter that no piece covers
RESCALED = 8  # letters between two factors; pieces have at most 16, and 24 unknown letters are still above the smallest double
LETTERS_AT_ONCE = 600_000  # of words scored together, all counted as long as the longest
LONGEST_LEARNT = 1000  # letters of a word in the fit; scoring has no limit
CACHED_WORDS = 200_000  # per Python worker
LETTERS = re.compile(r"[^\W\d_]+")
START = "▁"  # marks the start of a word in the vocabulary


def vocabulary(path: str | None = None) -> list[str]:
    """Pieces of letters, in lower case, of a SentencePiece model; by default the one in TOKENIZER_DIR."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == START or LETTERS.fullmatch(p.removeprefix(START)))


def words_of(text: str | None) -> list[str]:
    if not text:
        return []
    if not unicodedata.is_normalized("NFC", text):
        text = unicodedata.normalize("NFC", text)
    return LETTERS.findall(text.lower())


def of_like_length(words: Sequence[str]) -> Iterator[np.ndarray]:
    """Numbers of the words in groups of bounded size, shortest words first."""
    length = np.fromiter(map(len, words), np.int64, len(words)) + 1
    order = np.argsort(length, kind="stable")
    start = 0
    while start < len(order):
        cells = length[order[start:]] * np.arange(1, len(order) - start + 1)
        end = start + max(1, int(np.searchsorted(cells, LETTERS_AT_ONCE, "right")))
        yield order[start:end]
        start = end


class Pieces:
    """The vocabulary as a letter tree in arrays, walked for many words at once."""

    def __init__(self, pieces: Sequence[str]):
        self.count = len(pieces)
        self.longest = max(map(len, pieces))
        alphabet = sorted({c for p in pieces for c in p})
        self.letter = np.zeros(0x110000, np.int32)  # 0: in no piece
        self.letter[[ord(c) for c in alphabet]] = np.arange(1, len(alphabet) + 1)
        self.width = len(alphabet) + 1
        nodes, steps, ends = {"": 0}, {}, {}
        for number, piece in enumerate(pieces):
            for i in range(len(piece)):
                node = nodes.setdefault(piece[: i + 1], len(nodes))
                steps[nodes[piece[:i]] * self.width + int(self.letter[ord(piece[i])])] = node
            ends[nodes[piece]] = number
        self.keys = np.array(sorted(steps), np.int64)
        self.next = np.array([steps[k] for k in self.keys.tolist()], np.int64)
        self.piece = np.full(len(nodes), -1, np.int64)
        self.piece[list(ends)] = list(ends.values())

    def found(self, words: Sequence[str]) -> tuple[np.ndarray, list[tuple[np.ndarray, int, int, np.ndarray]]]:
        """Lengths, and every place of a piece: (words, from, to, pieces), by ``from``."""
        marked = [START + w for w in words]
        length = np.fromiter(map(len, marked), np.int64, len(marked))
        letters = np.zeros((len(marked), int(length.max())), np.int64)
        letters[np.arange(letters.shape[1]) < length[:, None]] = self.letter[np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")]
        word, start = np.nonzero(np.arange(letters.shape[1]) < length[:, None])
        node, found = np.zeros(len(word), np.int64), []
        for ahead in range(self.longest):  # from every letter of every word at once
            inside = start + ahead < letters.shape[1]
            word, start, node = word[inside], start[inside], node[inside]
            key = node * self.width + letters[word, start + ahead]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[place] == key
            word, start, node = word[known], start[known], self.next[place[known]]
            whole = self.piece[node] >= 0
            found.append((word[whole], start[whole], start[whole] + ahead + 1, self.piece[node[whole]]))
        word, start, to, piece = map(np.concatenate, zip(*found))
        order = np.argsort(start * (self.longest + 1) + to - start, kind="stable")
        word, start, to, piece = word[order], start[order], to[order], piece[order]
        ends = [*(np.flatnonzero((np.diff(start) != 0) | (np.diff(to) != 0)) + 1).tolist(), len(word)]
        first, last = start.tolist(), to.tolist()
        return length, [(word[a:b], first[a], last[a], piece[a:b]) for a, b in zip([0, *ends], ends) if a < b]

    def forward(self, length: np.ndarray, found: list, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per word, position and language: the probability of all segmentations up to the position.

        It is ``ahead`` at the position times the exponential of ``level`` at its stretch of
        RESCALED letters.
        """
        ahead = np.zeros((len(length), int(length.max()) + 1, chance.shape[1]))
        level = np.zeros((len(length), ahead.shape[1] // RESCALED + 1, chance.shape[1]))
        ahead[:, 0] = 1
        places = iter([*found, (None, ahead.shape[1], 0, None)])
        place = next(places)
        for start in range(ahead.shape[1]):
            if start and start % RESCALED == 0:
                factor = ahead[:, start].copy()
                ahead[:, start : start + self.longest] /= factor[:, None]
                level[:, start // RESCALED] = level[:, start // RESCALED - 1] + np.log(factor)
            if start + 1 == ahead.shape[1]:
                break
            ahead[:, start + 1] += ahead[:, start] * UNKNOWN
            while place[1] == start:
                word, _, to, piece = place
                ahead[word, to] += ahead[word, start] * chance[piece]
                place = next(places)
        return ahead, level

    def log_probability(self, words: Sequence[str], chance: np.ndarray) -> np.ndarray:
        out = np.zeros((len(words), chance.shape[1]))
        for some in of_like_length(words):
            length, found = self.found([words[i] for i in some])
            ahead, level = self.forward(length, found, chance)
            rows = np.arange(len(length))
            out[some] = np.log(ahead[rows, length]) + level[rows, length // RESCALED]
        return out

    def expected(self, words: Sequence[str], counts: np.ndarray, chance: np.ndarray) -> np.ndarray:
        """Expected number of uses of each piece per language, over all segmentations; counts: per word and language."""
        uses = np.zeros((self.count, chance.shape[1]))
        for some in of_like_length(words):
            length, found = self.found([words[i] for i in some])
            ahead, level = self.forward(length, found, chance)
            rows = np.arange(len(length))
            behind = np.zeros_like(ahead)
            behind[rows, length] = counts[some] / ahead[rows, length]

            def raised(start: int, to: int, word: np.ndarray | slice = slice(None)) -> np.ndarray | float:
                """Factor between the levels of two positions."""
                a, b = start // RESCALED, to // RESCALED
                return 1.0 if a == b else np.exp(level[word, a] - level[word, b])

            for start in reversed(range(ahead.shape[1] - 1)):
                behind[:, start] += behind[:, start + 1] * UNKNOWN * raised(start, start + 1)
                while found and found[-1][1] == start:
                    word, _, to, piece = found.pop()
                    after = behind[word, to] * chance[piece] * raised(start, to, word)
                    behind[word, start] += after
                    np.add.at(uses, piece, ahead[word, start] * after)
        return uses


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    chance: np.ndarray  # by piece and language


def _word_counts(sample: DataFrame, languages: list[str]) -> DataFrame:
    number = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            total: Counter = Counter()
            for text, lang in zip(batch["text"], batch["lang"]):
                total.update((w, number[lang]) for w in words_of(text) if len(w) <= LONGEST_LEARNT)
            if total:
                yield pd.DataFrame([(w, k, n) for (w, k), n in total.items()], columns=["word", "k", "n"])

    each = sample.mapInPandas(count, "word string, k int, n long").groupBy("word", "k").agg(F.sum("n").alias("n"))
    return each.groupBy("word").agg(F.map_from_entries(F.collect_list(F.struct("k", "n"))).alias("counts")).select(
        "word", F.array(*[F.coalesce(F.try_element_at("counts", F.lit(i)), F.lit(0)).cast("double") for i in range(len(languages))]).alias("counts")
    )


def learn_languages(texts: DataFrame, pieces: list[str], *, per_language: int = 2000, rounds: int = 4) -> LanguageModel:
    """Fit on ``texts`` (text, lang); rows with a NULL in either are left out.

    About ``per_language`` texts of each language are used, chosen by their hash, or
    all where there are fewer, without words above LONGEST_LEARNT letters.
    """
    spark = texts.sparkSession
    scratch = Scratch(spark, "language-id")
    usable = texts.where("text is not null and lang is not null").select("text", "lang")
    sizes = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], pieces, np.zeros((len(pieces), 0)))
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])])
    sample = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003)
    counts = scratch.save(_word_counts(sample, languages), "word-counts")
    tree = spark.sparkContext.broadcast(Pieces(pieces))
    chance = np.full((len(pieces), len(languages)), 1 / len(pieces))

    for _ in range(rounds):
        known = spark.sparkContext.broadcast(chance)

        def expect(batches: Iterator[pd.DataFrame], known=known) -> Iterator[pd.DataFrame]:
            uses = np.zeros_like(known.value)
            for batch in batches:
                if len(batch):
                    uses += tree.value.expected(batch["word"].tolist(), np.stack(batch["counts"]), known.value)
            piece, k = np.nonzero(uses)
            yield pd.DataFrame({"piece": piece, "k": k, "uses": uses[piece, k]})

        uses = np.zeros_like(chance)
        summed = counts.mapInPandas(expect, "piece int, k int, uses double").groupBy("piece", "k").agg(F.sum("uses").alias("uses"))
        for r in summed.toPandas().itertuples():  # at most pieces x languages numbers
            uses[r.piece, r.k] = r.uses
        chance = (uses + 0.01) / (uses + 0.01).sum(axis=0)
    return LanguageModel(languages, pieces, chance)


class WordScores:
    """Log-probabilities of words by language, kept for the words seen last."""

    def __init__(self, tree: Pieces, chance: np.ndarray):
        self.tree, self.chance = tree, chance
        self.forget()

    def forget(self) -> None:
        self.number: dict[str, int] = {}
        self.scores = np.zeros((0, self.chance.shape[1]))

    def of_texts(self, words: list[list[str]]) -> np.ndarray:
        """Sum over the words of each text."""
        if len(self.number) > CACHED_WORDS:
            self.forget()
        new = list(set().union(*words).difference(self.number))
        if new:
            self.number.update(zip(new, range(len(self.number), len(self.number) + len(new))))
            self.scores = np.concatenate([self.scores, self.tree.log_probability(new, self.chance)])
        return np.array([self.scores[np.fromiter(map(self.number.__getitem__, w), np.int64, len(w))].sum(axis=0) for w in words])


def with_language(docs: DataFrame, model: LanguageModel, *, text_col: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with a struct column ``name`` of ``lang_pred`` and ``score``.

    ``score`` is the probability of the language among the learnt ones, each as likely
    beforehand. Texts that are null or have no letter get ``und`` and 0, as does every
    text if no language was learnt.
    """
    spark = docs.sparkSession
    tree, chance = spark.sparkContext.broadcast(Pieces(model.pieces)), spark.sparkContext.broadcast(model.chance)
    languages = np.array([*model.languages, "und"], object)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = WordScores(tree.value, chance.value)
        for batch in batches:
            best, sure = np.full(len(batch), len(languages) - 1), np.zeros(len(batch))
            texts = batch.tolist()
            for part in stretches(texts):
                words = [words_of(t) for t in texts[part]]
                some = np.array([bool(w) and any(c.isalpha() for x in w for c in x) for w in words], bool)
                if some.any() and len(languages) > 1:
                    total = scores.of_texts([w for w, s in zip(words, some) if s])
                    likely = np.exp(total - total.max(axis=1, keepdims=True))
                    rows = np.flatnonzero(some) + part.start
                    best[rows], sure[rows] = total.argmax(axis=1), 1 / likely.sum(axis=1)
            yield pd.DataFrame({"lang_pred": languages[best], "score": sure})

    return docs.withColumn(name, predict(F.col(text_col)))
