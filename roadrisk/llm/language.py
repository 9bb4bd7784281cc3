"""Language identification with unigram models over a fixed public vocabulary.

A word may be split into pieces of the vocabulary in many ways. Its probability
in a language is the sum over all of them, which a forward algorithm adds up; a
text's is the product over its words. The piece probabilities of each language
are fitted by expectation maximisation over the same segmentations."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.storage import stored

#: Documents per language that the model is fitted on, and passes over them.
TRAINING_DOCS, PASSES = 1000, 3
#: Up to this length words are read many at a time; longer ones, whose
#: probability no number can hold, one by one in logarithms.
SHORT = 24
#: Probability of a letter that the vocabulary lacks, and what smooths the counts.
UNKNOWN, SMOOTHING = 1e-8, 0.05
_LETTERS = re.compile(r"[^\W\d_]+")
_MOST_CACHED = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def marked_words(text: str) -> list[str]:
    """The words of letters in lower case, with the vocabulary's mark of a word's start."""
    return ["▁" + w for w in _LETTERS.findall(text.lower())]


def read_pieces(path: str) -> list[str]:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))]


class Segmentations:
    """Sums over all splits of words into pieces, many words at a time."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(p) for p in pieces], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 21, dtype=bool)
        self.maybe[hashes >> np.uint64(43)] = True

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h + ord(c) + 1) * int(_FACTOR) % (1 << 64)
        return h

    def edges(self, codes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, rows and pieces of all pieces found in words of one length."""
        length = codes.shape[1]
        for start in range(length):
            h = np.zeros(len(codes), dtype=np.uint64)
            for end in range(start + 1, min(length, start + self.longest) + 1):
                h = (h + codes[:, end - 1] + np.uint64(1)) * _FACTOR
                rows = np.flatnonzero(self.maybe[h >> np.uint64(43)])
                at = np.minimum(np.searchsorted(self.hashes, h[rows]), len(self.hashes) - 1)
                same = self.hashes[at] == h[rows]
                yield start, end, rows[same], self.order[at[same]]

    def by_length(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Rows and letters of the short words."""
        lengths = np.array([len(w) for w in words], dtype=np.int64)
        for length in np.unique(lengths[lengths <= SHORT]):
            rows = np.flatnonzero(lengths == length)
            text = "".join(words[i] for i in rows)
            yield rows, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").reshape(-1, length).astype(np.uint64)

    def forward(self, codes: np.ndarray, chances: np.ndarray, edges: list) -> np.ndarray:
        """Probability of each prefix: (length + 1, words, languages)."""
        alpha = np.zeros((codes.shape[1] + 1, len(codes), chances.shape[1]))
        alpha[0] = 1
        for start, end, rows, pieces in edges:
            if end == start + 1:
                alpha[end] += alpha[start] * UNKNOWN
            alpha[end, rows] += alpha[start, rows] * chances[pieces]
        return alpha

    def pieces_of(self, word: str) -> np.ndarray:
        """For each size and letter the piece of that size that starts there, or -1."""
        codes = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
        out = np.full((self.longest, len(codes)), -1, dtype=np.int32)
        h = np.zeros(len(codes) + 1, dtype=np.uint64)
        for size in range(1, min(self.longest, len(codes)) + 1):
            h = (h[:-1] + codes[size - 1 :] + np.uint64(1)) * _FACTOR
            rows = np.flatnonzero(self.maybe[h >> np.uint64(43)])
            at = np.minimum(np.searchsorted(self.hashes, h[rows]), len(self.hashes) - 1)
            same = self.hashes[at] == h[rows]
            out[size - 1, rows[same]] = self.order[at[same]]
        return out

    def log_forward(self, pieces: np.ndarray, logs: np.ndarray) -> np.ndarray:
        """Logarithm of the probability of each prefix of a word: (length + 1, languages)."""
        out = np.zeros((pieces.shape[1] + 1, logs.shape[1]))
        for end in range(1, len(out)):
            sizes = np.arange(1, min(end, self.longest) + 1)
            own = pieces[sizes - 1, end - sizes]
            ways = out[end - sizes[own >= 0]] + logs[own[own >= 0]]
            out[end] = np.logaddexp.reduce(np.vstack([ways, out[end - 1] + np.log(UNKNOWN)]))
        return out

    def long_word_counts(self, word: str, chances: np.ndarray) -> np.ndarray:
        """How often each piece is used in one long word, over all its splits."""
        pieces, logs, out = self.pieces_of(word), np.log(chances)[:, None], np.zeros(len(chances))
        backward = np.full_like(pieces, -1)
        for size in range(1, min(self.longest, len(word)) + 1):
            backward[size - 1, : len(word) - size + 1] = pieces[size - 1, : len(word) - size + 1][::-1]
        before, after = self.log_forward(pieces, logs)[:, 0], self.log_forward(backward, logs)[::-1, 0]
        for size, row in enumerate(pieces, 1):
            start = np.flatnonzero(row >= 0)
            out += np.bincount(row[start], np.exp(before[start] + logs[row[start], 0] + after[start + size] - before[-1]), len(out))
        return out

    def log_chances(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Natural logarithm of each word's probability in each language."""
        out, logs = np.zeros((len(words), chances.shape[1])), np.log(chances)
        for i, word in enumerate(words):
            if len(word) > SHORT:
                out[i] = self.log_forward(self.pieces_of(word), logs)[-1]
        for rows, codes in self.by_length(words):
            out[rows] = np.log(self.forward(codes, chances, self.edges(codes))[-1])
        return out

    def expected_counts(self, words: list[str], weights: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece is used, over all splits by their probability, in one language."""
        out = np.zeros(len(chances))
        for word, weight in zip(words, weights, strict=True):
            if len(word) > SHORT:
                out += weight * self.long_word_counts(word, chances)
        for own, codes in self.by_length(words):
            edges = list(self.edges(codes))
            alpha = self.forward(codes, chances[:, None], edges)[:, :, 0]
            beta = np.zeros_like(alpha)
            beta[-1] = weights[own] / alpha[-1]
            for start, end, rows, pieces in reversed(edges):
                if end == start + 1:
                    beta[start] += beta[end] * UNKNOWN
                used = beta[end, rows] * chances[pieces]
                beta[start, rows] += used
                out += np.bincount(pieces, alpha[start, rows] * used, len(out))
        return out


def fit_languages(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", vocabulary: str | None = None, training_docs: int = TRAINING_DOCS
) -> tuple[list[str], np.ndarray]:
    """Languages, and the probability of each piece in each of them. Fitted on
    at most ``training_docs`` documents per language, those with the smallest
    hash of their text; rows without a text or language are passed over."""
    pieces = read_pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text is not null and lang is not null")
    hashed = known.select("lang", F.xxhash64("text").alias("h")).distinct()
    chosen = hashed.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("n") <= training_docs)
    sample = stored(known.withColumn("h", F.xxhash64("text")).join(chosen.select("lang", "h"), ["lang", "h"], "left_semi").select("lang", "text"))
    languages = sorted(row["lang"] for row in sample.select("lang").distinct().collect())
    chances = np.full((len(pieces), len(languages)), 1 / len(pieces))

    for _ in range(PASSES):

        def count(frames: Iterator[pd.DataFrame], chances: np.ndarray = chances) -> Iterator[pd.DataFrame]:
            sums = Segmentations(pieces)
            for frame in frames:
                for lang, texts in frame.groupby("lang")["text"]:
                    words = Counter(w for text in texts for w in marked_words(text))
                    if words:
                        counts = sums.expected_counts(list(words), np.array(list(words.values()), dtype=float), chances[:, languages.index(lang)])
                        used = np.flatnonzero(counts)
                        yield pd.DataFrame({"lang": lang, "piece": used, "n": counts[used]})

        counts = np.full(chances.shape, SMOOTHING)
        for row in sample.mapInPandas(count, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).collect():
            counts[row["piece"], languages.index(row["lang"])] += row["n"]
        chances = counts / counts.sum(axis=0)
    return languages, chances


def identify_language(
    docs: DataFrame, model: tuple[list[str], np.ndarray], text_col: str = "text", vocabulary: str | None = None, out_col: str = "language"
) -> DataFrame:
    """Every row with ``language``: ``lang``, the likeliest one, and ``score``,
    its probability among all languages of the model. A text that is null or
    has no letter is ``und`` with score 0, as is any text if the model knows no
    language."""
    languages, chances = model
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    @F.pandas_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        sums = Segmentations(read_pieces(path))
        numbers: dict[str, int] = {}
        scores = np.zeros((0, len(languages)))
        for batch in batches:
            if len(numbers) > _MOST_CACHED:
                numbers, scores = {}, scores[:0]
            known = len(numbers)
            places = [np.array([numbers.setdefault(w, len(numbers)) for w in marked_words(text)], dtype=np.int64) if text and any(map(str.isalpha, text)) else () for text in batch]
            new = list(numbers)[known:]
            if new:
                scores = np.concatenate([scores, sums.log_chances(new, chances)])
            langs, best = [], []
            for own in places:
                if len(own) and languages:
                    total = scores[own].sum(axis=0)
                    top = int(total.argmax())
                    langs.append(languages[top])
                    best.append(float(1 / np.exp(total - total[top]).sum()))
                else:
                    langs.append("und")
                    best.append(0.0)
            yield pd.DataFrame({"lang": langs, "score": best})

    return docs.withColumn(out_col, identify(F.col(text_col)))
