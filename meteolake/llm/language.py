"""Language identification with one character language model per language.

Each language gets an interpolated Kneser-Ney model of the letters within words. All models
share sorted arrays of packed letter groups, with one column of probabilities per language,
so a task scores all languages with one binary search per letter group. The language with
the lowest cross-entropy per letter wins; a text that even its best model finds far less
likely than texts of that language and length usually are is rejected.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import small_batches

ORDER = 4
DISCOUNT = 0.75
ALPHABET = 1000  # letters among which an unseen one is taken to be spread evenly
UNKNOWN = "und"
MARGIN = 0.9  # nats per letter that any text may lie above the median of its language
SPREADS = 8  # and the usual deviations that it may lie above that
KNOWN_WORDS = 50_000  # scored words that a task remembers at once

_WORD = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Per group length: sorted keys with log-probabilities, sorted contexts with back-off."""

    languages: list[str]
    keys: list[np.ndarray] = field(default_factory=list)
    scores: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    backoffs: list[np.ndarray] = field(default_factory=list)
    centres: np.ndarray | None = None  # median cross-entropy of each language's texts
    spreads: np.ndarray | None = None  # their median deviation, times the root of the length

    def limits(self, language: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """The highest cross-entropy at which a text of some letters still passes as a language."""
        if self.centres is None:
            return np.full(len(language), np.inf)
        return self.centres[language] + MARGIN + SPREADS * self.spreads[language] / np.sqrt(letters)

    def log_probabilities(self, groups: np.ndarray, length: int = ORDER) -> np.ndarray:
        """Log-probability of the last letter of each packed group, one column per language."""
        if length == 0:
            return np.full((len(groups), len(self.languages)), -np.log(ALPHABET), np.float32)
        mask = _mask(length)
        place, found = _find(self.keys[length - 1], groups & mask)
        out = self.scores[length - 1][place]
        missing = np.flatnonzero(~found)
        if len(missing):
            rest = groups[missing]
            out[missing] = self.log_probabilities(rest, length - 1)
            place, found = _find(self.contexts[length - 1], (rest & mask) >> np.uint64(16))
            out[missing[found]] += self.backoffs[length - 1][place[found]]
        return out


def _mask(length: int) -> np.uint64:
    return np.uint64((1 << (16 * length)) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def letter_groups(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Packed groups of ``ORDER`` letters ending at each letter and at each word's end.

    Returns the groups of all words and the index of each word's first one.
    """
    text = "".join("\x01" * (ORDER - 1) + w + "\x02" for w in words)
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) & np.uint64(0xFFFF)
    groups = np.zeros(len(letters), np.uint64)
    for back in range(ORDER):
        groups[back:] |= letters[:len(letters) - back] << np.uint64(16 * back)
    lengths = np.array([len(w) for w in words])
    ends = np.cumsum(lengths + ORDER)
    keep = np.ones(len(letters), bool)
    starts = ends - lengths - ORDER
    for k in range(ORDER - 1):
        keep[starts + k] = False
    return groups[keep], np.concatenate([[0], np.cumsum(lengths + 1)[:-1]])


def build_model(languages: list[str], language: np.ndarray, groups: np.ndarray,
                counts: np.ndarray) -> LanguageModel:
    """Kneser-Ney models from the counts of full-length letter groups of each language."""
    model = LanguageModel(languages)
    levels = [(language, groups, counts.astype(np.float64))]
    for length in range(ORDER - 1, 0, -1):  # shorter groups count the letters they follow
        lang, group, _ = levels[0]
        pairs, count = np.unique(np.stack([lang.astype(np.uint64), group & _mask(length)]), axis=1,
                                 return_counts=True)
        levels.insert(0, (pairs[0].astype(np.int64), pairs[1], count.astype(np.float64)))
    for length, (lang, group, count) in enumerate(levels, start=1):
        keys, place = np.unique(group, return_inverse=True)
        contexts, above = np.unique(keys >> np.uint64(16), return_inverse=True)
        seen = np.zeros((len(keys), len(languages)))
        seen[place, lang] = count
        total = np.zeros((len(contexts), len(languages)))
        kinds = np.zeros_like(total)
        np.add.at(total, above, seen)
        np.add.at(kinds, above, seen > 0)
        backoff = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        lower = np.exp(model.log_probabilities(keys, length - 1).astype(np.float64))
        chance = np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1)[above] + backoff[above] * lower
        model.keys.append(keys)
        model.scores.append(np.log(chance).astype(np.float32))
        model.contexts.append(contexts)
        model.backoffs.append(np.log(backoff).astype(np.float32))
    return model


def train(labelled: DataFrame, *, documents_per_language: int = 1500,
          text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit the models on about ``documents_per_language`` labelled texts per language.

    The texts are chosen by a hash of the text, so reruns agree. As many others calibrate the
    rejection through medians, which odd texts don't move: a text may lie ``MARGIN`` above its
    language's median cross-entropy, and a short one further, as means over few letters vary more.
    Rows without text or language are left out.
    """
    small_batches(labelled.sparkSession)
    rows = (labelled.select(F.col(language_column).alias("lang"), F.col(text_column).alias("text"))
            .where("lang is not null and text is not null"))
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([])
    share = F.create_map(*[F.lit(x) for k in languages
                           for x in (k, min(0.5, documents_per_language / sizes[k]))])[F.col("lang")]
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    number = {k: i for i, k in enumerate(languages)}

    def count_groups(batches):
        for batch in batches:
            words = {k: Counter() for k in languages}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words[lang].update(_WORD.findall(text.lower()))
            for lang, seen in words.items():
                if seen:
                    groups, first = letter_groups(list(seen))
                    times = np.repeat(np.fromiter(seen.values(), np.int64),
                                      np.diff(np.append(first, len(groups))))
                    keys, place = np.unique(groups, return_inverse=True)
                    yield pa.record_batch([np.full(len(keys), number[lang], np.int32), keys.view(np.int64),
                                           np.bincount(place, times).astype(np.int64)],
                                          ["lang", "letters", "n"])

    sample = rows.where(draw < share)
    grams = (sample.mapInArrow(count_groups, "lang int, letters long, n long")
             .groupBy("lang", "letters").agg(F.sum("n").alias("n")).toPandas())
    grams = grams.sort_values(["lang", "letters"])
    model = build_model(languages, grams.lang.to_numpy(np.int64),
                        grams.letters.to_numpy(np.int64).view(np.uint64), grams.n.to_numpy())
    found = _entropies(rows.where((draw >= share) & (draw < 2 * share)), model).toPandas()
    model.centres, model.spreads = np.full((2, len(languages)), np.inf)
    for lang, texts in found.groupby("language"):  # leaves out texts without a letter
        centre = texts.cross_entropy.median()
        model.centres[number[lang]] = centre
        model.spreads[number[lang]] = ((texts.cross_entropy - centre).abs() * np.sqrt(texts.letters)).median()
    return model


def _entropies(rows: DataFrame, model: LanguageModel) -> DataFrame:
    """Language, cross-entropy and letters of each text.

    Not filtered by language: Spark would score each text for the filter and once more for the
    result, with twice as many Python processes, which live on through later jobs.
    """
    return rows.select(_scorer(model)("text").alias("p")).select("p.language", "p.cross_entropy", "p.letters")


def _scorer(model: LanguageModel):
    """A column function: text -> struct(language, score, cross_entropy, letters, accepted)."""
    shared = {}

    @F.pandas_udf("language string, score double, cross_entropy double, letters long, accepted boolean")
    def score(texts):
        import pandas as pd
        columns = len(model.languages)
        known, values = shared.setdefault("words", ({}, np.zeros((0, columns + 2), np.float32)))
        out = []
        for start in range(0, len(texts), 64):
            found = [_WORD.findall((t or "").lower()) for t in texts.iloc[start:start + 64]]
            if len(known) > KNOWN_WORDS:
                known, values = {}, values[:0]
            before = len(known)
            index = [known.setdefault(w, len(known)) for words in found for w in words]
            if len(known) > before:
                new = list(known)[before:] if before == 0 else _last(known, len(known) - before)
                groups, first = letter_groups(new)
                letters = np.array([[len(w) + 1, sum(map(str.isalpha, w))] for w in new])
                sums = np.add.reduceat(model.log_probabilities(groups), first, axis=0)
                values = np.concatenate([values, np.hstack([sums, letters]).astype(np.float32)])
            ends = np.cumsum([len(w) for w in found])
            total = np.zeros((len(index) + 1, columns + 2))
            np.cumsum(values[index], axis=0, dtype=np.float64, out=total[1:])
            out.append(total[ends] - total[np.concatenate([[0], ends[:-1]])])
        shared["words"] = known, values
        sums = np.concatenate(out) if out else np.zeros((0, columns + 2))
        symbols, letters = np.maximum(sums[:, columns], 1), sums[:, columns + 1]
        entropy = -sums[:, :columns] / symbols[:, None]
        best = entropy.argmin(axis=1)
        low = entropy.min(axis=1)
        odds = np.exp((low[:, None] - entropy) * np.minimum(symbols, 50)[:, None])
        has = letters > 0
        return pd.DataFrame({
            "language": np.where(has, np.array(model.languages, object)[best], None),
            "score": np.where(has, 1 / odds.sum(axis=1), 0.0),
            "cross_entropy": np.where(has, low, np.nan), "letters": symbols.astype(np.int64),
            "accepted": has & (low <= model.limits(best, symbols))})

    return score


def _last(known: dict[str, int], n: int) -> list[str]:
    words = reversed(known)
    return [next(words) for _ in range(n)][::-1]


def identify(texts: Column, model: LanguageModel) -> Column:
    """struct(language, score, cross_entropy, letters, accepted) of a text column.

    ``letters`` counts word ends too.
    ``language`` is a learned one, or ``und`` with score 0 for null texts and texts without a
    letter; these are not accepted. Ties go to the first language by name. Without any learned
    language every text is ``und``.
    """
    if not model.languages:
        return F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                        F.lit(None).cast("double").alias("cross_entropy"), F.lit(1).cast("long").alias("letters"),
                        F.lit(False).alias("accepted"))
    found = _scorer(model)(texts)
    return found.withField("language", F.coalesce(found["language"], F.lit(UNKNOWN)))
