"""Find licence statements with a positional index of licence words.

Of every text only the positions of licence words are kept. A template is looked up by its
rarest word (highest inverse document frequency over all texts); each place of that word
proposes a start, and the template's other words are looked for at their relative positions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import staged

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by",
           "mit license": "mit"}
MIN_MATCH = 0.7


@dataclass(frozen=True)
class Template:
    """A licence statement and the phrase within it that must stand word for word."""

    label: str
    text: str
    key: str


TEMPLATES = (
    Template("apache-2.0", "the apache license version 2 0", "apache license version 2"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("mpl", "mozilla public license", "mozilla public license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification",
             "source and binary forms"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy",
             "permission is hereby granted"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
    Template("cc-by-sa", "cc by sa", "cc by sa"),
)


def _all_at(hits: Column, start: Column, words: list[str]) -> Column:
    found = F.lit(True)
    for i, word in enumerate(words):
        found = found & F.array_contains(hits, F.struct(F.lit(word).alias("word"), (start + i).alias("at")))
    return found


def _starts(hits: Column, words: list[str], idf: dict[str, float]) -> Column:
    """Starts that the rarest word of a phrase proposes."""
    anchor = max(range(len(words)), key=lambda i: idf[words[i]])
    return F.transform(F.filter(hits, lambda h: h["word"] == words[anchor]), lambda h: h["at"] - anchor)


def license_statements(docs: DataFrame, *, phrases: dict[str, str] = PHRASES,
                       templates: tuple[Template, ...] = TEMPLATES, min_match: float = MIN_MATCH,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Licence phrases and statements of every text.

    Returns one row per input row: ``doc_id, n_words``, ``places`` (array of ``label, at``: every
    place of a phrase, counted in words from 0), ``statements`` (array of ``label, match``: templates
    whose words, weighted by rarity, agree by ``min_match`` or more around their key phrase) and
    ``score``, the best agreement of any phrase or template. Null texts count as empty.
    """
    vocabulary = sorted({w for text in [*phrases, *(t.text for t in templates), *(t.key for t in templates)]
                         for w in text.split()})
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col(text_column), F.lit(""))), F.lit(WORD), F.lit(0))
    places = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))),
                      lambda h: h["word"].isin(vocabulary))
    found = staged(docs.select(F.col(id_column).alias("doc_id"), words.alias("_words"))
                   .select("doc_id", F.size("_words").cast("long").alias("n_words"), places.alias("hits")),
                   "licence-words")
    rows = found.count()
    seen = {r["word"]: r["count"] for r in found.select(F.explode(F.array_distinct("hits.word")).alias("word"))
            .groupBy("word").count().collect()}  # at most one row per word of the templates
    idf = {w: math.log((rows + 1) / (seen.get(w, 0) + 0.5)) for w in vocabulary}

    hits = F.col("hits")
    phrase_places = F.concat(*[_phrase_places(hits, text.split(), label, idf) for text, label in phrases.items()])
    statements = F.array_compact(F.array(*[_statement(hits, t, idf, min_match) for t in templates]))
    return (found.withColumn("places", phrase_places).withColumn("statements", statements)
            .select("doc_id", "n_words", "places", "statements",
                    F.when(F.size("places") > 0, 1.0).otherwise(
                        F.coalesce(F.array_max("statements.match"), F.lit(0.0))).alias("score")))


def _phrase_places(hits: Column, words: list[str], label: str, idf: dict[str, float]) -> Column:
    """struct(label, at) of every place where the words stand one after another."""
    return F.transform(F.filter(_starts(hits, words, idf), lambda start: _all_at(hits, start, words)),
                       lambda start: F.struct(F.lit(label).alias("label"), start.alias("at")))


def _statement(hits: Column, template: Template, idf: dict[str, float], min_match: float) -> Column:
    """struct(label, match) where a template agrees well enough, else null."""
    words, key = template.text.split(), template.key.split()
    before = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    total = sum(idf[w] for w in words)

    def agreement(start):
        match = F.lit(0.0)
        for i, word in enumerate(words):
            at = F.struct(F.lit(word).alias("word"), (start + i).alias("at"))
            match = match + F.when(F.array_contains(hits, at), idf[word] / total).otherwise(0.0)
        return match

    starts = F.filter(_starts(hits, key, idf), lambda s: _all_at(hits, s, key))
    best = F.array_max(F.transform(starts, lambda s: agreement(s - before)))
    return F.when(best >= min_match, F.struct(F.lit(template.label).alias("label"),
                                              F.least(best, F.lit(1.0)).alias("match")))
