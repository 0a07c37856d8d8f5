"""Pack tokenised documents into training sequences together with lexically similar ones.

Documents are first sorted by the terms that weigh most in them, over the whole table, so that
similar ones lie close together wherever they were stored. They are then indexed in shards:
neighbours in that order, up to a number of tokens. Within a shard a BM25 inverted index returns, for the document that opens a window, the
unused documents most like it; they fill the window one by one. A document that crosses the
window's end continues in the next one and opens it. So windows are full, and what is left at the
end of a shard is cut into powers of two, which need no padding either.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteolake.llm.staging import small_batches
from meteolake.llm.termstats import document_frequencies
from meteolake.llm.words import text_chunks, word_hashes

WINDOW = 2048
SHARD_TOKENS = 2_000_000
TERMS = 1 << 16
QUERY_TERMS = 12
END_OF_TEXT = 1
SALTS = 1 << 15
BYTES_PER_TOKEN = 4
SAMPLES_PER_PART = 20


def word_terms(column: pa.Array) -> Iterator[np.ndarray]:
    """``text * TERMS + term`` of every word, chunk by chunk."""
    for row, raw, offsets in text_chunks(column):
        words, first = word_hashes(raw, offsets)
        text = np.repeat(np.arange(row, row + len(offsets) - 1), np.diff(first))
        yield text * TERMS + (words >> np.uint64(48)).astype(np.int64)


def content_keys(column: pa.Array, frequencies: np.ndarray) -> np.ndarray:
    """48 bits for every text: three of its four heaviest terms, those of most texts in front.

    In a fixed order of terms, texts with the same heavy terms agree on the first one, whichever
    weighs most in each. Terms of a single text bring nothing together and do not count. The
    weight is that of BM25 without the text's length, so it does not depend on other texts.
    """
    n, texts = max(frequencies[TERMS], 1), frequencies[:TERMS]
    idf = np.where(texts > 1, np.log1p((n - texts + 0.5).clip(0.5) / (texts + 0.5)), 0)
    place = np.argsort(np.argsort(-texts, kind="stable"))
    heavy = np.full((4, len(column)), TERMS - 1)
    for found in word_terms(column):
        if not len(found):
            continue
        pair, count = np.unique(found, return_counts=True)
        text, term = np.divmod(pair, TERMS)
        first = np.flatnonzero(np.diff(text, prepend=-1))
        weight = (idf[term] * count / (count + 1.2) * (1 << 24)).astype(np.int64) * TERMS + place[term]
        for row in heavy:
            top = np.maximum.reduceat(weight, first)
            row[text[first]] = np.where(top >= TERMS, top % TERMS, TERMS - 1)
            weight[weight == np.repeat(top, np.diff(first, append=len(weight)))] = 0
    heavy.sort(axis=0)
    return (heavy[0] * TERMS + heavy[1]) * TERMS + heavy[2]


def sorted_by_content(docs: DataFrame, frequencies: np.ndarray, part_bytes: int) -> DataFrame:
    """``doc_id, text`` in partitions of about ``part_bytes``, sorted by heavy terms.

    Where many texts have the same first term, the next ones part them, and copies are parted by
    a hash of their id; so no partition grows with a frequent term or text. The bounds come from a
    sample chosen by a hash, hence the result does not depend on how ``docs`` is partitioned.
    """
    def placed(bounds: np.ndarray) -> Column:
        # One function gives both columns: a second one would need another Python process per task.
        @F.arrow_udf("key long, part int")
        def place(text: pa.Array, salt: pa.Array) -> pa.Array:
            key = content_keys(text, frequencies) * SALTS + salt.to_numpy(zero_copy_only=False)
            part = np.searchsorted(bounds, key, "right").astype(np.int32)
            return pa.StructArray.from_arrays([pa.array(key), pa.array(part)], ["key", "part"])

        return place("text", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)))

    rate = min(1.0, 5000 / max(frequencies[TERMS], 1) + 0.005)
    draw = F.pmod(F.xxhash64("doc_id", F.octet_length("text"), F.lit(1)), F.lit(1 << 30))
    sample = (docs.where(draw < int(rate * (1 << 30)))
              .select(placed(np.zeros(0, np.int64))["key"].alias("key"), F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")).toArrow())
    keys, sizes = (sample[c].to_numpy().astype(np.int64) for c in ("key", "size"))
    order = np.argsort(keys)
    ends = np.cumsum(sizes[order] + 1)
    parts = int(ends[-1] / rate / part_bytes) + 1 if len(ends) else 1
    parts = max(1, min(parts, len(keys) // SAMPLES_PER_PART))
    bounds = keys[order][np.searchsorted(ends, ends[-1] * np.arange(1, parts) / parts)] if parts > 1 else keys[:0]

    return (docs.withColumn("place", placed(bounds)).select("doc_id", "text", "place.key", "place.part")
            .repartitionById(parts, F.col("part")).sortWithinPartitions("key", "doc_id", "text")
            .select("doc_id", "text"))


class Bm25Index:
    """Inverted index of one shard: for each term the documents and their BM25 weights."""

    def __init__(self, found: np.ndarray, n_docs: int, frequencies: np.ndarray,
                 k1: float = 1.2, b: float = 0.75):
        pair, count = np.unique(found, return_counts=True)
        doc, term = (x.astype(np.int32) for x in np.divmod(pair, TERMS))
        n = max(frequencies[TERMS], 1)
        idf = np.log1p((n - frequencies[:TERMS] + 0.5).clip(0.5) / (frequencies[:TERMS] + 0.5))
        length = np.bincount(doc, count, n_docs)
        norm = k1 * (1 - b + b * length / max(length.mean(), 1))
        weight = (idf[term] * count * (k1 + 1) / (count + norm[doc])).astype(np.float32)
        self.first = np.searchsorted(doc, np.arange(n_docs + 1))
        self.terms, self.weights = term, weight
        order = np.argsort(term, kind="stable")
        self.docs, self.scores = doc[order], weight[order]
        self.starts = np.searchsorted(term[order], np.arange(TERMS + 1))
        self.n_docs = n_docs

    def neighbours(self, doc: int, unused: np.ndarray) -> Iterator[int]:
        """Unused documents that share a term with ``doc``; those that share a heavy one come first.

        Its terms are looked up from the heaviest down, ``QUERY_TERMS`` at first and then twice as
        many each time, as far as the caller asks for more. Each lookup yields its best first.
        """
        own = slice(self.first[doc], self.first[doc + 1])
        terms = self.terms[own][np.argsort(-self.weights[own], kind="stable")]
        start, end = 0, QUERY_TERMS
        while start < len(terms):
            posts = [slice(self.starts[t], self.starts[t + 1]) for t in terms[start:end]]
            docs = np.concatenate([self.docs[p] for p in posts])
            score = np.bincount(docs, np.concatenate([self.scores[p] for p in posts]))
            docs = np.flatnonzero((score > 0) & unused[:len(score)])
            for other in docs[np.argsort(-score[docs], kind="stable")].tolist():
                if unused[other]:
                    yield other
            start, end = end, 3 * end - 2 * start


def reading_order(index: Bm25Index, sizes: np.ndarray) -> np.ndarray:
    """All documents of a shard, so that those which share a window are alike."""
    unused = np.ones(len(sizes), bool)
    order: list[int] = []
    filled = 0  # tokens in the window that is being filled
    alike = iter(())
    for seed in range(len(sizes)):
        current = seed if unused[seed] else None
        while current is not None:
            unused[current] = False
            order.append(current)
            filled += sizes[current]
            if filled >= WINDOW or len(order) == 1:  # this document opens the next window
                filled %= WINDOW
                alike = index.neighbours(current, unused)
            current = next(alike, None)
        filled = WINDOW  # nothing alike is left: the next document looks for its own neighbours
    return np.array(order, np.int64)


def sequence_ends(total: int, window: int = WINDOW) -> np.ndarray:
    """Ends of the sequences of a shard: full windows, then falling powers of two."""
    sizes = [window] * (total // window)
    sizes += [1 << i for i in range(window.bit_length() - 1, -1, -1) if (total % window) >> i & 1]
    return np.cumsum(sizes)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, *,
                   ranks_file: str = "byte_bpe_50k.tiktoken", shard_tokens: int = SHARD_TOKENS,
                   id_column: str = "doc_id", text_column: str = "text",
                   with_tokens: bool = True) -> DataFrame:
    """Cut all documents into pieces and place each in a sequence of at most 2048 tokens.

    One row per piece: ``doc_id, start`` (tokens of its document before it)``, length, ids_crc32``
    (of the ids as little-endian unsigned 32-bit numbers)``, doc_tokens, sequence_id, offset``
    (place in the sequence) and, with ``with_tokens``, ``tokens``. A document is its token ids and
    an end mark; null and empty texts consist of the mark alone. Repeated rows are packed
    repeatedly. The texts are shuffled once, and a task holds one shard at a time.

    ``tokenizer_dir`` holds the rank file of a byte-level BPE vocabulary and defaults to the
    environment variable TOKENIZER_DIR.
    """
    small_batches(docs.sparkSession)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], ranks_file)
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    frequencies = document_frequencies(F.col("text"), docs, word_terms, TERMS)
    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + (", tokens array<int>" if with_tokens else ""))

    def pack(batches):
        encode = _encoder(path)
        sequence = TaskContext.get().partitionId() << 32
        ids, texts, tokens, held = [], [], [], 0

        def shard():
            nonlocal sequence, ids, texts, tokens, held
            found = list(word_terms(pa.array(texts, pa.large_string())))
            sizes = np.array([len(t) for t in tokens])
            order = reading_order(Bm25Index(np.concatenate(found), len(sizes), frequencies), sizes)
            batch, used = _pieces(ids, tokens, order, sequence, with_tokens)
            sequence += used
            ids, texts, tokens, held = [], [], [], 0
            return batch

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc)
                texts.append(text or "")
                tokens.append(np.append(encode(text or ""), np.uint32(END_OF_TEXT)))
                held += len(tokens[-1])
                if held >= shard_tokens:
                    yield shard()
        if ids:
            yield shard()

    return sorted_by_content(docs, frequencies, shard_tokens * BYTES_PER_TOKEN).mapInArrow(pack, schema)


@cache
def _encoder(path: str):
    """text -> token ids as an array, for a file of base64 tokens and their ranks."""
    import base64

    import tiktoken
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte-level", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    return lambda text: np.asarray(encoding.encode_ordinary(text), np.uint32)


def _pieces(ids: list, tokens: list[np.ndarray], order: np.ndarray, sequence: int,
            with_tokens: bool) -> tuple[pa.RecordBatch, int]:
    """The pieces of a shard and the number of its sequences."""
    sizes = np.array([len(tokens[i]) for i in order])
    ends = np.cumsum(sizes)
    stops = sequence_ends(int(ends[-1]))
    cuts = np.union1d(ends, stops)
    starts = np.concatenate([[0], cuts[:-1]])
    doc = np.searchsorted(ends, starts, "right")
    window = np.searchsorted(stops, starts, "right")
    start = starts - (ends - sizes)[doc]
    length = cuts - starts
    offset = starts - np.concatenate([[0], stops])[window]
    parts = [tokens[order[d]][s:s + n] for d, s, n in zip(doc, start, length)]
    columns = {
        "doc_id": pa.array([ids[order[d]] for d in doc], pa.int64()), "start": start, "length": length,
        "ids_crc32": np.array([zlib.crc32(p.astype("<u4").tobytes()) for p in parts], np.int64),
        "doc_tokens": sizes[doc], "sequence_id": sequence + window, "offset": offset}
    if with_tokens:
        columns["tokens"] = pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))
    return pa.record_batch(list(columns.values()), list(columns)), len(stops)
