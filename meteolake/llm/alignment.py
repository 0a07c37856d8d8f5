"""Align the tokens that two tokenizers make of the same texts.

Every token covers a range of bytes. For each token's first byte, a merge on sorted positions finds
the other side's token that covers it; both directions together give all overlapping pairs. Where
tokens of both sides end at the same byte, a group of matching tokens ends.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meteolake.llm.staging import small_batches, staged

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
TEXT_BYTES = 1 << 20
BATCH_LINKS = 1 << 23
KNOWN_WORDS = 1 << 18


class TokenizerPair:
    """A byte-level BPE rank file (A) and a sentencepiece model (B), with the bytes of their tokens."""

    def __init__(self, ranks_file: str, piece_model: str):
        import sentencepiece
        import tiktoken
        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_model)
        sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes_a[list(ranks.values())] = [len(token) for token in ranks]
        pieces = [self._b.id_to_piece(i) for i in range(self._b.vocab_size())]
        self._bytes_b = [bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode()
                         for i, piece in enumerate(pieces)]
        self.sizes = sizes_a, np.array([len(token) for token in self._bytes_b])
        self.n_b = len(pieces)
        if len(sizes_a) * self.n_b > 1 << 31:
            raise ValueError("the vocabularies have too many pairs of tokens for 32-bit numbers")
        # every id followed by each sign that can stand behind it
        self.written = [f"{i}{sign}" for i in range(max(len(sizes_a), self.n_b)) for sign in ",|;"]
        self._space = self._b.piece_to_id("▁")
        # A's pattern and pieces without inner spaces let no token reach from a word to the space behind it.
        self.words = re.compile(r"(?<=\S) " if not any("▁" in p.lstrip("▁") for p in pieces) else r"(?!)").split

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Both sides' ids of a space and each text; none where B doesn't give back its bytes."""
        out = []
        for text, b in zip(texts, self._b.encode(texts, num_threads=1)):
            b = b if text else [self._space]
            same = b"".join([self._bytes_b[i] for i in b]) == (" " + text).encode()
            out.append((self._a.encode_ordinary(" " + text), b) if same else ([], []))
        return out


@cache
def tokenizer_pair(ranks_file: str, piece_model: str) -> TokenizerPair:
    return TokenizerPair(ranks_file, piece_model)


class Alignment:
    """Aligned texts: numbers of tokens, groups and links, the written groups, and the links.

    A link is ``a * n_b + b``, once for each two tokens that overlap, as a 32-bit number.
    """

    def __init__(self, texts: list[str], pair: TokenizerPair):
        encoded = pair.encode(texts)
        n = len(encoded)
        a, b = (np.array([i for text in encoded for i in text[side]], np.int64) for side in (0, 1))
        n_a, n_b = (np.array([len(text[side]) for text in encoded], np.int64) for side in (0, 1))
        of_a, of_b = np.repeat(np.arange(n), n_a), np.repeat(np.arange(n), n_b)
        end_a, end_b = np.cumsum(pair.sizes[0][a]), np.cumsum(pair.sizes[1][b])
        start_a, start_b = end_a - pair.sizes[0][a], end_b - pair.sizes[1][b]
        left = pd.DataFrame({"start": start_a, "text": of_a, "a": np.arange(len(a))})
        right = pd.DataFrame({"start": start_b, "text": of_b, "b": np.arange(len(b))})
        over_a = pd.merge_asof(left, right, on="start", by="text")["b"].to_numpy()
        over_b = pd.merge_asof(right, left, on="start", by="text")["a"].to_numpy()
        later = start_a[over_b] != start_b  # tokens that start together are found from both sides
        links = np.concatenate([a * pair.n_b + b[over_a], (a[over_b] * pair.n_b + b)[later]])
        links = links[np.argsort(np.concatenate([of_a, of_b[later]]), kind="stable")].astype(np.int32).tobytes()
        n_links = n_a + np.bincount(of_b[later], minlength=n)

        closes_a, closes_b = np.isin(end_a, end_b), np.isin(end_b, end_a)
        group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        signs = np.concatenate([3 * a + closes_a, 3 * b + 2 * closes_b])[order].tolist()
        self.counts = np.stack([n_a, n_b, np.bincount(of_a[closes_a], minlength=n), n_links], axis=1)
        self.groups = ["".join([pair.written[sign] for sign in signs[start:stop]]) for start, stop in _spans(n_a + n_b)]
        self.links = [links[4 * start:4 * stop] for start, stop in _spans(n_links)]


class WordAligner:
    """Aligns documents word by word, each different word once.

    Words are remembered, up to ``KNOWN_WORDS`` and those of the texts at hand.
    """

    def __init__(self, pair: TokenizerPair):
        self.pair = pair
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.counts = np.zeros((0, 4), np.int64)

    def align(self, texts: list[str | None]) -> dict[str, pa.Array]:
        """The columns of ``align_tokenizers`` but for the id and the batch."""
        if len(self.place) > KNOWN_WORDS:
            self._forget()
        words = [self.pair.words(text) if text else [] for text in texts]
        new = list({word for text in words for word in text if word not in self.place})
        if new:
            found = Alignment(new, self.pair)
            self.place.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
            self.groups += found.groups
            self.links += found.links
            self.counts = np.concatenate([self.counts, found.counts])
        places = [[self.place[word] for word in text] for text in words]
        counts = np.zeros((len(texts), 4), np.int64)
        groups, links = [], []
        for i, text in enumerate(places):
            own = self.counts[text]
            if len(own) and own[:, 0].all():
                counts[i] = own.sum(axis=0)
                groups.append("".join([self.groups[word] for word in text])[:-1])
                links.append(b"".join([self.links[word] for word in text]))
            else:
                groups.append("")
                links.append(b"")
        columns = dict(zip(["n_a", "n_b", "n_groups", "n_links"], map(pa.array, counts.T.copy())))
        return columns | {"groups": pa.array(groups), "links": pa.array(links, pa.binary())}


def _spans(sizes: np.ndarray) -> list[tuple[int, int]]:
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def align_tokenizers(docs: DataFrame, tokenizer_dir: str | None = None, *,
                     ranks_file: str = "byte_bpe_50k.tiktoken", piece_model: str = "piece_bpe_32k.model",
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How the tokens of two tokenizers match, one row per document.

    Side A encodes a space and the text, side B the text, to which it adds the space. Strings of
    special tokens count as plain text. Columns: ``doc_id``; ``n_a``, ``n_b`` tokens; ``n_groups``;
    ``n_links``, the pairs of overlapping tokens; ``groups``, the ids as ``a1,a2|b1;a3|b2,b3``;
    ``links``, a 32-bit number for each pair (see ``Alignment``); and ``batch``, which names up to
    ``BATCH_LINKS`` links and the document that crosses that number.

    Null and empty texts have no tokens, nor do those whose bytes a side doesn't give back, such as
    texts that hold the sign B writes for a space. Repeated rows each return. ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR. Only the id and text columns are read.
    """
    small_batches(docs.sparkSession)
    files = [os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name) for name in (ranks_file, piece_model)]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = WordAligner(tokenizer_pair(*files))
        number, held = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            sizes = np.array([len(text.as_buffer() or b"") if text.is_valid else 0 for text in batch.column(1)])
            part = (np.cumsum(sizes) - sizes) // TEXT_BYTES
            for start, stop in zip(*_runs(part)):
                found = aligner.align(batch.column(1)[start:stop].to_pylist())
                columns = {"doc_id": batch.column(0)[start:stop], **found, "batch": np.full(stop - start, number)}
                yield pa.record_batch(list(columns.values()), list(columns))
                held += sum(found["n_links"].to_pylist())
                if held >= BATCH_LINKS:
                    number, held = number + 1, 0

    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        aligned, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, batch long")


def _runs(values: np.ndarray) -> tuple[list[int], list[int]]:
    """Starts and ends of the runs of equal values."""
    cuts = (np.flatnonzero(np.diff(values)) + 1).tolist()
    return ([0, *cuts], [*cuts, len(values)]) if len(values) else ([], [])


def _links(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All links of some documents, and where each document's start (and the last one's end)."""
    column = column.cast(pa.large_binary())
    _, offsets, links = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] // 4
    links = np.frombuffer(links, np.int32) if links else np.empty(0, np.int32)
    return links[offsets[0]:offsets[-1]], offsets - offsets[0]


def _tallied(number: int, found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row per different link of a batch, with the sum of its documents."""
    links, documents = map(np.concatenate, zip(*found))
    links, place = np.unique(links, return_inverse=True)
    documents = np.bincount(place, documents, len(links)).astype(np.int32)
    return pa.record_batch([np.full(len(links), number), links, documents], ["batch", "link", "documents"])


def link_frequencies(aligned: DataFrame, n_b_vocabulary: int = 32_000) -> DataFrame:
    """Weigh the links of ``align_tokenizers`` by the number of documents that hold them.

    Adds ``n_best``, the links whose number is the highest of their A token, ties included, and
    ``count_sum``, the sum of the numbers over all links; drops ``links`` and ``batch``.

    Links are counted per batch before they are shuffled, and each batch then gets the numbers of
    its own links. So a frequent link costs one row for each batch, not for each document.
    """
    small_batches(aligned.sparkSession)
    aligned = staged(aligned, "aligned-tokens")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, found = None, []  # of the batch at hand, which comes in several Arrow batches
        for batch in batches:
            numbers = batch.column(0).to_numpy()
            for start, stop in zip(*_runs(numbers)):
                if found and numbers[start] != number:
                    yield _tallied(number, found)
                    found = []
                number = numbers[start]
                links, offsets = _links(batch.column(1)[start:stop])
                once = np.unique(np.repeat(np.arange(stop - start), np.diff(offsets)) << 31 | links)
                links, documents = np.unique(once & (1 << 31) - 1, return_counts=True)
                found.append((links.astype(np.int32), documents.astype(np.int32)))
        if found:
            yield _tallied(number, found)

    held = staged(aligned.select("batch", "links").mapInArrow(tally, "batch long, link int, documents int"),
                  "batch-links")
    counts = (held.groupBy("link").agg(F.sum("documents").alias("documents"))
              .withColumn("a", F.floor(F.col("link") / n_b_vocabulary)))
    known = (counts.join(counts.groupBy("a").agg(F.max("documents").alias("most")), "a")
             .select("link", "documents", (F.col("documents") == F.col("most")).alias("best")))
    kept = [f for f in aligned.schema if f.name not in ("links", "batch")]
    schema = T.StructType([*kept, T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])

    def weigh(documents: pa.Table, numbers: pa.Table) -> pa.Table:
        numbers = numbers.sort_by("link")
        known, best, held_by = (numbers[name].to_numpy() for name in ("link", "best", "documents"))
        sums = []
        for some in documents["links"].chunks:  # as many documents as Spark sends at a time
            links, offsets = _links(some)
            place = np.searchsorted(known, links)
            totals = np.zeros((2, len(links) + 1), np.int64)
            np.cumsum(best[place], out=totals[0, 1:])
            np.cumsum(held_by[place], out=totals[1, 1:])
            sums.append(totals[:, offsets[1:]] - totals[:, offsets[:-1]])
        for name, column in zip(("n_best", "count_sum"), np.concatenate(sums, axis=1)):
            documents = documents.append_column(name, pa.array(column))
        return documents.select(schema.names)

    return (aligned.groupBy("batch").cogroup(held.select("batch", "link").join(known, "link").groupBy("batch"))
            .applyInArrow(weigh, schema))
