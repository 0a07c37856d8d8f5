"""Similarity join of documents on word shingles, through parity sketches.

Every document becomes the set of its distinct word shingles, hashed to 64 bits. A parity
sketch has one lane of 64 parity bits for each equal stretch of the hash range; a shingle
flips bits of its own lane only. So two sketches differ in at most as many lanes as the sets
have differing shingles. Two sets of a size band that are similar enough differ in fewer
shingles than the sketch has lanes, hence at least one lane is equal: a join on (band, lane,
parity) finds every pair. Groups of documents that share a lane with the same document are
then compared exactly, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meteolake.llm.components import connected_components
from meteolake.llm.staging import keep_possible, small_batches, staged
from meteolake.llm.words import CHUNK_BYTES, mix, shingles, text_chunks, word_hashes

BLOCK_SETS = 1000
BLOCK_SHINGLES = 1_000_000


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """Yield (row, distinct shingle hashes, fingerprint of the set) for each text."""
    for row, raw, offsets in text_chunks(column):
        words, first = word_hashes(raw, offsets)
        for i in range(len(offsets) - 1):
            found = shingles(words[first[i]:first[i + 1]], size)
            code = np.bitwise_xor.reduce(found) if len(found) else np.uint64(0)
            yield row + i, found, int(mix(np.array([code + np.uint64(len(found))])).view(np.int64)[0])


def packed_texts(column: pa.Array, size: int) -> Iterator[tuple[int, bytes, int]]:
    """Yield (fingerprint of the shingle set, compressed text, bytes of the text) for each text with words.

    Words compress, hashes don't: a compressed text takes less than half the room of its shingle set.
    """
    for row, found, code in shingle_sets(column, size):
        if len(found):
            raw = column[row].as_buffer()
            yield code, pa.compress(raw, "zstd", asbytes=True), raw.size


def unpacked_sets(texts: pa.ChunkedArray, sizes: np.ndarray, size: int) -> list[np.ndarray]:
    """The shingle sets of compressed texts, of which only a few are unpacked at a time."""
    found = []
    chunk = np.cumsum(sizes) // CHUNK_BYTES
    for rows in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(chunk)) + 1):
        some = pa.array([pa.decompress(texts[i].as_buffer(), int(sizes[i]), "zstd", asbytes=True) for i in rows.tolist()],
                        pa.large_binary())
        found += [x for _, x, _ in shingle_sets(some.view(pa.large_string()), size)]
    return found


def band_edges(percent: int, largest: int = 1 << 40) -> np.ndarray:
    """Smallest set size of each band; similar sets lie in one band or in neighbouring ones."""
    edges = [1]
    while edges[-1] < largest:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    return np.array(edges)


def lane_keys(found: np.ndarray, percent: int, edges: np.ndarray) -> np.ndarray:
    """Join keys of one set: a hash of (band, lane, parity) for its own and the next band.

    Sets of one band differ in at most ``differing`` shingles when similar. A few spare lanes
    make more than that many lanes non-empty, and then empty lanes need no key; sets for
    which they don't suffice keep their empty lanes.
    """
    band = int(np.searchsorted(edges, len(found), "right")) - 1
    parity = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(found)])
    keys = []
    for b in (band, band + 1):
        differing = 2 * (int(edges[b + 1]) - 1) * (100 - percent) // (100 + percent)
        lanes = differing + 1 + (differing // 12 + 2 if differing else 0)
        cuts = (np.arange(1, lanes) * (2.0 ** 64 / lanes)).astype(np.uint64)
        ends = np.concatenate([[0], np.searchsorted(found, cuts), [len(found)]])
        lane = np.arange(lanes, dtype=np.uint64) + np.uint64(b << 40)
        key = mix((parity[ends[1:]] ^ parity[ends[:-1]]) + mix(lane))
        filled = ends[1:] > ends[:-1]
        keys.append(key[filled] if filled.sum() > differing else key)
    return np.concatenate(keys).view(np.int64)


def intersections(sizes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of some sets, as a square table; only right off its diagonal.

    ``hashes`` holds the sets one after another. The sizes come from products of 0/1 matrices
    over a few thousand members at a time.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, place, count = np.unique(hashes, return_inverse=True, return_counts=True)
    shared = count > 1
    column = (np.cumsum(shared) - 1)[place]
    keep = shared[place]
    owner, column = owner[keep], column[keep]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((n, n), np.float32)
    width = 2048
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        some = np.zeros((n, width), np.float32)
        some[owner[a:b], column[a:b] - start] = 1
        common += some @ some.T
    return common


def similar_pairs(sizes: np.ndarray, hashes: np.ndarray, percent: int) -> np.ndarray:
    """Which of some sets are similar to which, as a square table."""
    common = intersections(sizes, hashes)
    union = sizes[:, None] + sizes[None, :] - common
    return 100 * common.astype(np.float64) >= percent * union


def first_reached(similar: np.ndarray) -> np.ndarray:
    """For each of some sets, the index of the first set that it reaches by similar pairs."""
    root = np.full(len(similar), -1)
    for i in range(len(similar)):
        if root[i] < 0:
            root[i], front = i, np.array([i])
            while len(front):
                reached = similar[front].any(axis=0) & (root < 0)
                root[reached] = i
                front = np.flatnonzero(reached)
    return root


def met_before(hub: int, hubs: list[np.ndarray]) -> np.ndarray:
    """Which pairs of sets share a group with a smaller hub too, where they are counted."""
    smaller = [h[:np.searchsorted(h, hub)] for h in hubs]  # hubs come sorted
    return intersections(np.array([len(h) for h in smaller]), np.concatenate(smaller)) > 0


def similar_documents(docs: DataFrame, *, words: int = 5, min_percent: int = 80,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``min_percent`` of their union.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``, the smallest id
    reachable over links, and ``n_links``, the number of other rows linked directly. A null, empty or blank text has no shingles and links
    with nothing; a text of fewer words than a shingle is one shingle; rows with a null id
    keep a null ``component_id`` unless a similar row has an id. Repeated rows each return.
    Only the id and text columns are read, so further columns cannot clash.
    """
    found = _grouped(docs, words, min_percent, id_column, text_column)
    return found.select("doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), "n_links")


def _grouped(docs: DataFrame, words: int, min_percent: int, id_column: str, text_column: str) -> DataFrame:
    """Per row its id, a hash of its text, set size, links, and the id and text hash of its group's first row."""
    small_batches(docs.sparkSession)
    source = docs.select(F.col(id_column).cast("long").alias("doc_id"),
                         F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash"))
    edges = band_edges(min_percent)

    def describe(batches):
        for batch in batches:
            rows = [(len(found), code) for _, found, code in shingle_sets(batch.column(1), words)]
            n, code = zip(*rows) if rows else ((), ())
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(code, pa.int64())],
                                  ["doc_id", "text_hash", "n_shingles", "content"])

    def sketch(batches, pack=_lanes):
        seen = set()  # one task sends each repeated content once
        for batch in batches:
            codes, keys = [], []
            for _, found, code in shingle_sets(batch.column(1), words):
                if len(found) and code not in seen:
                    seen.add(code)
                    keys.append(lane_keys(found, min_percent, edges))
                    codes.append(np.full(len(keys[-1]), code))
            if keys:
                yield pack(np.concatenate(codes), np.concatenate(keys))

    def sketch_ends(batches):
        return sketch(batches, _lane_ends)

    def collect_texts(batches):
        seen = set()
        for batch in batches:
            rows = []
            for row in packed_texts(batch.column(1), words):
                if row[0] not in seen:
                    seen.add(row[0])
                    rows.append(row)
            codes, texts, sizes = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch([pa.array(codes, pa.int64()), pa.array(texts, pa.binary()), pa.array(sizes, pa.int64())],
                                  ["content", "packed", "bytes"])

    described = staged(source.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, content long"),
                       "shingle-counts")
    contents = (described.where("n_shingles > 0").groupBy("content")
                .agg(F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "text_hash"))).alias("first"),
                     F.min("text_hash").alias("sample"), F.first("n_shingles").alias("n"),
                     F.count(F.lit(1)).alias("copies")))

    lanes = source.mapInArrow(sketch, "content long, lane long")
    # Nearly all lanes differ, so a hash table before the shuffle would only fill memory; tasks
    # thin out the frequent ones themselves. More partitions keep the tables behind it small.
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shared = staged(source.mapInArrow(sketch_ends, "content long, lane long").repartition(parts, "lane")
                    .groupBy("lane").agg(F.min("content").alias("hub"), F.max("content").alias("other"))
                    .where("hub < other").select("lane", "hub"), "shared-lanes")
    groups = staged(keep_possible(lanes, "lane", shared, "lane").join(shared, "lane")
                    .select("hub", "content").distinct(), "lane-groups")
    members = staged(groups.join(covered_groups(groups), "hub", "left_anti")
                     .join(contents.select("content", "sample", "n", "copies"), "content"), "members")
    places = members.groupBy("content").agg(F.sort_array(F.collect_set("hub")).alias("hubs"))

    blocks = (members.groupBy("hub").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    cells = (members.join(blocks, "hub")
             .withColumn("block", F.pmod(F.xxhash64("content"), F.col("blocks")).cast("int"))
             .withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("content", "hub", "copies", "block", F.least("block", "against").alias("x"),
                     F.greatest("block", "against").alias("y")))
    texts = keep_possible(source, "text_hash", members, "sample").select("doc_id", "text")
    # Tasks send few texts twice, so sorting them before the shuffle as well would only fill memory.
    sets = (texts.mapInArrow(collect_texts, "content long, packed binary, bytes long").repartition("content")
            .dropDuplicates(["content"]))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        codes = table["content"].to_numpy()
        found = unpacked_sets(table["packed"], table["bytes"].to_numpy(), words)
        similar = similar_pairs(np.array([len(x) for x in found]), np.concatenate(found), min_percent)
        root = first_reached(similar)
        block, x, y = table["block"].to_numpy(), table["x"][0].as_py(), table["y"][0].as_py()
        counted = similar & ~met_before(table["hub"][0].as_py(), [h.values.to_numpy() for h in table["hubs"]])
        if x != y:  # pairs within a block count where it stands alone
            counted &= block[:, None] != block[None, :]
        np.fill_diagonal(counted, False)
        return pa.table({"a": codes, "b": codes[root], "n": counted @ table["copies"].to_numpy()})

    compared = staged(cells.join(sets.join(places, "content"), "content").groupBy("hub", "x", "y")
                      .applyInArrow(compare, "a long, b long, n long").where("a <> b or n > 0"), "compared")
    joined = connected_components(compared.where("a <> b").select("a", "b").distinct())
    links = compared.groupBy(F.col("a").alias("content")).agg(F.sum("n").alias("others"))
    labelled = (contents.join(joined.withColumnRenamed("node", "content"), "content", "left")
                .join(links, "content", "left")
                .select("content", "first", F.coalesce("component", "content").alias("component"),
                        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links")))
    # Only groups of several contents need their first row looked up.
    several = staged(labelled.where("component <> content").groupBy("component").agg(F.min("first").alias("low"))
                     .join(contents.select(F.col("content").alias("component"), "first"), "component")
                     .select("component", F.least("low", "first").alias("low")), "groups")
    labelled = labelled.join(several, "component", "left").select(
        "content", "n_links", F.coalesce("low", "first").alias("first"))
    none = F.col("n_shingles") == 0
    return (described.join(labelled, "content", "left")
            .select("doc_id", "text_hash", "n_shingles", F.when(none, 0).otherwise(F.col("n_links")).alias("n_links"),
                    F.when(none, F.struct("doc_id", "text_hash")).otherwise(F.col("first")).alias("first")))


def covered_groups(groups: DataFrame) -> DataFrame:
    """The hubs of groups that lie wholly within another group, whose comparison covers theirs.

    Near-copies share different lanes in different company, so most of their groups are parts of a
    larger one. A group is held against the one with the smallest hub among those its own hub is in.
    That one may be left out in turn, but only for a group that holds all of it.
    """
    larger = groups.where("hub < content").groupBy(F.col("content").alias("hub")).agg(F.min("hub").alias("within"))
    parts = groups.join(larger, "hub")
    beyond = parts.join(groups.withColumnRenamed("hub", "within"), ["within", "content"], "left_anti")
    return parts.select("hub").distinct().join(beyond.select("hub"), "hub", "left_anti")


def _lanes(codes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([codes, keys], ["content", "lane"])


def _lane_ends(codes: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
    """Of each lane only the smallest and the largest content, which show whether it is shared."""
    order = np.lexsort((codes, keys))
    codes, keys = codes[order], keys[order]
    change = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
    ends = change[:-1] | change[1:]
    return _lanes(codes[ends], keys[ends])


def one_per_group(docs: DataFrame, *, words: int = 5, min_percent: int = 80, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows are told apart by id and text together: of repeated rows one stays, and a row that only
    shares its id with a copy stays. Rows with a null id and documents without words all stay.
    Returns the columns of ``docs``.
    """
    groups = _grouped(docs, words, min_percent, id_column, text_column)
    copies = (groups.where("n_shingles > 0 and doc_id is not null and struct(doc_id, text_hash) <> first")
              .select(F.col("doc_id").alias("_copy_id"), F.col("text_hash").alias("_copy_text")).distinct())
    key, text = docs[id_column].cast("long"), F.xxhash64(docs[text_column])
    rest = docs.join(copies, (key == F.col("_copy_id")) & (text == F.col("_copy_text")), "left_anti")
    named = F.col(id_column).isNotNull()
    return rest.where(named).dropDuplicates([id_column, text_column]).unionByName(rest.where(~named))
