"""Near-duplicate vectors, token alignment and conversation repair against plain versions."""

from __future__ import annotations

import heapq
import math
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteolake.llm import alignment, dialogue, nearcopies, staging

VECTORS = "vec_id long, embedding array<float>, copies string"


def test_near_duplicate_vectors_match_all_pairs(spark, monkeypatch):
    """Clusters of near copies, equal vectors, crowded cells, and vectors that take no part."""
    monkeypatch.setattr(nearcopies, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    rows = [(3 * i, (centres[i % 60] * (1 + i % 4) + rng.normal(size=16) * (0.05 + 0.2 * (i % 3))).tolist(), "x")
            for i in range(900)]
    rows += [(5000 + i, rows[7][1], "x") for i in range(50)]
    rows += [(6001, None, "x"), (6002, [0.0] * 16, "x"), (6003, [math.nan] + [1.0] * 15, "x"), (6004, [None] * 16, "x"),
             (6005, [], "x"), (6006, [1.0, 2.0], "x"), (6007, [2.0, 4.0], "x"), (None, rows[0][1], "x")]
    found = nearcopies.near_duplicate_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    assert len(found) == len(rows)

    usable = {i: np.array(v, np.float32).astype(float) for i, v, _ in rows
              if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    near = {(a, b) for a in usable for b in usable if a < b and len(usable[a]) == len(usable[b])
            and usable[a] @ usable[b] >= 0.95 * np.linalg.norm(usable[a]) * np.linalg.norm(usable[b])}
    links = Counter(i for pair in near for i in pair)
    got = {r["vec_id"]: r for r in found if r["vec_id"] is not None}
    assert all(got[i]["n_links"] <= links[i] for i in got)
    assert sum(r["n_links"] for r in got.values()) >= 0.9 * 2 * len(near)
    for i in got:
        assert got[i]["kept"] == (got[i]["component_id"] == i)
    for i in (6001, 6002, 6003, 6004, 6005):
        assert (got[i]["n_links"], got[i]["component_id"]) == (0, i)
    assert got[6007]["component_id"] == 6006
    assert got[5049]["component_id"] == min(got[i]["component_id"] for i in (21, 5000, 5049))
    assert [r["component_id"] for r in found if r["vec_id"] is None] == [None]
    assert nearcopies.near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


def test_vectors_visit_the_cells_of_their_copies():
    rng = np.random.default_rng(3)
    unit = nearcopies._unit(rng.normal(size=(3000, 32)))
    index = nearcopies.MultiIndex(unit, 12, 0.95, 0.99)
    other = nearcopies._turned(unit, 0.95)
    vector, cell = index.visits(unit)
    visited = set(zip(vector.tolist(), cell.tolist()))
    home, target = (a * len(index.books[1]) + b for a, b in (index.cells(unit), index.cells(other)))
    ahead = np.flatnonzero(target >= home)
    assert np.mean([(i, target[i]) in visited for i in ahead.tolist()]) > 0.95
    assert len(vector) < 60 * len(unit)  # of 144 cells


TEXTS = ["", None, "one", " two  spaces ", "Straße – ñandú\n\n\tend. ", "<|endoftext|> </s> <s>", "a▁b", "x" * 3000,
         "İstanbul 日本語 🙂 it's 12345", "the cat sat on the mat " * 40, "the cat", "the cat", " ", "　wide\x1cspace"]


def plain_tokens(text, ranked, pieces):
    """Token ids and byte ends of both sides, from whole texts and the other file of the vocabulary."""
    if not text:
        return None
    raw = (" " + text).encode()
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in printable} | {
        chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    a, b = ranked.encode(" " + text, add_special_tokens=False).ids, pieces.encode(text)
    tokens = ([bytes(byte[c] for c in ranked.id_to_token(i)) for i in a],
              [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b])
    if any(b"".join(side) != raw for side in tokens):
        return None
    return a, b, *(np.cumsum([len(t) for t in side]).tolist() for side in tokens)


def test_alignment_matches_plain_loops(spark, monkeypatch):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    import sentencepiece
    from tokenizers import Tokenizer
    monkeypatch.setattr(alignment, "BATCH_LINKS", 100)
    ranked = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    ranked.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    expected, seen = {}, Counter()
    for i, text in enumerate(TEXTS):
        a, b, end_a, end_b = plain_tokens(text, ranked, pieces) or ([], [], [], [])
        links = [(a[x], b[y]) for x in range(len(a)) for y in range(len(b))
                 if max(([0] + end_a)[x], ([0] + end_b)[y]) < min(end_a[x], end_b[y])]
        groups, low = [], 0
        for end in sorted(set(end_a) & set(end_b)):
            groups.append("|".join(",".join(str(t) for t, e in zip(*side) if low < e <= end)
                                   for side in ((a, end_a), (b, end_b))))
            low = end
        seen.update(set(links))
        expected[i] = len(a), len(b), len(groups), len(links), ";".join(groups), links
    best = {a: max(n for (x, _), n in seen.items() if x == a) for a, _ in seen}
    expected = {i: (*row, sum(seen[p] == best[p[0]] for p in links), sum(seen[p] for p in links))
                for i, (*row, links) in expected.items()}
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, batch int")
    found = alignment.link_frequencies(alignment.align_tokenizers(docs)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in found} == expected
    assert expected[6][0] == 0 and expected[5][0] > 0
    assert alignment.link_frequencies(alignment.align_tokenizers(docs.limit(0))).count() == 0


def test_alignment_sends_texts_to_python_in_small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10000")
    docs = spark.range(0, 2000, 1, 1).selectExpr("id AS doc_id", "'some text' AS text")
    alignment.align_tokenizers(docs, "folder")
    sizes = docs.mapInArrow(lambda batches: (pa.record_batch([[len(b)]], ["n"]) for b in batches), "n long").collect()
    assert sum(r["n"] for r in sizes) == 2000 and max(r["n"] for r in sizes) <= 250


def test_links_of_a_batch_are_added_up_over_its_parts():
    parts = [(np.array([1, 3], np.int32), np.array([2, 1], np.int32)), (np.array([1, 2], np.int32), np.array([5, 1], np.int32))]
    assert alignment._tallied(7, parts).to_pydict() == {"batch": [7, 7, 7], "link": [1, 2, 3], "documents": [7, 1, 1]}


def test_alignment_does_not_depend_on_how_documents_are_sent(spark, monkeypatch):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1)
    found = []
    for size in ("2", "250"):
        monkeypatch.setattr(staging, "TEXTS_PER_BATCH", size)
        found.append(sorted(map(tuple, alignment.link_frequencies(alignment.align_tokenizers(docs)).collect())))
    assert found[0] == found[1] and len(found[0]) == len(TEXTS)


def cheapest_by_search(rows):
    """(cost, audit, repaired messages) by a search over all edits, cheapest and first in the alphabet first."""
    follow = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        new = "user" if "u" in follow[last] else "assistant"
        heapq.heappush(heap, (cost + 3, audit + "I", i, new[0], (*out, (new, ""))))
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last, out))
            if fault != "gone":
                extra = 3 * (fault == "cut")
                heapq.heappush(heap, (cost + 3 + extra, audit + "R", i + 1, new[0], (*out, (new, text))))
                if role[:1] and role[:1] in follow[last]:
                    heapq.heappush(heap, (cost + extra, audit + "K", i + 1, role[0], (*out, (role, text))))


def test_conversations_are_repaired_at_least_cost(spark):
    """Made-up chats with wrong roles, blanks, repeats, cut texts, null turns and null roles."""
    rng = random.Random(8)
    chats = {c: [(t if rng.random() < 0.9 else None, rng.choice(["system", "user", "assistant", "user", "tool", None]),
                  rng.choice(["", " \t", None, "Same text.", f"Text {t}.", f"Cut {t}", f"Right {t}! "]))
                 for t in range(rng.choice([1, 3, 6, 40]))] for c in range(60)}
    rows = [(c, *m, "x") for c, chat in chats.items() for m in chat] + [(99, 0, "user", "Dropped.", "x")]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, codes string")
    copies = F.when(F.col("conv_id") == 99, 0).otherwise(1)
    plans = dialogue.repair_plans(messages, copies).checkpoint()
    repaired = {}
    for r in sorted(dialogue.repaired_messages(messages, plans, copies).collect(), key=lambda r: r["position"]):
        repaired.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    plans = {r["conv_id"]: r for r in plans.collect()}
    assert set(plans) == {*chats, 99} and tuple(plans[99])[1:] == (0, 0, 0, 0, 0, 0, "", "")
    for c, chat in chats.items():
        chat = sorted(chat, key=lambda m: (m[0] is not None, m[0] or 0, m[1] or "", m[2] or ""))
        seen, checked = set(), []
        for _, role, text in chat:
            key = role or "", text or ""
            blank = not key[1].strip(" \t")
            fault = "gone" if blank or key in seen else "" if key[1].strip()[-1] in ".!?" else "cut"
            seen.add(key)
            checked.append((key[0], text, fault))
        cost, audit, messages_left = cheapest_by_search(checked)
        assert (plans[c]["cost"], plans[c]["audit"]) == (cost, audit)
        assert repaired.get(c, []) == messages_left
        turns = {t for t, _, _ in chat if t is not None}
        assert plans[c]["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
