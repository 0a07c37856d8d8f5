"""Text operators against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meteolake.llm import language, licenses, mixing, packing, personal, quality, queries, similar, urls
from meteolake.llm.urllabels import labelled_addresses

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = ["ka", "lo", "mi", "ru", "te", "so", "ban", "dir", "fen", "gul"]


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, edited copies, ties, repeated rows, nulls, empty and very long texts."""
    rng = random.Random(5)
    texts = []
    for _ in range(12):
        base = sentence(rng, rng.choice([3, 12, 60, 200]))
        texts.append(" ".join(base))
        for _ in range(rng.randint(0, 5)):
            edited = list(base)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(base))] = "new"
            texts.append("\n".join(edited).upper() if rng.random() < 0.3 else " ".join(edited))
    texts += [None, "", " \t\n", "one", "One", "one two", "one  two", "x" * 50_000, " ".join(sentence(rng, 9000)),
              "İstanbul ñandú   é"]
    rows = [(i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 4}", 1) for i, t in enumerate(texts)]
    rows += [rows[0], rows[0], (None, texts[0], "en", "s1", 1)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80)])
def test_similar_documents_match_all_pairs(docs, size, percent):
    sets = {}
    for r in docs.where("doc_id is not null").distinct().collect():
        w = words_of(r["text"])
        sets[r["doc_id"]] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    label = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    low = min(label[a], label[b])
                    changed |= label[a] != low or label[b] != low
                    label[a] = label[b] = low
    found = similar.similar_documents(docs, words=size, min_percent=percent).collect()
    assert len(found) == docs.count()
    assert len(set(label.values())) < len(label)
    rows = [sets[r["doc_id"]] if r["doc_id"] is not None else sets[0] for r in found]  # the row without an id copies row 0
    for r, own in zip(found, rows):
        linked = sum(bool(own and x) and 100 * len(own & x) >= percent * len(own | x) for x in rows) - bool(own)
        assert r["n_links"] == linked
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(own), label[r["doc_id"]])


def test_compressed_texts_give_their_shingle_sets_in_half_the_room():
    # Made-up sentences.
    texts = pa.array([None, "", "one"] + [" ".join(sentence(random.Random(i), 400)) for i in range(300)])
    packed = list(similar.packed_texts(texts, 5))
    _, data, sizes = zip(*packed)
    sets = [found for _, found, _ in similar.shingle_sets(texts, 5) if len(found)]
    again = similar.unpacked_sets(pa.chunked_array([pa.array(data, pa.binary())]), np.array(sizes), 5)
    assert [x.tolist() for x in again] == [x.tolist() for x in sets]
    assert 2 * sum(map(len, data)) < sum(x.nbytes for x in sets)


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    whole = set(similar.similar_documents(docs).collect())
    monkeypatch.setattr(similar, "BLOCK_SETS", 2)
    assert set(similar.similar_documents(docs).collect()) == whole


def test_one_document_of_each_group_stays(docs):
    kept = similar.one_per_group(docs)
    groups = similar.similar_documents(docs).where("doc_id is not null")
    assert kept.columns == docs.columns
    assert (sorted(r["doc_id"] for r in kept.where("doc_id is not null").collect())
            == sorted({r["component_id"] for r in groups.collect()}))


def test_rows_are_copies_by_id_and_text(spark):
    a, b = (" ".join(sentence(random.Random(i), 40)) for i in (1, 2))
    rows = [(3, a, 0), (5, a + " end", 1), (5, b, 2), (5, b, 2), (7, b, 3), (None, a, 4), (8, "", 5), (9, None, 6)]
    frame = spark.createDataFrame(rows, "key long, body string, text_hash int")
    kept = similar.one_per_group(frame, id_column="key", text_column="body")
    assert sorted(r["text_hash"] for r in kept.collect()) == [0, 2, 4, 5, 6]


def test_mix_meets_targets(docs):
    sizes = Counter()
    for r in docs.collect():
        sizes[r["source"]] += len(words_of(r["text"]))
    order = sorted(s for s in sizes if s is not None) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        share = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if 2 * sizes[s] <= share * weight[s]}
        for s in full or open_:
            target[s] = 2 * sizes[s] if full else share * weight[s]
        left -= sum(target[s] for s in full)
        open_ -= full or open_
    rows = mixing.fair_queue(docs)
    source = {r["doc_id"]: r["source"] for r in docs.where("doc_id is not null").collect()} | {None: "s1"}
    taken = Counter()
    for r in rows.collect():
        assert 0 <= r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(target[source[r["doc_id"]]])
        taken[source[r["doc_id"]]] += r["taken"]
    for s in order:
        assert abs(taken[s] - target[s]) <= 1
    assert sorted(map(str, rows.collect())) == sorted(map(str, mixing.fair_queue(docs.repartition(5)).collect()))


def test_mixed_documents_repeat_whole_rows(docs):
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.exceptAll(docs.union(docs)).count() == 0
    assert mixed.count() > 0


def test_mix_holds_documents_without_an_id(spark):
    rng = random.Random(6)
    rows = [(i if i % 2 else None, " ".join(sentence(rng, 10)), "en", "s1", 1) for i in range(200)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, DOCS)).collect()
    assert {r["text"] for r in mixed} == {r[1] for r in rows}
    assert abs(len(mixed) - 1.5 * len(rows)) <= 1


def test_license_places(spark):
    rows = ["Under the GNU General Public License. GNU general public  license!", "Apache License, Version 2.0",
            "the license of apache", "cc by-nc 4.0 / MIT-License", None, "", "mit licenses", "cc é by"]
    found = licenses.license_statements(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
    for r in found.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (rows[r["doc_id"]] or "").lower())
        expected = sorted((label, i) for phrase, label in licenses.PHRASES.items() for i in range(len(words))
                          if words[i:i + len(phrase.split())] == phrase.split())
        assert r["n_words"] == len(words)
        assert sorted((p["label"], p["at"]) for p in r["places"]) == expected
        labels = {s["label"] for s in r["statements"]}
        assert labels == ({"apache-2.0"} if r["doc_id"] == 1 else {"cc-by-nc"} if r["doc_id"] == 3 else set())
        assert r["score"] == (1.0 if expected else 0.0)


def plain_spans(text):
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    out = []
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        out.append(("email", *m.span()))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        d = re.sub("[^0-9]", "", m[0])
        if 14 <= len(d) <= 19 and luhn(d):
            out.append(("card", *m.span()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append(("phone", *m.span()))
    return sorted(out, key=lambda s: (s[1], personal.BASE_KINDS.index(s[0])))


def test_personal_data_matches_patterns(spark):
    # Made-up contact data and random strings of the characters that such data consist of.
    rng = random.Random(3)
    texts = ["", None, "write to a.b+c@mail.example.com, or x@y", "@@a@b.c@d.e", "1.2.3.4.5.6.7.8 300.1.1.1 010.0.0.255",
             "card 4111 1111 1111 1111, +1 (415) 555-0100", "9" * 6000, "account no. 12-3456 789", "é😀 q@r.st"]
    texts += ["".join(rng.choices("ab@.+-1 2(4)0%é", k=rng.randint(5, 60))) for _ in range(3000)]
    texts += ["".join(rng.choices("0123456789 -", [9] * 10 + [4, 4], k=40)) for _ in range(500)]
    found = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", personal.personal_data(F.col("text")).alias("spans")).collect()
    for r in found:
        spans = [tuple(s) for s in r["spans"] if s["kind"] in personal.BASE_KINDS]
        assert spans == (plain_spans(texts[r["doc_id"]]) if r["doc_id"] != 6 and texts[r["doc_id"]] else []), r
    assert [s["kind"] for r in found if r["doc_id"] == 7 for s in r["spans"]] == ["account"]


def test_redaction_keeps_the_rest(spark):
    rows = [(1, "mail a@b.cd now"), (2, None), (3, "plain")]  # a made-up address
    out = personal.redacted(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [tuple(r) for r in out.orderBy("doc_id").collect()] == [(1, "mail [EMAIL] now"), (2, None), (3, "plain")]


def test_packing_places_every_token_once(docs):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    rows = packing.pack_documents(docs, folder, shard_tokens=5000).collect()
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        pieces[r["doc_id"]].append(r)
        assert zlib.crc32(b"".join(t.to_bytes(4, "little") for t in r["tokens"])) == r["ids_crc32"]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0
    texts = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    for (doc, text), copies in texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        starts = Counter()
        for r in pieces[doc]:
            assert r["tokens"] == ids[r["start"]:r["start"] + r["length"]]
            assert r["doc_tokens"] == len(ids)
            starts.update(range(r["start"], r["start"] + r["length"]))
        assert starts == Counter(dict.fromkeys(range(len(ids)), copies))


def test_packing_brings_similar_documents_together(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(4)
    subjects = [["".join(rng.choices(SYLLABLES, k=5)) for _ in range(5)] for _ in range(40)]
    rows = [(copy * 40 + i, " ".join(rng.choices(subject, k=60) + rng.choices(SYLLABLES, k=60)))
            for copy in range(10) for i, subject in enumerate(subjects)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    apart = frame.repartitionByRange(10, "doc_id")  # every partition holds one document of each subject
    packed = packing.pack_documents(apart, folder, shard_tokens=20_000).collect()
    windows = defaultdict(set)
    for r in packed:
        windows[r["sequence_id"]].add(r["doc_id"])
    together = {a for w in windows.values() for a in w for b in w if a != b and a % 40 == b % 40}
    assert len(together) > 0.8 * len(rows)
    again = packing.pack_documents(frame.repartition(3), folder, shard_tokens=20_000).collect()
    assert sorted(map(str, again)) == sorted(map(str, packed))


def test_packing_sorts_texts_with_one_python_process_per_task(spark):
    frame = spark.createDataFrame([(i, f"text number {i}") for i in range(100)], "doc_id long, text string")
    placed = packing.sorted_by_content(frame, np.full(packing.TERMS + 1, 100), 200)
    assert placed._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    assert sorted(r["doc_id"] for r in placed.collect()) == list(range(100))


def test_packing_looks_up_all_terms_of_a_document():
    own, shared = np.arange(40), 50
    found = np.concatenate([own, [shared, packing.TERMS + 60, 2 * packing.TERMS + shared]])
    frequencies = np.ones(packing.TERMS + 1, np.int64)
    frequencies[[shared, -1]] = 50, 100  # the only shared term is the lightest
    index = packing.Bm25Index(found, 3, frequencies)
    assert packing.reading_order(index, np.array([10, 10, 10])).tolist() == [0, 2, 1]


def test_url_rules_and_verdicts(spark):
    rows = ["http://A.Net/x", "https://www.example.net/en/1", "http://example.com/de/", "http://m.example.com/de",
            "http://x.org/fr/1?u=http://b.net/", None, "no scheme", "http://", "http://net?x", "http://notnet.com/\n#a",
            "http://xexample.net/en/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(rows)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in urls.judge(pages).collect()}
    assert [got[i]["rule"] for i in range(len(rows))] == [
        "net/", "example.net/en/", "example.com/de/", None, "org/fr/", None, None, None, None, None, "net/"]
    assert [got[i]["verdict"] for i in (0, 1, 2, 4)] == ["block", "allow", "block", "allow"]
    assert (got[0]["host"], got[5]["host"], got[6]["path"], got[9]["path"]) == ("a.net", "", "", "/\n")
    assert {r["verdict"] for r in got.values()} <= {"allow", "block"}


def test_urls_without_a_rule_are_judged_by_their_names(spark, scratch_dir):
    # Made-up addresses; none of their hosts is in the labelled table.
    bad = ["http://www.grand-casino-nights.com/en/1", "https://pokerpalace.org/de/2", "http://discount-pills.example.com/es/3",
           "https://m.football-bets.example.com/en/4", "http://xxx-videos.info/fr/5", "https://payday-loans-today.com/6"]
    clean = ["http://tulmora.example.com/fr/1", "https://blog.vendrake.example.com/es/2", "http://village-school.org/en/3",
             "https://www.mountain-weather.com/de/4", "http://citylibrary.info/es/5.html", "https://m.ostrelin.example.org/en/6"]
    known = {r["url"].split("/")[2] for r in labelled_addresses(spark).collect()}
    assert not known & {u.split("/")[2] for u in bad + clean}
    pages = spark.createDataFrame(list(enumerate(bad + clean)), "page_id long, url string")
    pages.write.parquet(os.path.join(scratch_dir, "pages.parquet"))
    got = {r["page_id"]: r for r in queries.url_verdicts(spark, scratch_dir).collect()}
    assert all(r["rule"] is None for r in got.values())
    assert [got[i]["verdict"] for i in range(len(got))] == ["block"] * len(bad) + ["allow"] * len(clean)


def test_empty_tables(no_docs, spark):
    assert similar.similar_documents(no_docs).count() == 0
    assert similar.one_per_group(no_docs).count() == 0
    assert mixing.mixed_documents(no_docs).count() == 0
    assert licenses.license_statements(no_docs).count() == 0
    assert personal.redacted(no_docs).count() == 0
    assert no_docs.select(language.identify(F.col("text"), language.train(no_docs))).count() == 0
    model = quality.train(no_docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert no_docs.select(quality.quality(F.col("text"), model)).count() == 0
    assert urls.judge(spark.createDataFrame([], "page_id long, url string")).count() == 0
    if os.environ.get("TOKENIZER_DIR"):
        assert packing.pack_documents(no_docs).count() == 0


def test_languages_of_unseen_texts(spark):
    # Two made-up languages with syllables of their own.
    rng = random.Random(1)
    kinds = {"aa": SYLLABLES, "bb": ["ik", "ol", "ür", "es", "ont", "ag"]}
    rows = [(lang, " ".join("".join(rng.choices(s, k=3)) for _ in range(30))) for lang, s in kinds.items()
            for _ in range(80)]
    frame = spark.createDataFrame(rows, "lang string, text string")
    model = language.train(frame)
    new = [(k, "".join(rng.choices(s, k=4)).title()) for k, s in kinds.items() for _ in range(40)]
    new += [("und", None), ("und", ""), ("und", "12 % ²"), ("und", "_")]
    new += [("no", "zzz xxxx qqqq wwww yyyy vvvv jjjj hhhh cccc pppp"), ("aa", "kalomi " * 9000)]
    got = spark.createDataFrame(new, "lang string, text string").select(
        "lang", language.identify(F.col("text"), model).alias("f")).collect()
    for r in got:
        assert 0 <= r["f"]["score"] <= 1
        if r["lang"] == "no":
            assert not r["f"]["accepted"]
        else:
            assert r["f"]["language"] == r["lang"] and r["f"]["accepted"] == (r["lang"] != "und")


def test_training_scores_each_text_once(spark):
    texts = spark.range(20).selectExpr("'text number ' || id AS text")
    model = language.build_model(["aa"], np.array([0]), np.array([97], np.uint64), np.array([1]))
    found = language._entropies(texts, model)
    assert found._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
    languages = [r["language"] for r in language._entropies(texts.union(spark.sql("SELECT '12 %'")), model).collect()]
    assert languages == ["aa"] * 20 + [None]


@pytest.mark.parametrize("unknown", ["de", "en", "es", "fr"])
def test_a_language_left_out_of_training_is_rejected(spark, lake_small, unknown):
    texts = spark.read.parquet(f"{lake_small}/documents.parquet").where("lang is not null").select("lang", "text")
    model = language.train(texts.where(F.col("lang") != unknown))
    found = texts.select((F.col("lang") == unknown).alias("new"), language.identify("text", model)["accepted"].alias("ok"))
    share = {r["new"]: r["share"] for r in found.groupBy("new").agg(F.avg(F.col("ok").cast("int")).alias("share")).collect()}
    assert share[True] < 0.1 and share[False] > 0.99


def test_quality_of_unseen_texts(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        words = sentence(rng, 40)
        text = " ".join(words) if i % 3 else " ".join(w + "$$$" for w in words) if i % 2 else " ".join(words[:1] * 40)
        rows.append((i, text, int(i % 3 > 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train(frame, frame.where("doc_id < 200").select("doc_id", "quality"))
    got = frame.where("doc_id >= 200").select("quality", quality.quality(F.col("text"), model).alias("s")).collect()
    assert sum((r["s"] >= 0.5) == (r["quality"] == 1) for r in got) >= 95
    odd = spark.createDataFrame([(None,), ("",), ("x" * 100_000,)], "text string")
    assert all(0 <= r["s"] <= 1 for r in odd.select(quality.quality(F.col("text"), model).alias("s")).collect())
