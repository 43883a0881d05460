"""Deduplication and decontamination operators against brute-force versions on small invented texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import decontaminate, exact_dedup, line_dedup, repeated_bytes, simhash

SCHEMA = "doc_id long, text string, fingerprint string, n long"


def invented(n: int, seed: int = 3) -> list[tuple]:
    """Texts of a small vocabulary with copies, changed copies, white-space variants, nulls and repeated rows."""
    rng = random.Random(seed)
    words = ["ab", "Éa", "cde", "f", "ghij", "kl", "mno", "pq3", "rst", "uvw"]
    texts: list[str | None] = [None, "", " \t\n", "one", "one two", "x" * 300, "x" * 120]
    while len(texts) < n:
        kind = rng.random()
        old = rng.choice(texts) or ""
        if kind < 0.3:
            texts.append(old)
        elif kind < 0.5 and old.split():
            w = old.split(" ")
            w[rng.randrange(len(w))] = rng.choice(words)
            texts.append(" ".join(w))
        elif kind < 0.6:
            texts.append(old.replace(" ", " \t "))
        else:
            texts.append("\n".join(" ".join(rng.choices(words, k=rng.choice([3, 9, 30, 60]))) for _ in range(rng.randint(1, 3))))
    rows = [(i, t, "mine", 7) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def test_exact_classes_survive_digest_collisions_and_restarts(spark):
    rows = invented(60)
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        expected.setdefault(re.sub("[\x20\x09-\x0d]+", " ", text or ""), []).append(i)
    want = {(i, min(ids), len(ids)) for ids in expected.values() for i in ids}
    # The length as digest makes different texts collide; small batches make the state carry over.
    log = exact_dedup.logged(docs, digest=lambda text: (F.length(text) % 40).cast("string"))
    got = exact_dedup.classes(log, files_per_batch=1)
    assert {tuple(r) for r in got.select("doc_id", "keep_id", "group_size").collect()} == want
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(min(ids) for ids in expected.values())
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b\tC  d e"
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in ("a b c", "b c d", "c d e")]
    assert simhash.fingerprint(text.encode()) == sum(1 << k for k in range(64) if sum(h >> k & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(b"One  two") == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.fingerprint(b" ") == 0


def test_trie_join_finds_all_close_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    marks = np.unique(np.concatenate([base] + [base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(6)]))
    close = [(i, j) for i in range(len(marks)) for j in range(i + 1, len(marks)) if int(marks[i] ^ marks[j]).bit_count() <= 2]
    a, b = simhash.trie_pairs(marks, 64, 2)
    assert sorted(zip(a.tolist(), b.tolist())) == close
    nodes = spark.createDataFrame([(m, i) for i, m in enumerate(marks.view(np.int64).tolist())], "fingerprint long, node long")
    found = np.array([tuple(r) for r in simhash.links(nodes, 2).collect()]).reshape(-1, 2)
    pairs = np.array(close)
    assert (simhash._forest(len(marks), found[:, 0], found[:, 1]) == simhash._forest(len(marks), pairs[:, 0], pairs[:, 1])).all()


def test_near_duplicates_on_odd_rows(spark):
    docs = spark.createDataFrame([(5, None, "", 1), (3, "", "", 1), (9, "a b c d", "", 1), (8, "A b  c d", "", 1), (None, "a b c d", "", 1), (1, "other words", "", 1)], SCHEMA)
    got = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (9, 8), (8, 8), (None, 8), (1, 1)}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_contamination_matches_every_window(spark):
    rows = invented(80, seed=5)
    items = [("a", "ab cde ghij"), ("b", "f"), ("c", None), ("d", " ".join((rows[k][1] or "") for k in range(6))), ("e", "Not there at all"), ("a", "ab cde ghij")]
    find = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows: dict[tuple, set] = {}
    for item, text in items:
        w = find((text or "").encode().lower())
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(item)
    want = set()
    for i, text, *_ in rows:
        w, hit, found = find((text or "").encode().lower()), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if items_at := windows.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    found |= items_at
        want.add((i, len(w), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(w)))
    docs, benchmark = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id string, text string")
    got = decontaminate.contamination(docs, benchmark).select("doc_id", "n_words", "n_hit", "items", "contaminated").collect()
    assert {(r[0], r[1], r[2], tuple(r[3]), r[4]) for r in got} == want
    assert decontaminate.contamination(docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_repeated_passages_byte_by_byte(spark):
    rows = invented(70, seed=9)
    seen: set[bytes] = set()
    want = {}
    for i, text, *_ in sorted(rows):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 39):
            passage = data[p:p + 40]
            if passage in seen:
                gone |= set(range(p, p + 40))
            seen.add(passage)
        want[i] = (len(data), bytes(b for k, b in enumerate(data) if k not in gone))
    got = repeated_bytes.repeated_spans(spark.createDataFrame(rows, SCHEMA), size=40).collect()
    assert {r["doc_id"]: (r["n_bytes"], bytes(r["kept"])) for r in got} == want
    assert all(a["end"] < b["start"] for r in got for a, b in zip(r["spans"], r["spans"][1:]))


def test_repeated_passages_of_rows_with_missing_and_shared_ids(spark):
    # Made-up passages of 60 letters: the first is in every row, the second only in rows without an id.
    first, second = ("".join(chr(97 + (k * k * m) % 23) for k in range(60)) for m in (3, 5))
    rows = [(1, first + "one"), (2, first + "two"), (2, first + "nil"), (None, first + "-" + second + "a"), (None, first + "+" + second + "b"), (None, first)]
    got = repeated_bytes.repeated_spans(spark.createDataFrame(rows, "doc_id long, text string"), size=40).collect()
    kept = sorted((str(r["doc_id"]), bytes(r["kept"]).decode()) for r in got)
    assert [k for k in kept if k[0] != "None"] == [("1", first + "one"), ("2", "nil"), ("2", "two")]
    late = [k[1] for k in kept if k[0] == "None"]
    assert "" in late and sum(second in k for k in late) == 1 and sorted(len(k) for k in late) == [0, 2, 62]


def test_loser_tree_merges_front_coded_runs():
    rng = random.Random(2)
    entries = [("".join(rng.choices("ab", k=rng.randint(3, 12))).encode(), b"l", k, 0, 0) for k in range(400)]
    runs = [repeated_bytes.write_run(entries[k::7]) for k in range(7)]
    merged = list(repeated_bytes.merge_runs([repeated_bytes.read_run(dict(zip(repeated_bytes.FIELDS, r))) for r in runs]))
    assert [m[1] for m in merged] == sorted(e[0] for e in entries)
    assert all(m[0] == repeated_bytes._common(a[1], m[1], 0) for a, m in zip(merged, merged[1:]))


def test_lines_within_one_word(spark):
    rng = random.Random(5)
    rows = [(99, None), (98, " \n\t")]
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            start = rng.choice([0, 1, 2])
            line = [f"w{(j * 7 + start) % 50}" for j in range(rng.choice([4, 8, 9, 12, 450]))]
            for _ in range(rng.choice([0, 0, 1, 1, 2])):
                k, kind = rng.randrange(len(line)), rng.random()
                line[k:k + (kind < 0.7)] = [] if 0.4 < kind < 0.7 else [rng.choice("xyz")]
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))

    def near(a: tuple, b: tuple) -> bool:
        a, b = sorted((a, b), key=len)
        if len(a) < 8 or a == b:
            return False
        return sum(x != y for x, y in zip(a, b)) == 1 if len(a) == len(b) else any(b[:k] + b[k + 1:] == a for k in range(len(b)))

    lines = [((i, k), tuple(line.split())) for i, text in sorted(rows, key=lambda r: r[0]) for k, line in enumerate((text or "").split("\n")) if line.split()]
    first: dict[tuple, tuple] = {}
    for place, words in lines:
        first.setdefault(words, place)
    close = {w for w, p in first.items() if any(q < p and near(w, v) for v, q in first.items())}
    want = {(*p, w in close) for p, w in lines if p != first[w] or w in close}
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r["doc_id"], r["line_no"], r["near"]) for r in got.collect()} == want


def test_long_lines_are_compared_whole(spark):
    line = [f"w{k}" for k in range(1000)]
    rows = [(1, " ".join(line)), (2, " ".join([*line[:3], "more", *line[3:]])), (3, " ".join(line[:200] + [f"v{k}" for k in range(800)]))]
    got = line_dedup.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r["doc_id"], r["line_no"], r["near"]) for r in got] == [(2, 0, True)]


def test_stages_drop_rows_with_missing_and_shared_ids(spark, tmp_path):
    near, clean, taken = "a b c d", "some other words", "the answer to this question"
    docs = spark.createDataFrame([(None, near, "", 1), (7, near.upper(), "", 2), (8, near + " ", "", 3), (7, clean, "", 4), (None, "no id", "", 5), (None, "No id", "", 6)], SCHEMA)
    got = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert got.columns == docs.columns
    kept = {r["n"] for r in got.collect()}
    assert len(kept) == 3 and {2, 4} < kept
    spark.createDataFrame([("q", taken)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, taken, "", 1), (3, taken, "", 2), (3, clean, "", 3), (None, clean, "", 4)], SCHEMA)
    assert {r["n"] for r in corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()} == {3, 4}


def test_close_fingerprints_without_an_id_keep_the_component_id(spark, monkeypatch):
    # The text itself gives the fingerprint, so that those of the two texts differ in one bit.
    docs = spark.createDataFrame([(None, "5"), (4, "4"), (6, "4")], "doc_id long, text string")
    monkeypatch.setattr(simhash, "fingerprints", lambda d, *_: d.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("long").alias("fingerprint")))
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in simhash.near_duplicates(docs).collect()} == {(None, 4, False), (4, 4, True), (6, 4, False)}


def test_pipeline_from_end_to_end_keeps_all_columns(spark, tmp_path):
    """The smallest tables with extra columns whose names the stages use themselves."""
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{source}/documents.parquet")
    own = ["toxicity_score", "topic", "n_tokens", "probability", "sampled", "row", "doc"]
    docs.select("*", *[F.col("doc_id").alias(c) for c in own]).write.parquet(f"{tmp_path}/documents.parquet")
    for table in ("labels", "benchmark"):
        spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    mixed = corpus_pipeline.run(spark, str(tmp_path))
    assert mixed.columns[:len(docs.columns) + len(own)] == [*docs.columns, *own]
    rows = mixed.select("doc_id", "text", *own).collect()
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    assert 0 < len(rows) < docs.count() and len({r["text"] for r in rows}) == len(rows)
    assert all(r["text"] == texts[r["doc_id"]] and all(r[c] == r["doc_id"] for c in own) for r in rows)
