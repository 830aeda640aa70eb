"""Importance resampling against a plain count, on small made-up rows with odd ones among them."""

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from roadmart.llm import importance

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
FILL = " ".join(f"w{i}" for i in range(19))
ROWS = [(i, f"{FILL} Topic-{i % 5}, Über_{i}") for i in range(60)] + [
    (60, None), (61, ""), (62, " .,\t"), (63, "one two"), (64, "Ünï ß 東京 " * 3000), (65, FILL), (65, FILL + " x"), (65, FILL + " x"),
    (66, "İı ſ K \x85 " + FILL), (None, FILL + " y z")]
TARGET = [(1, "topic 3 topic 3"), (2, None), (3, "TOPIC")]


def runs(text, longest):
    words = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def plain(rows, target, longest):
    bucket = lambda run: zlib.crc32(run.encode()) % 10000
    s, t = (Counter(bucket(r) for _, text in side for r in runs(text, longest)[1]) for side in (rows, target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    out = []
    for doc_id, text in rows:
        n, found = runs(text, longest)
        weight = sum(gain(bucket(r)) for r in found)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        out.append([n, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))])
    able = sorted((r for r in out if r[0] >= 20), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    for place, r in enumerate(able[:10 * len(able) // 100], start=1):
        r.append(place)
    return Counter((*r[1:5], r[5] if len(r) > 5 else None) for r in out)


def frames(spark, rows, target):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"score": F.lit("x"), "place": F.lit(1), "_at": F.lit(2)})
    return docs.repartition(7), spark.createDataFrame(target, "item_id long, text string")


def test_weights_scores_and_ranks_equal_a_plain_count(spark):
    docs, target = frames(spark, ROWS, TARGET)
    for longest in (1, 3):
        got = Counter(tuple(r) for r in importance.resample(docs, target, longest=longest).collect())
        assert got == plain(ROWS, TARGET, longest)


def test_empty_tables(spark):
    docs, target = frames(spark, ROWS[:30], TARGET)
    assert importance.resample(docs.limit(0), target).count() == 0
    got = Counter(tuple(r) for r in importance.resample(docs, target.limit(0)).collect())
    assert got == plain(ROWS[:30], [], 1)


def test_places_follow_the_order_over_many_partitions(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("v"))
    placed = importance.with_place(rows.repartition(16), F.col("v").desc())
    assert placed.where("place != 5000 - v").count() == 0 and placed.count() == 5000
