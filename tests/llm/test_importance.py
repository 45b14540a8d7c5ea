"""Importance resampling against plain Python."""

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest

from frameweave.llm import importance

LOWER = str.maketrans(importance.ascii_uppercase, importance.ascii_lowercase)


def features_of(text, run_words):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [" ".join(words[i : i + n]) for n in range(1, run_words + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, run_words=1, buckets=10_000, min_words=20, percent=10):
    bucket = lambda f: crc32(f.encode()) % buckets
    found = [(i, *features_of(text, run_words)) for i, text in docs]
    s = Counter(bucket(f) for _, _, fs in found for f in fs)
    t = Counter(bucket(f) for text in target for f in features_of(text, run_words)[1])
    S, T = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets))))
    rows = []
    for i, n, fs in found:
        weight = sum(gain(bucket(f)) for f in fs) // len(fs) if fs else 0
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return Counter(tuple(r[:5]) for r in rows)


@pytest.mark.parametrize("run_words", [1, 3])
def test_resampling_equals_plain_python(make, texts, run_words):
    docs = texts + [(None, "ra bo " * 30), (-5, "É é Z z 7 ra-bo_lim"), (2**40, "ra bo lim " * 9)]
    target = [texts[8][1], None, "", "ra bo ra"]
    frame = make(docs).withColumnsRenamed({"source": "row", "lang": "at", "n_chars": "rank"})
    got = importance.resample(frame, make(enumerate(target)), run_words=run_words, drawn_percent=60)
    assert Counter(map(tuple, got.collect())) == expected(docs, target, run_words, percent=60)


def test_empty_tables(make):
    assert importance.resample(make([]), make([])).count() == 0
    (row,) = importance.resample(make([(1, None)]), make([])).collect()
    assert (row.n_features, row.weight, row.rank) == (0, 0, None)


def test_radix_sort_orders_by_all_digits(spark):
    values = [(a * 7919 % 1001 - 500 if a % 50 else None, a * 104729 % 90_007) for a in range(3000)]
    values += [(5, 1), (5, 1), (-(2**63), 0), (2**63 - 1, 0)]
    rows = spark.createDataFrame(values, "a long, b long").repartition(5)
    got = importance.radix_sorted(rows, ["a", "b"], digit_bits=7, range_rows=200).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, len(values) + 1))
    assert [(r.a, r.b) for r in got] == sorted(values, key=lambda v: (v[0] is None, v[0] or 0, v[1]))


def test_documents_table(spark, data_root):
    read = lambda name: spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
    docs = [tuple(r) for r in read("documents").select("doc_id", "text").collect()]
    got = importance.resampled_documents(spark, f"{data_root}/sf0.001").collect()
    assert Counter(map(tuple, got)) == expected(docs, [r.text for r in read("benchmark").collect()])
