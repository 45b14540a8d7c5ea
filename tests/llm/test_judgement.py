"""Rules, models and searches on made-up texts, and shard sizes."""

import random
import re
import zlib
from collections import Counter

import numpy as np

from frameweave.llm.decontamination import closest_span, find_benchmark_passages
from frameweave.llm.language_id import identify_languages, language_profiles
from frameweave.llm.quality_model import BAD, GOOD, SILENT, pattern_posteriors, score_quality, train_quality_model
from frameweave.llm.quality_rules import clean_lines
from frameweave.llm.sharding import shard_documents


def test_quality_rules_count_as_plain_python_does(make, texts):
    menu = "Home | News | About us | Contact | Shop"
    rows = texts + [(70, "\n".join([menu] * 3 + ["ra bo lim " * 4])), (71, "WIN!! NOW!! BUY!! " * 30)]
    found = {r["doc_id"]: r for r in clean_lines(make(rows)).collect()}
    for i, text in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + n for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for n in range(3)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        row = found[i]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), failed)
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
    (long_menu,) = clean_lines(make([(1, "ab | " * 100_000)])).collect()
    assert long_menu["n_words"] == 200_000 and long_menu["n_failed_lines"] == 1 and not long_menu["kept"]
    assert found[5]["kept"] and not found[71]["kept"]
    assert found[70]["n_failed_lines"] == 3 and menu not in found[70]["clean_text"]


def test_posteriors_follow_a_reliable_labeller():
    patterns = np.array([[BAD, SILENT, BAD], [SILENT, SILENT, GOOD], [SILENT, SILENT, SILENT], [SILENT, BAD, SILENT]])
    bad = pattern_posteriors(patterns, np.array([50.0, 400.0, 500.0, 50.0]))
    assert bad[0] > 0.9 and bad[3] > 0.5 and bad[1] < 0.1 and bad[2] < 0.3


def test_a_labeller_that_people_contradict_loses_its_vote():
    patterns = np.array([[BAD, SILENT, BAD], [BAD, SILENT, GOOD], [BAD, SILENT, SILENT], [SILENT, SILENT, GOOD], [SILENT, BAD, BAD], [SILENT, BAD, SILENT]])
    bad = pattern_posteriors(patterns, np.array([10.0, 990.0, 5000.0, 1000.0, 100.0, 300.0]))
    assert bad[2] < 0.1 and bad[5] > 0.9


def test_quality_model_learns_words_that_no_heuristic_knows(spark, make):
    draw = random.Random(2)
    prose = lambda extra: " ".join(draw.choice(["ra", "bo", "lim", "tesk", "varn", "sip", "quen"]) + str(k % 7) * (k % 3 == 0) + extra * (k % 20 == 0) for k in range(80))
    rows = [(i, prose(" nasty" if i % 4 == 0 else "")) for i in range(400)] + [(400, None), (401, "")]
    labels = spark.createDataFrame([(i, i % 4 == 0) for i in range(300)], "doc_id long, bad boolean")
    docs = make(rows)
    scores = {r["doc_id"]: r["quality"] for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    held_out = [(scores[i] < 0.5) == (i % 4 == 0) for i in range(300, 400)]
    assert sum(held_out) >= 95
    assert scores[400] == scores[401] == 0


def test_benchmark_passages(spark, make):
    draw = random.Random(3)
    items = [(k, " ".join(f"w{draw.randrange(400)}" for _ in range(draw.randrange(12, 50)))) for k in range(12)]
    benchmark = spark.createDataFrame(items + [(90, None), (91, "")], "item_id long, text string")
    noise = lambda: " ".join(f"n{draw.randrange(900)}" for _ in range(40))
    rows = [(0, None), (1, ""), (2, noise())]
    for k, text in items:
        words = text.split()
        words[len(words) // 2] = "edited"
        rows += [(10 + k, f"{noise()} {text} {noise()}"), (30 + k, f"{noise()} {' '.join(words).upper()}")]
    found = find_benchmark_passages(make(rows), benchmark).collect()
    assert Counter((r["doc_id"], r["item_id"]) for r in found) == Counter((10 * n + k, k) for k in range(12) for n in (1, 3))
    assert all(r["edits"] <= 1 for r in found)
    assert find_benchmark_passages(make(rows), benchmark.limit(0)).count() == 0


def test_benchmark_passage_that_lost_words_is_a_whole_text(spark, make):
    # Made-up items; each text stands alone in its batch.
    words = [f"w{k}" for k in range(60)]
    benchmark = spark.createDataFrame([(0, " ".join(words)), (1, "ra bo lim tesk varn")], "item_id long, text string")
    for text, item in ((words[:-1], 0), (words[:30] + words[31:], 0), (words[1:], 0), (["ra", "bo", "lim", "tesk"], 1)):
        found = find_benchmark_passages(make([(7, " ".join(text))]).coalesce(1), benchmark).collect()
        assert [tuple(r) for r in found] == [(7, item, 0, len(text), 1)]


def test_closest_span_against_every_span():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    draw = random.Random(9)
    for _ in range(150):
        item, text = (np.array(draw.choices(range(4), k=draw.randrange(least, 8)), dtype=np.uint64) for least in (1, 0))
        edits, begin, end = closest_span(item, text)
        spans = [(a, b) for a in range(len(text) + 1) for b in range(a, len(text) + 1)]
        assert edits == min(distance(item, text[a:b]) for a, b in spans) == distance(item, text[begin:end])


def test_benchmark_passages_with_all_allowed_edits(spark, make):
    # Made-up leaks with a fifth of their words changed, left out or added; one item is very long.
    draw = random.Random(6)
    sizes = [draw.randrange(10, 80) for _ in range(150)] + [5000]
    items = [(k, [f"w{draw.randrange(5000)}" for _ in range(size)]) for k, size in enumerate(sizes)]
    rows = []
    for k, words in items:
        words = list(words)
        for at in sorted(draw.sample(range(len(words)), len(words) // 5), reverse=True):
            words[at : at + 1] = draw.choice([["edited"], [], [words[at], "added"]])
        rows.append((k, " ".join(["before"] * 9 + words + ["after"] * 9)))
    benchmark = spark.createDataFrame([(k, " ".join(words)) for k, words in items], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_benchmark_passages(make(rows), benchmark).collect()}
    assert found <= {(k, k) for k, _ in items} and (150, 150) in found
    assert len(found) >= 0.9 * len(items)


def test_languages(spark):
    letters = {"aa": "abcde", "bb": "cdefg"}
    draw = random.Random(4)
    text = lambda lang: " ".join("".join(draw.choice(letters[lang]) for _ in range(4)) for _ in range(40))
    known = spark.createDataFrame([(text(lang), lang) for lang in letters for _ in range(40)], "text string, lang string")
    rows = [(k, text(lang)) for k, lang in enumerate(["aa", "bb"] * 10)] + [(20, None), (21, "12 !"), (22, ""), (23, "½ ² Ⅷ")]
    found = {r["doc_id"]: r for r in identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), language_profiles(known)).collect()}
    assert [found[k]["lang_pred"] for k in range(20)] == ["aa", "bb"] * 10
    assert all(found[k]["lang_pred"] == "und" and found[k]["score"] == 0 for k in (20, 21, 22, 23))


def test_shards(make, texts):
    rows = [(i * 100 + k, t and t + str(k)) for i, t in texts for k in range(20)] + [(-k, "ra bo lim" * 30) for k in range(1, 300)]
    found = shard_documents(make(rows), shards=4).collect()
    assert len(found) == len(rows)
    expected = Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in rows)
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in found) == expected
    sizes = Counter()
    for r in found:
        sizes[r["shard"]] += r["size"]
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) < 1.1 * min(sizes.values())
    for shard in sizes:
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shard_documents(make([])).count() == 0


def test_copies_share_a_shard_and_metadata_decides(spark):
    # Made-up texts, each of them twice under other metadata; one language weighs as much as all others.
    rows = [(2 * k + c, f"text {k}", "aa" if k % 2 else "bb", f"s{c}", k) for k in range(600) for c in range(2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    two = {r["doc_id"]: r["shard"] for r in shard_documents(docs, shards=2).collect()}
    assert len({(lang, two[i]) for i, _, lang, _, _ in rows}) <= 3  # at most a few texts at the median lie beyond it
    assert sum(two[i] != (lang == "bb") for i, _, lang, _, _ in rows) < 20
    eight = {r["doc_id"]: r["shard"] for r in shard_documents(docs, shards=8).collect()}
    assert set(eight.values()) == set(range(8)) and all(eight[2 * k] == eight[2 * k + 1] for k in range(600))
    # Copies that outweigh a shard are dealt out.
    heavy = spark.createDataFrame([(k, "ra bo lim", None, None, None) for k in range(3000)] + rows, docs.schema)
    sizes = Counter(r["shard"] for r in shard_documents(heavy, shards=8).collect())
    assert len(sizes) == 8 and max(sizes.values()) < 1.2 * min(sizes.values())
