"""Duplicate operators against plain Python on made-up texts."""

import random
from collections import Counter

import pytest

from frameweave.llm.near_duplicates import near_duplicate_groups
from frameweave.llm.repeated_lines import remove_repeated_lines
from frameweave.llm.repeated_passages import remove_repeated_passages


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return set(zip(*(words[k:] for k in range(size)))) if len(words) >= size else {tuple(words)} - {()}


def linked_groups(sets):
    """The smallest id that each set reaches by links of 0.8 similarity, from all pairs."""
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


@pytest.mark.parametrize("size", [4, 5])
def test_near_duplicate_groups(make, texts, size):
    sets = {i: shingles(t, size) for i, t in texts}
    group = linked_groups(sets)
    rows = near_duplicate_groups(make(texts), shingle_words=size).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(i for i, _ in texts)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in rows)


def test_near_duplicates_share_runs_of_five_words(make):
    # With one of 44 words changed, 37 of 45 four-word runs are shared, but only 35 of 45 five-word runs.
    words = [f"w{k}" for k in range(44)]
    docs = make([(1, " ".join(words)), (2, " ".join(words[:20] + ["changed"] + words[21:]))])
    kept = lambda **options: near_duplicate_groups(docs, **options).where("kept").count()
    assert (kept(), kept(shingle_words=4)) == (2, 1)


def test_near_duplicates_about_the_threshold(make):
    # Made-up copies of one text, each shortened and changed so that many pairs just miss the threshold.
    draw = random.Random(3)
    base = [f"w{k}" for k in range(290)]
    texts = []
    for i in range(60):
        words = base[: draw.randrange(240, 290)]
        for at in draw.sample(range(len(words)), draw.randrange(2, 12)):
            words[at] = f"changed{i}"
        texts.append((i, " ".join(words)))
    group = linked_groups({i: shingles(t, 5) for i, t in texts})
    assert 5 < len(set(group.values())) < 55
    rows = near_duplicate_groups(make(texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == group


def test_near_duplicates_without_ids_or_rows(make):
    rows = near_duplicate_groups(make([(None, "ra bo lim tesk"), (1, "ra bo lim tesk")])).collect()
    assert {(r["doc_id"], r["component_id"], r["kept"]) for r in rows} == {(None, 1, True), (1, 1, True)} or {
        (r["doc_id"], r["component_id"]) for r in rows
    } == {(None, None), (1, 1)}
    assert near_duplicate_groups(make([])).count() == 0


def test_repeated_passages(make, texts):
    for window in (35, 6):
        words = [(i, (t or "").encode().split()) for i, t in texts]
        seen = Counter(tuple(w[k : k + window]) for _, w in words for k in range(len(w) - window + 1))
        expected = Counter()
        for i, w in words:
            kept = [True] * len(w)
            for k in range(len(w) - window + 1):
                if seen[tuple(w[k : k + window])] > 1:
                    kept[k : k + window] = [False] * window
            expected[i, len(w), kept.count(False), b" ".join(x for x, stays in zip(w, kept) if stays).decode()] += 1
        assert Counter(map(tuple, remove_repeated_passages(make(texts), window=window).collect())) == expected
    assert remove_repeated_passages(make([])).count() == 0


def without_repeated_runs(texts):
    """Each text without the maximal runs of five words or more that an earlier place has too."""
    lines = {i: (text or "").split("\n") for i, text in texts}
    worded = {i: [k for k, line in enumerate(lines[i]) if line.encode().split()] for i in lines}
    places = [(i, a) for i in sorted(worded) for a in range(len(worded[i]))]
    gone = {i: set() for i in lines}
    for n, (i, a) in enumerate(places):
        for j, b in places[:n]:
            run = []
            for here, there in zip(worded[i][a:], worded[j][b:]):
                if lines[i][here] != lines[j][there]:
                    break
                run.append(here)
            if sum(len(lines[i][k].encode().split()) for k in run) >= 5:
                gone[i].update(run)
    return {i: text and "\n".join(line for k, line in enumerate(lines[i]) if k not in gone[i]) for i, text in texts}


def test_repeated_lines(make, texts):
    rows = remove_repeated_lines(make(texts)).collect()
    assert len(rows) == len(texts)
    assert {r["doc_id"]: r["text"] for r in rows} == without_repeated_runs(texts)
    assert remove_repeated_lines(make([])).count() == 0
    own = remove_repeated_lines(make(texts[:3]).withColumnRenamed("n_chars", "n_lines"))
    assert own.columns == ["doc_id", "text", "lang", "source", "n_lines", "n_removed_lines"] and own.where("n_lines is null").count() == 3


def test_repeated_runs_go_with_their_short_lines(make):
    # Made-up lines of one to six words, few enough to form runs of many lengths.
    draw = random.Random(5)
    lines = ["ra", "bo", "lim tesk", "o varn Ulle", "sip quen dorf zu", "plim grath nolo wist ra bo", ""]
    texts = [(i, "\n".join(draw.choices(lines, k=draw.randrange(1, 9)))) for i in range(40)]
    texts += [(100, "varn dorf zu quen sip o\nLes."), (101, "varn dorf zu quen sip o\nLes."), (102, "Les.")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(make(texts)).collect()}
    assert found == without_repeated_runs(texts)
    assert (found[101], found[102]) == ("", "Les.")
