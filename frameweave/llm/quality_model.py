"""A quality classifier learnt from labellers that overlap and err.

Several heuristics each vote on documents they recognise as bad; a table of
human labels votes where it has a row.  Expectation maximisation over the
counts of all vote patterns estimates how reliable each labeller is and, with
that, how likely each pattern is to mean a bad document.  These posterior
labels train a linear scorer on hashed words and text shape, which then judges
every document, also those on which no labeller voted.

Vote patterns are counted over all documents.  The scorer is fitted on at most
``TRAINING_ROWS`` documents with votes, half of them likely bad where there
are enough.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from frameweave.llm.words import NOT_LETTERS, sequence_hashes, slices, split_words, text_bytes

BAD, GOOD, SILENT = 0, 1, 2
TRAINING_ROWS = 20_000
FEATURE_BITS = 18
EPOCHS = 15
#: Documents without a human judgement count for this many in all, or for as many as were judged.
UNCHECKED_WEIGHT = 1000
#: What is assumed of a labeller before any evidence: its right and wrong votes, and how often it is silent on bad and good documents.
TRUSTED_VOTES = (2.0, 1.0)
TRUSTED_SILENCE = {BAD: 17.0, GOOD: 1000.0}
_CLASSES = np.zeros(256, dtype=np.int64)
_CLASSES[[b for b in range(256) if chr(b) in "|<>#*$%&{}[]=_~^"]] = 1  # markup and separators
_CLASSES[[ord("!"), ord("?")]] = 2
_CLASSES[ord("A") : ord("Z") + 1] = 3
_CLASSES[ord("0") : ord("9") + 1] = 4


def heuristic_votes(text: Column) -> dict[str, Column]:
    """Labellers that vote ``BAD`` on what they recognise and are silent otherwise."""
    size = F.char_length(text)
    share = lambda kept: F.char_length(F.regexp_replace(text, f"[^{kept}]+", "")) / F.greatest(size, F.lit(1))
    words = F.split(text, r"\s+")
    vote = lambda bad: F.when(bad, BAD).otherwise(SILENT)
    return {
        "empty": vote(F.coalesce(size, F.lit(0)) < 20),
        "shouted": vote(share(r"\p{Lu}") > 0.3),
        "marks": vote(share("|<>#*!?{}=_~") > 0.04),
        "repetitive": vote((F.size(words) >= 50) & (F.size(F.array_distinct(words)) < 2 * F.sqrt(F.size(words)))),
    }


def pattern_posteriors(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of ``BAD`` for each vote pattern, by expectation maximisation.

    ``patterns`` has a row per pattern and a column per labeller; the last
    column holds people's votes, which count as they are.  The first estimate of the other labellers'
    accuracy comes from documents that people judged, later ones from all; but
    documents without a judgement never outweigh those with one.  A labeller
    that nobody has checked is trusted, and one that people contradict loses
    its vote.  Silence says nothing, for each labeller looks for other faults.
    """
    people, votes = patterns[:, -1], patterns[:, :-1, None] == np.array([BAD, GOOD])
    checked = people != SILENT
    limit = max(counts[checked].sum(), UNCHECKED_WEIGHT) / max(counts[~checked].sum(), 1)
    judged, everything = counts * checked, np.where(checked, counts, counts * min(limit, 1))
    bad = np.where(people == BAD, 0.98, 0.02)
    for step in range(rounds):
        weights = everything if step else judged
        odds = np.log((weights @ bad + 1) / (weights @ (1 - bad) + 9))
        for of_class, right, sign in ((bad, BAD, 1), (1 - bad, GOOD, -1)):
            said = np.einsum("p,plv->lv", weights * of_class, votes)
            trusted = np.where(np.array([BAD, GOOD]) == right, *TRUSTED_VOTES)
            rate = (said + trusted) / ((weights * of_class).sum() + trusted.sum() + TRUSTED_SILENCE[right])
            odds = odds + sign * (votes * np.log(rate)).sum(axis=(1, 2))
        bad = np.where(checked, bad, 1 / (1 + np.exp(np.clip(-odds, -50, 50))))
    return bad


def hashed_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct features of each text: its words, and the share of each kind of character in steps."""
    words = split_words(texts, fold_case=True, separators=NOT_LETTERS)
    codes = (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    pairs = sequence_hashes(words.hashes, 2)
    data, offsets = text_bytes(texts)
    kinds = _CLASSES[data]
    for k, (begin, end) in enumerate(zip(words.first[:-1].tolist(), words.first[1:].tolist())):
        found = np.bincount(kinds[offsets[k] : offsets[k + 1]], minlength=5)
        steps = np.ceil(8 * np.sqrt(found[1:] / max(found.sum(), 1))).astype(np.int64)
        # Prose rarely repeats a pair of words within a text.
        fresh = len(np.unique(pairs[begin : end - 1])) / max(end - begin - 1, 1) if end - begin > 1 else 1.0
        shape = np.append(np.arange(4) * 16 + steps, 64 + int(20 * fresh))
        yield np.concatenate([np.unique(codes[begin:end]), (1 << FEATURE_BITS) + shape])


def fit_scorer(rows: list[np.ndarray], bad: np.ndarray) -> np.ndarray:
    """Logistic regression by adaptive gradient steps; the last weight is the bias.

    A word gets a weight only if it is clearly more frequent in one class:
    three times at least and far beyond chance.  The many other words would
    drown those few and let the scorer learn single documents by heart.
    """
    weights = np.zeros((1 << FEATURE_BITS) + 129)
    if not rows:
        return weights.astype(np.float32)
    owner = np.repeat(np.arange(len(rows)), [len(at) for at in rows])
    everywhere = np.concatenate(rows)
    seen = np.bincount(everywhere, minlength=len(weights))
    in_bad = np.bincount(everywhere, weights=bad[owner], minlength=len(weights))
    part = min(max(bad.mean(), 1e-6), 1 - 1e-6)
    odds = (in_bad + 0.5) / (seen - in_bad + 0.5) * (1 - part) / part
    beyond_chance = np.abs(in_bad - seen * part) > 3.5 * np.sqrt(seen * part * (1 - part))
    telling = beyond_chance & (np.abs(np.log(odds)) > np.log(3))
    telling[1 << FEATURE_BITS :] = True
    rows = [at[telling[at]] for at in rows]
    scale = np.full(len(weights), 1e-6)
    random = np.random.default_rng(4)
    for _ in range(EPOCHS):
        for k in random.permutation(len(rows)):
            at = rows[k]
            error = 1 / (1 + np.exp(-np.clip(weights[at].sum() + weights[-1], -30, 30))) - bad[k]
            scale[at] += error * error
            weights[at] -= 0.5 * error / np.sqrt(scale[at])
            weights[-1] -= 0.02 * error
    return weights.astype(np.float32)


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            features = pa.array(list(hashed_features(part.column("text"))), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("bad"), features], ["bad", "features"])


def train_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", training_rows: int = TRAINING_ROWS
) -> np.ndarray:
    """Weights of the scorer.  ``labels`` has the id and ``bad``, true for documents that people rejected."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    heuristics = heuristic_votes(F.col("text"))
    votes = texts.select("id", *(v.alias(name) for name, v in heuristics.items()))
    people = labels.select(F.col(id_col).alias("id"), F.when(F.col("bad"), BAD).otherwise(GOOD).alias("people"))
    people = people.groupBy("id").agg(F.min("people").alias("people"))
    votes = votes.join(people, "id", "left").fillna(SILENT, ["people"])
    names = [*heuristics, "people"]
    counted = votes.groupBy(*names).agg(F.count("*").alias("n")).collect()  # at most 3 ** labellers rows
    if not counted:
        return np.zeros((1 << FEATURE_BITS) + 129, np.float32)
    patterns = np.array([[row[name] for name in names] for row in counted])
    posterior = pattern_posteriors(patterns, np.array([row["n"] for row in counted], dtype=float))

    pattern = sum(F.col(name) * 3**k for k, name in enumerate(names))
    table = F.create_map(*(F.lit(x) for p, b in zip(patterns, posterior) for x in (int(p @ 3 ** np.arange(len(names))), float(b))))
    voted = votes.select("id", table[pattern].alias("bad"), pattern.alias("pattern")).where(
        (F.col("pattern") != 3 ** len(names) - 1) & F.col("id").isNotNull()
    )
    drawn = lambda rows: rows.orderBy(F.xxhash64("id"), "id").limit(training_rows // 2)
    sample = drawn(voted.where("bad >= 0.5")).unionByName(drawn(voted.where("bad < 0.5"))).select("id", "bad")
    rows = texts.join(F.broadcast(sample), "id").select("text", "bad").mapInArrow(
        _featured, "bad double, features array<int>"
    ).toArrow()
    return fit_scorer([row.values.to_numpy() for row in rows["features"]], rows["bad"].to_numpy())


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text", to: str = "quality") -> DataFrame:
    """Add the probability that a document is good; a text that is null or has no words scores 0."""

    @F.arrow_udf("double")
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = []
            for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
                for at in hashed_features(part.column("text")):
                    odds = float(weights[at].sum() + weights[-1]) if len(at) > 5 else 30.0
                    scores.append(0.0 if len(at) <= 5 else 1 / (1 + np.exp(min(max(odds, -30), 30))))
            yield pa.array(scores, pa.float64())

    return docs.withColumn(to, scored(F.col(text_col)))


def rejected_by_people(labels: DataFrame) -> DataFrame:
    """Labels of low quality or of toxic text, as ``bad``; a missing label says nothing against a document."""
    return labels.select("doc_id", (F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("bad"))


def quality_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality and verdict for every row of ``documents``, learnt from heuristics and the ``labels`` table."""
    read = lambda name: spark.read.parquet(os.path.join(sf_dir, f"{name}.parquet"))
    docs = read("documents")
    weights = train_quality_model(docs, rejected_by_people(read("labels")))
    return score_quality(docs.select("doc_id", "text"), weights).select(
        "doc_id", "quality", (F.col("quality") >= 0.5).alias("kept")
    )
