"""Token counts and ids against the tokenizers' own libraries, and the pipeline as a whole."""

import hashlib
import os
import random

import regex
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from frameweave.llm import bpe, sentence_pieces, word_table
from frameweave.llm.token_counts import MODEL, count_tokens

ODD = [
    (80, "<|endoftext|>ra  <|endoftext|> \n\n bo's IT'LL!! 123½ 日本 \U0001f600"), (81, "▁▁ra ▁ <s> <0x0A>\r\n\x00"), (82, "ab" * 900),
]


def test_token_counts(make, texts, tokenizer_dir):
    rows = texts + ODD
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, MODEL))
    found = {r["doc_id"]: r for r in count_tokens(make(rows), os.path.join(tokenizer_dir, MODEL), limit=500).collect()}
    for i, text in rows:
        count = len(library.encode(text or ""))
        assert (found[i]["n_bytes"], found[i]["n_tokens"], found[i]["over_limit"]) == (len((text or "").encode()), count, count > 500)


def made_up(seed, count):
    """Random strings of letters, marks, blanks and rare characters, made up to tell splits apart."""
    draw = random.Random(seed)
    signs = [" ", " ", "  ", "\n", "\r\n", "\t", "\u00a0", "\u2028", "\x1c", "\x85", "a", "Z", "é", "e\u0301", "'s", "'", "1", "½", "٣", "日本",
             "\u1c89", "\U000105c0", "\U00010d4a", "▁", "-", "!?", "<|endoftext|>", "<s>", "\x00", "\ufffd", "\U0001f600", "the", "ing"]
    return [(1000 + k, "".join(draw.choice(signs) for _ in range(draw.randrange(1, 25)))) for k in range(count)]


def test_ids_and_back(make, texts, tokenizer_dir):
    rows = texts + ODD + made_up(1, 3000)
    tokenizer = bpe.read_tokenizer(tokenizer_dir)
    library = Tokenizer.from_str(tokenizer)
    # A kept column may be called like one made inside.
    docs = make(rows).withColumnRenamed("lang", "words").withColumn("block", F.md5("text"))
    encoded = bpe.encode_texts(docs, tokenizer, keep=["words", "block"])
    found = {(r["doc_id"], r["block"]): r for r in encoded.collect()}
    for i, text in rows:
        row = found[i, None if text is None else hashlib.md5(text.encode()).hexdigest()]
        assert row["ids"] == library.encode(text or "", add_special_tokens=False).ids
        assert row["decoded"] == (text or "")


def test_piece_ids_and_back(make, texts, tokenizer_dir):
    rows = [row for row in texts if row[0] != 10] + ODD + made_up(2, 3000)
    model = sentence_pieces.read_model(tokenizer_dir)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r["doc_id"]: r for r in sentence_pieces.encode_texts(make(rows), model).collect()}
    for i, text in rows:
        ids = library.encode(text or "")
        assert (found[i]["ids"], found[i]["decoded"]) == (ids, library.decode(ids))


def test_stored_ids(spark, tokenizer_dir):
    rows = [(0, None), (1, []), (2, [50256, 220, 50, 10**6]), (3, [447, 247, 447]), (4, list(range(200, 900)))]
    stored = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    tokenizer, model = bpe.read_tokenizer(tokenizer_dir), sentence_pieces.read_model(tokenizer_dir)
    library = Tokenizer.from_str(tokenizer)
    for row in bpe.decode_ids(stored, tokenizer).collect():
        assert row["decoded"] == library.decode([i for i in row["ids"] if i < 10**6], skip_special_tokens=False)
    texts = ["", " ra  bo\n lim", "é \U0001f600"]
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    stored = spark.createDataFrame([(k, pieces.encode(t)) for k, t in enumerate(texts)], "doc_id long, ids array<int>")
    assert {r["doc_id"]: r["decoded"] for r in sentence_pieces.decode_ids(stored, model).collect()} == dict(enumerate(texts))


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(word_table, "_PART", 50)
    for _, text in made_up(3, 300):
        text = text * 20
        assert "".join(word_table.text_parts(text)) == text
        assert sum(bpe.word_splitter([])(text), []) == regex.findall(bpe.WORD_PATTERN, text)
        marked = " ".join(["", text]).replace(" ", "▁")
        assert sum(sentence_pieces.marked_words(text), []) == sentence_pieces._WORD.findall(marked)


def test_no_texts(make, tokenizer_dir):
    assert bpe.encode_texts(make([]), bpe.read_tokenizer(tokenizer_dir)).count() == 0
    assert sentence_pieces.encode_texts(make([]), sentence_pieces.read_model(tokenizer_dir)).count() == 0


def test_stages_tell_rows_apart_without_an_id_of_their_own(spark, make, tmp_dir):
    item, clean, other = (" ".join(f"{name}{k}" for k in range(20)) for name in ("item", "clean", "other"))
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = make([(1, clean), (1, other), (1, other), (2, item), (2, f"{clean} {other}"), (None, item), (None, clean)])
    rows = lambda found: sorted(((r["doc_id"] or 0, r["text"]) for r in found.collect()))
    once = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, tmp_dir)
    assert rows(once) == sorted([(1, clean), (1, other), (2, item), (2, f"{clean} {other}"), (0, item), (0, clean)])
    left = corpus_pipeline.drop_benchmark_leaks(spark, once, tmp_dir)
    assert rows(left) == sorted([(1, clean), (1, other), (2, f"{clean} {other}"), (0, clean)])


def test_pipeline(spark, make, texts, tmp_dir):
    item = " ".join(f"item{k}" for k in range(20))
    rows = texts + [(90, texts[20][1] + " " + item)]
    make(rows).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    spark.createDataFrame([(5, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    found = corpus_pipeline.run(spark, tmp_dir).collect()
    ids = [r["doc_id"] for r in found]
    assert 5 in ids and not {0, 1, 2, 90} & set(ids) and len(ids) == len(set(ids))
    assert all(r["round_trip"] and r["n_tokens"] == len(r["ids"]) for r in found)
