import os
import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
# Invented words, so that no text is anybody's.
WORDS = ["ra", "bo", "lim", "tesk", "o", "varn", "Ulle", "sip", "quen", "dorf", "é", "zu", "plim", "grath", "nolo", "wist"]


@pytest.fixture()
def make(spark):
    """A table of documents from (id, text) pairs."""
    return lambda rows: spark.createDataFrame([(i, t, None, None, None) for i, t in rows], COLUMNS)


@pytest.fixture()
def texts():
    """Made-up texts with copies, near copies, shared passages and lines, and odd rows."""
    draw = random.Random(11)
    prose = lambda n: " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", "a", "i", "on"]) for _ in range(n))
    passage, line = prose(60), prose(9)
    rows = [(0, None), (1, ""), (2, " \n\t "), (3, "ra"), (4, "ra " * 90), (5, prose(3000))]
    for i in range(6, 40):
        body = prose(draw.randrange(20, 120))
        rows.append((i, draw.choice([body, f"{body}\n{line}\n{prose(30)}", f"{body} {passage} {prose(5)}", f"{line}\n{line}\n\n{body}"])))
    for i in range(40, 60):
        words = rows[draw.randrange(6, 40)][1].split(" ")
        words[draw.randrange(len(words))] = "changed"
        rows.append((i, " ".join(words)))
    return rows + [(60, rows[10][1]), (61, rows[10][1]), (10, rows[10][1])]


@pytest.fixture()
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
