"""Small made-up corpora that the tests of corpus operators share."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row long, _copy string, kept string"


def made_up_texts():
    """Random prose, copies, near copies, a shared passage, and invented secrets."""
    rnd = random.Random(7)
    vocabulary = ["".join(rnd.choices("abcdeiorstäé", k=rnd.randint(2, 8))) for _ in range(600)]
    prose = lambda n: " ".join(rnd.choices(vocabulary, k=n))
    texts = [prose(rnd.randint(1, 120)) for _ in range(60)]
    passage = prose(40)
    texts += [texts[3], texts[3] + " \n", texts[4].replace(" ", "  "), texts[5] + " end", f"{prose(9)} {passage}", f"{passage} {prose(9)}"]
    texts += ["", None, "  ", "a", "\t\n", "aaaa" * 60, "aaaa" * 60, prose(4000), "日本語のテキスト です", "🙂 emoji\x0bhere", "hello <|endoftext|> world"]
    texts += ["Password: abc", 'token = "abcdef123"', "api_key=AKIA" + "B7" * 8, "id " + "0f3a" * 7, "secret=token=abcdefgh"]
    texts += ["Licensed under the Apache License, Version 2.0.", "CC BY, all rights  reserved; cc by", "GNU General Public\nLicense"]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 - 20, t, "en" if i % 3 else "de", None, None, 1, "x", "y") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "documents.parquet")
    spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="module")
def texts(rows):
    return {r[0]: r[1] or "" for r in rows}


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    """Rows that repeat ids, miss them, or share an id with another text."""
    return spark.createDataFrame([(i, t, None, None, None, 1, "x", "y") for i, t in [
        (1, "same words here"), (1, "same words here"), (None, "same words here"), (None, None), (2, "other text"), (2, "")]], SCHEMA)
