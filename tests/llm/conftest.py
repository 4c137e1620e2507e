"""Small documents that the tests make up, with the odd rows that real tables hold."""

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, size string, node string, root string"


def sentence(rnd, words):
    return " ".join(f"w{rnd.randrange(400)}" for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Invented texts: near copies, exact copies, white space variants, nulls, empty, short and very long ones."""
    rnd = random.Random(5)
    base = [sentence(rnd, 120) for _ in range(12)]
    found = [*base, *base[:4], base[0].replace(" ", "\n "), base[1] + "\t", None, None, "", " \n", "one", "one two", "ONE TWO"]
    for text in base[:6]:
        words = text.split()
        for changed in (1, 2, 3, 4, 6, 9):
            copy = list(words)
            for at in rnd.sample(range(len(copy)), changed):
                copy[at] = "x"
            found.append(" ".join(copy))
    return [*found, sentence(rnd, 30_000), "é ü 漢字 😀 " * 30, "a\x0bb\x0cc\x1cd"]


@pytest.fixture(scope="session")
def rows(texts):
    """Ids in mixed order, one null and one repeated with its text; columns named like the operators' own."""
    order = list(range(len(texts)))
    random.Random(2).shuffle(order)
    rows = [(i, text, "en", None if i % 7 == 0 else f"s{i % 3}", None, None, "x", "y", None) for i, text in zip(order, texts)]
    return [*rows, (None, texts[2], None, "s1", 1, True, None, None, None), rows[3], rows[3]]


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("docs") / "documents.parquet")
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
