import random

import pytest

#: Made-up texts with the oddities that the operators must bear.
ODD = [
    None,
    "",
    " \n\t ",
    "word",
    "Été à l'été — ÉTÉ x  y   z\n \n end ",
    "same line\nsame line\n\nsame line " * 20,
    "the and " * 4000,
    "x" * 70_000,
    "licensed under CC BY-NC 4.0, apache license, version 2.0; released UNDER THE MIT License",
    # Invented credentials.
    'password: token: abcdef PassWord="hunter22" token=abc AKIA' + "A1B2C3D4E5F6G7H8" + " " + "0123456789abcdef" * 2 + " é secret = zzzzzz",
    "key Zx8kQ2mVb7Lp4Rt9Wc3Yh6Nd1Fg5Js0 end 9F8E7D6C5B4A39281706F5E4D3C2B1A0",
]


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text, source) rows: odd texts, invented prose, copies and near copies."""
    draw = random.Random(11)
    syllables = ["ha", "the", "on", "ér", "ing", "st", "ble", "qu"]
    found = [(i, text, None if i % 2 else "") for i, text in enumerate(ODD)]
    for i in range(len(ODD), 120):
        tokens = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(draw.choice((5, 60, 300, 900)))]
        found.append((i, " ".join(tokens).replace("ha the", "ha.\nThe"), draw.choice(["a", "a", "a", "b", "é", None])))
    for i in range(120, 170):
        text = found[draw.randint(0, 80)][1]
        if text and i % 3:
            tokens = text.split(" ")
            tokens[len(tokens) // 2] = "changed"
            text = " ".join(tokens)
        found.append((i, text, "copy"))
    return found


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The rows with extra columns named like the operators' own."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.selectExpr("*", "'x' as row", "1 as size", "true as kept", "'y' as ids", "2 as length", "3L as fingerprint").repartition(5).cache()


@pytest.fixture(scope="session")
def empty(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_dir():
    import os

    return os.environ["TOKENIZER_DIR"]
