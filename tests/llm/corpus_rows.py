"""Documents made up for the tests of the corpus operators."""

import random

SYLLABLES = ["ra", "mo", "ti", "sel", "ven", "or", "ka", "lu", "phe", "dan", "été", "ße"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words))


LONG = prose(1, 20_000)
# NULL and empty texts, a very long one, one endless word, repeated rows, repeated and missing ids.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, LONG), (5, "x" * 60_000), (6, prose(2, 60)), (6, prose(2, 60)),
       (7, prose(2, 60)), (None, prose(3, 60)), (8, "one"), (9, "9" * 5000)]


def frame(spark, rows):
    """Documents with further columns whose names operators might use for their own."""
    return spark.createDataFrame([(i, t, 0.5, "k", n) for n, (i, t) in enumerate(rows)],
                                 "doc_id long, text string, score double, key string, words int")
