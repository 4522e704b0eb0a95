"""The whole corpus pipeline over a few texts made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, n_words string, doc string"


def prose(seed: int, words: int = 120) -> str:
    """Made-up plain text without repeated passages."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefghiklmnoprstuvw") for _ in range(rng.randint(3, 8)))
    return " ".join(word() for _ in range(words)) + "."


def packed(spark, folder: str, rows: list[tuple]) -> dict[int | None, int]:
    """Tokens by document after all stages."""
    table = spark.createDataFrame([(i, text, "web", "clash", "clash") for i, text in rows], SCHEMA)
    table.repartition(3).write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length").collect()
    return {r[0]: r[1] for r in pieces}


def test_survivors(spark, tmp_path):
    good = {i: prose(i) for i in range(40)}
    near = good[3] + " " + prose(1003, 4)
    rows = [*good.items(),
            (100, good[1].replace(" ", "  ")),                 # a copy with more blanks stays for the first
            (101, near),                                       # one more sentence
            (102, "buy now " * 200), (103, "Too short."),      # poor
            (104, ""), (105, None), (106, " " * 1_000_000),    # without words
            (107, prose(107, 60_000)),                         # very long
            (None, prose(108)), (5, good[5])]                  # no id, and a repeated row
    left = packed(spark, str(tmp_path), rows)
    assert left.keys() == (set(good) - {1, 3} | {100, 107, None} | (left.keys() & {3, 101}))
    assert len(left.keys() & {3, 101}) == 1
    assert left[107] > 60_000


def test_no_documents(spark, tmp_path):
    assert packed(spark, str(tmp_path), []) == {}
