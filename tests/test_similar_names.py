"""The index of shortened names finds the same pairs as comparing all names. Names are made up."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.conftest import rows
from tradeflow.operators.similar_names import cleaned, similar


def test_equal_to_comparing_all_pairs(spark):
    draw = random.Random(3)
    stems = ["".join(draw.choice("abc") for _ in range(draw.choice([0, 1, 2, 5, 13, 14, 15, 40]))) for _ in range(60)]

    def edited(name):
        letters = list(name)
        for _ in range(draw.randint(0, 3)):
            at = draw.randint(0, len(letters))
            letters[at : at + draw.randint(0, 1)] = draw.choice(["", "a", "z"])
        return "".join(letters)

    left = spark.createDataFrame([(s,) for s in stems] + [(None,)], "name string")
    right = spark.createDataFrame([(edited(s),) for s in stems * 2], "candidate string")
    distance = F.levenshtein("name", "candidate")
    expected = left.join(right, distance.between(1, 2)).distinct()
    found = rows(similar(left, right))
    assert sorted(found) == sorted(rows(expected)) and len(found) > 60


def test_cleaned_names(spark):
    made = spark.createDataFrame([("\u00a0 Raja\t\u2003Clavata \n",), (None,)], "name string")
    assert rows(made.select(cleaned("name"))) == [("raja clavata",), (None,)]
