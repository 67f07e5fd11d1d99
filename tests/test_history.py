"""Looking back: as-of joins and the jobs built on them."""

import datetime as dt
import random
import zlib

import pytest

from marketlake.operators.categories import suggest_categories


def test_categories_follow_words_whatever_their_case(spark):
    schema = "slug string, title string, category string"
    known = spark.createDataFrame([("a", "Who wins the cup final?", "sports"), ("b", "The cup goes home", "sports"), ("c", "Who wins the vote?", "politics")], schema)
    asked = spark.createDataFrame([("x", "CUP!", None), ("y", "Early VOTE", "x"), ("z", "???", None)], schema)
    found = {r.slug: r.predicted_category for r in suggest_categories(known, asked).collect()}
    assert found == {"x": "sports", "y": "politics", "z": "sports"}
    assert suggest_categories(known.where("false"), asked).count() == 0
