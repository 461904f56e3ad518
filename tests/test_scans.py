"""Quality and repair of scanned texts, against small cases and plain Python over real rows."""

from __future__ import annotations
from itertools import product

import pytest
import regex
from pyspark.sql import functions as F
from sokvik.functions import text as X
from sokvik.sources.tables import PAGE_TEXT_SCHEMA, read_documents

TOKEN = regex.compile(r"[\p{L}\p{M}\p{N}]+")


def test_line_breaks_are_flattened_without_a_lookup_of_each_character(spark):
    page = spark.createDataFrame([("a\r\nb\n\rå",)], "text string").select(X.flatten_newlines_col(F.col("text")).alias("text"))
    assert page.first()["text"] == "a  b  å"
    assert "translate" not in page._jdf.queryExecution().analyzed().toString()
