"""Tokens of made-up texts, written out by hand."""

from __future__ import annotations

import pytest

from contextlens.functions.tokens import tokenize
from tests.conftest import SMILE

CASES = [
    ("", []),
    ("plain words", ["plain", "words"]),
    ("don't stop-gap", ["don't", "stop-gap"]),
    ("#tag @name", ["#tag", "@name"]),
    (f"hi{SMILE}{SMILE}there", ["hi", SMILE, SMILE, "there"]),
    ("50% off!", ["50", "%", "off", "!"]),
]


@pytest.mark.parametrize(("text", "tokens"), CASES)
def test_tokens(spark, text, tokens):
    assert spark.createDataFrame([(text,)], "text string").select(tokenize("text")).first()[0] == tokens
