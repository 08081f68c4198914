"""Tests that the word regexes match their equivalent explicit character ranges."""

import re

import pytest
from pyspark.sql.functions import lit

from ballotgrid.llm.expressions import (
    ALPHANUMERIC_WORD_PATTERN,
    NON_WHITESPACE_WORD_PATTERN,
    find_matches,
)


@pytest.mark.parametrize(
    ("pattern", "ranges"),
    [
        (NON_WHITESPACE_WORD_PATTERN, r"[^\x20\x09-\x0D]+"),
        (ALPHANUMERIC_WORD_PATTERN, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"),
    ],
    ids=["spaced", "bare"],
)
def test_word_patterns_split_on_expected_separators(spark, pattern, ranges):
    text = "x".join(map(chr, [*range(0x300), 0x2003, 0x2028, 0x3000, 0x1F600]))
    (words,) = spark.range(1).select(find_matches(lit(text), pattern)).first()
    assert words == re.findall(ranges, text)
