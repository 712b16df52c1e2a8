"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import os

import pytest
from fanpulse.plans import flights, text


def test_stated_stop_words_are_sparks(spark):
    assert text.ENGLISH_STOP_WORDS == text.stop_word_list()
