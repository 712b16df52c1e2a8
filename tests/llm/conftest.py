"""Small tables with odd rows, made up for these tests."""

import pytest

SCHEMA = "doc_id bigint, text string, row string, spans string, `odd.name` int"
WORDS = ("alder birch cedar dogwood elder fir ginkgo hazel ivy juniper katsura larch maple nutmeg oak pine "
         "quince rowan spruce tamarack ulmus viburnum willow xylosma yew zelkova").split()


def prose(start, n):
    """Words that rarely repeat a pair."""
    return " ".join(WORDS[(start + i * (1 + i // 26)) % 26] + str((start * 7 + i) % 97) for i in range(n))


@pytest.fixture(scope="session")
def prose_of():
    return prose


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with null and repeated keys, null, empty, blank and very long texts, and clashing column names."""
    def make(texts):
        rows = [(i, t, "r", "s", i) for i, t in enumerate(texts)]
        rows += [(None, None, None, None, None), (900, "", "r", "s", 1), (901, " \n\t ", "r", "s", 1),
                 (902, "one", "r", "s", 1), (902, "one", "r", "s", 1), (None, prose(3, 60), "r", "s", 1),
                 (903, "x" * 30_000 + " " + prose(5, 9_000), "r", "s", 1)]
        return spark.createDataFrame(rows, SCHEMA)
    return make


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
