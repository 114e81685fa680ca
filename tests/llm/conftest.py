import pytest


@pytest.fixture(scope="session")
def documents_of(spark):
    """Makes a documents table from texts; ids count from 0. The texts are made up for the tests."""

    def make(texts, **columns):
        rows = [(i, text, *(values[i] for values in columns.values())) for i, text in enumerate(texts)]
        kinds = "".join(f", {name} {'string' if isinstance(values[0], str) else 'long'}" for name, values in columns.items())
        return spark.createDataFrame(rows, f"doc_id long, text string{kinds}")

    return make
