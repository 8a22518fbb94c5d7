import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType())])


@pytest.fixture(scope="session")
def documents(spark):
    """A documents table of (doc_id, text) rows, with columns whose names operators use themselves."""

    def make(rows):
        extra = {name: f"'{name}'" for name in ("score", "label", "quality", "simhash", "n_words", "words", "node")}
        return spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", *[f"{v} as {k}" for k, v in extra.items()])

    return make


@pytest.fixture(scope="session")
def tokenizer_dir():
    import os

    return os.environ["TOKENIZER_DIR"]
