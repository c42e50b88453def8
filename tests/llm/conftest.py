import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string"


@pytest.fixture()
def documents(spark: SparkSession):
    """Build a documents table, with an extra column ``id``, from (doc_id, text) or (doc_id, text, lang, source)."""

    def build(*rows):
        full = [(*r, *("en", "web")[len(r) - 2 :]) for r in rows]
        return spark.createDataFrame([(*r, len(r[1] or ""), "x") for r in full], SCHEMA)

    return build
