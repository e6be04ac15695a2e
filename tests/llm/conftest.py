import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))
import rows


@pytest.fixture(scope="session")
def made():
    return rows.documents()


@pytest.fixture(scope="session")
def docs(spark, made):
    return rows.frame(spark, made).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], rows.SCHEMA)
