import pytest


@pytest.fixture(autouse=True)
def few_partitions(setting):
    setting("spark.sql.shuffle.partitions", "2")
