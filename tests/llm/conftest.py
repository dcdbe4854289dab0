import pytest

from haulwatch.llm.tasks import BATCH_BYTES_SETTING


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Use three shuffle partitions, enough to distribute rows while launching fewer Python tasks."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 3)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(autouse=True)
def default_batches(spark):
    """Reset the Arrow batch size limit set by the pipeline so it does not leak into other tests."""
    yield
    spark.conf.unset(BATCH_BYTES_SETTING)
