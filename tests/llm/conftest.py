import pytest


@pytest.fixture(autouse=True)
def few_tasks(configure) -> None:
    """Use three tasks per stage to cut overhead on many small stages while still exercising partition boundaries."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.leafNodeDefaultParallelism": "3",
        }
    )
