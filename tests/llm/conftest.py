import pytest

from gaugelake.llm import tables
from gaugelake.session import session_defaults


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate a large corpus by disabling broadcasts and shuffle partition coalescing."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_defaults(spark, spark_conf):
        yield
