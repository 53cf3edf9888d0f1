"""Fixtures that exercise large-scale code paths with small inputs."""

import pytest

from tickerlake.operators import lookups


@pytest.fixture
def nothing_broadcast(spark, monkeypatch):
    """Disable size-based broadcast joins and lower the hot-key threshold."""
    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookups, "HOT_KEY_ROWS", 50)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
