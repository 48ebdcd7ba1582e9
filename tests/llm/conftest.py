import pytest


@pytest.fixture(autouse=True)
def narrow_shuffles(settings) -> None:
    """Use few shuffle partitions, since the corpora are tiny and each Python task has startup overhead."""
    settings("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def no_broadcasts(settings, monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every table as too large to broadcast."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("keepstep.operators.joins.BROADCAST_LIMIT_BYTES", -1)
