import hypothesis
import pytest

from peerlake.llm.frames import BROADCAST_ROWS_SETTING
from tests.support.tables import settings

# Make property tests deterministic, and disable deadlines and health checks that flake under load.
hypothesis.settings.register_profile(
    "steady",
    deadline=None,
    derandomize=True,
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("steady")


@pytest.fixture(scope="session")
def corpus(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture
def without_broadcasts(spark):
    """Disable broadcast joins so small tables use the same join strategies as large ones."""
    threshold_keys = [BROADCAST_ROWS_SETTING, "spark.sql.autoBroadcastJoinThreshold"]
    with settings(spark, dict.fromkeys(threshold_keys, "-1")):
        yield


@pytest.fixture
def with_relays(monkeypatch):
    """Lower the fan-out to force the multi-stage shuffle used for very large corpora."""
    monkeypatch.setattr("peerlake.llm.parcels.FAN_OUT", 4)
