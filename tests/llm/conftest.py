import pickle

import pytest
from pyspark import SparkContext


@pytest.fixture(scope="session")
def sample_corpus(sample_data):
    return str(sample_data / "sf0.01")


@pytest.fixture(autouse=True)
def executors_without_the_package(monkeypatch):
    """Assert that broadcast values do not require meterflow on the executors.

    Unlike task functions, broadcast objects pickle their class by reference, so executors would have to import it.
    """
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert isinstance(value, bytes) or b"meterflow" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)
