from functools import partial

import pytest
from hypothesis import HealthCheck, settings

from tests.llm import samples
from tillhouse.llm.support import parcels

# Disable timing checks: property tests verify results, and timings vary too much while Spark runs.
settings.register_profile(
    "untimed", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("untimed")


@pytest.fixture(
    params=[samples.documents, samples.awkward_documents], ids=["plain", "awkward"]
)
def make_docs(spark, request):
    """Return a DataFrame factory for id-to-text mappings, with and without edge-case rows."""
    return partial(request.param, spark)


@pytest.fixture
def no_docs(spark):
    return samples.documents(spark, {})


@pytest.fixture
def many_buckets(monkeypatch):
    monkeypatch.setattr(parcels, "BUCKET_RECORDS", 1000)
