"""Fixtures that exercise large-table code paths with small test data."""

import pytest

from lotwise.operators import sizing


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default broadcast threshold, and with broadcasting disabled."""
    if request.param == "shuffled":
        monkeypatch.setattr(sizing, "BROADCAST_BYTES", -1)
