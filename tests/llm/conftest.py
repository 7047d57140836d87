import pytest

from civicsky.operators import skew


@pytest.fixture(params=[False, True], ids=["small", "as if large"])
def large(request, monkeypatch) -> bool:
    """Run a test with defaults, then on the large-corpus code paths: no lookup broadcasts and no hot-key minimum."""
    if request.param:
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", -1)
        monkeypatch.setattr(skew, "MIN_HOT_ROWS", 0)
    return request.param
