import pytest
from hypothesis import settings

from gazette.llm import frames

settings.register_profile(
    "repeatable", deadline=None, derandomize=True, max_examples=200
)
settings.load_profile("repeatable")


@pytest.fixture
def many_tasks(monkeypatch):
    """Keep even tiny tables in multiple partitions, so that results must be merged across tasks."""
    monkeypatch.setattr(frames, "LEAST_TASK_BYTES", 1)
