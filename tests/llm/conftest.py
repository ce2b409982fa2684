"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from tiffin.llm import frames


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat every join input as too large to broadcast, as it would be at scale."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")
