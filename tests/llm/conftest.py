"""Shared vocabulary and corpus fixtures for the LLM tests."""

import pytest
import tiktoken

from cardworth.llm.vocabulary import SPLIT_PATTERN, Ranks, load_ranks
from cardworth.operators import joins
from tests.comparing import read_stored_rows


@pytest.fixture(scope="session")
def ranks(spark) -> Ranks:
    """BPE merge ranks of the default vocabulary."""
    return load_ranks(spark)


@pytest.fixture(scope="session")
def encoding(ranks: Ranks) -> tiktoken.Encoding:
    """Reference tiktoken encoder built from the same vocabulary."""
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def texts(medium: str) -> dict[int, str]:
    """Texts of 1,000 generated documents, keyed by ``doc_id``."""
    return {row["doc_id"]: row["text"] for row in read_stored_rows(medium, "documents")}


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test twice: with broadcast joins enabled, then with shuffle joins forced."""
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
