"""Shared tokenizer and Spark session fixtures for the LLM tests."""

import pytest
from tokenizers import Tokenizer

from kerbside.llm.tokenizing import get_default_tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_default_tokenizer_file()


@pytest.fixture(scope="session")
def plain_ids(tokenizer_file):
    """Return a reference encoder that tokenizes a whole text directly with ``tokenizers``."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def many_tasks(spark):
    """Return a session with AQE partition coalescing and automatic broadcast joins disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session
