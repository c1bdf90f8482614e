import os

import pytest


@pytest.fixture(autouse=True)
def few_partitions_and_no_broadcasts(configure) -> None:
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    )


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip(
        "TOKENIZER_DIR names no folder of tokenizer files"
    )
