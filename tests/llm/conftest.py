import os
from collections.abc import Iterator

import pytest
from tokenizers import Tokenizer

from siftgate.llm.vocabulary import DEFAULT_FILE
from siftgate.session import scoped_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
