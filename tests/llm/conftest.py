import pytest
from tokenizers import Tokenizer

from tallyhouse.llm.queries import END_ID, load_word_encoder
from tallyhouse.session import configured


@pytest.fixture(scope="session")
def encoder():
    return load_word_encoder()


@pytest.fixture(scope="session")
def library_ids(encoder):
    """Return a reference function that encodes a whole document with ``tokenizers`` and appends ``END_ID``."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        END_ID,
    ]


@pytest.fixture
def tiny_batches(spark):
    """Shrink Arrow batches so that groups of rows span batch boundaries."""
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        yield
