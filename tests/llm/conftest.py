import pytest
from tokenizers import Tokenizer

from tallymill.llm import recipe, texts
from tallymill.llm.tokenizing import tokenizer_path
from tests import support


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(recipe.TOKENIZER)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Return a reference encoder that passes the whole text to the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def tiny_batches(spark):
    """Limit the batches sent to Python workers to a few rows."""
    with support.settings(spark, {texts.BATCH_BYTES_KEY: "2000"}):
        yield
