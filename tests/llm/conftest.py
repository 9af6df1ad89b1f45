import os

import pytest

#: Made-up rows that a text job must get through: null, empty, no letters,
#: spaces only, accents, a special token's string, one long text, and copies.
ODD_TEXTS = [
    None,
    "",
    "  \n\t ",
    "123 ?! --",
    "Één kopje thee, s'il vous plaît… 日本語 😀",
    "a <|endoftext|> b's  c d\r\n",
    "long words repeat " * 20_000,
    "the same short text",
    "the same short text",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null and clashing extra columns, and ids that aren't dense."""
    rows = [(7 * i - 3, text, None, "x", i) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, ids int").cache()


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
