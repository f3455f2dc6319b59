import os

import pytest

from quotelake.llm.queries import tokenizer_file


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with every kind of oddity, and columns named like the operators' own."""
    prose = "The quick brown fox jumps over the lazy dog and runs along the river bank until night falls. "
    texts = [None, "", " ", "one", prose * 3, prose * 3, (prose * 3).upper(), prose * 3 + "the end", "x" * 70_000,
             prose * 1500, "naïve café  漢字 😀\n\ttabs", "a b c d e", "A B C D e", "a b c d"]
    rows = [(i, t, None if i % 3 else "s", "en", len(t or ""), -1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, source string, lang string, n_chars bigint, score int, digest string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return tokenizer_file
