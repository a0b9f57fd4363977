import os

import pytest

from trialscope.llm.queries import VOCABULARY, vocabulary


@pytest.fixture(scope="session")
def definition():
    return vocabulary()


@pytest.fixture(scope="session")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


#: Made-up texts with what real ones rarely have.
ODD_TEXTS = [
    None, "", "  ", "\n\n", "one", "a b", "Don't, we've 123 4.5!", "İstanbul ΣΑΣ ΟΔΟΣ. ﬁ ß ½", "é ́x é",
    "日本語 テスト 👩‍👩‍👧", "x<|endoftext|>y <|startoftext|>", "tab\tand\x0bfeed\x0c\r\nreturn", "\x1cfile\x1dgroup \x85 no\xa0break",
    "same words here same words here", "same words here same words here", "nul\x00byte", "word " * 20_000,
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts in columns whose names an operator might want for itself; one row has no id, one comes twice."""
    rows = [(i, text, "en" if i % 2 else None, None if i % 3 else "s", i) for i, text in enumerate(ODD_TEXTS)]
    rows += [(None, "no id at all", None, None, None), rows[6]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").selectExpr(
        "*", "1 as fingerprint", "2 as taken", "3 as ledger", "4 as f", "5 as g", "6 as `w`", "7 as copies", "8 as toxic_", "9 as label_id", "10 as other_id")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("1 = 0")
