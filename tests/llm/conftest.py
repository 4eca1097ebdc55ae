import pytest

#: Made-up rows with nulls, repeated rows, ties and odd characters.
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "word",
    "The the THE the",
    "a\x0bb\x0cc\x1dd\x85e\xa0f",
    "İstanbul ﬁne étude 日本語 12345 <|endoftext|> it's",
    "one two three four five six seven eight nine ten eleven twelve",
    "one two three four five six seven eight nine ten eleven twelve",
    "x" * 5000,
    "lorem ipsum dolor sit amet " * 900,
]


@pytest.fixture()
def odd_docs(spark):
    """Documents whose extra columns clash with names that the operators use."""
    rows = [(i, t, "en", i, "x", 0.5) for i, t in enumerate(ODD_TEXTS)] + [(None, "no id here", None, 1, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, row long, source string, score double")
