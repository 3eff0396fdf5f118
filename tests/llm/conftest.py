import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with null, empty, repeated and very long texts."""
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    near = [f"{' '.join(f'w{i}' for i in range(400))} end{n}" for n in range(12)]
    texts = [None, "", "  \n", "same text here", "same text here", "Same text here", long, long, long + " x", *near]
    rows = [(i, t, "en" if i % 3 else None, f"src{i % 2}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
