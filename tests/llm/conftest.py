import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up texts: copies, near copies, odd and empty ones."""
    base = [f"word{i} other{i % 7}" for i in range(60)]
    changed = base[:30] + ["changed"] + base[31:]
    rows = [
        (1, " ".join(base)),
        (2, " ".join(base)),
        (3, " ".join(changed)),
        (4, " ".join(base[:20]) + " " + " ".join(f"new{i}" for i in range(80))),
        (5, "Two words"),
        (6, "two  WORDS\n"),
        (7, ""),
        (8, None),
        (9, " \t\n"),
        (10, "日本語のテキスト 😀"),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")
