"""Small made-up inputs that the tests share."""

ODD_TEXTS = [None, "", " ", "\n\n", "one", "a b c d e", "a b c d e a b c d e", "x\x1cy\xa0z   w", "é" * 40, "same line\nsame line\n\nsame line"]


def documents(spark, texts, source=None):
    """A documents table: ids count from 0; ``source`` gives one per text."""
    rows = [(i, t, "en", source[i] if source else "made", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)
