"""Small invented documents for the tests, with the odd cases every operator must stand."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, component_id int"
WORDS = "the river runs past old stone houses where quiet people trade salt wool and amber for bread".split()


def prose(seed: int, n: int) -> str:
    """``n`` words in an order that depends on ``seed``."""
    out = []
    for _ in range(n):
        seed = (seed * 6364136223846793005 + 1442695040888963407) % (1 << 64)
        out.append(WORDS[(seed >> 33) % len(WORDS)])
    return " ".join(out)


def documents(spark, texts):
    """The texts as documents 0, 1, ..., with extra columns whose names clash with those of results."""
    return spark.createDataFrame([(i, t, None, "s", 0, "x", 7) for i, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "a", "Ünï çødé 日本語 🙂", "same text here", "same text here", "word " * 30_000]
