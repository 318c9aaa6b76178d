"""Small corpora made up for the tests, with the odd rows that real ones hold."""

WORDS = "river stone market winter signal paper engine garden silver window letter bridge forest candle harbor".split()


def prose(seed: int, words: int) -> str:
    """Invented text; different seeds share hardly any five-word run."""
    out = []
    for i in range(words):
        seed = (seed * 1103515245 + 12345 + i) % 2**31
        out.append(WORDS[(seed >> 8) % len(WORDS)] + str((seed >> 16) % 7))
    return " ".join(out)


def odd_texts() -> list[str | None]:
    return [None, "", "   ", "word", "\t\n", prose(1, 30), prose(1, 30), "x" * 50_000, "é😀 日本語 ß", prose(2, 9000), "1 " * 3000]


def documents(spark, texts, first_id=0):
    """A documents table with columns whose names the operators use inside."""
    rows = [(first_id + i, text, "en", "s", i, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, key string, n int, row long")
