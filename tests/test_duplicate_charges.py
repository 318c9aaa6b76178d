"""Charges exported more than once are found by their exact texts."""

from cohortlens.operators.quality import duplicate_charges


def test_only_equal_texts_are_copies_and_no_text_is_a_group_key(spark):
    texts = [("a", "bc"), ("ab", "c"), ("a", "bc"), (None, "x"), ("-", "x"), (None, "x"), ("", None), (None, None), ("a ", "bc"), ("\u00e9", "1:a"), ("a", "bc")]
    data = [(i, *pair, 100 - i) for i, pair in enumerate(texts)]
    raw = spark.createDataFrame(data, "row_id long, Statute string, Defendant string, at long").selectExpr(
        "row_id", "Statute", "Defendant", "timestamp_seconds(at) as extracted_at"
    )
    found = duplicate_charges(raw)
    got = {(row.first_row_id, row.copies, row.at) for row in found.selectExpr("*", "unix_seconds(last_extracted_at) as at").collect()}
    assert got == {(0, 3, 100), (3, 2, 97)}
    # A task keeps the keys of its rows in memory, so these must not grow with the texts.
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    keys = plan.split("Aggregate [")[1].split("]")[0]
    assert "Defendant" not in keys and "Statute" not in keys
