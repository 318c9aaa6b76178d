"""Near-duplicate groups against all pairs of shingle sets."""

import pytest

from cohortlens.llm.near_duplicates import drop_copies, near_duplicates, texts_of
from corpora import documents, odd_texts, prose


def shingles(text):
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\x0b\x0c\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if a and sets[j] and 100 * shared >= 75 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def edited(text, step):
    return " ".join("CHANGED" if i % step == step - 1 else w for i, w in enumerate(text.split()))


@pytest.fixture(scope="module")
def texts():
    made = odd_texts()
    for seed in range(10, 30):
        base = prose(seed, 200)
        made += [base, base.upper(), edited(base, 37), edited(base, 45), edited(base, 20), base + " " + prose(seed + 100, 60)]
    return made


def test_groups_match_all_pairs(spark, texts):
    got = {r.doc_id: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(len(texts))] == expected_groups(texts)
    assert [got[i].n_shingles for i in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_one_of_each_group_stays(spark, texts):
    docs = documents(spark, texts)
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected_groups(texts))


def test_rows_with_repeated_and_missing_ids(spark):
    a, b, c, d = (prose(seed, 100) for seed in range(40, 44))
    rows = [(1, a), (1, a), (1, b), (2, b + " end"), (None, c), (None, c), (None, d), (3, d), (4, None), (4, None)]
    kept = drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (1, b), (None, c), (3, d), (4, None), (4, None)]))


def test_large_group_in_tiles(spark, monkeypatch):
    from cohortlens.llm import near_duplicates as module

    monkeypatch.setattr(module, "KEY_TILE_ROWS", 7)
    monkeypatch.setattr(module, "TEXT_TILE_ROWS", 7)
    base = prose(5, 300).split()
    texts = [" ".join(base[:i] + ["other"] + base[i + 1 :]) for i in range(40)]
    assert {r.component_id for r in near_duplicates(documents(spark, texts)).collect()} == {0}


def test_large_families_match_all_pairs(spark, monkeypatch):
    from cohortlens.llm import near_duplicates as module

    monkeypatch.setattr(module, "TEXT_TILE_ROWS", 5)
    monkeypatch.setattr(module, "SHINGLES_PER_ROW", 150)
    # Every signature counts as near, so that a family holds chains, copies and texts that are linked with nothing in it.
    monkeypatch.setattr(module, "MAX_DISTANCE", 64)
    texts = []
    for seed in (60, 61):
        words = prose(seed, 200).split()
        texts += [" ".join(words[i : i + 100]) for i in range(0, 100, 9)]
        texts += [edited(" ".join(words[:100]), step) for step in range(8, 60, 3)]
        texts += [" ".join(words[:100] + prose(seed * 100 + i, 45).split()) for i in range(8)]
    expected = expected_groups(texts)
    assert 4 < len(set(expected)) < len(texts) / 2
    assert {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts)).collect()} == dict(enumerate(expected))


def test_empty_table(spark):
    assert near_duplicates(documents(spark, [])).count() == 0


def test_columns_named_like_inner_ones_stay(spark):
    docs = documents(spark, [prose(1, 30), prose(1, 30), prose(2, 30)]).selectExpr("*", "concat('x', doc_id) row_no", "doc_id * 2 _row", "key component_id")
    kept = drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, docs.filter("doc_id != 1").collect()))


def test_texts_are_picked_before_they_move(spark):
    texts = spark.range(-5000, 5000).selectExpr("id as doc_id", "encode(concat('text ', id), 'UTF-8') as text")
    members = texts.filter("doc_id % 10 = 0").select("doc_id")
    picked = [r.doc_id for r in texts_of(members, texts).collect()]
    assert len(picked) == len(set(picked)) < 1100
    assert {r.doc_id for r in members.collect()} <= set(picked)
    assert texts_of(members.limit(0), texts).isEmpty()
