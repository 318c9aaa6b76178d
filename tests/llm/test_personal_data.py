"""Personal data against plain patterns, and the terms that disclose it. All persons and numbers are made up."""

import math
import re

import pytest
from pyspark.sql import functions as F

from cohortlens.llm import personal_data
from cohortlens.llm.personal_data import GENERALISE_AT, KINDS, detect, disclosing_words, find_personal_data, sanitise, spans_text
from corpora import documents, odd_texts, prose

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "a@b.com_foo@x.org é j.d@ex.co.uk.. 1.2.3.4.5.6.7.8 999.1.1.1 00255.1.1.1",
    "4111 1111 1111 1111 x 4111-1111-1111-1111, +1 (555) 123-4567 +12 3",
    "😀 a@b@c.de +49 30 1234567 8.8.8.8",
    "@x.y a@b. .a@b.c 4111111111111111 4111111111111112",
    "1" * 20_000 + " " + "a" * 20_000 + "@b.c",
    "x@" + "a." * 5000 + "z",
]


def valid(kind, value):
    digits = re.sub("[^0-9]", "", value)
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in value.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def test_base_spans_match_patterns(spark):
    texts = TEXTS + odd_texts()
    got = {r.doc_id: r.s for r in detect(documents(spark, texts)).select("doc_id", spans_text(F.col("base")).alias("s")).collect()}
    for i, text in enumerate(texts):
        found = [(m.start(), k, m.end()) for k, kind in enumerate(KINDS) for m in re.finditer(PATTERNS[kind], text or "") if valid(kind, m[0])]
        assert got[i] == ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in sorted(found))


def test_disclosing_words_go_with_the_data(spark):
    texts = [f"{prose(i, 20)} then Zorblatt wrote from z@mail.example to all {prose(i + 50, 20)}" for i in range(4)]
    texts += [f"{prose(i, 40)} then they wrote from home to all" for i in range(100, 160)]
    docs = documents(spark, texts)
    cleaned = sanitise(docs)
    assert cleaned.columns == docs.columns
    out = {r.doc_id: r.text for r in cleaned.collect()}
    for i in range(4):
        assert "Zorblatt" not in out[i] and "z@mail" not in out[i] and "wrote from <EMAIL> to all" in out[i]
    assert all(out[i] == texts[i] for i in range(4, len(texts)))


def test_names_beside_addresses_used_once(spark):
    # Names and addresses are made up for the test.
    texts = [f"{prose(i, 60)} so Quibbert wrote from box{i}@quib.example to all" for i in range(4)]
    texts += [f"{prose(9, 60)} so Marnivold wrote from marnivold@post.example with a rareword"]
    texts += [f"{prose(i, 60)} so they wrote from home to all" for i in range(100, 300)]
    out = {r.doc_id: r.text for r in sanitise(documents(spark, texts)).collect()}
    assert all("Quibbert" not in out[i] and "wrote from <EMAIL> to all" in out[i] for i in range(4))
    assert "Marnivold" not in out[4] and "wrote from <EMAIL> with a rareword" in out[4]
    assert all(out[i] == texts[i] for i in range(5, len(texts)))


def test_disclosing_words_go_wherever_they_stand(spark):
    # Names and addresses are made up for the test.
    texts = [f"Zorblatt, {prose(i, 60)} write to z@mail.example {prose(i + 50, 60)} ZORBLATT Zorblatts" for i in range(4)]
    texts += [f"{prose(60, 60)} Zorblatt"] + [f"{prose(i, 60)} write to all Zorblatts" for i in range(100, 200)]
    out = {r.doc_id: r.text for r in sanitise(documents(spark, texts)).collect()}
    assert not any(re.search(r"\bzorblatt\b", text, re.IGNORECASE) for text in out.values())
    assert all(text.endswith("Zorblatts") for i, text in out.items() if i != 4)


def test_empty_table(spark):
    assert sanitise(documents(spark, [])).count() == 0


def test_columns_named_like_inner_ones_stay(spark):
    docs = documents(spark, ["write to ann@example.org", "nothing"]).selectExpr("*", "'a' text_hash", "'b' spans", "'c' _hash", "'d' _spans")
    clean = sanitise(docs)
    assert clean.columns == docs.columns
    assert {(r.text_hash, r.spans, r._hash, r._spans) for r in clean.collect()} == {("a", "b", "c", "d")}


def told_by_words(texts):
    """Disclosing words by a plain loop over entities and words, for texts with e-mail addresses only."""
    words = [set(re.findall("[a-z]+", text.lower())) for text in texts]
    held, spelt = [], {}
    for text in texts:
        found = {m[0].lower() for m in re.finditer(PATTERNS["email"], text)}
        held.append({(i, part) for address in found for i, part in enumerate((address, address.split("@")[0], address.split("@")[1]))})
        for address in found:
            for word in set(re.findall("[a-z]{2,}", address.split("@")[0])):
                spelt[address, word] = spelt.get((address, word), 0) + 1
    of_word = {w: sum(w in ws for ws in words) for w in set().union(*words)}
    texts_of = {e: {i for i, es in enumerate(held) if e in es and texts.index(texts[i]) == i} for e in set().union(*held)}
    recurring = {e for e, own in texts_of.items() if len(own) > 1}
    tried = sum(n > 1 for n in of_word.values()) * len(recurring)
    out = {}

    def note(word, sure, of_entity, both, of_word):
        content = math.log2(len(texts) / of_entity)
        if content > 0:
            out[word] = max(out.get(word, 0), sure * (content + math.log2(both / of_word)) / content)

    for e in recurring:
        of_entity = sum(e in es for es in held)
        share = min(max(of_entity / len(texts), sum(len(t) for t, es in zip(texts, held) if e in es) / sum(map(len, texts))), 1 - 1e-9)
        for w, n in of_word.items():
            both, different = sum(w in ws and e in es for ws, es in zip(words, held)), sum(w in words[i] for i in texts_of[e])
            if n > 1 and different > 1:
                met = both / n
                apart = (n - both) * math.log2((1 - met) / (1 - share)) if met < 1 else 0
                evidence = (both * math.log2(met / share) + apart) * different / both if met > share else 0
                note(w, 1 - min(1, tried * 2**-evidence), of_entity, both, n)
    for (_, w), both in spelt.items():
        note(w, 1, both, both, of_word[w] if of_word.get(w, 0) > 1 else 1)
    return {w: told for w, told in out.items() if told >= GENERALISE_AT}


@pytest.mark.parametrize("at_once", [1000, 7])
def test_disclosing_words_match_a_plain_loop(spark, monkeypatch, at_once):
    # Logs that hold many addresses, two of them nearly alike, beside letters; all addresses are made up.
    monkeypatch.setattr(personal_data, "ENTITIES_AT_ONCE", at_once)
    log = " ".join(f"u{i}@host{i % 9}.example" for i in range(60))
    texts = [f"{log} gateway {prose(1, 30)}", f"{log} gateway {prose(2, 30)}", f"{log[:400]} relay {prose(3, 30)}"]
    texts += [f"{prose(i, 20)} Zorblatt wrote from z.orb@mail{i % 2}.example" for i in range(10, 18)]
    texts += [texts[3]] + [prose(i, 30) for i in range(100, 300)]
    docs = documents(spark, texts)
    docs.sparkSession.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    got = {r.word: r.disclosed for r in disclosing_words(docs, find_personal_data(docs)).collect()}
    expected = told_by_words(texts)
    names = spark.createDataFrame([(w,) for w in expected], "w string").select("w", F.xxhash64("w").alias("h")).collect()
    assert "zorblatt" in expected
    assert got == pytest.approx({r.h: expected[r.w] for r in names})
