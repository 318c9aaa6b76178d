"""Personal data in texts, and the words around it that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Removing them is not enough if other words single out the same person wherever
they appear. So each value is an entity with an information content, -log2 of
the share of documents that hold it, and each word tells a part of that: their
pointwise mutual information, estimated over whole documents. Most values are
used once, so they also count for a group of values that recurs: addresses of
one name or domain, numbers of one prefix. Words that disclose more than a
threshold are replaced by a general mark wherever they stand, and those that
disclose nearly all are removed.

Everything here is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.frames import free_name
from cohortlens.session import checkpoint_root

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
GENERALISE_AT = 0.8
REMOVE_AT = 0.95
BROADCAST_WORDS = 500_000
PARTS = 16
ENTITIES_AT_ONCE = 1000

# Group 1 is what lies before a match, group 2 the match. \G ties each search to the end of the last match, and
# possessive quantifiers keep long runs from being tried again and again. An e-mail address can only start where
# the characters that it may consist of start.
_PATTERNS = {
    "email": r"\G(|[\s\S]*?[^A-Za-z0-9._%+-])([A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)",
    "ip": r"\G([\s\S]*?)((?<![0-9])[0-9]++(?:\.[0-9]++){3})",
    "card": r"\G([\s\S]*?)([0-9](?:[ -]?[0-9])++)",
    "phone": r"\G([\s\S]*?)(\+[0-9][ ().0-9-]+[0-9])",
}
# What a text must contain to be searched at all.
_HINTS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){11}", "phone": r"\+[0-9]"}
_IP_PARTS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$"
_NOT_LETTERS = r"[^\p{L}]+"
_NO_SPANS = "array<struct<start:int,end:int,value:string>>"


def matches(text: Column, pattern: str | Column) -> Column:
    """Where a two-group ``\\G`` pattern matches: structs of start, end (code points, end exclusive) and value."""

    def step(state: Column, found: Column) -> Column:
        start = state["at"] + F.length(found["before"])
        end = start + F.length(found["value"])
        span = F.struct(start.alias("start"), end.alias("end"), found["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(state["spans"], span).alias("spans"))

    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(2)).alias("value"))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(_NO_SPANS).alias("spans"))
    return F.aggregate(parts, nothing, step, lambda state: state["spans"])


def passes_luhn(number: Column) -> Column:
    """Whether the digits of a card number end in the right check digit."""
    digits = F.reverse(F.regexp_replace(number, "[^0-9]", ""))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, doubled).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str) -> Callable[[Column], Column]:
    def digits(span: Column) -> Column:
        return F.length(F.regexp_replace(span["value"], "[^0-9]", ""))

    return {
        "email": lambda span: F.lit(True),
        "ip": lambda span: span["value"].rlike(_IP_PARTS),
        "card": lambda span: F.when(digits(span).between(12, 19), passes_luhn(span["value"])).otherwise(False),
        "phone": lambda span: digits(span).between(9, 15),
    }[kind]


def personal_spans(text: Column, kind: str) -> Column:
    """Valid matches of one kind, leftmost first; they do not overlap. A match that fails its check is dropped."""
    found = F.when(text.rlike(_HINTS[kind]), F.filter(matches(text, _PATTERNS[kind]), _valid(kind)))
    return F.coalesce(found, F.array().cast(_NO_SPANS))


def _in_order(spans: Column) -> Column:
    """Spans of several kinds by start, then in the order of ``KINDS``, terms last."""
    order = F.array(*[F.lit(kind) for kind in (*KINDS, TERM)])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("place"), s["end"], s["kind"], s["value"], s["disclosed"]))
    return F.array_sort(keyed)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def words_as_written(text: Column) -> Column:
    """The different words of a text; a word is a run of letters."""
    return F.array_remove(F.array_distinct(F.split(text, _NOT_LETTERS)), "")


def distinct_words(text: Column) -> Column:
    """The different words of a text in lower case."""
    return F.array_distinct(F.transform(words_as_written(text), F.lower))


def _entities(kind: str) -> Callable[[Column], Column]:
    """What a value counts for: itself and the group of values that it belongs to, as hashes."""

    def of(span: Column) -> Column:
        value = F.lower(span["value"])
        digits = F.regexp_replace(value, "[^0-9]", "")
        names = {
            "email": [value, F.regexp_extract(value, "^[^@]+@", 0), F.regexp_extract(value, "@.+$", 0)],
            "ip": [value, F.regexp_extract(value, r"^.*\.", 0)],
            "card": [digits, F.substring(digits, 1, 6)],
            "phone": [digits, F.regexp_extract(digits, "^(.*).{4}$", 1)],
        }[kind]
        return F.array(*[F.xxhash64(F.lit(f"{kind} {i}"), name) for i, name in enumerate(names)])

    return of


def _spelt(span: Column) -> Column:
    """The words that the name part of an e-mail address is made of, each with the address."""
    address = F.lower(span["value"])
    words = F.filter(F.split(F.regexp_extract(address, "^[^@]+", 0), _NOT_LETTERS), lambda word: F.length(word) > 1)
    return F.transform(words, lambda word: F.struct(F.xxhash64(address).alias("address"), F.xxhash64(word).alias("word")))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Pattern matches of every whole text: ``doc_id``, ``text_hash``, ``base`` (ordered spans) and what terms are judged by.

    ``entities`` holds what the matches count for, ``words`` the hashes of the
    text's words if it has any match, and ``spelt`` the words in addresses.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    found = found.select("doc_id", "text", *[personal_spans(F.col("text"), kind).alias(kind) for kind in KINDS])

    def labelled(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["value"], F.lit(None).cast("double").alias("disclosed")))

    base = F.concat(*[labelled(kind) for kind in KINDS])
    entities = F.array_distinct(F.flatten(F.concat(*[F.transform(kind, _entities(kind)) for kind in KINDS])))
    spelt = F.array_distinct(F.flatten(F.transform("email", _spelt)))
    out = found.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", base.alias("base"), entities.alias("entities"), spelt.alias("spelt"))
    words = F.when(F.size("entities") > 0, F.transform(distinct_words(F.col("text")), lambda word: F.xxhash64(word)))
    return out.select("doc_id", "text_hash", F.length("text").alias("n_chars"), _in_order(F.col("base")).alias("base"), "entities", "spelt", words.alias("words"))


def disclosing_words(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Words that disclose an entity: ``word`` (hash) and ``disclosed``.

    ``disclosed`` is the share of the entity's information that the word
    tells, PMI(word, entity) / -log2 p(entity), times the probability that
    they do not meet by chance. With few common texts chance explains much:
    any rare word of a text meets all that is in it. Hence one common text
    shows nothing, unless the word is part of the address itself.
    """
    total, chars = found.agg(F.count(F.lit(1)), F.sum("n_chars")).first()
    corpus = docs.select(F.explode(distinct_words(F.col("text").cast("string"))).alias("w")).groupBy(F.xxhash64("w").alias("word")).agg(F.count(F.lit(1)).alias("of_word"))
    corpus = corpus.filter("of_word > 1").checkpoint()

    # Copies of a text count for shares, but are no evidence of their own.
    texts = found.filter(F.size("entities") > 0).groupBy("text_hash")
    texts = texts.agg(F.count(F.lit(1)).alias("copies"), F.first("n_chars").alias("n_chars"), F.first("entities").alias("entities"), F.first("words").alias("words"))
    held = texts.select("text_hash", "copies", "n_chars", F.size("entities").alias("n"), F.explode("entities").alias("entity"))
    same_texts = [F.bit_xor("text_hash").alias("held_by"), F.bit_xor(F.xxhash64("text_hash")).alias("also")]
    recurring = held.groupBy("entity").agg(F.sum("copies").alias("of_entity"), F.sum(F.col("copies") * F.col("n_chars")).alias("chars"), F.count(F.lit(1)).alias("texts"), *same_texts)
    # Entities that stand in exactly the same texts, as in a log that is there twice, are told alike by every word: one is judged for all.
    recurring = recurring.filter("texts > 1").groupBy("held_by", "also", "texts", "of_entity", "chars").agg(F.min("entity").alias("entity"), F.count(F.lit(1)).alias("alike")).checkpoint()
    entity = F.struct("entity", "of_entity", "chars")
    # A text full of entities meets its words in several tasks.
    parts = F.ceil(F.col("n") / F.lit(ENTITIES_AT_ONCE)).cast("int")
    held = held.select("text_hash", "entity", F.pmod("entity", parts).cast("int").alias("part")).join(recurring, "entity").groupBy("text_hash", "part").agg(F.collect_list(entity).alias("held"))
    dealt = texts.withColumn("n", F.size("entities")).select("text_hash", "copies", "words", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    pairs = dealt.join(held, ["text_hash", "part"]).select("copies", "words", F.explode("held").alias("e")).select("copies", "e.*", F.explode("words").alias("word"))
    pairs = pairs.groupBy("entity", "of_entity", "chars", "word").agg(F.sum("copies").alias("both"), F.count(F.lit(1)).alias("texts")).filter("texts > 1")

    # Long texts hold more words, so a word meets an entity by chance as often as the entity's texts are long.
    tried = float(corpus.count()) * (recurring.agg(F.sum("alike")).first()[0] or 0)
    share = F.least(F.greatest(F.col("of_entity") / F.lit(float(total)), F.col("chars") / F.lit(float(chars or 1))), F.lit(1 - 1e-9))
    met = F.col("both") / F.col("of_word")
    apart = F.when(met < 1, (F.col("of_word") - F.col("both")) * F.log2((1 - met) / (1 - share))).otherwise(0.0)
    evidence = F.when(met > share, (F.col("both") * F.log2(met / share) + apart) * F.col("texts") / F.col("both")).otherwise(0.0)
    by_chance = F.least(F.lit(1.0), tried * F.pow(F.lit(2.0), -evidence))
    pairs = pairs.join(corpus, "word").select("word", "of_word", "of_entity", "both", (1 - by_chance).alias("sure"))

    spelt = found.select(F.explode("spelt").alias("s")).groupBy("s.address", "s.word").agg(F.count(F.lit(1)).alias("both"))
    spelt = spelt.join(corpus, "word", "left").select("word", F.coalesce("of_word", F.lit(1)).alias("of_word"), F.col("both").alias("of_entity"), "both", F.lit(1.0).alias("sure"))

    content = F.log2(F.lit(float(total)) / F.col("of_entity"))
    told = content + F.log2(F.col("both") / F.col("of_word"))
    judged = pairs.unionByName(spelt).select("word", F.when(content > 0, F.col("sure") * told / content).alias("disclosed"))
    return judged.groupBy("word").agg(F.max("disclosed").alias("disclosed")).filter(F.col("disclosed") >= GENERALISE_AT)


def _with_text_values(rows: DataFrame, values: DataFrame, how: str) -> DataFrame:
    """Join ``values``, which has a row a text, to ``rows`` by ``text_hash``. Copies of a text are dealt over several tasks."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    values = values.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return dealt.join(values, ["text_hash", "_part"], how).drop("_part")


def disclosing_terms(docs: DataFrame, found: DataFrame) -> DataFrame:
    """All places of disclosing words in all texts: ``text_hash`` and ``terms`` (spans), a row for each text that has any."""
    judged = disclosing_words(docs, found).checkpoint()
    if judged.count() <= BROADCAST_WORDS:
        judged = F.broadcast(judged)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_hash"), text.alias("text"))
    words = texts.select("text_hash", F.explode(words_as_written(F.col("text"))).alias("value")).withColumn("word", F.xxhash64(F.lower("value")))
    words = words.join(judged, "word").groupBy("text_hash").agg(F.collect_set(F.struct("value", "disclosed")).alias("written"))

    any_word = F.array_join(F.transform("written", lambda w: w["value"]), "|")
    pattern = F.concat(F.lit(r"\G([\s\S]*?)(?<!\p{L})("), any_word, F.lit(r")(?!\p{L})"))
    disclosed = F.map_from_entries("written")
    found_terms = F.transform(matches(F.col("text"), pattern), lambda s: F.struct(F.lit(TERM).alias("kind"), s["start"], s["end"], s["value"], F.element_at(disclosed, s["value"]).alias("disclosed")))
    return _with_text_values(texts, words, "inner").dropDuplicates(["text_hash"]).select("text_hash", found_terms.alias("terms"))


def detect(docs: DataFrame) -> DataFrame:
    """All spans to sanitise: ``doc_id``, ``text_hash``, ``base`` (pattern matches) and ``spans`` (these and disclosing terms).

    Takes ``doc_id`` and ``text``; other columns are ignored. A row for each
    row; null texts count as empty and have no spans.
    """
    checkpoint_root(docs.sparkSession)
    found = find_personal_data(docs).checkpoint()
    terms = disclosing_terms(docs, found)
    base = F.transform("base", lambda s: F.struct(s["kind"], s["start"], s["end"], s["value"], s["disclosed"]))
    outside = F.filter("terms", lambda t: ~F.exists("base", lambda s: (t["start"] < s["end"]) & (s["start"] < t["end"])))
    spans = F.when(F.col("terms").isNull(), F.col("base")).otherwise(_in_order(F.concat(base, outside)))
    return _with_text_values(found, terms, "left").select("doc_id", "text_hash", "base", spans.alias("spans"))


def redact(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets, and terms that disclose nearly all removed.

    Where spans overlap, the first one's mark stands for all.
    """

    def step(state: Column, span: Column) -> Column:
        mark = F.when(span["disclosed"] >= REMOVE_AT, "").otherwise(F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">")))
        kept = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        added = F.when(span["start"] >= state["at"], F.concat(kept, mark)).otherwise("")
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.array_append(state["parts"], added).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    return F.aggregate(spans, start, step, lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing terms taken out of ``text``; all other columns stay.

    Equal texts have equal spans, so texts find theirs by hash.
    """
    found = detect(docs).filter(F.size("spans") > 0)
    key, spans = free_name(docs, "text_hash"), free_name(docs, "spans")
    by_text = found.groupBy(F.col("text_hash").alias(key)).agg(F.first("spans").alias(spans))
    cleaned = docs.join(by_text, F.xxhash64("text") == F.col(key), "left")
    return cleaned.withColumn("text", F.when(F.col(spans).isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col(spans)))).select(*docs.columns)


def personal_data_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table: counts by kind, a digest of the pattern matches, and all spans."""
    found = detect(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
