"""Text classifiers trained with Spark ML on charge descriptions.

Training rows are first reduced to distinct (description, label) with a
count, used as the instance weight: the model sees each distinct text
once, however many charges carry it, so training cost follows the number
of distinct descriptions, not the number of rows. The chapter model is a
multinomial naive Bayes (one aggregation pass); the marijuana model is a
logistic regression over the same word features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.constants import NO_CHARGE_DESCRIPTION, TOPIC_KEYWORDS
from cohortlens.functions.text import contains_any

NUM_FEATURES = 1 << 18
# Words that name the drug in a statute's catalog text.
MARIJUANA_WORDS_REGEX = r"(?i)\b(cannabis|marijuana)\b"
# Marijuana terms of the keyword screen, matched as whole words.
MARIJUANA_TOKEN_REGEX = r"(?i)\b(marijuana|cannabis|thc|weed)\b"


def _features(text: str):
    tokens = RegexTokenizer(inputCol=text, outputCol="tokens", pattern=r"[^a-z0-9]+", toLowercase=True)
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES)
    return [tokens, tf]


def chapter_training_rows(prepared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (description, chapter, weight) of rows whose code is in the catalog."""
    chapters = catalog.select("Statute", "chapter").dropDuplicates(["Statute"])
    labelled = prepared.filter(F.col("ChargeOffenseDescription") != NO_CHARGE_DESCRIPTION).join(chapters, "Statute")
    return labelled.groupBy("ChargeOffenseDescription", "chapter").agg(F.count(F.lit(1)).cast("double").alias("weight"))


def fit_chapter_model(training: DataFrame):
    """Returns (text model, chapter labels by index)."""
    indexer = StringIndexer(inputCol="chapter", outputCol="label").fit(training)
    nb = NaiveBayes(featuresCol="features", labelCol="label", weightCol="weight", modelType="multinomial", smoothing=0.1)
    model = Pipeline(stages=[*_features("ChargeOffenseDescription"), nb]).fit(indexer.transform(training))
    return model, indexer.labels


def predict_chapters(model, labels, descriptions: DataFrame) -> DataFrame:
    """``(ChargeOffenseDescription, predicted_chapter)`` for each input description."""
    back = IndexToString(inputCol="prediction", outputCol="predicted_chapter", labels=labels)
    return back.transform(model.transform(descriptions)).select("ChargeOffenseDescription", "predicted_chapter")


def chapter_from_text(prepared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Predicted statute chapter for every distinct description (placeholder excluded), labelled or not."""
    model, labels = fit_chapter_model(chapter_training_rows(prepared, catalog))
    texts = (
        prepared.filter(F.col("ChargeOffenseDescription") != NO_CHARGE_DESCRIPTION)
        .select("ChargeOffenseDescription")
        .distinct()
    )
    return predict_chapters(model, labels, texts)


def marijuana_training_rows(prepared: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (description, label, weight) with distant labels.

    Positive when the charged code's catalog text names cannabis or
    marijuana, or the description holds one of the marijuana words as a
    whole word (so 'HEALTHCARE' never counts as 'THC'); negative otherwise.
    Weights balance the two classes.
    """
    named = catalog.select(
        "Statute", F.col("Statute_Description").rlike(MARIJUANA_WORDS_REGEX).alias("catalog_names")
    ).dropDuplicates(["Statute"])
    rows = prepared.filter(F.col("ChargeOffenseDescription") != NO_CHARGE_DESCRIPTION).join(named, "Statute", "left")
    word = F.col("ChargeOffenseDescription").rlike(MARIJUANA_TOKEN_REGEX)
    label = (F.coalesce(F.col("catalog_names"), F.lit(False)) | word).cast("double")
    counts = rows.groupBy("ChargeOffenseDescription", label.alias("label")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    # Each class's weights sum to 1, so the rarer positive class is not
    # outweighed by its prior. The class totals are a two-row table.
    totals = counts.groupBy("label").agg(F.sum("n").alias("class_rows"))
    weighted = counts.join(F.broadcast(totals), "label")
    return weighted.select("ChargeOffenseDescription", "label", (F.col("n") / F.col("class_rows")).alias("weight"))


def fit_marijuana_model(training: DataFrame):
    """L2-regularised logistic regression on binary word features (words shared by both classes stay neutral)."""
    features = _features("ChargeOffenseDescription")
    features[1].setBinary(True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=100)
    return Pipeline(stages=[*features, lr]).fit(training)


def marijuana_scores(model, prepared: DataFrame) -> DataFrame:
    """Per distinct description: rows, the substring rule's answer, the model's probability and its answer."""
    texts = prepared.groupBy("ChargeOffenseDescription").agg(F.count(F.lit(1)).alias("rows"))
    scored = model.transform(texts)
    prob = vector_to_array(F.col("probability"))[1]
    return scored.select(
        "ChargeOffenseDescription",
        "rows",
        F.coalesce(contains_any(F.upper(F.col("ChargeOffenseDescription")), TOPIC_KEYWORDS), F.lit(False)).alias("substring_rule"),
        prob.alias("probability"),
        (F.col("prediction") == 1.0).alias("is_marijuana"),
    )


def marijuana_classifier(prepared: DataFrame, catalog: DataFrame) -> DataFrame:
    model = fit_marijuana_model(marijuana_training_rows(prepared, catalog))
    return marijuana_scores(model, prepared)
