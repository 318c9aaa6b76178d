"""Learned classifiers: accuracy on labelled rows and on held-out descriptions."""

import pytest
from pyspark.sql import functions as F

from cohortlens.operators import learn
from cohortlens.plans import quality as Q
from cohortlens.plans import reports as R
from cohortlens.sources import read_statute_catalog, table_path


@pytest.fixture(scope="module")
def inputs(spark, sf001):
    prepared = R.load_prepared(spark, sf001).cache()
    catalog = read_statute_catalog(spark, table_path(sf001, "statute_catalog"))
    yield prepared, catalog
    prepared.unpersist()


def test_chapter_prediction_accuracy(spark, sf001, inputs, tmp_path):
    prepared, catalog = inputs
    pred = Q.statute_chapter_from_text(spark, sf001, out=str(tmp_path / "pred"))
    chapters = {r.chapter for r in catalog.select("chapter").distinct().collect()}
    p = pred.toPandas()
    assert p.predicted_chapter.notna().all() and set(p.predicted_chapter) <= chapters
    texts = prepared.filter(F.col("ChargeOffenseDescription") != "No Charge Description Available").select("ChargeOffenseDescription").distinct().count()
    assert len(p) == texts == p.ChargeOffenseDescription.nunique()
    labelled = prepared.join(catalog.select("Statute", "chapter"), "Statute").filter(
        F.col("ChargeOffenseDescription") != "No Charge Description Available"
    )
    hits = labelled.join(pred, "ChargeOffenseDescription").agg(F.avg((F.col("chapter") == F.col("predicted_chapter")).cast("double"))).first()[0]
    assert hits >= 0.9


def test_chapter_model_generalises_to_held_out_texts(inputs):
    prepared, catalog = inputs
    rows = learn.chapter_training_rows(prepared, catalog)
    held = F.abs(F.hash("ChargeOffenseDescription")) % 5 == 0
    model, labels = learn.fit_chapter_model(rows.filter(~held))
    test = rows.filter(held)
    scored = learn.predict_chapters(model, labels, test.select("ChargeOffenseDescription").distinct()).join(test, "ChargeOffenseDescription")
    acc = scored.agg(F.sum((F.col("chapter") == F.col("predicted_chapter")).cast("double") * F.col("weight")) / F.sum("weight")).first()[0]
    assert acc >= 0.8


def test_marijuana_classifier_fixes_substring_misfires(spark, sf001):
    df = Q.marijuana_charge_classifier(spark, sf001).toPandas().set_index("ChargeOffenseDescription")
    assert df.loc["HEALTHCARE CLAIM FRAUD", "substring_rule"]
    assert not df.loc["HEALTHCARE CLAIM FRAUD", "is_marijuana"]
    for text in ("SELL CANNABIS", "POSS THC OIL CARTRIDGE", "DELIVER MARIJUANA W/ INTENT"):
        assert df.loc[text, "is_marijuana"], text


def test_marijuana_classifier_held_out_accuracy(inputs):
    prepared, catalog = inputs
    rows = learn.marijuana_training_rows(prepared, catalog)
    held = F.abs(F.hash("ChargeOffenseDescription")) % 4 == 0
    model = learn.fit_marijuana_model(rows.filter(~held))
    test = rows.filter(held)
    scored = model.transform(test)
    acc = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc >= 0.95
