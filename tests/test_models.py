"""Learned models: held-out quality, saved models, and the growth rounds."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from jobtrawl.jobs import models
from jobtrawl.sources.tables import read_open_positions
from conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_flag_classifier_held_out_auc(spark, scale):
    base = sf_dir(scale)
    scores = models.manual_flag_classifier(spark, base)
    op = pd.read_parquet(f"{base}/open_positions.parquet").sort_values("ingest_seq").drop_duplicates("id")
    assert scores.count() == op.id.nunique()
    labels = models.flag_training_frame(read_open_positions(spark, base)).where(
        F.col("held_out") & F.col("label").isNotNull()).select("id", "label")
    joined = scores.join(labels, "id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.70
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_language_identification_covers_every_posting(spark):
    base = sf_dir("sf0.01")
    out = models.posting_language_identification(spark, base)
    op = pd.read_parquet(f"{base}/open_positions.parquet")
    assert out.count() == op.description.notna().sum()
    langs = dict(out.groupBy("language").count().collect())
    assert len(langs) >= 3


def test_languages_of_hand_written_texts(spark):
    # Written for this test, with few of the words that pick the training texts.
    texts = {"en": "You report to the head of our team. A degree in geography or similar experience is welcome.",
             "nl": "Je werkt samen met collega's in een klein team. Ervaring met kaarten is een pluspunt.",
             "de": "Du arbeitest in einem kleinen Team. Erfahrung mit Karten und Daten ist von Vorteil.",
             "sv": "Du arbetar i ett litet team. Erfarenhet av kartor och data är ett plus."}
    model = models.fit_languages(read_open_positions(spark, sf_dir("sf0.1")))
    rows = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts.values())], "ingest_seq long, id long, description string")
    got = models.identify_languages(rows, model).orderBy("id").collect()
    assert [r.language for r in got] == list(texts)


def test_stop_list_growth_rounds(spark):
    out = models.stop_list_growth(spark, sf_dir("sf0.01")).collect()
    assert out and all(re.fullmatch(r"\\b.+\\b", r["pattern"]) for r in out)
    assert [r["round"] for r in out] == sorted(r["round"] for r in out)
    assert all(r["non_english"] >= models.GROWTH_MIN_COUNT for r in out)
    assert not {r["word"] for r in out} & {"all", "genders", "geo", "the", "and"} and "informatie" in {r["word"] for r in out}


def test_common_words_of_english_descriptions(spark):
    texts = ["We have a job for you . Teams work", "You have what you need, Teams", "Wij zoeken jou", None]
    words = models.english_words(spark.createDataFrame([(t,) for t in texts], "description string"), 0.9)
    assert {r.word for r in words.collect()} - {""} == {"have", "you", "teams"}
