"""Learned models over postings, trained and applied with Spark ML.

* ``manual_flag_classifier`` learns reviewers' manual rejections from the
  postings they labelled and scores every posting.
* ``posting_language_identification`` labels each description's language
  with a multinomial naive Bayes model over its words. Training labels come from the
  postings themselves: texts in which one language's function words clearly
  dominate (see ``LANGUAGE_MARKERS``) teach the model, which then also
  decides texts the word rule leaves open.
* ``stop_list_growth`` grows the title stop lists round by round from word
  frequencies of non-English titles.

Training is distributed (``HashingTF`` and the estimators aggregate over
partitions); models are saved below the session's checkpoint folder.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrawl.functions import patterns as P
from jobtrawl.functions import text as X
from jobtrawl.operators import dedup
from jobtrawl.session import fresh_work_dir
from jobtrawl.sources.tables import read_open_positions, read_stop_patterns, read_table

# --------------------------------------------------------------------------
# Manual flag classifier
# --------------------------------------------------------------------------

HOLDOUT_MODULUS = 5
FLAG_FEATURES = 1 << 16


def flag_training_frame(postings: DataFrame) -> DataFrame:
    """One row per distinct id (its earliest row) with its feature tokens and
    the review label. Tokens: title words, plus one token each for the exact
    company, the country, seniority and employment type (reviewers judge by
    role and employer far more than by description text)."""
    first = dedup.dedup_keep_first(postings.where(F.col("id").isNotNull()))
    words = F.filter(F.split(F.lower(F.coalesce(F.col("title"), F.lit(""))), "[^\\p{L}\\p{N}+#]+", -1),
                     lambda w: w != "")
    tags = F.array(
        F.concat(F.lit("company="), F.coalesce(F.col("company"), F.lit(""))),
        F.concat(F.lit("country="), F.coalesce(X.country_of("location"), F.lit(""))),
        F.concat(F.lit("seniority="), F.coalesce(F.col("seniority"), F.lit(""))),
        F.concat(F.lit("type="), F.coalesce(F.col("employment_type"), F.lit(""))))
    return first.select(
        "id", F.concat(words, tags).alias("tokens"),
        F.col("manually_filtered_out").cast("double").alias("label"),
        (F.col("id") % HOLDOUT_MODULUS == 0).alias("held_out"))


def flag_pipeline() -> Pipeline:
    tf = HashingTF(inputCol="tokens", outputCol="features", numFeatures=FLAG_FEATURES, binary=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.02)
    return Pipeline(stages=[tf, lr])


def manual_flag_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, score, labelled)`` for every distinct id: the model's
    probability that reviewers would reject the posting. Ids with
    ``id % 5 = 0`` are held out of training; the model is saved."""
    frame = flag_training_frame(read_open_positions(spark, tables_dir)).checkpoint()
    train = frame.where(F.col("label").isNotNull() & ~F.col("held_out"))
    model = flag_pipeline().fit(train)
    model.write().save(f"{fresh_work_dir(spark, 'manual_flag_classifier')}/model")
    scored = model.transform(frame)
    prob = _to_array("probability")[1]
    return scored.select("id", prob.cast("double").alias("score"), F.col("label").isNotNull().alias("labelled"))


def _to_array(col: str):
    from pyspark.ml.functions import vector_to_array
    return vector_to_array(F.col(col))


# --------------------------------------------------------------------------
# Language identification
# --------------------------------------------------------------------------

# Function words whose presence marks a language; a text is a training
# example when its best language has at least MARKER_MARGIN more hits than
# the runner-up.
LANGUAGE_MARKERS = {
    "en": ["the", "and", "you", "with", "for", "our", "are", "will"],
    "nl": ["de", "het", "een", "en", "van", "je", "wij", "voor", "met"],
    "de": ["der", "die", "das", "und", "mit", "wir", "für", "sie"],
    "sv": ["och", "att", "vi", "med", "för", "som", "är", "du"],
    "fi": ["ja", "on", "olet", "meillä", "tiimi", "työ", "kanssa"],
    "et": ["ja", "on", "meie", "sinu", "töö", "oled", "koos"],
    "ru": ["и", "в", "на", "мы", "с", "для", "вы"],
    "zh": ["的", "我们", "和", "工作", "您"],
}
MARKER_MARGIN = 3
# The model learns from about this many postings, spread evenly over the table.
LANGUAGE_TRAINING_ROWS = 20_000


def _marker_hits(tokens, words):
    return F.size(F.filter(tokens, lambda t: t.isin(words)))


def language_training_labels(postings: DataFrame) -> DataFrame:
    """Distinct descriptions with a marker-based weak label where one
    language clearly dominates."""
    texts = postings.where(F.col("description").isNotNull()).select("description").distinct()
    tokens = F.split(F.lower(F.col("description")), "[^\\p{L}]+", -1)
    han = F.size(F.split(F.col("description"), "\\p{IsHan}", -1)) - 1
    hits = F.array(*[F.struct(
        (han if lang == "zh" else _marker_hits(tokens, words)).alias("n"), F.lit(lang).alias("lang"))
        for lang, words in LANGUAGE_MARKERS.items()])
    ranked = texts.select("description", F.array_sort(hits, lambda a, b: F.when(a["n"] > b["n"], -1)
                                                      .when(a["n"] < b["n"], 1).otherwise(0)).alias("r"))
    return ranked.where(F.col("r")[0]["n"] - F.col("r")[1]["n"] >= MARKER_MARGIN).select(
        "description", F.col("r")[0]["lang"].alias("lang"))


def language_pipeline() -> Pipeline:
    words = RegexTokenizer(inputCol="description", outputCol="words", pattern="[\\p{L}]+", gaps=False,
                           toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 18)
    label = StringIndexer(inputCol="lang", outputCol="label")
    nb = NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=0.5)
    return Pipeline(stages=[label, words, tf, nb])


def fit_languages(postings: DataFrame, training_rows: int = LANGUAGE_TRAINING_ROWS) -> PipelineModel:
    """A language model of descriptions, fitted on about ``training_rows`` of them."""
    described = postings.where(F.col("description").isNotNull())
    # A share picked by hash leaves the rows spread over the tasks, which sorting for a limit would not.
    share = min(1.0, training_rows / max(1, described.count()))
    sample = described.where(F.pmod(F.xxhash64("ingest_seq"), F.lit(1_000_000)) < share * 1_000_000)
    return language_pipeline().fit(language_training_labels(sample).checkpoint())


def identify_languages(postings: DataFrame, model: PipelineModel) -> DataFrame:
    """``(ingest_seq, id, language, confidence)`` for every posting with a description."""
    names = model.stages[0].labels
    rows = postings.where(F.col("description").isNotNull()).select(
        "ingest_seq", "id", "description", F.lit(names[0]).alias("lang"))
    lang = F.element_at(F.array(*[F.lit(n) for n in names]), F.col("prediction").cast("int") + 1)
    return model.transform(rows).select("ingest_seq", "id", lang.alias("language"),
                                        F.array_max(_to_array("probability")).alias("confidence"))


def posting_language_identification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every stored description. The model is saved."""
    postings = read_open_positions(spark, tables_dir)
    model = fit_languages(postings)
    model.write().save(f"{fresh_work_dir(spark, 'posting_language_identification')}/model")
    return identify_languages(postings, model)


# --------------------------------------------------------------------------
# Stop-list growth
# --------------------------------------------------------------------------

# A word joins the list when it occurs in at least this share of the titles of
# non-English postings that still pass the gate (and at least GROWTH_MIN_COUNT
# times), and at most GROWTH_MAX_ENGLISH_SHARE of its occurrences fall in
# English postings. The share keeps the list bounded however large the table.
GROWTH_MIN_SHARE = 0.001
GROWTH_MIN_COUNT = 5
GROWTH_MAX_ENGLISH_SHARE = 0.2
# Words of titles in any language: gender notes and technical prefixes.
INTERNATIONAL_WORDS = ("all", "gender", "genders", "geo")
# A word that at least this share of English descriptions use is an English one, however rare in English titles.
ENGLISH_WORD_SHARE = 0.002


def english_words(postings: DataFrame, share: float = ENGLISH_WORD_SHARE) -> DataFrame:
    """``word``: the words, in lower case, that are common in English descriptions."""
    texts = postings.where(X.is_english("description"))
    words = F.explode(F.array_distinct(F.split(F.lower("description"), "[^\\p{L}]+", -1))).alias("word")
    return texts.select(words).groupBy("word").count().where(F.col("count") >= share * texts.count()).select("word")


def stop_list_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounds of stop-list growth: ``(round, word, pattern, non_english,
    english)`` for each word added. Each round recounts title words over the
    postings the grown gate still passes, so one round's additions change the
    next round's counts; growth stops when a round adds nothing. Words that
    the crawl searches for, common English ones and ``INTERNATIONAL_WORDS`` are never added."""
    stored = read_open_positions(spark, tables_dir)
    english = english_words(stored).checkpoint()
    postings = stored.where(
        F.col("title").isNotNull() & F.col("description").isNotNull()).select(
        "title", X.is_english("description").alias("en")).checkpoint()
    kept = set(INTERNATIONAL_WORDS) | {word for r in read_table(spark, tables_dir, "search_keywords").collect()
                for word in unquote(r["keyword"]).lower().split()}
    loaded = P.load_stop_lists(read_stop_patterns(spark, tables_dir))
    lists = [[p for _, p in loaded[name]] for name in P.GATE_LISTS]
    added: list[str] = []
    out = []
    rnd = 0
    while True:
        rnd += 1
        passing = postings.where(P.gate_passes("title", lists + [added]))
        n_rows = passing.where(~F.col("en")).count()
        need = max(GROWTH_MIN_COUNT, int(GROWTH_MIN_SHARE * n_rows + 0.999999))
        words = passing.select("en", F.explode(X.title_words("title")).alias("word"))
        counts = (words.where(F.col("word").rlike("^\\p{L}+$") & ~F.lower("word").isin(*kept))
                  .groupBy("word").agg(F.count(F.when(~F.col("en"), True)).alias("non_english"),
                                       F.count(F.when(F.col("en"), True)).alias("english")))
        new = (counts.join(english, F.lower(counts["word"]) == english["word"], "left_anti").where((F.col("non_english") >= need)
                            & (F.col("english") <= GROWTH_MAX_ENGLISH_SHARE * (F.col("english") + F.col("non_english"))))
               .orderBy(F.desc("non_english"), "word").collect())
        if not new:
            break
        for r in new:
            pattern = "\\b" + re.escape(r["word"]) + "\\b"
            added.append(pattern)
            out.append((rnd, r["word"], pattern, r["non_english"], r["english"]))
    schema = T.StructType([T.StructField("round", T.IntegerType()), T.StructField("word", T.StringType()),
                           T.StructField("pattern", T.StringType()), T.StructField("non_english", T.LongType()),
                           T.StructField("english", T.LongType())])
    return spark.createDataFrame(out, schema)
