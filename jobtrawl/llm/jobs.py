"""The corpus operators applied to the tables in a folder.

Each job takes ``(spark, tables_dir)``, reads whole tables named
``{tables_dir}/{name}.parquet`` and returns one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrawl.llm import (decontamination, lexical_search, line_dedup, mixing, quality_rules, quality_votes, secret_scan,
                          sharding, signature_trees, simhash, surrogates, toxicity, whitening)
from jobtrawl.llm.text import words


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    docs = _read(spark, tables_dir, "documents").select(
        "doc_id", "source", F.size(words(F.col("text"))).cast("long").alias("size")).checkpoint()
    return mixing.mix(docs, ["doc_id"]).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counts behind the quality rules and their verdict per document."""
    judged = quality_rules.judge(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_stop_words", "n_lines", "n_bullet_lines", "n_ellipsis_lines")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and the slot in it of every document, shards near equal in bytes."""
    docs = sharding.with_keys(_read(spark, tables_dir, "documents").select("doc_id", "text")).drop("row").checkpoint()
    placed = sharding.number_slots(sharding.balance(docs).checkpoint())
    return placed.select("doc_id", "size", F.col("key.crc").alias("text_crc32"), F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item they hold."""
    return decontamination.report_leaks(_read(spark, tables_dir, "documents").select("doc_id", "text"),
                                        _read(spark, tables_dir, "benchmark"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and tokens."""
    found = secret_scan.scan(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s.rank < len(secret_scan.BASE_KINDS))
    counts = [F.size(F.filter(F.col("spans.rank"), lambda r: r == i)).cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(secret_scan.BASE_KINDS)]
    return found.select("row.doc_id", *counts, F.sha2(secret_scan.listed(base), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def delete_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier one has."""
    deleted = line_dedup.delete_repeats(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return deleted.select("row.doc_id", "text", "n_lines", "n_deleted")


def replace_personal_data(spark: SparkSession, tables_dir: str, key: str = "rotate-this-key") -> DataFrame:
    """Every document with made-up values in place of personal data."""
    replaced = surrogates.replace_entities(_read(spark, tables_dir, "documents").select("doc_id", "text"), key)
    return replaced.select("row.doc_id", "text", "n_replaced")


def _held_out(folds: int, fold: int) -> Column:
    """A fixed share of documents whose labels no model sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def _score_documents(spark: SparkSession, tables_dir: str, method, label: str, folds: int, fold: int) -> DataFrame:
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _read(spark, tables_dir, "labels").where(~_held_out(folds, fold)).select("doc_id", F.col(label).alias("label"))
    scored = method.score(docs, method.fit(docs, labels))
    return scored.select("doc_id", _held_out(folds, fold).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from three quarters of the labels."""
    return _score_documents(spark, tables_dir, toxicity, "toxic", 4, 2)


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is of good quality, learned from four fifths of the labels."""
    return _score_documents(spark, tables_dir, quality_votes, "quality", 5, 0)


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with the group of near copies that each belongs to."""
    return signature_trees.label_components(_read(spark, tables_dir, "documents").select("doc_id", "text"))


def group_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with their SimHash fingerprint and the group that fingerprints within 4 bits make."""
    found = simhash.label_components(_read(spark, tables_dir, "documents").select("doc_id", "text"), length=4, most=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its first 32 principal components, scaled to unit variance.

    Entries are rounded down to 64ths, so that sums over them are exact. ``deviation`` is the squared distance
    from the mean times the squared number of vectors; null if it exceeds a long.
    """
    table = _read(spark, tables_dir, "embeddings").select("vec_id", "embedding").where(whitening.usable(F.col("embedding")))
    vectors = table.select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * 64)).alias("steps"))
    vectors = vectors.withColumn("vector", F.col("steps").cast("array<double>"))
    fitted = whitening.fit(vectors.select("vector"))
    # Sums of whole numbers are exact in doubles, too.
    totals = F.array(*[F.lit(int(s)).cast("long") for s in fitted.total])
    apart = F.zip_with("steps", totals, lambda x, s: F.try_subtract(F.try_multiply(F.coalesce(x, F.lit(0)), F.lit(fitted.count).cast("long")), s))
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda done, x: F.try_add(done, F.try_multiply(x, x)))
    parts = whitening.whiten(vectors, fitted).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    explained = F.array(*[F.lit(float(s / fitted.trace)) for s in fitted.spread]).cast("array<double>")
    return parts.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation",
                        "whitened", F.get(explained, F.col("at")).alias("explained"),
                        F.lit(fitted.identity_error).alias("identity_error"))


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search(_read(spark, tables_dir, "documents"), _read(spark, tables_dir, "benchmark"))
