"""Reports over the stored postings table.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with their
declared schemas and returns a lazy DataFrame. Where a job's result can be
stated in SQL, a DuckDB statement over the same tables sits beside it
(``*_SQL``); the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrawl import schemas
from jobtrawl.functions import patterns as P
from jobtrawl.functions import text as X
from jobtrawl.operators import analytics, dedup, filters
from jobtrawl.sources.tables import read_open_positions, read_stop_patterns, scan_postings, table_path

POSTING_COLS = ", ".join(schemas.POSTING_COLUMNS)


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_open_positions(spark, tables_dir)


# --------------------------------------------------------------------------
# Row filters
# --------------------------------------------------------------------------

def keyword_title_search(spark: SparkSession, tables_dir: str, word: str = "rust") -> DataFrame:
    """Postings whose title contains ``word`` anywhere, in any case."""
    return filters.keyword_search(_postings(spark, tables_dir), "title", word)


KEYWORD_TITLE_SEARCH_SQL = f"""
SELECT {POSTING_COLS} FROM open_positions WHERE contains(lower(title), 'rust')
"""


def role_title_matches(spark: SparkSession, tables_dir: str,
                       patterns=P.ROLE_QUERY_PATTERNS) -> DataFrame:
    """Postings whose title names an unwanted role (Unicode case-insensitive
    regex search; 'International' matches 'intern')."""
    return filters.match_any(_postings(spark, tables_dir), "title", patterns)


ROLE_TITLE_MATCHES_SQL = f"""
SELECT {POSTING_COLS} FROM open_positions
WHERE regexp_matches(title, '(?i)traineeship|internship|intern|junior|trainee|docent|c\\+\\+|java|devops|developer')
"""


def location_title_filter(spark: SparkSession, tables_dir: str, location: str = "netherlands",
                          stop_words=P.LOCAL_TITLE_STOP_WORDS) -> DataFrame:
    """Postings in ``location`` whose title holds none of the local stop words."""
    return filters.location_title_filter(_postings(spark, tables_dir), location, stop_words)


LOCATION_TITLE_FILTER_SQL = f"""
SELECT {POSTING_COLS} FROM open_positions
WHERE contains(lower(location), 'netherlands')
  AND NOT contains(lower(title), 'werken') AND NOT contains(lower(title), 'werking')
  AND NOT contains(lower(title), 'werkvoorbereider') AND NOT contains(lower(title), 'beheerder')
  AND NOT contains(lower(title), 'adviseur') AND NOT contains(lower(title), 'inspecteur')
"""


def english_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose description holds both English markers."""
    return filters.marker_language_filter(_postings(spark, tables_dir), "description", X.ENGLISH_MARKERS)


_ENGLISH_SQL = "(contains(lower(description), 'have ') AND contains(lower(description), ' you '))"

ENGLISH_POSTINGS_SQL = f"""
SELECT {POSTING_COLS} FROM open_positions WHERE {_ENGLISH_SQL}
"""


def non_local_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Netherlands postings whose description misses a Dutch marker word."""
    return filters.non_local_language(_postings(spark, tables_dir))


_DUTCH_SQL = ("(contains(lower(description), ' en ') AND contains(lower(description), ' de ') "
              "AND contains(lower(description), ' van ') AND contains(lower(description), ' je '))")

NON_LOCAL_LANGUAGE_SQL = f"""
SELECT title, description FROM open_positions
WHERE contains(lower(location), 'netherlands') AND description IS NOT NULL AND NOT {_DUTCH_SQL}
"""


def title_gate_stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose title passes the language and role stop lists and holds
    an ASCII letter or digit."""
    gate = P.gate_from_table("title", read_stop_patterns(spark, tables_dir))
    return _postings(spark, tables_dir).where(gate)


def relocation_rows(df: DataFrame) -> DataFrame:
    """Unflagged rows that mention relocation, with the ``reloc`` snippet."""
    return (df.where(X.mentions_relocation("description") & filters.not_flagged())
            .withColumn("reloc", X.relocation_snippet("description")))


def relocation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unflagged postings mentioning relocation, with up to 100 characters of
    context around the first hit."""
    return relocation_rows(_postings(spark, tables_dir)).select(
        "manually_filtered_out", "title", "company", "reloc", "description", "location")


_RELOC_SQL = "nullif(regexp_extract(description, '(?s).{1,100}[rR]eloc.{1,100}'), '')"

RELOCATION_REPORT_SQL = f"""
SELECT manually_filtered_out, title, company, {_RELOC_SQL} AS reloc, description, location
FROM open_positions
WHERE contains(lower(description), 'relocat') AND NOT coalesce(manually_filtered_out, false)
"""


# --------------------------------------------------------------------------
# Word frequencies
# --------------------------------------------------------------------------

def title_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title word counts over postings whose description is not English."""
    return analytics.title_word_frequency(_postings(spark, tables_dir), english=False)


_TITLE_TOKENS_SQL = ("unnest(string_split(regexp_replace(regexp_replace(lower(title), "
                     "'[,./\\-)(&–]', ' ', 'g'), '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g'), ' '))")

TITLE_WORD_FREQUENCY_SQL = f"""
WITH t AS (SELECT {_TITLE_TOKENS_SQL} AS word FROM open_positions
           WHERE description IS NOT NULL AND NOT {_ENGLISH_SQL})
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word ORDER BY cnt DESC, word
"""


def english_title_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title word counts over postings whose description is English."""
    return analytics.title_word_frequency(_postings(spark, tables_dir), english=True)


ENGLISH_TITLE_WORD_FREQUENCY_SQL = f"""
WITH t AS (SELECT {_TITLE_TOKENS_SQL} AS word FROM open_positions WHERE {_ENGLISH_SQL})
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word ORDER BY cnt DESC, word
"""


def description_word_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description word counts over postings located in the Netherlands."""
    return analytics.description_word_frequency(_postings(spark, tables_dir), "netherlands")


_DESC_TOKENS_SQL = ("unnest(list_transform(regexp_split_to_array(description, '[ \\t\\n\\r\\f\\x0B]'), "
                    "lambda w: replace(replace(w, ',', ''), '.', '')))")

DESCRIPTION_WORD_FREQUENCY_SQL = f"""
WITH t AS (SELECT {_DESC_TOKENS_SQL} AS word FROM open_positions
           WHERE contains(lower(location), 'netherlands') AND description IS NOT NULL)
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word ORDER BY cnt DESC, word
"""


def dutch_description_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Description word counts over Netherlands postings missing a Dutch marker."""
    rows = filters.marker_language_filter(
        filters.keyword_search(_postings(spark, tables_dir), "location", "netherlands"),
        "description", X.DUTCH_MARKERS, negate=True)
    return analytics.token_counts(rows, X.description_words("description"))


DUTCH_DESCRIPTION_WORDS_SQL = f"""
WITH t AS (SELECT {_DESC_TOKENS_SQL} AS word FROM open_positions
           WHERE contains(lower(location), 'netherlands') AND description IS NOT NULL AND NOT {_DUTCH_SQL})
SELECT word, count(*)::BIGINT AS cnt FROM t GROUP BY word ORDER BY cnt DESC, word
"""


def gate_survivor_title_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title word counts over titles that pass the stop lists."""
    return analytics.token_counts(title_gate_stored(spark, tables_dir), X.title_words("title"))


def description_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per description word, the number of distinct postings using it.

    Rows that use a word are counted by a partial aggregate, one row per word and
    task in the shuffle. Only ids stored on several rows can count twice; what
    they count too much is worked out from their rows alone and taken off."""
    df = _postings(spark, tables_dir).where(F.col("id").isNotNull())
    words = F.explode(F.array_distinct(F.array_remove(X.description_words("description"), ""))).alias("word")
    repeated = df.join(dedup.duplicate_ids(df), "id", "left_semi")
    too_many = repeated.select("id", words).groupBy("id", "word").agg((1 - F.count(F.lit(1))).alias("n")).where("n < 0")
    counted = df.select(words, F.lit(1).cast("bigint").alias("n")).unionByName(too_many.select("word", "n"))
    return (counted.groupBy("word").agg(F.sum("n").alias("postings"))
            .orderBy(F.desc("postings"), F.asc("word")))


DESCRIPTION_DOCUMENT_FREQUENCY_SQL = f"""
WITH t AS (SELECT id, {_DESC_TOKENS_SQL} AS word FROM open_positions WHERE id IS NOT NULL)
SELECT word, count(DISTINCT id)::BIGINT AS postings FROM t WHERE word <> ''
GROUP BY word ORDER BY postings DESC, word
"""


# --------------------------------------------------------------------------
# Counts and profiles
# --------------------------------------------------------------------------

def title_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exact title occurs, most frequent first."""
    return analytics.title_counts(_postings(spark, tables_dir))


TITLE_COUNTS_SQL = """
SELECT title, count(*)::BIGINT AS cnt FROM open_positions GROUP BY title ORDER BY cnt DESC, title
"""


def company_posting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exact company text: rows, distinct ids, flagged rows, first and
    last posting date."""
    return _postings(spark, tables_dir).groupBy("company").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count(F.when(F.col("manually_filtered_out"), True)).alias("flagged"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


COMPANY_POSTING_COUNTS_SQL = """
SELECT company, count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS ids,
       count(*) FILTER (WHERE manually_filtered_out)::BIGINT AS flagged,
       min(date) AS first_date, max(date) AS last_date
FROM open_positions GROUP BY company
"""

_COUNTRY_SQL = "trim(CASE WHEN strpos(location, ', ') > 0 THEN split_part(location, ', ', -1) ELSE location END)"


def country_posting_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings and rows per country (text after the last ', ')."""
    return analytics.with_country(_postings(spark, tables_dir)).groupBy("country").agg(
        F.count_distinct("id").alias("ids"), F.count(F.lit(1)).alias("rows"))


COUNTRY_POSTING_COUNTS_SQL = f"""
SELECT {_COUNTRY_SQL} AS country, count(DISTINCT id)::BIGINT AS ids, count(*)::BIGINT AS rows
FROM open_positions GROUP BY 1
"""


def criteria_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value profile of seniority and employment type, NULL included."""
    return analytics.criteria_value_counts(_postings(spark, tables_dir))


CRITERIA_VALUE_COUNTS_SQL = """
SELECT 'seniority' AS field, seniority AS value, count(*)::BIGINT AS cnt FROM open_positions GROUP BY 2
UNION ALL
SELECT 'employment_type', employment_type, count(*)::BIGINT FROM open_positions GROUP BY 2
"""


def industry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per industry item, items as stored."""
    return analytics.distinct_postings_per_item(_postings(spark, tables_dir), "industries", "industry")


INDUSTRY_COUNTS_SQL = """
WITH t AS (SELECT id, unnest(industries) AS industry FROM open_positions)
SELECT industry, count(DISTINCT id)::BIGINT AS postings FROM t GROUP BY industry
"""


def job_function_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct postings per job function item, items as stored."""
    return analytics.distinct_postings_per_item(_postings(spark, tables_dir), "job_function", "job_function")


JOB_FUNCTION_COUNTS_SQL = """
WITH t AS (SELECT id, unnest(job_function) AS job_function FROM open_positions)
SELECT job_function, count(DISTINCT id)::BIGINT AS postings FROM t GROUP BY job_function
"""


def english_share_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, the share of postings whose description reads as English."""
    return analytics.share_by_country(_postings(spark, tables_dir), X.is_english("description"), "english")


ENGLISH_SHARE_BY_COUNTRY_SQL = f"""
SELECT {_COUNTRY_SQL} AS country, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE {_ENGLISH_SQL})::BIGINT AS english,
       (count(*) FILTER (WHERE {_ENGLISH_SQL}))::DOUBLE / count(*) AS share
FROM open_positions WHERE description IS NOT NULL GROUP BY 1
"""


def relocation_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, how many postings mention relocation and the share."""
    return analytics.share_by_country(_postings(spark, tables_dir), X.mentions_relocation("description"),
                                      "relocation")


RELOCATION_BY_COUNTRY_SQL = f"""
SELECT {_COUNTRY_SQL} AS country, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE contains(lower(description), 'relocat'))::BIGINT AS relocation,
       (count(*) FILTER (WHERE contains(lower(description), 'relocat')))::DOUBLE / count(*) AS share
FROM open_positions WHERE description IS NOT NULL GROUP BY 1
"""


def relocation_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies by distinct unflagged postings mentioning relocation."""
    rows = relocation_rows(_postings(spark, tables_dir))
    return (rows.groupBy("company").agg(
        F.count_distinct("id").alias("postings"),
        F.count_distinct(F.when(F.col("reloc").isNotNull(), F.col("id"))).alias("with_snippet"))
        .orderBy(F.desc("postings"), F.asc("company")))


RELOCATION_BY_COMPANY_SQL = f"""
WITH r AS (SELECT company, id, {_RELOC_SQL} AS reloc FROM open_positions
           WHERE contains(lower(description), 'relocat') AND NOT coalesce(manually_filtered_out, false))
SELECT company, count(DISTINCT id)::BIGINT AS postings,
       count(DISTINCT CASE WHEN reloc IS NOT NULL THEN id END)::BIGINT AS with_snippet
FROM r GROUP BY company ORDER BY postings DESC, company
"""


def postings_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and distinct companies per posting week (Monday)."""
    df = _postings(spark, tables_dir)
    week = F.date_sub(F.next_day("date", "Mon"), 7)
    return df.withColumn("week", week).groupBy("week").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("ids"),
        F.count_distinct("company").alias("companies"))


POSTINGS_BY_WEEK_SQL = """
SELECT CAST(date_trunc('week', date) AS DATE) AS week, count(*)::BIGINT AS rows,
       count(DISTINCT id)::BIGINT AS ids, count(DISTINCT company)::BIGINT AS companies
FROM open_positions GROUP BY 1
"""


def link_host_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct ids per host of the posting link."""
    df = _postings(spark, tables_dir).withColumn("host", X.link_host("link"))
    return df.groupBy("host").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("ids"))


LINK_HOST_COUNTS_SQL = """
SELECT CASE WHEN strpos(link, '://') > 0
            THEN lower(split_part(substr(link, strpos(link, '://') + 3), '/', 1)) END AS host,
       count(*)::BIGINT AS rows, count(DISTINCT id)::BIGINT AS ids
FROM open_positions GROUP BY 1
"""


# --------------------------------------------------------------------------
# Stop-list maintenance
# --------------------------------------------------------------------------

def stop_pattern_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stop pattern, the matched rows and distinct matched titles.

    Titles are made distinct first (with their row counts), so each pattern
    runs once per distinct title; the per-title array of matching pattern ids
    is exploded and counted, and the pattern table, a small configuration
    table, is joined back so that patterns without hits report zeros."""
    stops = read_stop_patterns(spark, tables_dir)
    rows = stops.select("pattern_id", "pattern").collect()
    titles = (_postings(spark, tables_dir).where(F.col("title").isNotNull())
              .groupBy("title").agg(F.count(F.lit(1)).alias("n")))
    hits = F.filter(F.array(*[
        F.when(F.col("title").rlike(P.UNICODE_CI + r["pattern"]), F.lit(r["pattern_id"]).cast("bigint"))
        for r in rows]), lambda x: x.isNotNull()) if rows else F.array().cast("array<bigint>")
    per_pattern = (titles.select("n", F.explode(hits).alias("pattern_id"))
                   .groupBy("pattern_id").agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("titles")))
    return (stops.join(per_pattern, "pattern_id", "left")
            .select("pattern_id", "list_name", "pattern",
                    F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles")))


def stored_titles_now_rejected(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows whose title the current stop lists reject, with the first
    rejecting rule (lists in gate order, then by position); 'no_alnum' when
    only the ASCII letter-or-digit test fails."""
    loaded = P.load_stop_lists(read_stop_patterns(spark, tables_dir))
    ordered = [(name, pid, pat) for name in P.GATE_LISTS for pid, pat in loaded[name]]
    gate = P.gate_passes("title", [[p for _, p in loaded[n]] for n in P.GATE_LISTS])
    rejected = (_postings(spark, tables_dir).select("ingest_seq", "id", "title").where(~gate)
                .dropDuplicates(["ingest_seq"]))
    hit = P.first_matching("title", ordered)
    return rejected.withColumn("hit", hit).select(
        "ingest_seq", "id", "title",
        F.coalesce(F.col("hit.list_name"), F.lit("no_alnum")).alias("list_name"),
        F.col("hit.pattern_id").alias("pattern_id"))


# --------------------------------------------------------------------------
# Duplicates and reposts
# --------------------------------------------------------------------------

def duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posting ids on two or more rows; NULL ids form one group."""
    from jobtrawl.operators import dedup
    return dedup.duplicate_ids(_postings(spark, tables_dir), "id")


DUPLICATE_IDS_SQL = """
SELECT id FROM open_positions GROUP BY id HAVING count(*) > 1
"""


def duplicate_id_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the stored rows of each repeated id differ."""
    from jobtrawl.operators import dedup
    return dedup.duplicate_id_details(_postings(spark, tables_dir))


DUPLICATE_ID_DETAILS_SQL = f"""
SELECT id, count(*)::BIGINT AS rows, (count(*) - count(DISTINCT ingest_seq))::BIGINT AS copies,
       count(DISTINCT title)::INT AS titles, count(DISTINCT description)::INT AS descriptions,
       min(ingest_seq) AS first_seq, max(ingest_seq) AS last_seq,
       count(DISTINCT (date, title, company, company_link, location, link, description, seniority,
                       employment_type, job_function, industries, manually_filtered_out)) = 1 AS same_content
FROM open_positions WHERE id IS NOT NULL GROUP BY id HAVING count(*) >= 2
"""


def repost_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job under several ids: identical company, title and description."""
    from jobtrawl.operators import dedup
    return dedup.repost_groups(_postings(spark, tables_dir))


REPOST_GROUPS_SQL = """
SELECT company, title, description, min(id) AS first_id, count(DISTINCT id)::INT AS n_ids,
       list_sort(list_distinct(list(id))) AS ids
FROM open_positions WHERE id IS NOT NULL
GROUP BY company, title, description HAVING count(DISTINCT id) >= 2
"""


# --------------------------------------------------------------------------
# Reading with the declared schema
# --------------------------------------------------------------------------

READ_COLUMNS = ["id", "date", "title", "company", "location"]


def read_open_positions_projected(spark: SparkSession, tables_dir: str, columns=None) -> DataFrame:
    """The postings table with its declared types and a column projection;
    raises on a missing column or a stored type that differs."""
    return scan_postings(spark, table_path(tables_dir, "open_positions"), list(columns or READ_COLUMNS))


READ_OPEN_POSITIONS_SQL = """
SELECT id, date, title, company, location FROM open_positions
"""


# --------------------------------------------------------------------------
# Review feedback for the stop lists
# --------------------------------------------------------------------------

def flag_rate_by_title_word(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per title word, how many reviewed postings use it and how many of them
    reviewers rejected: words with a high rejection share are stop-list
    candidates, words on the lists with a low share may be too broad.

    Each distinct id counts once (its earliest stored row); a word counts
    once per posting; only reviewed postings (flag not NULL) count."""
    from jobtrawl.operators import dedup
    first = dedup.dedup_keep_first(_postings(spark, tables_dir).select(
        "id", "title", "manually_filtered_out", "ingest_seq").where(F.col("id").isNotNull()))
    reviewed = first.where(F.col("manually_filtered_out").isNotNull() & F.col("title").isNotNull())
    words = reviewed.select("manually_filtered_out", F.explode(F.array_distinct(
        F.filter(X.title_words("title"), lambda w: w != ""))).alias("word"))
    agg = words.groupBy("word").agg(
        F.count(F.lit(1)).alias("reviewed"),
        F.count(F.when(F.col("manually_filtered_out"), True)).alias("rejected"))
    return (agg.withColumn("rejected_share", F.col("rejected").cast("double") / F.col("reviewed"))
            .orderBy(F.desc("rejected"), F.asc("word")))


FLAG_RATE_BY_TITLE_WORD_SQL = f"""
WITH first AS (SELECT DISTINCT ON (id) id, title, manually_filtered_out FROM open_positions
               WHERE id IS NOT NULL ORDER BY id, ingest_seq),
w AS (SELECT manually_filtered_out AS f,
             unnest(list_distinct(list_filter(string_split(regexp_replace(regexp_replace(lower(title),
               '[,./\\-)(&–]', ' ', 'g'), '[ \\t\\n\\r\\f\\x0B]+', ' ', 'g'), ' '), lambda x: x <> ''))) AS word
      FROM first WHERE manually_filtered_out IS NOT NULL AND title IS NOT NULL)
SELECT word, count(*)::BIGINT AS reviewed, count(*) FILTER (WHERE f)::BIGINT AS rejected,
       (count(*) FILTER (WHERE f))::DOUBLE / count(*) AS rejected_share
FROM w GROUP BY word ORDER BY rejected DESC, word
"""


def company_weekly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings per company and posting week (the Monday on or before the
    date): rows, repeats included, and distinct ids, to see which employers
    drive changes in market volume. A company holding a large share of the
    table costs one partial-aggregate row per week and map task."""
    df = _postings(spark, tables_dir).withColumn("week", F.date_sub(F.next_day("date", "Mon"), 7))
    return df.groupBy("company", "week").agg(F.count(F.lit(1)).alias("rows"),
                                             F.count_distinct("id").alias("ids"))


COMPANY_WEEKLY_VOLUME_SQL = """
SELECT company, CAST(date_trunc('week', date) AS DATE) AS week, count(*)::BIGINT AS rows,
       count(DISTINCT id)::BIGINT AS ids
FROM open_positions GROUP BY 1, 2
"""
