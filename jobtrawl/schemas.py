"""Declared schemas of every table the engine reads or writes.

Tables are always read with these schemas; nothing is inferred.
"""

from pyspark.sql import types as T

ARRAY_OF_STRINGS = T.ArrayType(T.StringType(), True)

SEARCH_KEYWORDS = T.StructType([
    T.StructField("keyword_pos", T.IntegerType()),
    T.StructField("keyword", T.StringType()),
])

SEARCH_LOCATIONS = T.StructType([
    T.StructField("location_pos", T.IntegerType()),
    T.StructField("location", T.StringType()),
])

STOP_PATTERNS = T.StructType([
    T.StructField("pattern_id", T.LongType()),
    T.StructField("list_name", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
])

CAPTURES = T.StructType([
    T.StructField("capture_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("search_idx", T.IntegerType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("html", T.StringType()),
])

OPEN_POSITIONS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("company_link", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("seniority", T.StringType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("job_function", ARRAY_OF_STRINGS),
    T.StructField("industries", ARRAY_OF_STRINGS),
    T.StructField("manually_filtered_out", T.BooleanType()),
    T.StructField("ingest_seq", T.LongType()),
])

POSTING_COLUMNS = [f.name for f in OPEN_POSITIONS.fields]

FLAG_UPDATES = T.StructType([
    T.StructField("update_id", T.LongType()),
    T.StructField("posting_id", T.LongType()),
    T.StructField("flagged", T.BooleanType()),
    T.StructField("decided_at", T.TimestampType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("note", T.StringType()),
])

# One parsed card of a search page.
CARD = T.StructType([
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("urn", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("company_href", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("primary_href", T.StringType()),
    T.StructField("fallback_href", T.StringType()),
])

CRITERION = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
])

# What the HTML step extracts from one capture; search and detail fields
# share one struct so that a single Python pass serves both kinds.
PARSED_PAGE = T.StructType([
    T.StructField("n_items", T.IntegerType()),
    T.StructField("cards", T.ArrayType(CARD, True)),
    T.StructField("page_key", T.StringType()),
    T.StructField("has_content", T.BooleanType()),
    T.StructField("description", T.StringType()),
    T.StructField("criteria", T.ArrayType(CRITERION, True)),
])

CARDS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("search_idx", T.IntegerType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("fid", T.IntegerType()),
    T.StructField("urn", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("title", T.StringType()),
    T.StructField("company", T.StringType()),
    T.StructField("company_link", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("link", T.StringType()),
])

DETAILS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("link", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("seniority", T.StringType()),
    T.StructField("employment_type", T.StringType()),
    T.StructField("job_function", ARRAY_OF_STRINGS),
    T.StructField("industries", ARRAY_OF_STRINGS),
])

AUDIT = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("search_idx", T.IntegerType()),
    T.StructField("start", T.IntegerType()),
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("fid", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("decision", T.StringType()),
])

TABLE_SCHEMAS = {
    "search_keywords": SEARCH_KEYWORDS,
    "search_locations": SEARCH_LOCATIONS,
    "stop_patterns": STOP_PATTERNS,
    "captures": CAPTURES,
    "recrawls": CAPTURES,
    "open_positions": OPEN_POSITIONS,
    "flag_updates": FLAG_UPDATES,
}
