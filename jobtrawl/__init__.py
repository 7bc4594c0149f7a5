"""jobtrawl: ingest and analyse job-board crawls with Spark.

Stored HTML captures become typed cards and detail rows, accepted cards are
appended to the postings table, and the table answers text questions:
stop-list screening, language markers, word frequencies, relocation snippets,
duplicate and repost detection, review-flag merges and more.

Every operator is a ``DataFrame -> DataFrame`` function so that plans chain
with ``df.transform`` and Catalyst sees one declarative plan end to end.
"""

__all__ = ["schemas"]
