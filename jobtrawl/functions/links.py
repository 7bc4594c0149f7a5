"""Column expressions for card identifiers, links and criteria lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from jobtrawl.functions.text import col_of

# Regional host prefix the canonical link drops; other regional hosts stay.
DEFAULT_HOST_MAP = {"nl.jobboard.example": "jobboard.example"}


def urn_to_id(urn: str | Column) -> Column:
    """The last ':'-separated segment as a BIGINT when it is all digits;
    NULL otherwise (or when it does not fit)."""
    seg = F.substring_index(col_of(urn), ":", -1)
    return F.when(seg.rlike("^[0-9]+\\z"), seg.try_cast("bigint"))


def strip_url_query(url: str | Column) -> Column:
    """Cut at the first '?'; a '#fragment' survives only without a '?' before it."""
    return F.substring_index(col_of(url), "?", 1)


def canonical_job_link(href: str | Column, host_map: dict[str, str] | None = None) -> Column:
    """Query cut, then each listed host replaced literally."""
    out = strip_url_query(href)
    for old, new in (DEFAULT_HOST_MAP if host_map is None else host_map).items():
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def split_list_field(value: str | Column) -> Column:
    """The loader's lossy list rule: delete every lower-case 'and', turn
    ', ,' into ',', split at ', ' with no trimming (empty items kept)."""
    v = F.replace(F.replace(col_of(value), F.lit("and"), F.lit("")), F.lit(", ,"), F.lit(","))
    return F.split(v, ", ", -1)
