"""Connected components of the company-name / company-link graph.

Nodes are distinct company texts and distinct link texts; a row with both
joins them. Names sort before links, so the smallest node of a component is its
smallest company text.

The edge list holds each (company, link) pair once, so a company with a
third of all rows contributes only as many edges as it has distinct links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrawl.operators.components import connected_components


def company_components(postings: DataFrame) -> DataFrame:
    """``(company, component, names, links)`` per distinct company text;
    ``component`` is the smallest company text (by code point) in it."""
    name, link = F.concat(F.lit("c"), "company"), F.concat(F.lit("l"), "company_link")
    edges = postings.select(name.alias("u"), link.alias("v")).where("u is not null and v is not null").distinct()
    found = connected_components(edges).select("node", F.substring("root", 2, 2 ** 31 - 1).alias("component"))
    alone = postings.where("company is not null and company_link is null").select(
        name.alias("node"), F.col("company").alias("component")).distinct().join(found.select("node"), "node", "left_anti")
    nodes = found.unionByName(alone).select(
        F.substring("node", 2, 2 ** 31 - 1).alias("company"), F.col("node").startswith("c").alias("named"), "component").checkpoint()
    sizes = nodes.groupBy("component").agg(F.count(F.when(F.col("named"), True)).cast("int").alias("names"),
                                           F.count(F.when(~F.col("named"), True)).cast("int").alias("links"))
    return nodes.where("named").join(sizes, "component").select("company", "component", "names", "links")
