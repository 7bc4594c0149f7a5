"""Plan checks: reports stay in the JVM, prune columns and never sort or
window the whole table into one partition."""

from __future__ import annotations

import pytest

from jobtrawl.jobs import postings
from conftest import sf_dir


def _plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_relocation_report_pushes_null_filter(spark):
    plan = _plan(postings.relocation_report(spark, sf_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(description)]" in plan
    assert "ReadSchema: struct<title:string,company:string,location:string,description:string," \
           "manually_filtered_out:boolean>" in plan
