"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames over a table of documents
``(doc_id, text, lang, source, ...)``; :mod:`jobtrawl.llm.jobs` applies each
one to the tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the task, so workers need no copy of
# this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
