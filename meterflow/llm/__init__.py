"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames of documents or vectors;
:mod:`meterflow.llm.jobs` applies them to a folder of tables.
"""
