"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with a general interface and a thin query over the
``documents`` table of a data folder.
"""
