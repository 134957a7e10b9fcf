"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes DataFrames and returns DataFrames; :mod:`fennel.llm.queries` applies
them to the tables of one folder.
"""
