"""Preparation of language-model training data: text and chat operators on Spark.

Every operator takes and returns DataFrames and keeps its own module;
``jobs`` applies them to the corpus tables of a folder.
"""
