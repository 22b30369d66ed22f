"""Preparing document corpora for language-model training.

Each module holds one operation on a table of documents and the job that runs
it over a folder of tables. Nothing else in the library imports this package.
"""
