"""Operators that prepare a text corpus for language-model training.

Each module holds one operator as a DataFrame -> DataFrame function with its
general interface; :mod:`panelytics.llm.jobs` applies them to the tables of a
folder.  Nothing outside this package imports it.
"""
