"""Preparation of text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames. ``jobs`` holds the
thin queries that apply them to whole tables. Nothing else in the library
imports this subpackage.
"""
