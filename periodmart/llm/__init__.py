"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator; ``queries`` applies them to whole tables of
documents and pages.
"""
