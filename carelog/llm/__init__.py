"""Preparing text corpora for language-model training: tokens, pages, archives, filters and
de-duplication, each as an operator on DataFrames. ``jobs`` applies them to whole tables."""
