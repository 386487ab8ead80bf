"""Operators for preparing text corpora for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions;
``revlake.llm.jobs`` applies them to whole tables.
"""
