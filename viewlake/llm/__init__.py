"""Operators for preparing language-model training text: cleaning, scoring, deduplication, tokens and archives.

Every operator takes DataFrames (or columns) and returns DataFrames (or columns);
``viewlake.llm.queries`` applies each of them to the tables of one folder.
"""
