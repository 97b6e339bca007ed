"""Operators that prepare text, pages and vectors for language-model training.

Every operator takes and returns DataFrames; ``tripmart.llm.jobs`` applies them
to a folder of tables. Nothing outside this subpackage imports it.
"""
