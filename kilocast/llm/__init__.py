"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Unless documented otherwise, an operator returns its input rows with additional columns. Output columns overwrite
input columns of the same name, and all others pass through. Null text is treated as empty and invalid UTF-8 as
U+FFFD. Duplicate rows get identical results, and empty input produces empty output.
"""
