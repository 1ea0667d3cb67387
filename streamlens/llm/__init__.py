"""Operators that prepare training data for language models. Nothing else in the library depends on them.

Every operator takes DataFrames, reads only the columns listed in its docstring, and returns a DataFrame.
Other columns are ignored regardless of their names, and an empty input produces an empty result.
"""
