"""Operators that prepare a text corpus for training language models.

Each module defines one operator, which accepts any DataFrame with the required columns, followed by
a job that applies it to a data directory. The rest of the library does not depend on these operators.
"""
