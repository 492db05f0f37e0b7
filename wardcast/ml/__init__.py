"""Multiclass classifiers as ``pyspark.ml`` estimators and models, plus cross-validated grid search.

Input rows need a ``features`` column (``array<double>`` or MLlib vector) and a zero-based integer ``label``.
"""
