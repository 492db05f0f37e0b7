"""Length-of-stay prediction for hospital admissions, built on PySpark.

``functions``, ``operators``, ``sources`` and ``ml`` are building blocks for tabular classification.
``plans`` and ``streaming`` combine them into batch and streaming jobs on admissions data.
"""

__version__ = "0.1.0"
