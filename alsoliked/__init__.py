"""Item-based collaborative filtering on Spark DataFrames.

``functions`` holds column expressions, ``operators`` and ``learning`` hold DataFrame
transformations, ``sources`` handles I/O, ``plans`` and ``streaming`` assemble end-to-end jobs, and
``queries`` runs those jobs on a directory of Parquet tables.
"""

__version__ = "0.1.0"
