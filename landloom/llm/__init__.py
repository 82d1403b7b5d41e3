"""Operators that prepare text corpora for training language models.

Nothing else in landloom depends on this subpackage. Its operators read only the columns listed in their
docstrings, so other columns may have any name. Intermediate tables are stored in ``spark.checkpoint.dir``.
"""
