"""Named jobs: each reads the raw tables under one folder and composes operators.

Every function takes ``(spark, base_dir)`` and returns a lazy DataFrame.
"""
