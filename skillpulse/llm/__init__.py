"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator, its defaults and the job that applies it to a
folder of tables.  Nothing outside this package imports it.
"""
