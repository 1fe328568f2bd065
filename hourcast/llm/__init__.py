"""Operators that prepare text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function and the job that applies it to
the tables of a data folder. Operators accept any extra columns and return them unchanged; an input
column named like one of an operator's result columns is replaced by that result.
"""
