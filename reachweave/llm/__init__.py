"""Operators that turn raw text into training data for language models.

Operators take and return DataFrames. Multi-pass operators take a `Workspace` as their first argument;
their results read from it, so write them before it is closed. Nothing else in the library imports
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need only third-party packages.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
