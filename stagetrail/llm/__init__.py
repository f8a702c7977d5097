"""Operators that turn web pages and raw documents into training data for language models.

Unless documented otherwise, each row is a separate document, even if its ID is null or duplicated;
null text is treated as empty; text is never truncated; empty input produces empty output; and
unused columns never affect an operator, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
