"""Prepare a text corpus for training a language model.

Each module provides DataFrame operators, and jobs with the signature ``(spark, data_dir)`` that
apply them to a directory of Parquet tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code is shipped with each task. Executors then only need the
# third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
