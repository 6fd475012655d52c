"""Readers and writers for Parquet tables, CSV exports and restartable tables."""

import sys

from pyspark import cloudpickle

# Pickle by value so tasks that inspect files can run on executors without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
