"""Measure whether free copies bias a store's review scores, using Apache Spark."""

import sys

from pyspark import cloudpickle

from thumbscale.spec import Bands, StudySpec

# Pickle by value the few functions that run on Python workers, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Bands", "StudySpec"]
