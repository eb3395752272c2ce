"""Rebalancing docked bikes with taxi trips that are already under way, on Apache Spark."""

import sys

from pyspark import cloudpickle

from dockhop.settings import Area, LoadRule, Schedule, Settings, Terms

__all__ = ["Area", "LoadRule", "Schedule", "Settings", "Terms"]

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
