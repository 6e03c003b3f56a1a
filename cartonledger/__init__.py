"""Inventory allocation and sales reconciliation on Spark.

For every team, SKU and warehouse location::

    cartons left = Saturday batch + Wednesday batch + additional grants - cartons sold
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
