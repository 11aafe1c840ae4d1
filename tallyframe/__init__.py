"""Reconcile a ledger of booked quantities against supplier invoices with Apache Spark."""

import sys

from pyspark import cloudpickle

from tallyframe.errors import InputError, MissingColumnsError, UnknownLayoutError
from tallyframe.operators.comparison import Comparison, reconcile

__all__ = [
    "Comparison",
    "InputError",
    "MissingColumnsError",
    "UnknownLayoutError",
    "reconcile",
]

# Pickle the few helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
