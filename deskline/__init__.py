"""Help-desk ticket correlation, sync, reply and triage as Spark jobs.

The package turns a source ticket system's feed and history into the state
of a target issue tracker: it types and de-duplicates the feed, links
tickets to issues by subject words and ticket-id proximity, folds history
into issue changes, prepares once-only replies with related and recent
issues, and triages stale issues.  Every operator is a function from
DataFrames to DataFrames; the ``plans`` package wires them to tables and the
``streaming`` package runs them incrementally.
"""

import sys

from pyspark import cloudpickle

from deskline.settings import Settings

# Functions that run inside tasks (the pandas folds) are shipped to the
# Python workers by value, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
