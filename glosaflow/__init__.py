"""Disputed invoice items at scale, on Spark.

Clean objection rows from export sheets, classify every invoice by whether
all of its items carry a collection account and a filing date, reconcile the
category counts, and build the summary-and-detail filing report — all as
lazy DataFrame transformations.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions run on executors (workbook decoding, pandas UDFs, stream state) are
# shipped with their code, so executors need not have this package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
