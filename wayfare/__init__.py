"""wayfare: loading, cashback, provider consolidation and reporting for a travel agency, on Spark.

Raw feeds of messages (tier plans, providers, travellers, trips, bookings and
activity, hotel and transport details) are validated against declarative rules
(``schema``), applied in batches to a loaded state (``plans.load``), and turned
into reports (``plans.reports``, ``plans.quality``). ``jobs`` holds one entry
point per job taking a Spark session and a data folder; ``streaming`` runs the
same rules on file streams.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with their tasks, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
