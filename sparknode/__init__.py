"""sparknode: graph feature engineering and node classification on Spark.

Every public function maps DataFrames to DataFrames.  Jobs that run a whole
workflow from stored tables live in :mod:`sparknode.plans`; the building
blocks live in :mod:`sparknode.operators`, :mod:`sparknode.sources`,
:mod:`sparknode.functions` and :mod:`sparknode.streaming`.
"""

__version__ = "0.1.0"
