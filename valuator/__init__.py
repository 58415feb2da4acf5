"""valuator: a Spark-native toolkit for tabular price regression.

Cleans and types raw listing tables, encodes categories, splits and samples
reproducibly, scores stored boosted-tree ensembles, explains predictions with
exact TreeSHAP, trains new ensembles, gates and promotes model versions, and
scores request tables and streams.  Every step is a DataFrame transformation,
so rows stay distributed from the scan to the result.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    # Functions of this package that run inside Python workers (Arrow batch
    # scorers, TreeSHAP) are pickled with their code, so executors need no
    # installed copy of the package.
    try:
        import sys

        from pyspark import cloudpickle

        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except Exception:
        pass


_ship_by_value()
