"""eventide: event-stream analytics on Spark DataFrames.

Every operator is a plain function from DataFrame(s) to DataFrame, usable
with ``df.transform`` and, where the semantics allow it, on streaming
DataFrames too.  Order-sensitive operators take an explicit arrival-order
column (``seq``) and time-based operators take an explicit time column, so
results are reproducible in batch and comparable with the streaming forms.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Serialise this package's functions by value when Spark pickles a UDF,
    so Python workers need no installed copy of the package."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
