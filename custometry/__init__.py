"""custometry: customer analytics on Spark.

Profiles and cleans retail invoice lines and customer exports, scores and
segments customers by recency, frequency and monetary value, selects campaign
audiences, computes historical and model-based customer lifetime value
(BG/NBD and Gamma-Gamma), clusters customers and mines market-basket rules.
Every job is a DataFrame plan; nothing of customer size is collected.
"""

__version__ = "0.1.0"


def _ship_task_code_with_tasks() -> None:
    """Functions that run inside Spark tasks (pandas UDFs, mapInPandas) are
    pickled by value, so executors need numpy and pandas but not this
    package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_task_code_with_tasks()
