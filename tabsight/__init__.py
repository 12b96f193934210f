"""tabsight: exploratory statistics and classical machine learning on Spark DataFrames.

The package is organised as

* ``functions`` - Column expressions (labels, vector maths, text cleaning);
* ``operators`` - DataFrame -> DataFrame building blocks (statistics, profiling,
  cleaning, neighbours, linear algebra, counting);
* ``sources``   - readers for the raw input tables and for spreadsheet workbooks;
* ``plans``     - named jobs that compose operators over the shop, price and
  clinical tables and write their result tables;
* ``streaming`` - Structured Streaming jobs that keep current tables up to date.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Pandas functions run in executor Python processes that may not have the package
    installed; pickling the package's own functions by value makes jobs runnable
    without distributing the package first.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    register = getattr(cloudpickle, "register_pickle_by_value", None)
    if register is not None:
        register(sys.modules[__name__])


_ship_by_value()
