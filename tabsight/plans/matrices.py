"""Jobs over sparse integer square matrices stored as (matrix_id, row_idx, col_idx, value).

Missing cells are 0, exact repeated rows count once and the remaining entries of one
cell add up. Products are true matrix products computed by joins on the inner index,
exact in 64-bit integers (overflow raises).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabsight.operators import linalg
from tabsight.sources.tables import read_table


def matrix_power(spark, tables_dir, out_dir=None, exponent: int = 3) -> DataFrame:
    """A^3 of every stored matrix as nonzero coordinate entries."""
    cells = read_table(spark, tables_dir, "matrix_cells")
    return linalg.matrix_power(cells, exponent)


def matrix_power_sweep(spark, tables_dir, out_dir=None, max_exponent: int = 6) -> DataFrame:
    """A^1..A^6 of every stored matrix, each from the one before, as nonzero entries."""
    cells = read_table(spark, tables_dir, "matrix_cells")
    out = linalg.matrix_power_sweep(cells, max_exponent)
    return out.select("matrix_id", F.col("exponent").cast("int"), "row_idx", "col_idx", "value")
