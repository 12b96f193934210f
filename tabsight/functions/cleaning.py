"""Missing-value and label normalisation expressions.

Spark keeps NaN apart from NULL: NaN sorts above every number and ``NaN > 200`` is
true. The jobs treat NaN as missing, so floating columns pass through
:func:`nan_to_null` on entry and every later aggregate skips them like NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_float_type(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.FloatType, T.DoubleType))


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values, NULL included, pass unchanged."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def clean_doubles(df: DataFrame, cols=None) -> DataFrame:
    """Replace NaN by NULL in the floating columns of ``df`` (or in ``cols``)."""
    targets = set(cols) if cols is not None else {
        f.name for f in df.schema.fields if is_float_type(f.dataType)}
    return df.select(*[
        nan_to_null(F.col(f.name)).cast(f.dataType).alias(f.name) if f.name in targets else F.col(f.name)
        for f in df.schema.fields
    ])


def title_label(c) -> Column:
    """Trim, then upper-case the first character and lower-case the rest ('  WED ' -> 'Wed')."""
    t = F.trim(_col(c))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def all_present(*cols) -> Column:
    """True when every column is neither NULL nor NaN."""
    checks = [(_col(c).isNotNull() & ~F.isnan(_col(c))) for c in cols]
    return reduce(lambda a, b: a & b, checks)
