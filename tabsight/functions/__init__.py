"""Column expressions used by the operators; all run inside Spark's code generation."""

from tabsight.functions.cleaning import nan_to_null, clean_doubles, title_label, all_present, is_float_type
from tabsight.functions.labels import threshold_label, encode_label

__all__ = [
    "nan_to_null", "clean_doubles", "title_label", "all_present", "is_float_type",
    "threshold_label", "encode_label",
    
    
]
