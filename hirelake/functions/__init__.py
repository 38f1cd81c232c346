"""Column expressions shared by the loaders and the analytics."""

from hirelake.functions.text import norm_name, strip_spaces
from hirelake.functions.hashing import md5_bucket

__all__ = [
    "norm_name", "strip_spaces",
    
    "md5_bucket",
]
