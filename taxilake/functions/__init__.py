"""Column expressions used by the operators. All are built-in Spark expressions (JVM side, codegen friendly)."""

from taxilake.functions.keys import ascii_digits, int_key
from taxilake.functions.months import month_file_name, month_from_file_name, month_key, month_start, month_token, pickup_month
from taxilake.functions.paths import base_name, below_root, month_directory
from taxilake.functions.sizes import GIB, MIB, to_gib, to_mib
from taxilake.functions.values import is_missing, is_present, round_seconds

__all__ = [
    "ascii_digits",
    "int_key",
    "month_file_name",
    "month_from_file_name",
    "month_start",
    "month_token",
    "month_key",
    "pickup_month",
    "base_name",
    "below_root",
    "month_directory",
    "GIB",
    "MIB",
    "to_gib",
    "to_mib",
    "is_missing",
    "is_present",
    "round_seconds",
]
