"""Column-level functions: keys, numbers, text, hashing, paths, JSON and formulas."""

from etlcraft.functions.keys import normalize_key, trim_upper_key
from etlcraft.functions.numeric import (
    finite_or_null,
    lenient_double,
    lenient_whole,
    mean_half_even,
    round_half_even,
    safe_divide,
)
from etlcraft.functions.text import join_string_array, contains_ignore_case
from etlcraft.functions.hashing import surrogate_key
from etlcraft.functions.paths import archive_path, is_raw_json_object, object_base_name, run_stamp, staged_prefix

__all__ = [
    "normalize_key",
    "trim_upper_key",
    "finite_or_null",
    "lenient_double",
    "lenient_whole",
    "mean_half_even",
    "round_half_even",
    "safe_divide",
    "join_string_array",
    "contains_ignore_case",
    "surrogate_key",
    "is_raw_json_object",
    "object_base_name",
    "staged_prefix",
    "archive_path",
    "run_stamp",
]
