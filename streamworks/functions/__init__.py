"""Column-expression helpers shared by the operators.

All helpers return :class:`pyspark.sql.Column` expressions built from Spark
built-ins, so they stay inside whole-stage code generation and never call
back into Python.
"""

from streamworks.functions.json import json_field, json_object, json_type
from streamworks.functions.parse import (
    decimal_text,
    money,
    trimmed_int,
    try_double,
    utc_date,
    utc_timestamp,
)

__all__ = [
    "decimal_text",
    "json_field",
    "json_object",
    "json_type",
    "money",
    "trimmed_int",
    "try_double",
    "utc_date",
    "utc_timestamp",
]
