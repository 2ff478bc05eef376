"""Constants and names inside expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def quote_identifier(name: str) -> str:
    """A column name that stays whole in an expression, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: list | dict, sql_type: str) -> Column:
    """A small list or dict as one constant of the given SQL type, rather than one expression per element."""
    return from_json(lit(json.dumps(value)), sql_type, {"mode": "FAILFAST"})
