"""Validation of landed response bodies.

A body is valid when its HTTP status is 200 and its text is exactly one well-formed JSON value of the
shape its portal family promises. The check runs in Python because Spark's JSON readers accept text
after the first value and map a lone object onto an array schema; Python's strict parser rejects
both. Only the short reason travels back to the JVM, where parsing happens.

Bodies may have a megabyte each, and an Arrow batch holds up to 10,000 rows, so the check is a plain
UDF, which gets a hundred rows at a time: a worker's memory doesn't grow with the table.
"""

from __future__ import annotations

import json
import sys

from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Reasons, in the order they are tested.
HTTP_STATUS = "http_status"
EMPTY = "empty"
MALFORMED = "malformed"
SHAPE = "shape"

FEED = "feed"
PROJECT = "project"

# Ship this module's functions to Python workers by value, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _reject_constant(name):
    raise ValueError(f"non-standard JSON constant {name}")


def _shape_ok(value, kind: str) -> bool:
    if kind == FEED:
        return isinstance(value, list) and all(isinstance(item, dict) for item in value)
    return isinstance(value, dict) and isinstance(value.get("data"), list)


def json_problem(text, kind: str):
    """Reason a non-null-status 200 body fails, or None. Plain Python, used inside the UDF."""
    if text is None or text.strip() == "":
        return EMPTY
    try:
        value = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return MALFORMED
    return None if _shape_ok(value, kind) else SHAPE


@F.udf(returnType=StringType(), useArrow=False)
def _feed_problem(text: str | None) -> str | None:
    return json_problem(text, FEED)


@F.udf(returnType=StringType(), useArrow=False)
def _project_problem(text: str | None) -> str | None:
    return json_problem(text, PROJECT)


def body_problem(http_status: Column, body: Column, kind: str) -> Column:
    """First failing check of a landed body, or null when the body is valid.

    The status test runs in the JVM first, so bodies of failed requests never reach Python.
    """
    udf = _feed_problem if kind == FEED else _project_problem
    return F.when(http_status.isNull() | (http_status != 200), F.lit(HTTP_STATUS)).otherwise(udf(body))
