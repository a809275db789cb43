"""Arrow-batched Python functions declared at import time and bound to Spark on first use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_udf(return_type: str) -> Callable:
    """Like ``pandas_udf(return_type)``, but the UDF is created when first applied.

    Module-level UDFs would otherwise need a running session at import.
    """

    def wrap(fn: Callable) -> Callable[..., Column]:
        holder: dict = {}

        def apply(*cols) -> Column:
            if "udf" not in holder:
                holder["udf"] = F.pandas_udf(fn, return_type)
            return holder["udf"](*cols)

        apply.__name__ = fn.__name__
        apply.__doc__ = fn.__doc__
        apply.func = fn
        return apply

    return wrap
