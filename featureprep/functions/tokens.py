"""Column rules shared by every vocabulary job.

Each rule lives in one named function so that it is cheap to correct.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def valid_token(token: Column) -> Column:
    """A token may enter a vocabulary unless it is empty or holds a line break.

    Tokens with ``\\n`` or ``\\r`` cannot be stored one per line in a
    vocabulary file, and empty tokens carry no information; both are always
    out of vocabulary.
    """
    return (token != F.lit("")) & ~token.contains("\n") & ~token.contains("\r")


def as_token_array(column: Column, data_type: T.DataType) -> Column:
    """Bring a list feature to ``array<string>``.

    Integer values become their decimal strings (``-`` for negatives), so an
    integer vocabulary ranks values by their decimal spelling.  Floats are
    rejected: a vocabulary over real numbers has no stable token identity.
    """
    element = data_type.elementType if isinstance(data_type, T.ArrayType) else data_type
    if isinstance(element, (T.FloatType, T.DoubleType, T.DecimalType)):
        raise TypeError("vocabularies accept string or integer features, not floats")
    if isinstance(data_type, T.ArrayType):
        if isinstance(element, T.StringType):
            return column
        if isinstance(element, T.BinaryType):
            return F.transform(column, lambda v: v.cast("string"))
        return column.cast("array<string>")
    # A scalar feature is a one-value list; null stays null.
    return F.when(column.isNull(), F.lit(None).cast("array<string>")).otherwise(
        F.array(column.cast("string")))


def rank_order(frequency: str = "frequency", token: str = "token") -> list[Column]:
    """Vocabulary order: falling frequency, then token bytes descending.

    Spark compares strings by their UTF-8 bytes, so ``desc(token)`` is the
    bytewise order the rule asks for.
    """
    return [F.col(frequency).desc(), F.col(token).desc()]


def epoch_micros(ts: Column, dtype: T.DataType | None = None) -> Column:
    """Microseconds since 1970-01-01 UTC of a timestamp column.

    A timestamp without a zone (``dtype`` ``TimestampNTZType``, the default)
    is read as UTC wall time with ``timestamp_diff``, which does not depend on
    the session time zone; a zoned timestamp is an instant already.
    """
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(ts)
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                           ts.cast("timestamp_ntz") if dtype is None else ts)
