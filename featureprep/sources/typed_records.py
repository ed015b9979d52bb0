"""Typed columns from serialized Examples, under a schema that the reader asks for.

A column with the name of a feature holds its values:

* ``array<T>``: any number of values, null if the feature is absent;
* ``T``: exactly one value;
* ``array<T>`` made by :func:`fixed_length`: exactly that many values.

A feature of the last two forms must be present unless it has a default, which
:func:`fixed_length` sets.  ``T`` is a string or binary type for byte strings, an
integer type for integers, or a float type for floats.  Features without a column
are dropped.

Three more columns may be asked for: ``_path`` and ``_record_index`` tell where a
record came from, and ``_errors`` (``map<string,string>``) tells for each feature in
error what is wrong with it.  A record with an error has null features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import types as T

from featureprep.functions import example_proto

PATH, INDEX, ERRORS = "_path", "_record_index", "_errors"
ERRORS_TYPE = T.MapType(T.StringType(), T.StringType())


def fixed_length(name: str, value_type: T.DataType, length: int | None = None,
                 default: Sequence | None = None) -> T.StructField:
    """A column for a feature with a fixed number of values.

    Without ``length`` it has one value and is a scalar.  ``default`` lists the
    values of a record that lacks the feature; a feature that is present without
    values does not lack it.
    """
    if default is not None and len(default) != (length or 1):
        raise ValueError(f"the default of {name} needs {length or 1} values")
    return T.StructField(name, T.ArrayType(value_type) if length else value_type, True, {
        key: value for key, value in (("length", length), ("default", default))
        if value is not None})


class _Column:
    """How one feature becomes a column."""

    def __init__(self, field: T.StructField):
        kind = field.dataType
        self.name, self.listed = field.name, isinstance(kind, T.ArrayType)
        element = kind.elementType if self.listed else kind
        if isinstance(element, (T.StringType, T.BinaryType)):
            self.kind = example_proto.BYTES
        elif isinstance(element, (T.FloatType, T.DoubleType)):
            self.kind = example_proto.FLOAT
        elif isinstance(element, T.IntegralType):
            self.kind = example_proto.INT
        else:
            raise TypeError(f"no feature can fill column {field.name} of type {kind.simpleString()}")
        self.length = (field.metadata or {}).get("length") if self.listed else 1
        self.default = (field.metadata or {}).get("default")
        self._text = isinstance(element, T.StringType)

    def read(self, found: tuple | None) -> tuple[list | None, str | None]:
        """The values of a parsed feature, and what is wrong with it."""
        if found is None:
            if self.length is None or self.default is not None:
                return self.default, None
            return None, "absent"
        kind, values = found
        if kind not in (None, self.kind):
            return None, f"holds {kind}, not {self.kind}"
        if self.length is not None and len(values) != self.length:
            return None, f"has {len(values)} values, not {self.length}"
        if self._text:
            values = [v.decode("utf-8", "replace") for v in values]
        return values, None


class RecordParser:
    """Turns payloads into Arrow batches of the requested columns.

    ``on_error`` says what happens to records with an error if there is no
    ``_errors`` column: ``fail`` ends the job, ``drop`` leaves them out.
    """

    def __init__(self, schema: T.StructType, on_error: str = "fail"):
        if on_error not in ("fail", "drop"):
            raise ValueError(f"on_error is {on_error!r}, not 'fail' or 'drop'")
        self._schema, self._drop = schema, on_error == "drop"
        self._columns = [_Column(f) for f in schema if f.name not in (PATH, INDEX, ERRORS)]
        self._listing = ERRORS in schema.names

    def _parse(self, payload: bytes) -> tuple[dict, dict]:
        from google.protobuf.message import DecodeError

        try:
            features = example_proto.decode(payload)
        except DecodeError:
            return {}, {c.name: "the record is not an Example" for c in self._columns}
        values, errors = {}, {}
        for column in self._columns:
            found, error = column.read(features.get(column.name))
            if error:
                errors[column.name] = error
            elif found is not None:
                values[column.name] = found if column.listed else found[0]
        return ({} if errors else values), errors

    def batch(self, path: str, first: int, payloads: list[bytes]):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_schema

        rows = []
        for index, payload in enumerate(payloads, first):
            row, errors = self._parse(payload)
            if errors and not self._listing:
                if self._drop:
                    continue
                name, error = min(errors.items())
                raise ValueError(f"{path}: feature {name} of record {index} {error}")
            rows.append(row | {PATH: path, INDEX: index, ERRORS: list(errors.items())})
        schema = to_arrow_schema(self._schema)
        return pa.RecordBatch.from_arrays(
            [pa.array([row.get(f.name) for row in rows], f.type) for f in schema], schema=schema)
