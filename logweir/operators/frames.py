"""Encode and decode records framed with a schema ID, with support for schema evolution.

Wire format: a zero magic byte, the writer schema ID (4 bytes, big-endian), and a UTF-8 JSON object.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    inline,
    length,
    lit,
    struct,
    substr,
    substring,
    to_json,
    try_validate_utf8,
    when,
)

from logweir.functions.json_fields import (
    has_value,
    is_object,
    parse_json,
    get_typed_field,
)
from logweir.operators.basics import with_pushdown_barrier
from logweir.sources.schemas import (
    Field,
    RecordSchema,
    diff_schemas,
    find_incompatibilities,
    require_readable,
)

_HEADER_BYTES = 5


def encode(df: DataFrame, schema: RecordSchema) -> DataFrame:
    """Add ``frame_bytes`` to rows that match the schema and an error ``reason`` to the rest.

    Fields with no matching input column use their default value.
    """
    values, errors = [], []
    for name, field in schema.fields.items():
        use_default = name not in df.columns and field.has_default
        raw_value = lit(field.default) if use_default else col(name)
        value = raw_value.try_cast(field.data_type)
        values.append(value.alias(name))
        errors.append(_field_error(field, raw_value.isNotNull(), value))
    header = lit(b"\x00" + schema.schema_id.to_bytes(4, "big"))
    body = to_json(struct(*values), {"ignoreNullFields": "false"}).cast("binary")
    frame = when(col("reason").isNull(), concat(header, body))
    return df.withColumn("reason", coalesce(*errors)).withColumn("frame_bytes", frame)


def frame_header() -> Column:
    """Return the five-byte header of ``frame_bytes``."""
    return substring("frame_bytes", 1, _HEADER_BYTES)


def frame_body() -> Column:
    """Return the payload after the header as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(
        substr("frame_bytes", lit(_HEADER_BYTES + 1)).cast("string")
    )


def writer_id() -> Column:
    """Return the schema ID from the header, or null if ``frame_bytes`` is not a frame."""
    header = F.hex(frame_header())
    is_frame = header.startswith("00") & (length(header) == 2 * _HEADER_BYTES)
    return when(is_frame, conv(header, 16, 10).cast("bigint"))


def decode(
    frames: DataFrame, reader: RecordSchema, writers: Sequence[RecordSchema]
) -> DataFrame:
    """Add ``schema_id`` and the reader schema's fields, plus a ``reason`` for invalid frames.

    Each frame is validated against its writer schema. Supports streaming DataFrames.
    """
    require_readable(reader, writers)
    document = col("_document")
    schema_id = col("schema_id")

    def get_value(field: Field) -> Column:
        return col(_value_column_name(field))

    def get_first_error(writer: RecordSchema) -> Column:
        fields = writer.fields.values()
        return coalesce(
            *(
                _field_error(f, has_value(document, f.name), get_value(f))
                for f in fields
            )
        )

    def resolve(field: Field, writer: RecordSchema) -> Column:
        writer_field = writer.fields.get(field.name)
        value = get_value(writer_field) if writer_field else lit(field.default)
        return when(schema_id == writer.schema_id, value.try_cast(field.data_type))

    reason = (
        when(schema_id.isNull(), "not_framed")
        .when(
            ~schema_id.isin(*(writer.schema_id for writer in writers)), "unknown_schema"
        )
        .when(~is_object(document), "malformed")
    )
    for writer in writers:
        reason = reason.when(schema_id == writer.schema_id, get_first_error(writer))
    # Schema versions share most fields, so extract each field only once.
    values = {
        _value_column_name(field): get_typed_field(document, name, field.data_type)
        for writer in writers
        for name, field in writer.fields.items()
    }
    resolved = {
        name: when(
            col("reason").isNull(), coalesce(*(resolve(field, w) for w in writers))
        )
        for name, field in reader.fields.items()
    }
    decoded = (
        frames.withColumn("schema_id", writer_id())
        .withColumn("_document", parse_json(frames.sparkSession, frame_body()))
        .withColumns(values)
        .withColumn("reason", reason)
        .withColumns({**resolved, "schema_id": schema_id.try_cast("int")})
        .drop("_document", *values)
    )
    return with_pushdown_barrier(decoded, "schema_id", "reason", *reader.fields)


def assess_schema_change_impact(
    frames: DataFrame, readers: Sequence[RecordSchema], writers: Sequence[RecordSchema]
) -> DataFrame:
    """Report the frame count and compatibility for each reader and each writer schema ID in use."""

    def check_compatibility(reader: RecordSchema, writer: RecordSchema) -> Column:
        diff = diff_schemas(reader, writer)
        diff_cols = (lit(",".join(names)).alias(kind) for kind, names in diff.items())
        readable = lit(not find_incompatibilities(reader, writer)).alias("readable")
        return when(col("writer_id") == writer.schema_id, struct(readable, *diff_cols))

    reader_results = (
        struct(
            lit(reader.schema_id).alias("reader_id"),
            coalesce(
                *(check_compatibility(reader, writer) for writer in writers)
            ).alias("verdict"),
        )
        for reader in readers
    )
    return (
        frames.groupBy(writer_id().alias("writer_id"))
        .agg(count("*").alias("frames"))
        .filter(col("writer_id").isNotNull())
        .select("*", inline(array(*reader_results)))
        .select("reader_id", "writer_id", "frames", "verdict.*")
        .fillna(False, ["readable"])
    )


def _value_column_name(field: Field) -> str:
    return f"_{field.name}_as_{field.data_type}"


def _field_error(field: Field, is_present: Column, value: Column) -> Column:
    """Return a field's error code, or null if valid. ``value`` must have the declared type."""
    error = when(value.isNotNull(), None).when(is_present, f"mistyped_{field.name}")
    return error if field.nullable else error.otherwise(f"missing_{field.name}")
