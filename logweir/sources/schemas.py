"""Versioned record schemas, compatibility checks and per-topic schema history."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from logweir.sources.incremental import BatchTable

_NO_DEFAULT = object()
# Maps each supported Avro type to its Spark type.
_SPARK_TYPES = {
    "string": "string",
    "boolean": "boolean",
    "int": "int",
    "long": "bigint",
    "double": "double",
}
_AVRO_TYPES = {spark_type: avro_type for avro_type, spark_type in _SPARK_TYPES.items()}
# Allowed numeric promotions from writer type to reader type.
_TYPE_PROMOTIONS = {"int": ("bigint", "double"), "bigint": ("double",)}


class IncompatibleSchema(ValueError):
    """Raised when a reader schema is incompatible with a writer schema."""


@dataclass(frozen=True)
class Field:
    """A field of type ``string``, ``boolean``, ``int``, ``bigint`` or ``double``.

    The default applies only when the writer schema lacks the field. It never replaces a null.
    """

    name: str
    data_type: str
    nullable: bool = False
    default: object = _NO_DEFAULT

    @property
    def has_default(self) -> bool:
        return self.default is not _NO_DEFAULT

    def can_hold(self, writer_field: Field) -> bool:
        """Return whether this field's type and nullability allow reading ``writer_field``."""
        allowed_types = (
            writer_field.data_type,
            *_TYPE_PROMOTIONS.get(writer_field.data_type, ()),
        )
        return self.data_type in allowed_types and (
            self.nullable or not writer_field.nullable
        )

    @classmethod
    def from_avro(cls, definition: dict) -> Field:
        name, union = definition["name"], definition["type"]
        union = union if isinstance(union, list) else [union]
        non_null_types = [avro_type for avro_type in union if avro_type != "null"]
        if len(non_null_types) != 1 or str(non_null_types[0]) not in _SPARK_TYPES:
            raise ValueError(
                f"field {name} has the unsupported type {definition['type']}"
            )
        default = definition.get("default", _NO_DEFAULT)
        return cls(name, _SPARK_TYPES[non_null_types[0]], "null" in union, default)

    def to_avro(self) -> dict:
        dtype = _AVRO_TYPES[self.data_type]
        definition = {
            "name": self.name,
            "type": [dtype, "null"] if self.nullable else dtype,
        }
        return definition | ({"default": self.default} if self.has_default else {})


class RecordSchema:
    """A single version of a record schema, identified by its schema ID."""

    def __init__(self, schema_id: int, *fields: Field):
        self.schema_id = schema_id
        self.fields = {field.name: field for field in fields}

    def __repr__(self) -> str:
        return f"schema {self.schema_id}"

    @classmethod
    def from_avro(cls, schema_id: int, schema_json: str) -> RecordSchema:
        """Parse a flat Avro record schema from JSON."""
        return cls(schema_id, *map(Field.from_avro, json.loads(schema_json)["fields"]))

    def to_avro(self) -> str:
        fields = [field.to_avro() for field in self.fields.values()]
        return json.dumps({"type": "record", "name": "Record", "fields": fields})

    def ddl(self) -> str:
        return ", ".join(
            f"{name} {field.data_type}" for name, field in self.fields.items()
        )


USERS_V1 = RecordSchema(1, Field("id", "bigint"), Field("name", "string"))
USERS_V2 = RecordSchema(
    2, *USERS_V1.fields.values(), Field("email", "string", True, default="")
)
USER_VERSIONS = (USERS_V1, USERS_V2)


def diff_schemas(reader: RecordSchema, writer: RecordSchema) -> dict[str, list[str]]:
    """Return the fields that are ``defaulted``, ``missing`` or ``dropped`` in schema resolution."""
    reader_only = reader.fields.keys() - writer.fields.keys()
    defaulted = {name for name in reader_only if reader.fields[name].has_default}
    return {
        "defaulted": sorted(defaulted),
        "missing": sorted(reader_only - defaulted),
        "dropped": sorted(writer.fields.keys() - reader.fields.keys()),
    }


def find_incompatibilities(reader: RecordSchema, writer: RecordSchema) -> list[str]:
    """Return reader/writer compatibility errors, or an empty list if there are none."""
    missing = diff_schemas(reader, writer)["missing"]
    common = sorted(reader.fields.keys() & writer.fields.keys())
    mismatched = [
        name for name in common if not reader.fields[name].can_hold(writer.fields[name])
    ]
    return [
        *(f"no source or default for {name}" for name in missing),
        *(f"{name} cannot hold every written value" for name in mismatched),
    ]


def require_readable(reader: RecordSchema, writers: Iterable[RecordSchema]) -> None:
    """Raise `IncompatibleSchema` unless ``reader`` is compatible with every writer schema."""
    for writer in writers:
        if errors := find_incompatibilities(reader, writer):
            raise IncompatibleSchema(
                f"{reader} cannot read {writer}: {', '.join(errors)}"
            )


def require_compatible(
    schema: RecordSchema,
    previous_schemas: Iterable[RecordSchema],
    compatibility: str = "BACKWARD",
) -> None:
    """Raise `IncompatibleSchema` unless a new schema is compatible with all previous versions.

    ``BACKWARD`` requires new readers to read old records, and ``FORWARD`` requires old readers
    to read new records. ``FULL`` requires both, and ``NONE`` disables the check.
    """
    if compatibility not in ("BACKWARD", "FORWARD", "FULL", "NONE"):
        raise ValueError(f"unknown compatibility {compatibility!r}")
    for previous_schema in previous_schemas:
        if compatibility in ("BACKWARD", "FULL"):
            require_readable(schema, [previous_schema])
        if compatibility in ("FORWARD", "FULL"):
            require_readable(previous_schema, [schema])


class SchemaHistory:
    """A registry of one topic's writer schemas, stored alongside the log's topics."""

    def __init__(self, spark: SparkSession, log_path: str, topic: str):
        self._spark = spark
        self._table = BatchTable(
            spark, f"{log_path}/_schemas/{topic}", "definition string"
        )

    def versions(self) -> list[RecordSchema]:
        """Return all registered schemas in ascending ID order."""
        rows = sorted(self._table.read().select("batch_no", "definition").collect())
        return [RecordSchema.from_avro(*row) for row in rows]

    def register(self, schema: RecordSchema, compatibility: str = "BACKWARD") -> None:
        """Register a schema or raise `IncompatibleSchema`. An existing ID cannot be redefined."""
        schemas_by_id = {version.schema_id: version for version in self.versions()}
        if schema.schema_id not in schemas_by_id:
            require_compatible(schema, schemas_by_id.values(), compatibility)
            definition = lit(schema.to_avro()).alias("definition")
            definition_df = self._spark.range(1, numPartitions=1).select(definition)
            self._table.append(definition_df, schema.schema_id)
        elif schemas_by_id[schema.schema_id].fields != schema.fields:
            raise IncompatibleSchema(
                f"{schema} is already registered with other fields"
            )
