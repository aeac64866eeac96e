"""Parse typed fields from JSON strings, entirely inside the JVM.

The same rules apply to every source:

* null, malformed or non-object input yields no fields;
* missing fields, JSON nulls and invalid values all become null;
* numbers may be quoted, and monetary amounts are rounded half away from zero to cents;
* an unquoted number in a string field keeps its original formatting;
* for duplicate keys in an object, the last value is used;
* an invalid value does not affect other values.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

IS_OBJECT = "is_object"

# Accepted input formats. Spark's own casts are much more permissive.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_NUMBER_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]{1,3})?\z"
_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

# Group 1 captures the text before the next unquoted numeric value; group 2 captures the number.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?!\s*:)"
)

# The streaming parser's output format for an unquoted number that it parsed as a double.
_REFORMATTED_NUMBER_PATTERN = r"\A-?[0-9]+\.[0-9]+(E-?[0-9]+)?\z"

# Assumed never to occur in source data; see ``_wrap_with_sentinel`` and ``parse_array_elements``.
_SENTINEL = "tiffin_5c1e97"

_STRICT_OPTIONS = (
    "map('columnNameOfCorruptRecord', 'corrupt', "
    "'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


@dataclass(frozen=True)
class Field:
    """A JSON field's path (such as ``user.id``) and parsing rules."""

    path: str
    sql_type: str = "string"
    spelling: str | None = None
    members: Mapping[str, Field] | None = None

    def raw_sql(self, document: str) -> str:
        """Return SQL that selects the raw parsed value."""
        return ".".join([document, *(f"`{name}`" for name in self.path.split("."))])

    def typed_sql(self, document: str) -> str:
        """Return SQL that casts the value to its type, or yields null if it is invalid."""
        raw = self.raw_sql(document)
        if self.members is not None:
            return f"transform({raw}, entry -> struct({_typed_columns_sql('entry', self.members)}))"
        if self.spelling is not None:
            return f"if({raw} RLIKE r'{self.spelling}', try_cast({raw} AS {self.sql_type}), NULL)"
        return raw

    def doubt_sql(self, document: str) -> str:
        """Return a SQL predicate that flags unquoted numbers the streaming parser may have altered.

        Conversion to double preserves an amount's cents unless it is large or falls on half a cent.
        """
        raw = self.raw_sql(document)
        if self.members is not None:
            return f"exists({raw}, entry -> {_ambiguity_condition_sql('entry', self.members)})"
        if self.spelling == _NUMBER_PATTERN:
            return f"contains({raw}, 'E') OR endswith({raw}, '5') AND substr({raw}, -4, 1) = '.'"
        if self.spelling is None:
            is_zero_or_infinite = f"""{raw} IN ('0', '"Infinity"', '"-Infinity"')"""
            return f"{is_zero_or_infinite} OR contains({raw}, '.') AND {raw} RLIKE r'{_REFORMATTED_NUMBER_PATTERN}'"
        return "false"


def text(path: str) -> Field:
    """Define a string field; non-string values are read as their JSON text."""
    return Field(path)


def integer(path: str) -> Field:
    """Define a 32-bit integer field; values with a decimal point are invalid."""
    return Field(path, "int", _INTEGER_PATTERN)


def money(path: str, digits: int = 14) -> Field:
    """Define a decimal field with precision ``digits`` and scale 2."""
    return Field(path, f"decimal({digits},2)", _NUMBER_PATTERN)


def time(path: str) -> Field:
    """Define a timestamp field: ``yyyy-MM-dd HH:mm:ss[.SSSSSS]``, separated by a space or ``T``."""
    return Field(path, "timestamp_ntz", _TIMESTAMP_PATTERN)


def struct_array(path: str, **members: Field) -> Field:
    """Define a field that parses an array of objects into structs; non-arrays become null."""
    return Field(path, members=members)


def parse_fields(df: DataFrame, column: str, fields: Mapping[str, Field]) -> DataFrame:
    """Parse the JSON in ``column``, adding ``is_object`` and one typed column per field.

    The fast path parses each document once with the streaming parser, skipping unused fields.
    The rare ambiguous documents (malformed, mismatching the schema, or with a number possibly
    altered by conversion to double) fall back to the variant parser, which is slower but handles
    each value independently. Their numbers are quoted first to preserve every digit.
    """
    allow_duplicate_keys(df.sparkSession)
    document_schema = _build_raw_schema([*fields.values(), Field(_SENTINEL)])
    schema = f"'struct<{_SENTINEL}:array<{document_schema}>,corrupt:string>'"
    needs_fallback = f"_quick.corrupt IS NOT NULL OR {_ambiguity_condition_sql(f'get(_quick.{_SENTINEL}, 0)', fields)}"
    fallback_sql = f"try_variant_get(try_parse_json({_quote_numbers(_wrap_with_sentinel(column))}), '$', {schema})"
    is_single_value = f"size(_parsed) = 2 AND _parsed[1].{_SENTINEL} IS NOT NULL"
    struct_sql = f"struct(_document IS NOT NULL AS {IS_OBJECT}, {_typed_columns_sql('_document', fields)})"
    # The generator blocks predicate pushdown, so downstream filters do not repeat the parsing.
    return (
        df.selectExpr(
            "*",
            f"from_json({_wrap_with_sentinel(column)}, {schema}, {_STRICT_OPTIONS}) AS _quick",
        )
        .selectExpr(
            "*", f"if({needs_fallback}, {fallback_sql}, _quick).{_SENTINEL} AS _parsed"
        )
        .selectExpr("*", f"if({is_single_value}, _parsed[0], NULL) AS _document")
        .selectExpr(*df.columns, f"inline(array({struct_sql}))")
    )


def parse_variant(
    df: DataFrame, column: str, output_column: str, sql_type: str
) -> DataFrame:
    """Parse JSON into ``output_column`` as ``sql_type``; null if malformed or of another type."""
    return _parse_wrapped_json(df, _wrap_with_sentinel(column), output_column, sql_type)


def parse_array_elements(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add ``output_column`` with each element's JSON text; null if malformed or not an array.

    Numbers are parsed as sentinel-prefixed strings to preserve their original formatting.
    """
    parsed_df = _parse_wrapped_json(
        df,
        _quote_numbers(_wrap_with_sentinel(column), _SENTINEL),
        output_column,
        "array<variant>",
    )
    element_sql = f"""regexp_replace(coalesce(to_json(entry), 'null'), '"{_SENTINEL}([^"]*)"', '$1')"""
    return parsed_df.selectExpr(
        *df.columns,
        f"transform({output_column}, entry -> {element_sql}) AS {output_column}",
    )


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys in the variant parser. This can only be configured session-wide."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_wrapped_json(
    df: DataFrame, wrapped_sql: str, output_column: str, sql_type: str
) -> DataFrame:
    allow_duplicate_keys(df.sparkSession)
    parse_sql = f"try_variant_get(try_parse_json({wrapped_sql}), '$.{_SENTINEL}', 'array<variant>')"
    is_single_value = f"size(_parsed) = 2 AND try_variant_get(_parsed[1], '$.{_SENTINEL}') IS NOT NULL"
    return df.selectExpr("*", f"explode(array({parse_sql})) AS _parsed").selectExpr(
        *df.columns,
        f"if({is_single_value}, try_variant_get(_parsed[0], '$', '{sql_type}'), NULL) AS {output_column}",
    )


def _wrap_with_sentinel(column: str) -> str:
    """Return SQL that wraps the JSON text in an array ending with a sentinel element.

    Spark's parsers ignore trailing content after a value. Wrapping makes it detectable: only input
    with exactly one value produces a two-element array that ends with the sentinel.
    """
    return f"""concat('{{"{_SENTINEL}":[', `{column}`, ',{{"{_SENTINEL}":""}}]}}')"""


def _quote_numbers(text_sql: str, prefix: str = "") -> str:
    return f"""regexp_replace({text_sql}, r'{_NEXT_UNQUOTED_NUMBER_PATTERN}', '$1"{prefix}$2"')"""


def _ambiguity_condition_sql(document: str, fields: Mapping[str, Field]) -> str:
    return " OR ".join(field.doubt_sql(document) for field in fields.values())


def _typed_columns_sql(document: str, fields: Mapping[str, Field]) -> str:
    return ", ".join(
        f"{field.typed_sql(document)} AS `{name}`" for name, field in fields.items()
    )


def _build_raw_schema(fields: Iterable[Field]) -> str:
    """Build a struct schema from the field paths, with every leaf typed as a string."""
    types: dict[str, str] = {}
    nested: dict[str, list[Field]] = {}
    for field in fields:
        name, _, subpath = field.path.partition(".")
        if subpath:
            nested.setdefault(name, []).append(Field(subpath, members=field.members))
        elif field.members is not None:
            types[name] = f"array<{_build_raw_schema(field.members.values())}>"
        else:
            types[name] = "string"
    types.update(
        {name: _build_raw_schema(children) for name, children in nested.items()}
    )
    return (
        "struct<"
        + ",".join(f"`{name}`:{sql_type}" for name, sql_type in types.items())
        + ">"
    )
