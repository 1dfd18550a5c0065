"""Parsing helpers for landed feed messages: JSON fields, number text and times.

All helpers are built-in Column expressions (JSON variant, regex, casts), so
parsing runs in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Float text as exchange clients read it: plain or exponent form, NaN or
# inf, with no surrounding spaces.
STRICT_FLOAT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?(?i:inf|infinity|nan)$"

# Float text as a general-purpose loader reads it: the same forms, plus
# surrounding whitespace and digit-group underscores.
LOADER_FLOAT = (
    r"^\s*[+-]?(\d+(_\d+)*(\.(\d+(_\d+)*)?)?|\.\d+(_\d+)*)([eE][+-]?\d+(_\d+)*)?\s*$"
    r"|^\s*[+-]?(?i:inf|infinity|nan)\s*$"
)

INTEGER_TEXT = r"^[+-]?\d+$"

# ISO-8601 instants with a Z or numeric offset; and the plain UTC form.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_ANY = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def strict_float(text: Column) -> Column:
    """Double of float text, or null when the text is not a float literal."""
    return F.when(text.rlike(STRICT_FLOAT), text.try_cast("double"))


def loader_float(text: Column) -> Column:
    """Double of loosely written float text (spaces, underscores), or null."""
    return F.when(text.rlike(LOADER_FLOAT), F.regexp_replace(F.trim(text), "_", "").try_cast("double"))


def parse_json(payload: str | Column = "payload") -> Column:
    """Payload as a VARIANT; null when the text is not valid JSON."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.try_parse_json(c)


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("ARRAY"), F.lit(False))


def field(v: Column, name: str) -> Column:
    """A top-level field as a VARIANT: SQL null when missing, a variant null when JSON null."""
    return F.try_variant_get(v, f"$['{name}']", "variant")


def kind(x: Column) -> Column:
    """Type name of a variant value (STRING, BIGINT, DOUBLE, DECIMAL(p,s), VOID, OBJECT<...>, ...)."""
    return F.schema_of_variant(x)


def is_number_kind(x: Column) -> Column:
    k = kind(x)
    return k.isin(*_NUMERIC_KINDS) | k.startswith("DECIMAL")


def loader_number(v: Column, name: str, missing: float | None = 0.0) -> Column:
    """A numeric field read the way the topic loaders read it.

    Returns a struct ``(ok, value)``: a missing key gives ``missing`` (not ok
    when ``missing`` is None); a JSON number is used; text holding a float
    literal is used; a boolean counts as 1.0 or 0.0; an explicit null, other
    text or a nested value is not ok.
    """
    x = field(v, name)
    k = kind(x)
    text = F.try_variant_get(x, "$", "string")
    value = (
        F.when(x.isNull(), F.lit(missing).cast("double"))
        .when(is_number_kind(x), F.try_variant_get(x, "$", "double"))
        .when(k == "STRING", loader_float(text))
        .when(k == "BOOLEAN", F.try_variant_get(x, "$", "boolean").cast("double"))
    )
    ok = F.when(x.isNull(), F.lit(missing is not None)).otherwise(
        is_number_kind(x) | (k == "BOOLEAN") | ((k == "STRING") & F.coalesce(text.rlike(LOADER_FLOAT), F.lit(False)))
    )
    return F.struct(ok.alias("ok"), value.alias("value"))


def json_string(v: Column, name: str) -> Column:
    """A field as text when it is a JSON string, else null."""
    x = field(v, name)
    return F.when(kind(x) == "STRING", F.try_variant_get(x, "$", "string"))


def json_integer(v: Column, name: str) -> Column:
    """A field as BIGINT when it is a JSON integer, else null."""
    x = field(v, name)
    return F.when(kind(x).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(x, "$", "bigint"))


def parse_time(text: Column, pattern: str = ISO_ANY) -> Column:
    """Instant of time text matching ``pattern``; naive text is UTC; null otherwise."""
    return F.when(text.rlike(pattern), F.try_to_timestamp(text))
