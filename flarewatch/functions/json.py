"""Parsing of the JSON text columns stored in the prediction log.

The log keeps ``triggers`` as a JSON array of ``{trigger, severity,
impact_score}`` objects and ``features`` as a JSON object.  Readers must cope
with empty arrays, cut-off documents, JSON nulls and foreign keys.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TRIGGER_STRUCT = T.StructType(
    [
        T.StructField("trigger", T.StringType()),
        T.StructField("severity", T.StringType()),
        T.StructField("impact_score", T.DoubleType()),
    ]
)
TRIGGER_ARRAY = T.ArrayType(TRIGGER_STRUCT)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_value(text: Column) -> Column:
    """``text`` as the one value of an object, which a second document in it breaks; a plain parse would overlook that one."""
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def _only_document(text: Column, schema: T.DataType) -> Column:
    return F.from_json(_as_value(text), T.StructType([T.StructField("v", schema)]))["v"]


def parse_triggers(text: str | Column) -> Column:
    """Parsed trigger array; NULL when the text is not one JSON array.

    A plain parse would wrap a lone object into a one-element array, so the
    text must open with ``[`` and end with ``]`` to count.
    """
    t = _col(text)
    return F.when(F.regexp_like(t, F.lit(r"(?s)^\s*\[.*\]\s*$")), _only_document(t, TRIGGER_ARRAY))


def triggers_or_empty(text: str | Column) -> Column:
    """Parsed trigger array, empty when the text is not a JSON array."""
    return F.coalesce(parse_triggers(text), F.array().cast(TRIGGER_ARRAY))


def distinct_trigger_names(triggers: str | Column) -> Column:
    """Distinct non-null trigger names of a parsed array, in first-seen order."""
    names = F.transform(_col(triggers), lambda x: x["trigger"])
    return F.array_distinct(F.filter(names, lambda n: n.isNotNull()))


def _ends_as_object(text: Column) -> Column:
    return F.regexp_like(text, F.lit(r"\}\s*$"))


def feature_schema(names: Iterable[str]) -> T.StructType:
    return T.StructType([T.StructField(n, T.DoubleType()) for n in dict.fromkeys(names)])


def parse_features(text: str | Column, names: Iterable[str]) -> Column:
    """Struct of the named features as DOUBLE, read by exact key.

    A missing key, a JSON null, a value of the wrong type, or a document that
    is not a JSON object all give NULL for that field.
    """
    return F.when(_ends_as_object(_col(text)), _only_document(_col(text), feature_schema(names)))


def is_json_object(text: str | Column) -> Column:
    """True iff the text is one well-formed JSON object."""
    single = F.json_object_keys(_as_value(_col(text))).isNotNull()
    return F.coalesce(_ends_as_object(_col(text)) & F.json_object_keys(_col(text)).isNotNull() & single, F.lit(False))


def importance_map(text: str | Column) -> Column:
    """``MAP<STRING, DOUBLE>`` of a feature -> importance JSON object."""
    return F.from_json(_col(text), T.MapType(T.StringType(), T.DoubleType()))


def log_triggers(log: DataFrame) -> Column:
    """The log's trigger array: parsed from JSON text, or taken as is when the
    log is already stored typed (parse once, query many times)."""
    if isinstance(log.schema["triggers"].dataType, T.StringType):
        return parse_triggers("triggers")
    return F.col("triggers")


def log_features(log: DataFrame, names: Iterable[str]) -> Column:
    """Struct of the named features: parsed from the ``features`` JSON text,
    or built from typed feature columns (absent ones null) when the log is
    stored typed."""
    wanted = list(dict.fromkeys(names))
    if "features" in log.columns and isinstance(log.schema["features"].dataType, T.StringType):
        return parse_features("features", wanted)
    return F.struct(*[(F.col(n).cast("double") if n in log.columns else F.lit(None).cast("double")).alias(n)
                      for n in wanted])
