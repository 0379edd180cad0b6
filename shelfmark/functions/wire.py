"""Typed reading and writing of wire JSON.

Spark's JSON reader is laxer than the wire format allows (it ignores unknown
fields and accepts single quotes) and loses digits of nine-decimal instants, so
values are parsed with ``try_parse_json`` into VARIANT, checked field by field
and then cast.  Every helper returns a column expression; nothing leaves the JVM.

A JSON field is handled as a :class:`J` pair: its VARIANT value and its type
name (``schema_of_variant``).  :func:`extract` adds both as columns in their own
projections, so each field is fetched and typed once however many checks use it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.columns import UUID_PATTERN

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1
# ISO-8601 instant with seconds and a zone (Z or an offset); the calendar date is
# checked by parsing.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# Epoch seconds Spark timestamps can hold (years 0001 to 9999).
MIN_EPOCH_S, MAX_EPOCH_S = -62_135_596_800, 253_402_300_799
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMERIC_TYPES = INTEGER_TYPES + ("FLOAT", "DOUBLE")


@dataclass(frozen=True)
class J:
    """A JSON value: VARIANT column ``v`` and its type name ``t`` (null when absent)."""
    v: Column
    t: Column
    k: Column | None = None   # key list, for objects typed by :func:`extract`


def parse(text) -> Column:
    """JSON text -> VARIANT; null when the text is not JSON (single quotes included)."""
    return F.try_parse_json(text)


def of(v: Column) -> J:
    """Wrap a VARIANT expression, typing it inline (for values inside lambdas)."""
    return J(v, F.schema_of_variant(v))


def extract(df: DataFrame, source: str, paths: dict[str, str],
            containers: tuple = ()) -> tuple[DataFrame, dict[str, J]]:
    """Add one VARIANT column per ``name -> JSON path`` of VARIANT column ``source``, then
    one type column per field.  Returns the frame and the fields as :class:`J`.

    Fields named in ``containers`` (objects) are typed from their key list, which is also
    kept (``<name>__k``), instead of ``schema_of_variant``, which would walk every nested value.
    """
    df = df.select("*", *[F.try_variant_get(F.col(source), p, "variant").alias(f"{n}__v")
                          for n, p in paths.items()])
    df = df.select("*", *[F.map_keys(F.try_variant_get(F.col(f"{n}__v"), "$", "map<string,variant>"))
                          .alias(f"{n}__k") for n in containers])

    def kind(n):
        v = F.col(f"{n}__v")
        if n not in containers:
            return F.schema_of_variant(v)
        return (F.when(v.isNull(), F.lit(None).cast("string"))
                 .when(F.is_variant_null(v), F.lit("VOID"))
                 .when(F.col(f"{n}__k").isNotNull(), F.lit("OBJECT"))
                 .otherwise(F.lit("OTHER")))

    df = df.select("*", *[kind(n).alias(f"{n}__t") for n in paths])
    return df, {n: J(F.col(f"{n}__v"), F.col(f"{n}__t"), F.col(f"{n}__k") if n in containers else None)
                for n in paths}


def is_null(j: J) -> Column:
    """Absent field or JSON null."""
    return j.v.isNull() | F.coalesce(j.t == "VOID", F.lit(True))


def is_object(j: J) -> Column:
    return F.coalesce(j.t.startswith("OBJECT"), F.lit(False))


def is_array(j: J) -> Column:
    return F.coalesce(j.t.startswith("ARRAY"), F.lit(False))


def is_number(j: J) -> Column:
    return F.coalesce(j.t.isin(*NUMERIC_TYPES) | j.t.startswith("DECIMAL"), F.lit(False))


def is_string(j: J) -> Column:
    return F.coalesce(j.t == "STRING", F.lit(False))


def is_scalar(j: J) -> Column:
    return is_string(j) | is_number(j) | F.coalesce(j.t == "BOOLEAN", F.lit(False))


def keys_of(j: J) -> Column:
    """Field names of a JSON object (null if not an object)."""
    if j.k is not None:
        return j.k
    return F.map_keys(F.try_variant_get(j.v, "$", "map<string,variant>"))


def only_keys(j: J, allowed: list[str]) -> Column:
    """True unless ``j`` is an object with a field outside ``allowed``."""
    extra = F.array_except(keys_of(j), F.array(*[F.lit(a) for a in allowed]))
    return F.when(is_object(j), F.size(extra) == 0).otherwise(F.lit(True))


def text(j: J) -> Column:
    """String fields: strings as sent; other scalars as their JSON text (the mapper's
    scalar coercion); null for JSON null."""
    return F.when(is_scalar(j), F.try_variant_get(j.v, "$", "string"))


def text_ok(j: J) -> Column:
    return is_null(j) | is_scalar(j)


def _string(j: J) -> Column:
    return F.when(is_string(j), F.try_variant_get(j.v, "$", "string"))


def uuid_text(j: J) -> Column:
    return F.lower(_string(j))


def uuid_ok(j: J) -> Column:
    return is_null(j) | F.coalesce(_string(j).rlike(UUID_PATTERN), F.lit(False))


def _decimal(j: J, scale: int) -> Column:
    dt = f"decimal(38,{scale})"
    return (F.when(is_number(j), F.try_variant_get(j.v, "$", dt))
             .when(is_string(j), _string(j).try_cast(dt)))


def lenient_int(j: J) -> Column:
    """A number or numeric string with its fraction dropped toward zero; null when absent,
    not numeric or outside 32 bits."""
    d = _decimal(j, 18)
    truncated = F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d))
    return F.when((truncated >= INT_MIN) & (truncated <= INT_MAX), truncated.cast("int"))


def lenient_int_ok(j: J) -> Column:
    return is_null(j) | lenient_int(j).isNotNull()


def int_coerced(j: J) -> Column:
    """True when an accepted integer was sent as text or with a fraction or exponent."""
    return ~is_null(j) & (is_string(j) | F.coalesce(j.t.startswith("DECIMAL") | j.t.isin("DOUBLE", "FLOAT"),
                                                    F.lit(False)))


def strict_int_ok(j: J) -> Column:
    """Null, or an integral JSON number within 32 bits (the snapshot format)."""
    n = F.try_variant_get(j.v, "$", "decimal(38,0)")
    return is_null(j) | (F.coalesce(j.t.isin(*INTEGER_TYPES), F.lit(False)) & n.between(INT_MIN, INT_MAX))


def price(j: J) -> Column:
    """A number or numeric string rounded half-up to 18 decimals; null if it does not fit."""
    return _decimal(j, 18)


def price_ok(j: J) -> Column:
    return is_null(j) | price(j).isNotNull()


def instant(j: J) -> Column:
    """Epoch seconds as a JSON number (floored to microseconds) or ISO-8601 text with a zone."""
    secs = F.when(is_number(j), F.try_variant_get(j.v, "$", "decimal(38,9)"))
    from_number = F.when(secs.between(MIN_EPOCH_S, MAX_EPOCH_S),
                         F.timestamp_micros(F.floor(secs * F.lit(1_000_000)).cast("long")))
    s = _string(j)
    from_text = F.when(s.rlike(ISO_INSTANT_PATTERN), F.try_to_timestamp(s))
    return F.coalesce(from_number, from_text)


def instant_ok(j: J) -> Column:
    return is_null(j) | instant(j).isNotNull()


def instant_json(ts) -> Column:
    """Wire form of an instant: epoch seconds with nine decimals."""
    return (F.unix_micros(ts).cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(28,9)")
