"""Expressions over ``ARRAY<STRUCT<id STRING, value INT>>`` promotion lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.schemas import PROMO_LIST


def empty_list(carry: list[str] | None = None, source=None) -> Column:
    """An empty promotion list; with ``carry``, entries also hold those columns of ``source``."""
    if not carry:
        return F.array().cast(PROMO_LIST)
    fields = ",".join(f"`{c}`:{source.schema[c].dataType.simpleString()}" for c in carry)
    return F.array().cast(f"array<struct<id:string,value:int,{fields}>>")


def best_discount(promos) -> Column:
    """Largest value in the list, 0 for an empty list; values do not stack and are not clamped."""
    return F.coalesce(F.array_max(promos["value"]), F.lit(0))


def best_discount_or_null(promos) -> Column:
    """As :func:`best_discount`, but null when the list holds a null value (a snapshot defect)."""
    return F.when(F.exists(promos, lambda e: e["value"].isNull()), F.lit(None).cast("int")) \
        .otherwise(best_discount(promos))


def has_null_value(promos) -> Column:
    return F.exists(promos, lambda e: e["value"].isNull())


def ordered_promos(entries, carry: list[str] | None = None) -> Column:
    """Sort collected ``struct(order_key, id, value)`` entries by their first field and keep
    ``(id, value)``.

    ``collect_list`` gives no order; the list order is the order of the most recent upsert.
    ``sort_array`` and ``arrays_zip`` are compiled expressions (no per-element lambda).
    """
    s = F.sort_array(entries)
    return F.arrays_zip(s["id"].alias("id"), s["value"].alias("value"),
                        *[s[c].alias(c) for c in (carry or [])])


def promos_to_json(promos) -> Column:
    """Snapshot format: a JSON array of ``{"id", "value"}`` objects, nulls written explicitly."""
    return F.to_json(promos, {"ignoreNullFields": "false"})


def promo_list_text(promos) -> Column:
    """``id:value,id:value`` rendering, handy for comparing ordered lists."""
    return F.array_join(F.transform(promos, lambda e: F.concat_ws(":", e["id"], e["value"].cast("string"))), ",")
