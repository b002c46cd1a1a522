"""Flatten parsed visit cells into named values (step one, expansion).

Every raw visit row yields a list of ``(name, value)`` pairs built from its JSON cells:

* ``hits_count``: the length of the hits list;
* per hit ``i`` (``index_base`` + position): scalar, null and empty-list fields as
  ``hits_{i}_{key}``; object fields one level deep as ``hits_{i}_{key}_{sub}``; non-empty
  list fields as ``hits_{i}_{key}_count`` plus the first element's fields as
  ``hits_{i}_{key}_{base}_{sub}``;
* object cells (device, geo, traffic_src) as ``{column}_{key}``;
* list cells (dimensions) as ``{column}_list_length`` and ``{column}_item{base}_{key}``.

All of it is built with higher-order array functions inside one projection, so a row
never leaves its task; a long form is one ``explode`` and a wide form one pivot.
When a name arises twice in a row, the later pair wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitflow.functions.bind import let
from visitflow.functions.jsoncells import as_list, as_object, parse_columns, value_text

OBJECT_COLUMNS = ("device", "geo", "traffic_src")
LIST_COLUMNS = ("dimensions",)
HITS_COLUMN = "hits"
JSON_COLUMNS = OBJECT_COLUMNS + LIST_COLUMNS + (HITS_COLUMN,)

_PAIR = "struct<name:string,value:string>"
_ENTRY = "struct<key:string,value:variant>"


def _no_pairs() -> Column:
    return F.array().cast(f"array<{_PAIR}>")


def _pair(name: Column, value: Column) -> Column:
    return F.struct(name.alias("name"), value.alias("value"))


def _entries(v: Column) -> Column:
    """Object entries of a variant, empty when it is not an object."""
    return F.coalesce(F.map_entries(as_object(v)), F.array().cast(f"array<{_ENTRY}>"))


def _flat(nested: Column) -> Column:
    return F.coalesce(F.flatten(nested), _no_pairs())


def parse_visit_cells(df: DataFrame, columns=JSON_COLUMNS, as_written: bool = True) -> DataFrame:
    """Add ``{c}_v`` VARIANT columns for the JSON cells of a raw visit table."""
    return parse_columns(df, [c for c in columns if c in df.columns], suffix="_v", as_written=as_written)


def hits_count(hits_v: Column) -> Column:
    """Length of the parsed hits list, non-object elements included; null when the cell
    is null, unparseable or not a list."""
    return let(as_list(hits_v), lambda items: F.when(items.isNotNull(), F.size(items).cast("bigint")))


def _indexed_hits(hits_v: Column, index_base: int) -> Column:
    """Per hit: its index and its classified entries (empty for non-object hits)."""

    def classify(e: Column) -> Column:
        return F.struct(
            e["key"].alias("key"),
            e["value"].alias("value"),
            as_object(e["value"]).alias("obj"),
            as_list(e["value"]).alias("arr"),
        )

    hits = F.coalesce(as_list(hits_v), F.array().cast("array<variant>"))
    return F.transform(
        hits,
        lambda h, i: F.struct(
            (i + F.lit(index_base)).cast("string").alias("i"), F.transform(_entries(h), classify).alias("kv")
        ),
    )


def _hit_name(h: Column, *parts) -> Column:
    return F.concat(F.lit("hits_"), h["i"], *[p if isinstance(p, Column) else F.lit(p) for p in parts])


def hit_field_pairs(hits_v: Column, index_base: int = 1) -> Column:
    """Scalar, null and empty-list fields of every object hit as ``hits_{i}_{key}``."""
    return _field_pairs(_indexed_hits(hits_v, index_base))


def _field_pairs(indexed: Column) -> Column:

    def per_hit(h: Column) -> Column:
        scalar = F.filter(h["kv"], lambda e: e["obj"].isNull() & (e["arr"].isNull() | (F.size(e["arr"]) == 0)))
        return F.transform(
            scalar,
            lambda e: _pair(
                _hit_name(h, "_", e["key"]), F.when(e["arr"].isNotNull(), F.lit("[]")).otherwise(value_text(e["value"]))
            ),
        )

    return _flat(F.transform(indexed, per_hit))


def hit_object_pairs(hits_v: Column, index_base: int = 1) -> Column:
    """Object fields of every hit, one level deep, as ``hits_{i}_{key}_{sub}``."""
    return _object_pairs(_indexed_hits(hits_v, index_base))


def _object_pairs(indexed: Column) -> Column:

    def per_hit(h: Column) -> Column:
        objects = F.filter(h["kv"], lambda e: e["obj"].isNotNull())
        return _flat(
            F.transform(
                objects,
                lambda e: F.transform(
                    F.map_entries(e["obj"]),
                    lambda s: _pair(_hit_name(h, "_", e["key"], "_", s["key"]), value_text(s["value"])),
                ),
            )
        )

    return _flat(F.transform(indexed, per_hit))


def hit_list_pairs(hits_v: Column, index_base: int = 1) -> Column:
    """Non-empty list fields of every hit: ``hits_{i}_{key}_count`` and the fields of the
    first element as ``hits_{i}_{key}_{base}_{sub}``."""
    return _list_pairs(_indexed_hits(hits_v, index_base), index_base)


def _list_pairs(indexed: Column, index_base: int) -> Column:

    def per_list(h: Column, e: Column) -> Column:
        count = F.array(_pair(_hit_name(h, "_", e["key"], "_count"), F.size(e["arr"]).cast("string")))
        head = F.transform(
            _entries(F.try_element_at(e["arr"], F.lit(1))),
            lambda s: _pair(_hit_name(h, "_", e["key"], f"_{index_base}_", s["key"]), value_text(s["value"])),
        )
        return F.concat(count, head)

    def per_hit(h: Column) -> Column:
        lists = F.filter(h["kv"], lambda e: e["arr"].isNotNull() & (F.size(e["arr"]) > 0))
        return _flat(F.transform(lists, lambda e: per_list(h, e)))

    return _flat(F.transform(indexed, per_hit))


def hit_pairs(hits_v: Column, index_base: int = 1) -> Column:
    """Fields, objects and lists of every hit, in that order, classifying each hit once."""
    return let(
        _indexed_hits(hits_v, index_base),
        lambda hh: F.concat(_field_pairs(hh), _object_pairs(hh), _list_pairs(hh, index_base)),
    )


def object_pairs(v: Column, column: str) -> Column:
    """Top-level keys of an object cell as ``{column}_{key}``; nested values stay JSON."""
    return F.transform(_entries(v), lambda e: _pair(F.concat(F.lit(f"{column}_"), e["key"]), value_text(e["value"])))


def list_head_pairs(v: Column, column: str, index_base: int = 1) -> Column:
    """A non-empty list cell: ``{column}_list_length`` and the first element's keys as
    ``{column}_item{base}_{key}``; later elements are ignored."""
    items = as_list(v)
    length = F.when(
        F.size(items) > 0, F.array(_pair(F.lit(f"{column}_list_length"), F.size(items).cast("string")))
    ).otherwise(_no_pairs())
    head = F.transform(
        _entries(F.try_element_at(items, F.lit(1))),
        lambda e: _pair(F.concat(F.lit(f"{column}_item{index_base}_"), e["key"]), value_text(e["value"])),
    )
    return F.when(items.isNull(), _no_pairs()).otherwise(F.concat(length, head))


def hits_count_pairs(hits_v: Column) -> Column:
    n = hits_count(hits_v)
    return F.when(n.isNotNull(), F.array(_pair(F.lit("hits_count"), n.cast("string")))).otherwise(_no_pairs())


def last_wins(pairs: Column) -> Column:
    """Drop earlier pairs whose name repeats later in the array (order otherwise kept
    for rows without repeats; rows with repeats come out sorted by name). The pairs are
    built once per row and shared by the check and the deduplication."""
    return let(pairs, _last_wins_bound)


def _last_wins_bound(pairs: Column) -> Column:
    names = F.transform(pairs, lambda p: p["name"])
    numbered = F.array_sort(
        F.transform(pairs, lambda p, i: F.struct(p["name"].alias("name"), i.alias("pos"), p["value"].alias("value")))
    )

    def last_of_each(rows: Column) -> Column:
        kept = F.filter(rows, lambda p, i: (i == F.size(rows) - 1) | (F.try_element_at(rows, i + 2)["name"] != p["name"]))
        return F.transform(kept, lambda p: _pair(p["name"], p["value"]))

    # Bound, so that the sorted array isn't built anew for each of its elements.
    return F.when(F.size(F.array_distinct(names)) == F.size(pairs), pairs).otherwise(let(numbered, last_of_each))


def expanded_pairs(cells=JSON_COLUMNS, index_base: int = 1) -> Column:
    """All generated pairs of a row with parsed ``cells``, later sources winning on a clash:
    hits_count, hit fields, hit objects, hit lists, then the other cells in order. A column
    that isn't known to hold objects or lists is flattened by what each of its cells holds."""
    parts = []
    if HITS_COLUMN in cells:
        h = F.col(f"{HITS_COLUMN}_v")
        parts += [hits_count_pairs(h), hit_pairs(h, index_base)]
    for c in cells:
        v = F.col(f"`{c}_v`")
        if c != HITS_COLUMN and c not in LIST_COLUMNS:
            parts.append(object_pairs(v, c))
        if c != HITS_COLUMN and c not in OBJECT_COLUMNS:
            parts.append(list_head_pairs(v, c, index_base))
    return last_wins(F.concat(*parts)) if parts else _no_pairs()


def explode_pairs(df: DataFrame, keys: list[str], pairs: Column) -> DataFrame:
    """Long form: one row per (row, generated name)."""
    return df.select(*keys, F.inline(pairs))
