"""Projections, renames, casts, null filters, lookups and unions.

Each is a thin, checked wrapper over a DataFrame method, so Catalyst keeps
full freedom to prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _require(df: DataFrame, names: Iterable[str], what: str) -> None:
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"{what}: no such column(s) {missing}; table has {df.columns}")


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Project columns by name; an unknown name is an error."""
    _require(df, names, "select_columns")
    return df.select(*names)


def select_features(
    df: DataFrame, id_col: str, label_col: str, exclude: Sequence[str] = ()
) -> list[str]:
    """Every column except the id, the label and the exclusions, in table order.

    Naming a column that does not exist is an error, and the label can never
    be returned as a feature.
    """
    _require(df, [id_col, label_col, *exclude], "select_features")
    dropped = {id_col, label_col, *exclude}
    return [c for c in df.columns if c not in dropped]


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; others keep their name and position."""
    _require(df, mapping.keys(), "rename_columns")
    return df.withColumnsRenamed(dict(mapping))


def align_columns(df: DataFrame, like: DataFrame | Sequence[str]) -> DataFrame:
    """Give ``df`` the column names of ``like`` by position; widths must match."""
    names = like.columns if isinstance(like, DataFrame) else list(like)
    if len(names) != len(df.columns):
        raise ValueError(
            f"align_columns: width {len(df.columns)} does not match {len(names)}"
        )
    return df.toDF(*names)


def cast_columns(df: DataFrame, casts: Mapping[str, tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Cast columns to new types under new names, with null on bad input.

    ``casts`` maps an output name to ``(source column, type)``; ``keep``
    lists columns passed through unchanged.
    """
    _require(df, [src for src, _ in casts.values()] + list(keep), "cast_columns")
    return df.select(
        *[F.col(src).try_cast(typ).alias(name) for name, (src, typ) in casts.items()],
        *keep,
    )


def drop_null_rows(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that hold a null in any of ``subset`` (all columns if None)."""
    if subset:
        _require(df, subset, "drop_null_rows")
    return df.dropna(how="any", subset=list(subset) if subset else None)


def lookup_by_key(df: DataFrame, key: str, keys: DataFrame | Sequence, keys_col: str | None = None) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals one of the requested keys.

    ``keys`` is a list of literal values or a DataFrame of keys.  A key table
    is applied as a left-semi join, so each stored row appears at most once
    however often its key was requested, and the planner broadcasts the key
    table only when its measured size allows it.
    """
    _require(df, [key], "lookup_by_key")
    if isinstance(keys, DataFrame):
        kc = keys_col or key
        wanted = keys.select(F.col(kc).alias("__key")).where(F.col("__key").isNotNull())
        return df.join(wanted, df[key] == wanted["__key"], "left_semi")
    return df.where(F.col(key).isin(list(keys)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; columns that one side
    lacks are filled with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def preview(df: DataFrame, order_by: Sequence[str], n: int = 10, show_schema: bool = True) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-k, not a full sort), after
    printing the schema."""
    if show_schema:
        print(df.schema.simpleString())
    return df.orderBy(*order_by).limit(n)
