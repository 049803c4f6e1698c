"""Exploding computed arrays without evaluating them twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_computed(df: DataFrame, array: Column, alias: str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``array`` (an expression whose elements are
    never NULL), carrying ``keep``; NULL and empty arrays give no row.

    For an inner ``explode`` the optimizer infers a "non-empty array" filter
    and pushes it below the projection, so an expensive array expression
    (JSON parsing, tag normalisation) would be computed twice per row.  The
    outer generator gets no inferred filter; its placeholder rows for empty
    arrays are dropped afterwards."""
    return df.select(*keep, F.explode_outer(array).alias(alias)).filter(F.col(alias).isNotNull())


def computed_once(df: DataFrame) -> DataFrame:
    """The same rows and columns, behind a one-row-per-row generator.

    Filters written after an expensive projection (parsing, validation) are
    normally pushed below it with the expressions copied in, so each row
    would be parsed once for the filter and again for the projection.  A
    filter on a generator's output cannot move below the generator, so the
    projection under it is evaluated once per row."""
    return df.select(F.inline_outer(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
