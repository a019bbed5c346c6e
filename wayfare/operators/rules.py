"""Validation of incoming messages, as set-based DataFrame steps.

Parquet tables do not enforce constraints, so every rule of a table is an
expression or a join here. A CHECK-style rule fails only when it is false: NULL
passes range and list rules. Each step keeps every message and records the first
rule it broke in a ``rule`` column (NULL while the message is still valid), so
the accepted rows and the quarantine come from one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.parse import (blank_to_null, parse_count, parse_date,
                                     parse_decimal, parse_timestamp, too_long)
from wayfare.schema import ColumnRule, FeedSpec

ROW_RULES = ("type", "length", "required", "allowed", "range")


def _bound_broken(value: Column, bound: tuple) -> Column:
    op = bound[0]
    if op == ">":
        ok = value > F.lit(bound[1]).cast(T.DecimalType(8, 2))
    elif op == ">=":
        ok = value >= F.lit(bound[1]).cast(T.DecimalType(8, 2))
    elif op == "between":
        ok = value.between(F.lit(bound[1]).cast(T.DecimalType(8, 2)),
                           F.lit(bound[2]).cast(T.DecimalType(8, 2)))
    else:
        raise ValueError(f"unknown bound {bound}")
    return F.coalesce(~ok, F.lit(False))


def typed_column(raw: Column, rule: ColumnRule) -> tuple[Column, Column]:
    """The typed value of a raw column and whether its text is malformed."""
    p = rule.parse
    if p == "id":
        return raw, F.lit(False)
    if p == "text":
        return blank_to_null(raw), F.lit(False)
    if p == "date":
        return parse_date(raw)
    if p == "timestamp":
        return parse_timestamp(raw)
    if isinstance(p, tuple) and p[0] == "decimal":
        return parse_decimal(raw, p[1], p[2])
    if isinstance(p, tuple) and p[0] == "count":
        return parse_count(raw, p[1])
    raise ValueError(f"unknown parse {p!r}")


def row_checks(spec: FeedSpec, typed: dict[str, Column], bad: dict[str, Column]) -> list[tuple[str, str, Column, Column]]:
    """(rule, column, broken, value as text) for every row rule of a feed, in precedence order."""
    checks = []
    for rule in ROW_RULES:
        for c in spec.columns:
            raw_text = F.col(c.name).cast("string")
            if rule == "type" and c.parse not in ("id", "text"):
                checks.append((rule, c.name, bad[c.name], raw_text))
            elif rule == "length" and c.max_length:
                checks.append((rule, c.name, too_long(typed[c.name], c.max_length), raw_text))
            elif rule == "required" and c.required:
                checks.append((rule, c.name, blank_to_null(F.col(c.name)).isNull(), raw_text))
            elif rule == "allowed" and c.allowed:
                broken = F.coalesce(~typed[c.name].isin(*c.allowed), F.lit(False))
                checks.append((rule, c.name, broken, raw_text))
            elif rule == "range" and c.bound:
                checks.append((rule, c.name, _bound_broken(typed[c.name], c.bound),
                               typed[c.name].cast("string")))
    return checks


def conform(messages: DataFrame, spec: FeedSpec, with_failures: bool = False) -> DataFrame:
    """Typed columns plus the first row rule broken.

    Returns ``seq``, every column of the feed typed, and ``rule``. With
    ``with_failures`` it also returns ``failures``: every broken row rule as
    struct(rule, column_name, value), in precedence order.
    """
    typed, bad = {}, {}
    for c in spec.columns:
        typed[c.name], bad[c.name] = typed_column(F.col(c.name), c)
    checks = row_checks(spec, typed, bad)
    first = F.coalesce(*[F.when(broken, F.lit(rule)) for rule, _, broken, _ in checks]) \
        if checks else F.lit(None).cast("string")
    cols = [F.col("seq")] + [typed[c.name].alias(c.name) for c in spec.columns] + [first.alias("rule")]
    if with_failures:
        arr = F.array(*[F.when(broken, F.struct(F.lit(rule).alias("rule"),
                                                F.lit(col).alias("column_name"),
                                                value.alias("value")))
                        for rule, col, broken, value in checks])
        cols.append(F.filter(arr, lambda x: x.isNotNull()).alias("failures"))
    return messages.select(*cols)


def first_rule(current: Column, *later: tuple[str, Column]) -> Column:
    """Keep the rule already broken, else the first of ``later`` whose condition holds."""
    return F.coalesce(current, *[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule))
                                 for rule, cond in later])


def key_set(parent: DataFrame, key: str, flag: str) -> DataFrame:
    """The distinct keys of an accepted parent table, with a true flag column."""
    return parent.select(F.col(key), F.lit(True).alias(flag)).where(F.col(key).isNotNull())


def claim_keys(checked: DataFrame, key: str, stored: DataFrame | None = None) -> DataFrame:
    """Primary-key rule: among still-valid messages, the lowest seq claims a key.

    A NULL key breaks the rule, and so does a key already held by a stored row
    (when ``stored`` is given, with columns ``key`` and ``seq``). Adds
    ``kept_seq``: the seq holding the key, NULL for a NULL key. Messages that
    broke an earlier rule never claim a key.

    The winners come from a grouped minimum, which combines map-side, so a hot
    key costs one row per task before the shuffle; the join back is a plain
    equi-join whose skewed side adaptive execution splits.
    """
    valid = checked.where(F.col("rule").isNull() & F.col(key).isNotNull())
    winners = valid.groupBy(key).agg(F.min("seq").alias("_new_seq"))
    if stored is not None:
        held = stored.select(F.col(key), F.col("seq").alias("_stored_seq"))
        winners = winners.join(held, key, "left") \
            .select(key, F.coalesce("_stored_seq", "_new_seq").alias("kept_seq"))
    else:
        winners = winners.withColumnRenamed("_new_seq", "kept_seq")
    out = checked.join(winners, key, "left")
    lost = F.col(key).isNull() | (F.col("rule").isNull() & (F.col("seq") != F.col("kept_seq")))
    return out.withColumn("rule", first_rule(F.col("rule"), ("key", lost)))


def shared_keys(rows: DataFrame, key: str, stored: DataFrame | None = None) -> DataFrame:
    """The keys that several rows name, counting copies and any ``stored`` rows.

    Only these can be lost to another message or have copies to remove. They are few, so
    storing them first spares all other messages the comparison.
    """
    named = rows.select(key)
    if stored is not None:
        named = named.unionByName(stored.select(key))
    return named.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)


def hold_keys(checked: DataFrame, key: str) -> DataFrame:
    """:func:`claim_keys` for messages whose keys no other message names."""
    holds = F.col("rule").isNull() & F.col(key).isNotNull()
    return checked.withColumn("kept_seq", F.when(holds, F.col("seq"))) \
        .withColumn("rule", first_rule(F.col("rule"), ("key", F.col(key).isNull())))


def quarantine_rows(checked: DataFrame, feed: str) -> DataFrame:
    """The rejected messages of one feed: table_name, seq, rule."""
    return checked.where(F.col("rule").isNotNull()) \
        .select(F.lit(feed).alias("table_name"), "seq", "rule")
