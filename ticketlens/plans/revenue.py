"""Recurring revenue by month, and what subscriptions are billed for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlens.functions import utc_month

PAYING = ["active", "non_renewing"]


def monthly_changes(records: DataFrame) -> DataFrame:
    """Changes of each subscription's revenue between month ends: id, month, currency_code, before, after.

    A version takes effect at its update time (its creation, without one). The last one to do so by a
    month's end counts, ties going to the later file and then the later position in it. Its revenue
    is its ``mrr`` if that is positive and the subscription pays. A subscription that changes its
    currency ends in the old one and starts in the new.
    """
    effective = F.coalesce("updated_at", "created_at")
    pays = F.col("status").isin(PAYING) & (F.col("mrr") > 0) & ~F.coalesce("deleted", F.lit(False))
    state = F.struct("currency_code", F.when(pays, F.col("mrr")).otherwise(0).alias("revenue"))
    last = F.max_by(state, F.struct(effective, "landed_at", "file_name", "position"))
    ends = records.where(F.col("id").isNotNull()).groupBy("id", utc_month(effective).alias("month")).agg(last.alias("now"))
    ends = ends.withColumn("old", F.lag("now").over(Window.partitionBy("id").orderBy("month")))
    old_revenue = F.coalesce("old.revenue", F.lit(0))
    same = F.col("old").isNotNull() & F.col("old.currency_code").eqNullSafe(F.col("now.currency_code"))

    def change(currency: str, before: Column, after: Column) -> Column:
        return F.struct(
            F.col(currency).alias("currency_code"), before.cast("long").alias("before"), after.cast("long").alias("after")
        )

    changes = F.array(
        change("now.currency_code", F.when(same, old_revenue).otherwise(0), F.col("now.revenue")),
        change("old.currency_code", F.when(same, 0).otherwise(old_revenue), F.lit(0)),
    )
    return ends.select("id", "month", F.explode(changes).alias("c")).select("id", "month", "c.*").where("before != after")


def mrr_movements(records: DataFrame) -> DataFrame:
    """Per month and currency with any change: opening revenue, its five movements and closing revenue."""
    first = F.min("month").over(Window.partitionBy("id", "currency_code"))
    changes = monthly_changes(records).withColumn("is_first", F.col("month") == first)
    gain, starts = F.col("after") - F.col("before"), F.col("before") == 0

    def total(condition: Column, amount: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0)).cast("long").alias(name)

    months = changes.groupBy("month", "currency_code").agg(
        total(starts & F.col("is_first"), gain, "new_mrr"),
        total(starts & ~F.col("is_first"), gain, "reactivated_mrr"),
        total(~starts & (gain > 0), gain, "expansion_mrr"),
        total((F.col("after") > 0) & (gain < 0), -gain, "contraction_mrr"),
        total(F.col("after") == 0, -gain, "churned_mrr"),
        F.sum(gain).alias("net"),
    )
    # One row per month and currency: small whatever the number of subscriptions.
    closing = F.sum("net").over(Window.partitionBy("currency_code").orderBy("month")).cast("long")
    return months.withColumn("closing_mrr", closing).select(
        "month",
        "currency_code",
        (F.col("closing_mrr") - F.col("net")).cast("long").alias("opening_mrr"),
        "new_mrr",
        "reactivated_mrr",
        "expansion_mrr",
        "contraction_mrr",
        "churned_mrr",
        "closing_mrr",
    )


def _text(field: str) -> Column:
    """A field of ``item`` if it is a string, else null."""
    value = f"variant_get(item, '$.{field}')"
    return F.expr(f"CASE WHEN schema_of_variant({value}) = 'STRING' THEN variant_get(item, '$.{field}', 'string') END")


def _whole_number(field: str) -> Column:
    """A field of ``item`` if it is a number equal to a 64-bit integer, else null."""
    kind = F.expr(f"schema_of_variant(variant_get(item, '$.{field}'))")
    double = F.expr(f"try_variant_get(item, '$.{field}', 'double')")
    digits = F.expr(f"try_variant_get(item, '$.{field}', 'string')")
    fits = (double == F.floor(double)) & (double >= F.lit(-(2.0**63))) & (double < F.lit(2.0**63))
    return F.when((kind == "DOUBLE") & fits, double.try_cast("bigint")).when(
        kind.rlike("INT|DECIMAL") & digits.rlike(r"^-?\d+(\.0*)?$"), F.substring_index(digits, ".", 1).try_cast("bigint")
    )


def line_items(subscriptions: DataFrame) -> DataFrame:
    """The objects in each row's ``subscription_items`` array as typed rows; ``line_no`` counts from 0.

    Rows without such an array give none. Elements that are no objects are left out but counted.
    A field that is missing or of another kind is null.
    """
    array = F.expr("try_variant_get(try_parse_json(subscription_items), '$', 'array<variant>')")
    keys = [F.col("id").alias("subscription_id"), "customer_id", "status", "currency_code", "created_date"]
    items = subscriptions.select(*keys, F.posexplode(array).alias("line_no", "item"))
    return items.where(F.expr("schema_of_variant(item)").startswith("OBJECT")).select(
        "subscription_id",
        *keys[1:],
        "line_no",
        *[_text(c).alias(c) for c in ("item_price_id", "item_type")],
        *[_whole_number(c).alias(c) for c in ("quantity", "unit_price", "amount")],
    )
