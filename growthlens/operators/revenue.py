"""Lifecycle accounting with money: what new, returning and lost customers are worth.

Orders are reduced to one amount per customer and month first, before they are shuffled.
Amounts are added as decimals, so totals do not depend on the order of the rows.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from growthlens.functions.columns import check_range, month_start

MONEY = "decimal(28,6)"
FLOWS = ["revenue", "new_revenue", "retained_revenue", "expansion_revenue", "resurrected_revenue", "contraction_revenue", "churned_revenue"]


def _months(start, end) -> tuple[dt.date, dt.date]:
    s, e = check_range(start, end)
    return s.replace(day=1), e.replace(day=1)


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """``customer``, ``month`` and the ``revenue`` of its orders; an unknown amount counts as 0."""
    known = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    amount = F.coalesce(F.col("o_totalprice").try_cast(MONEY), F.lit(0).cast(MONEY))
    month = month_start(F.to_date("o_orderdate"))
    return known.groupBy(F.col("o_custkey").alias("customer"), month.alias("month")).agg(F.sum(amount).alias("revenue"))


def revenue_balance(orders: DataFrame, first_month, last_month) -> DataFrame:
    """Each month's revenue and what made it rise and fall since the month before.

    New revenue is that of customers with their first order ever, resurrected that of
    customers who skipped the month before.  Of those active in both months, the smaller amount
    is retained, and the difference is expansion or contraction.  Churned revenue is what
    customers without an order paid the month before.  Months without orders are listed.
    """
    first, last = _months(first_month, last_month)
    own = Window.partitionBy("customer").orderBy("month")
    month, paid = F.col("month"), F.col("revenue")
    told = monthly_revenue(orders).select(
        "month", "revenue", F.lag("month").over(own).alias("m0"), F.lag("revenue").over(own).alias("before"), F.lead("month").over(own).alias("next")
    )
    follows = F.coalesce(F.col("m0") == F.add_months(month, -1), F.lit(False))
    stays = F.coalesce(F.col("next") == F.add_months(month, 1), F.lit(False))
    none = F.lit(0).cast(paid_type := "decimal(38,6)")

    def only(condition: Column, amount: Column) -> Column:
        return F.when(condition, amount).otherwise(none).cast(paid_type)

    now = [
        paid,
        only(F.col("m0").isNull(), paid),
        only(follows, F.least("before", "revenue")),
        only(follows, F.greatest(paid - F.col("before"), none)),
        only(F.col("m0").isNotNull() & ~follows, paid),
        only(follows, F.greatest(F.col("before") - paid, none)),
        none,
    ]
    later = [none] * (len(FLOWS) - 1) + [only(~stays, paid)]
    row = lambda at, amounts: F.struct(at.alias("month_start"), *[a.cast(paid_type).alias(n) for a, n in zip(amounts, FLOWS)])
    flows = told.select(F.inline(F.array(row(month, now), row(F.add_months(month, 1), later))))
    sums = flows.where(F.col("month_start").between(F.lit(first), F.lit(last))).groupBy("month_start").agg(*[F.sum(n).alias(n) for n in FLOWS])
    every = orders.sparkSession.range(1).select(F.explode(F.expr(f"sequence(date'{first}', date'{last}', interval 1 month)")).alias("month_start"))
    return every.join(sums, "month_start", "left").select("month_start", *[F.coalesce(F.col(n).cast("double"), F.lit(0.0)).alias(n) for n in FLOWS])


def cohort_lifetime_value(orders: DataFrame, first_month, last_month) -> DataFrame:
    """Revenue of the customers of each first month, month by month and added up.

    A cohort keeps all its customers, also those who stopped ordering, and has a row for
    every month up to the last one, also for months without orders.
    """
    first, last = _months(first_month, last_month)
    customer = Window.partitionBy("customer")
    told = monthly_revenue(orders).withColumn("cohort_month", F.min("month").over(customer))
    told = told.where(F.col("cohort_month").between(F.lit(first), F.lit(last)) & (F.col("month") <= F.lit(last)))
    # One row per cohort and month from here on.
    sums = told.groupBy("cohort_month", "month").agg(F.sum("revenue").alias("revenue"), F.count_if(F.col("month") == F.col("cohort_month")).alias("size"))
    begun = sums.where("month = cohort_month").select("cohort_month", F.col("size").alias("cohort_size"))
    every = begun.withColumn("month", F.explode(F.sequence("cohort_month", F.lit(last), F.expr("interval 1 month"))))
    whole = every.join(sums.select("cohort_month", "month", "revenue"), ["cohort_month", "month"], "left")
    revenue = F.coalesce("revenue", F.lit(0).cast(MONEY))
    so_far = F.sum(revenue).over(Window.partitionBy("cohort_month").orderBy("month")).cast("double")
    return whole.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("month_offset"),
        "cohort_size",
        revenue.cast("double").alias("revenue"),
        so_far.alias("cumulative_revenue"),
        (so_far / F.col("cohort_size")).alias("value_per_customer"),
    )
