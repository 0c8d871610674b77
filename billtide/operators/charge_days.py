"""What invoice lines charge day by day, worked out from where charges begin and end.

A line that charges a year is not turned into 365 rows. It adds an event on its
first day and another on the day after its last, events are summed per day, and
running sums over them give what holds on each day until the next event. So the
work grows with the lines and not with the days they span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from billtide.functions.dates import parse_charge_start
from billtide.functions.money import exact

CHARGE_DAY_FIELDS = ["chargeStartDate", "chargeEndDate", "totalForCustomer"]


def with_charge_days(lines: DataFrame) -> DataFrame:
    """Adds ``first_day`` and ``last_day`` (null where the text is no accepted charge date), both charged."""
    return lines.withColumn("first_day", parse_charge_start(F.col("chargeStartDate")).cast("date")).withColumn(
        "last_day", parse_charge_start(F.col("chargeEndDate")).cast("date")
    )


def not_spread_reason() -> Column:
    """Why a line's amount belongs to no day; null when it can be spread."""
    return (
        F.when(F.col("totalForCustomer").isNull() | exact(F.col("totalForCustomer")).isNull(), "no amount")
        .when(F.col("first_day").isNull(), "no start date")
        .when(F.col("last_day").isNull(), "no end date")
        .when(F.col("last_day") < F.col("first_day"), "ends before it starts")
    )


def timeline(events: DataFrame, group: list[str], measures: list[str]) -> DataFrame:
    """Running sums of ``measures`` per group: what holds from ``day`` until the day before ``until``.

    Events are summed per group and day first, so a group's rows are at most its
    distinct days, however many lines it has.
    """
    per_day = events.groupBy(*group, "day").agg(*[F.sum(name).alias(name) for name in measures])
    by_day = Window.partitionBy(*group).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(*group, "day", F.lead("day").over(by_day).alias("until"), *[F.sum(name).over(so_far).alias(name) for name in measures])


def daily_amounts(lines: DataFrame, group: list[str]) -> DataFrame:
    """Each line's amount spread evenly over its days in whole cents, summed per group and day.

    Cents that are left over go one each to the earliest days, so the shares of a
    line add up to its amount. ``lines`` come from :func:`with_charge_days` and
    must all be spreadable. Returns the group, ``day``, ``charges`` and ``amount``.
    """
    days = F.datediff("last_day", "first_day") + 1
    parts = lines.select(*group, "first_day", "last_day", days.alias("days"), (F.round(exact(F.col("totalForCustomer")), 2) * 100).cast("bigint").alias("cents"))
    parts = parts.withColumn("share", F.expr("cents div days")).withColumn("left_over", F.col("cents") - F.col("share") * F.col("days"))

    def event(day: Column, charges: int, cents: Column) -> Column:
        return F.struct(day.alias("day"), F.lit(charges).cast("bigint").alias("charges"), cents.cast("bigint").alias("cents"))

    extra = F.signum("left_over")
    spread = F.array(event(F.col("first_day"), 1, F.col("share") + extra), event(F.date_add("last_day", 1), -1, -F.col("share")))
    # Every line ends its extra cents; without any, that event adds nothing.
    spread = F.concat(spread, F.array(event(F.date_add("first_day", F.abs("left_over").cast("int")), 0, -extra)))
    held = timeline(parts.select(*group, F.inline(spread)), group, ["charges", "cents"]).where("charges > 0")
    each_day = held.select(*group, "charges", "cents", F.explode(F.sequence("day", F.date_sub("until", 1))).alias("day"))
    return each_day.select(*group, "day", "charges", (F.col("cents").cast("decimal(20,0)") / 100).cast("double").alias("amount"))


def overlapping_charges(lines: DataFrame, group: list[str]) -> DataFrame:
    """Unbroken runs of days that at least two lines of a group charge.

    Returns the group, ``from_date``, ``to_date``, ``most_charges`` (on one day),
    ``charges`` (lines that charge any day of the run) and ``amount`` (their exact
    whole total). The last two follow from running sums: all lines begun by the
    run's end, less those ended before its start.
    """

    def event(day: Column, begun: int, ended: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(begun).cast("bigint").alias("begun"),
            F.lit(ended).cast("bigint").alias("ended"),
            (F.col("total") * begun).cast("decimal(38,18)").alias("begun_total"),
            (F.col("total") * ended).cast("decimal(38,18)").alias("ended_total"),
        )

    amounts = lines.select(*group, "first_day", "last_day", exact(F.col("totalForCustomer")).alias("total"))
    events = amounts.select(*group, F.inline(F.array(event(F.col("first_day"), 1, 0), event(F.date_add("last_day", 1), 0, 1))))
    held = timeline(events, group, ["begun", "ended", "begun_total", "ended_total"]).withColumn("active", F.col("begun") - F.col("ended"))
    by_day = Window.partitionBy(*group).orderBy("day")
    starts = (F.col("active") >= 2) & (F.coalesce(F.lag("active").over(by_day), F.lit(0)) < 2)
    runs = held.withColumn("starts", starts.cast("int")).withColumn("run", F.sum("starts").over(by_day)).where("active >= 2")
    return runs.groupBy(*group, "run").agg(
        F.min("day").alias("from_date"),
        F.date_sub(F.max("until"), 1).alias("to_date"),
        F.max("active").alias("most_charges"),
        (F.max("begun") - F.min("ended")).alias("charges"),
        (F.max_by("begun_total", "day") - F.min_by("ended_total", "day")).alias("amount"),
    ).drop("run")
