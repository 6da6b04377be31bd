"""Fill gaps to build balanced panels: one row per series and month, so row offsets equal month offsets.

Each row is exploded into the months up to the next row of its series. This takes one window pass and
avoids a cross join of series and calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.calendar import day_literal, month_index, months_spanned
from shelfcast.functions.columns import alias_columns
from shelfcast.functions.metrics import total
from shelfcast.functions.parsing import finite_or_null
from shelfcast.operators.panel import Panel
from shelfcast.settings import Roles
from shelfcast.sources.scratch import checkpoint


def _with_gap_months(df: DataFrame, panel: Panel, **extra_cols: Column) -> DataFrame:
    """Add ``extra_cols``, then replicate each row for the adjacent missing months.

    ``_step`` is the offset in months from the source row.
    """
    month, offset = F.col("_month"), F.col("_step")
    first_month, last_month = (
        month_index(day_literal(day)) for day in (panel.first_date, panel.last_date)
    )
    start = F.when(F.row_number().over(panel.by_month) == 1, first_month).otherwise(
        month
    )
    end = F.coalesce(F.lead(month).over(panel.by_month) - 1, last_month)
    return (
        df.withColumn("_month", month_index(panel.day))
        .withColumns({"_steps": F.sequence(start - month, end - month), **extra_cols})
        .withColumn("_step", F.explode("_steps"))
        .withColumn(
            panel.roles.date,
            F.when(offset == 0, panel.day).otherwise(F.add_months(panel.day, offset)),
        )
    )


def fill_month_gaps(panel: Panel) -> DataFrame:
    """Return the current target, prices and discount for every series and month, flagging new rows as ``added``.

    Added rows have a zero target and discount, and both prices are forward-filled from the last known list price.
    """
    roles = panel.roles
    current_df = panel.current(panel.series).rows
    list_price = (
        F.col(roles.list_price)
        if roles.list_price in current_df.columns
        else F.lit(None).cast("double")
    )
    ffill_window = panel.by_month.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    dense_df = _with_gap_months(
        current_df,
        panel,
        _list_price=F.last(list_price, ignorenulls=True).over(ffill_window),
    )
    ffill_price = F.when(F.col("_step") > 0, F.col("_list_price"))
    is_added = F.col("_step") != 0
    defaults = {
        roles.target: 0.0,
        roles.list_price: ffill_price,
        roles.price: ffill_price,
        roles.discount: 0.0,
    }
    filled_cols = {
        name: F.when(is_added, default).otherwise(F.col(name))
        for name, default in defaults.items()
        if name in current_df.columns
    }
    return dense_df.select(
        *roles.cell, *alias_columns(filled_cols), is_added.alias("added")
    )


def missing_spans(panel: Panel) -> DataFrame:
    """Return each series' contiguous ranges of missing months, labelled ``late_start``, ``pause`` or ``early_end``."""
    first_date = day_literal(panel.first_date)
    last_date = day_literal(panel.last_date)
    adjacent_dates = {
        "_before": F.lag(panel.day).over(panel.by_month),
        "_after": F.lead(panel.day).over(panel.by_month),
    }
    preceding_gap = F.struct(
        F.when(F.col("_before").isNull(), "late_start")
        .otherwise("pause")
        .alias("kind"),
        F.coalesce(F.add_months("_before", 1), first_date).alias("first_missing"),
        F.add_months(panel.day, -1).alias("last_missing"),
    )
    trailing_gap = F.struct(
        F.lit("early_end").alias("kind"),
        F.when(F.col("_after").isNull(), F.add_months(panel.day, 1)).alias(
            "first_missing"
        ),
        last_date.alias("last_missing"),
    )
    return (
        panel.current(panel.series)
        .rows.withColumns(adjacent_dates)
        .select(*panel.keys, F.inline(F.array(preceding_gap, trailing_gap)))
        .where("first_missing <= last_missing")
        .withColumn(
            "n_months", months_spanned(F.col("first_missing"), F.col("last_missing"))
        )
    )


def aggregate_monthly_sales(sales_lines: DataFrame, roles: Roles = Roles()) -> Panel:
    """Aggregate sales lines into a monthly panel with ``n_lines``, the total target and the maximum discount.

    Lines with a null key or date are dropped. Months without any lines have no row.
    """
    month = F.trunc(roles.date, "month").alias(roles.date)
    monthly_df = (
        sales_lines.dropna(subset=roles.cell)
        .groupBy(*roles.keys, month)
        .agg(
            F.count("*").alias("n_lines"),
            total(finite_or_null(F.col(roles.target))).alias(roles.target),
            F.coalesce(F.max(finite_or_null(F.col(roles.discount))), F.lit(0.0)).alias(
                roles.discount
            ),
        )
    )
    return Panel(checkpoint(monthly_df), roles)


def zero_fill_missing_months(sales: Panel) -> DataFrame:
    """Add a row of zeros for each month that a series is missing in the output of ``aggregate_monthly_sales``."""
    measures = {
        name: F.when(F.col("_step") == 0, F.col(name)).otherwise(0)
        for name in sales.measures
    }
    return _with_gap_months(sales.rows, sales).select(
        *sales.roles.cell, *alias_columns(measures)
    )
