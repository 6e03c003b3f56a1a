"""Sales analytics: salesperson rankings, ABC classification and weekly trends."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, when

from cartonledger.analytics.weeks import fill_missing_weeks
from cartonledger.functions.numbers import sum_or_zero
from cartonledger.scaling.running import running_sums


def salesperson_leaderboard(credited: DataFrame) -> DataFrame:
    """Rank salespeople by cartons sold per team and week. The roster size bounds each window partition."""
    partition_sql = "PARTITION BY week_start, leader"
    team_sold_sql = f"sum(sold) OVER ({partition_sql})"
    salesperson_totals = credited.groupBy("week_start", "leader", "matched_name").agg(
        expr("count(*) AS lines"), sum_or_zero("cartons").alias("sold")
    )
    return salesperson_totals.selectExpr(
        "*",
        f"rank() OVER ({partition_sql} ORDER BY sold DESC) AS rank",
        f"IF({team_sold_sql} > 0, sold / {team_sold_sql}, NULL) AS team_share",
    )


def classify_abc(
    credited: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each location's SKUs an ABC class by cumulative share of cartons sold.

    A SKU is A if higher-ranked SKUs total less than ``a_percent``, B if less than ``b_percent``, and C otherwise.
    """
    totals = credited.groupBy("location", "sku").agg(
        expr("sum(cartons) AS sold"), expr("1 AS skus")
    )
    ranked = running_sums(
        totals.filter("sold > 0"), ["location"], [desc("sold"), "sku"], "sold", "skus"
    )
    prior_x100 = col("sold_before") * 100
    total = col("sold_overall")
    abc_class = (
        when(prior_x100 < total * a_percent, "A")
        .when(prior_x100 < total * b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class).selectExpr(
        "location",
        "sku",
        "sold",
        "skus_before + 1 AS rank",
        "IF(skus_before + 1 = skus_overall, 1D, (sold_before + sold) / sold_overall) AS cumulative_share",
        "abc_class",
    )


def compute_weekly_trend(credited: DataFrame, calendar: Sequence[date]) -> DataFrame:
    """Compute weekly cartons sold per location and SKU, with week-over-week change and a four-week moving average.

    Each series covers every week in ``calendar`` from its first sale onward.
    """
    window_sql = "PARTITION BY location, sku ORDER BY week_start"
    weekly_sales = credited.groupBy("location", "sku", "week_start").agg(
        sum_or_zero("cartons").alias("sold")
    )
    return fill_missing_weeks(weekly_sales, ["location", "sku"], calendar).selectExpr(
        "*",
        f"sold - lag(sold) OVER ({window_sql}) AS change",
        f"avg(sold) OVER ({window_sql} ROWS 3 PRECEDING) AS average_4",
    )
