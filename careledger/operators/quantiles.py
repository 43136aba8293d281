"""Exact quantiles for groups that are too large for a single task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careledger.functions.columns import all_not_null
from careledger.functions.numbers import floor_div


def compute_daily_quantiles(
    df: DataFrame,
    day_col: str,
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: int,
) -> DataFrame:
    """Compute the named quantiles of an integer column per day, interpolated at zero-based rank ``q * (n - 1)``.

    Spark's ``percentile`` keeps all distinct values of a group in memory. Instead, a histogram locates the buckets
    containing the target ranks, and only those are sorted, each with at most ``bucket_width`` distinct values.
    The target buckets are broadcast (at most two per quantile and calendar day). ``df`` is scanned twice.
    """
    bucketed_df = df.filter(all_not_null(value_col)).select(
        day_col, value_col, floor_div(value_col, bucket_width).alias("bucket")
    )
    target_ranks = {name: f"({q}D * (n - 1))" for name, q in quantiles.items()}
    histogram = (
        bucketed_df.groupBy(day_col, "bucket")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {day_col}) AS n",
            f"sum(count) OVER (PARTITION BY {day_col} ORDER BY bucket) - count AS below",
        )
    )
    is_target_bucket_sql = " OR ".join(
        f"(below <= ceil({rank}) AND floor({rank}) < below + count)"
        for rank in target_ranks.values()
    )
    ranked_values = (
        bucketed_df.join(
            F.broadcast(histogram.filter(is_target_bucket_sql).drop("count")),
            [day_col, "bucket"],
        )
        .groupBy(day_col, "bucket", "n", "below", value_col)
        .count()
        .selectExpr(
            "*",
            f"below + sum(count) OVER (PARTITION BY {day_col}, bucket ORDER BY {value_col}) - count AS first_rank",
        )
    )

    def build_interpolation_sql(rank: str) -> str:
        lower, upper = (
            f"max({value_col}) FILTER (WHERE first_rank <= {round_fn}({rank}))"
            for round_fn in ("floor", "ceil")
        )
        return f"{lower} + ({upper} - {lower}) * max({rank} - floor({rank}))"

    return ranked_values.groupBy(day_col).agg(
        *(
            F.expr(f"{build_interpolation_sql(rank)} AS {name}")
            for name, rank in target_ranks.items()
        )
    )
