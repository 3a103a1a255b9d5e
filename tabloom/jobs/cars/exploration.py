"""Exploratory analysis of the numeric and date columns of used-car listings."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.functions import dates
from tabloom.operators.plot_data import boxplot, histogram, scatter_matrix_counts
from tabloom.operators.quantiles import approximate_quantiles, exact_quantiles
from tabloom.operators.reshape import to_long
from tabloom.operators.summaries import describe_columns
from tabloom.plans.materialize import join_group_stats, stage
from tabloom.sources.runs import Run
from tabloom.sources.tables import read_table

QUANTILES = {
    "p01": 0.01,
    "p20": 0.2,
    "q1": 0.25,
    "p40": 0.4,
    "median": 0.5,
    "p60": 0.6,
    "q3": 0.75,
    "p80": 0.8,
    "p99": 0.99,
}
HISTOGRAM_BINS = {"price": 10, "mileage": 8}


def used_cars_exploration(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Compute summary statistics, exact quantiles and missing counts for year, price and mileage.

    Repeated listings are not deduplicated. Also writes price and mileage histograms to the run
    output.
    """
    cars = read_table(spark, data_dir, "used_cars")
    with Run(spark, "used_cars_exploration", output_dir) as run:

        def write_histogram(column: str) -> None:
            run.write(
                f"{column}_histogram", histogram(cars, column, HISTOGRAM_BINS[column])
            )

        for column in HISTOGRAM_BINS:
            run.in_background(write_histogram, column)
        summary = describe_columns(
            cars, ["model_year", "price", "mileage"], QUANTILES
        ).select(
            *["variable", "n", "n_missing", "minimum", *QUANTILES, "maximum", "mean"],
            (F.col("maximum") - F.col("minimum")).alias("range_width"),
            (F.col("q3") - F.col("q1")).alias("iqr"),
            "variance",
            "sd",
        )
        return run.write("summary", summary)


def used_cars_quantiles_approx(
    spark: SparkSession, data_dir: str, *, rank_error: float = 0.001
) -> DataFrame:
    """Approximate price and mileage quantiles per model to within `rank_error`, in a single pass."""
    cars = read_table(spark, data_dir, "used_cars")
    long_df = to_long(
        cars, {name: F.col(name) for name in ("price", "mileage")}, ["model"]
    )
    percentiles = [1, 25, 50, 75, 99]
    return approximate_quantiles(
        long_df, "value", percentiles, rank_error, ["model", "variable"]
    )


def used_cars_boxplots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for price and mileage, including outlier counts."""
    cars = read_table(spark, data_dir, "used_cars")
    long_df = to_long(cars, {name: F.col(name) for name in ("price", "mileage")})
    return boxplot(long_df, "value", ["variable"])


def used_cars_price_mileage_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings in bins of 5,000 miles by 500 dollars for a price vs. mileage scatter plot."""
    bin_counts = scatter_matrix_counts(
        read_table(spark, data_dir, "used_cars"), {"mileage": 5000, "price": 500}
    )
    return bin_counts.select("x_start", "y_start", "n").toDF(
        "mileage_from", "price_from", "n"
    )


def registration_date_ages(
    spark: SparkSession, data_dir: str, *, as_of: str = "2023-07-03"
) -> DataFrame:
    """Parse each listing's free-text registration date and compute the car's age on `as_of`.

    Age is reported in days, average-length years, completed years and fractional calendar years.
    Unparseable dates yield nulls.
    """
    cars = read_table(spark, data_dir, "used_cars")
    as_of_date = date.fromisoformat(as_of)
    parsed = cars.withColumn("registered_on", dates.parse_date("first_registered"))
    return parsed.select(
        "listing_id",
        "registered_on",
        dates.age_in_days("registered_on", as_of_date).alias("age_days"),
        dates.duration_in_years("registered_on", as_of_date).alias("duration_years"),
        dates.whole_years("registered_on", as_of_date).alias("whole_years"),
        dates.calendar_years("registered_on", as_of_date).alias("calendar_years"),
    )


def used_cars_stock_by_age(
    spark: SparkSession,
    data_dir: str,
    *,
    stocktaking: str = "2023-07-05",
    as_of: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute listing count, median price and mean mileage by model and age in whole years.

    The result uses ages on the `stocktaking` date. Also writes `current_stock`, which uses ages
    on `as_of` (default: today) and includes that date as a column.
    """
    registered_on = dates.parse_date("first_registered").alias("registered_on")
    listings = read_table(spark, data_dir, "used_cars")
    cars = stage(listings.select("model", "price", "mileage", registered_on))
    as_of_date = date.fromisoformat(as_of) if as_of else date.today()
    with Run(spark, "used_cars_stock_by_age", output_dir) as run:
        run.report(
            current_stock=stock_by_age(cars, as_of_date).withColumn(
                "as_of", F.lit(as_of_date)
            )
        )
        return run.write("stock", stock_by_age(cars, date.fromisoformat(stocktaking)))


def stock_by_age(cars: DataFrame, as_of: date | None = None) -> DataFrame:
    """Aggregate cars by model and `whole_years` from `registered_on` to `as_of` (default: today).

    All rows are counted. Null dates and dates after `as_of` yield a null age, which forms its own
    group.
    """
    group_cols = ["model", "whole_years"]
    with_age = cars.withColumn(
        "whole_years", dates.whole_years("registered_on", as_of or date.today())
    )
    counts = with_age.groupBy(*group_cols).agg(
        F.count("*").alias("n"), F.avg("mileage").alias("mean_mileage")
    )
    stats = join_group_stats(
        counts,
        exact_quantiles(with_age, "price", {"median_price": 0.5}, group_cols),
        group_cols,
    )
    return stats.select(*group_cols, "n", "median_price", "mean_mileage")
