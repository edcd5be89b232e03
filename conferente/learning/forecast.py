"""Linear trend forecast of each supplier's taxes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from conferente.functions.dates import issue_day, format_month_index, to_month_index
from conferente.functions.taxes import declared_tax_cents
from conferente.models.silver import read_production_invoices

MIN_MONTHS = 6
HALF_CENT = 0.005


def supplier_tax_forecast(
    spark: SparkSession, data_dir: str, closing_month: str = "2024-12", horizon: int = 3
) -> DataFrame:
    """Forecast each supplier's monthly taxes after the closing month by least-squares regression.

    Months without invoices count as zero and add nothing to the regression sums, and months are
    evenly spaced. The fit therefore needs a single aggregation and no gap-filled time series.
    """
    closing_index = to_month_index(lit(date.fromisoformat(f"{closing_month}-01")))
    # x is the offset in months from the closing month, so the series ends at x = 0.
    x, tax_cents = col("x"), declared_tax_cents()
    sums = (
        read_production_invoices(spark, data_dir)
        .withColumn("x", to_month_index(issue_day()) - closing_index)
        .filter(col("emit_cnpj").isNotNull() & (x <= 0))
        .groupBy("emit_cnpj")
        .agg(
            (1 - F.min(x)).alias("months"),
            (F.sum(tax_cents) / 100).alias("sum_y"),
            (F.sum(x * tax_cents) / 100).alias("sum_xy"),
        )
        .filter(col("months") >= MIN_MONTHS)
    )
    n = sums.months.cast("double")
    mean_x = (1 - n) / 2
    slope = (sums.sum_xy - mean_x * sums.sum_y) / (n * (n * n - 1) / 12)
    prediction = sums.sum_y / n + slope * (x - mean_x)
    return sums.withColumn("x", explode(sequence(lit(1), lit(horizon)))).select(
        "emit_cnpj",
        format_month_index(closing_index + x).alias("ano_mes"),
        "months",
        when(prediction < HALF_CENT, 0.0).otherwise(prediction).alias("forecast"),
    )
