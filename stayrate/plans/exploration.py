"""Exploratory churn analysis: segment churn rates, revenue impact and chart datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayrate.functions.labels import is_labelled
from stayrate.functions.measures import churn_pct, exact_mean
from stayrate.functions.parsing import lifetime_total
from stayrate.operators import distributions, inference, sampling, segments
from stayrate.operators.features import with_signup_index
from stayrate.plans.features import feature_view, freeze, publish
from stayrate.plans.ingestion import populate_database
from stayrate.schema import CATEGORICAL_ATTRIBUTES, PRICE_INDEX, SUBSCRIBERS
from stayrate.sources.database import Database
from stayrate.sources.storage import join_path, new_run_folder
from stayrate.sources.tables import load, stored, write_tables

TENURE_BIN_MONTHS = 5
SCATTER_POINTS_PER_CLASS = 1_000
BASELINE_SEGMENTS = {"internet_service": "DSL", "contract": "Two year"}


def _load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "subscribers")


def _compute_charges_box_stats(accounts: DataFrame) -> DataFrame:
    stats_df = distributions.box_stats(accounts, "monthly_charges")
    return stats_df.withColumnRenamed("median", "median_bill")


def _compute_tenure_histogram(accounts: DataFrame) -> DataFrame:
    return distributions.stacked_histogram(accounts, "tenure", TENURE_BIN_MONTHS)


def _compute_findings(accounts: DataFrame) -> DataFrame:
    contract = F.col("contract")
    service = F.col("internet_service")
    rates = F.struct(
        F.count("*").alias("accounts"),
        churn_pct(contract == "Month-to-month").alias("month_to_month_pct"),
        churn_pct(contract == "Two year").alias("two_year_pct"),
        churn_pct(service == "Fiber optic").alias("fiber_pct"),
        churn_pct(service == "DSL").alias("dsl_pct"),
    )
    return (
        inference.welch_tests(accounts, ["monthly_charges"])
        .withColumn("rates", accounts.filter(is_labelled()).agg(rates).scalar())
        .select(
            "rates.*",
            F.col("mean_no").alias("mean_bill_retained"),
            F.col("mean_yes").alias("mean_bill_churned"),
            "significant",
        )
    )


def write_report(accounts: DataFrame, folder: str) -> DataFrame:
    """Overwrite the key findings and five chart tables in ``folder`` and return the findings."""
    spark = accounts.sparkSession
    write_tables(
        spark,
        folder,
        findings=lambda: _compute_findings(accounts),
        churn_by_contract=lambda: segments.compute_label_distribution(
            accounts, ["contract"]
        ),
        churn_by_internet_service=lambda: segments.compute_label_distribution(
            accounts, ["internet_service"]
        ),
        bill_box_stats=lambda: _compute_charges_box_stats(accounts),
        tenure_histogram=lambda: _compute_tenure_histogram(accounts),
        tenure_bill_grid=lambda: distributions.tenure_bill_grid(accounts),
    )
    return spark.read.parquet(join_path(folder, "findings"))


def churn_driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report from the published feature view and return the key findings."""
    return write_report(
        feature_view(spark, data_dir), new_run_folder(spark, "churn-report")
    )


def write_report_from_database(
    spark: SparkSession,
    database: Database,
    folder: str,
    accounts_table: str = "subscribers",
    index_table: str = "price_index",
) -> DataFrame:
    """Snapshot the features built from database tables, write the report and return the findings.

    Each table is extracted once, without transformation. This avoids a database scan per chart
    and keeps the database's collation and decimal rounding rules from affecting the results.
    """

    def extract_table(table: str, schema: StructType) -> DataFrame:
        df = database.query(spark, f"SELECT * FROM {table}").to(schema)
        return stored(df, new_run_folder(spark, "database-copy"))

    features_df = publish(
        extract_table(accounts_table, SUBSCRIBERS),
        extract_table(index_table, PRICE_INDEX),
    )
    snapshot_df = freeze(features_df, join_path(folder, "snapshot"))
    row_counts = F.count("*").alias("frozen_rows"), F.count("cpi_at_signup").alias(
        "indexed_rows"
    )
    t_test_df = inference.welch_tests(features_df, ["monthly_charges"]).select(
        F.struct("t_stat", "dof")
    )
    findings_df = write_report(features_df, folder)
    return findings_df.withColumns(
        {
            "sizes": snapshot_df.agg(F.struct(*row_counts)).scalar(),
            "test": t_test_df.scalar(),
        }
    ).select(
        "sizes.*", *findings_df.drop("significant").columns, "test.*", "significant"
    )


def database_churn_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a database and return its key findings and Welch's t-test on monthly charges."""
    database = Database.from_environment(spark)
    populate_database(spark, data_dir, database)
    return write_report_from_database(
        spark, database, new_run_folder(spark, "database-report")
    )


def churn_rate_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each contract type."""
    return segments.compute_churn_rates(_load_accounts(spark, data_dir), ["contract"])


def segment_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month-to-month accounts with their churn driver columns."""
    month_to_month_df = _load_accounts(spark, data_dir).filter(
        F.col("contract") == "Month-to-month"
    )
    return month_to_month_df.select(
        "customer_id",
        "tenure",
        "internet_service",
        "payment_method",
        "monthly_charges",
        "churn",
    )


def segment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the label distribution for each contract type and each internet service."""
    return segments.compute_label_distribution(
        _load_accounts(spark, data_dir), ["contract", "internet_service"]
    )


def relative_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative churn risk for internet services versus DSL and contracts versus two-year."""
    return segments.compute_relative_risk(
        _load_accounts(spark, data_dir), BASELINE_SEGMENTS
    )


def riskiest_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten combinations of contract and payment method by churn rate."""
    return segments.get_riskiest_segments(
        _load_accounts(spark, data_dir), ["contract", "payment_method"]
    )


def tenure_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rates by contract type and tenure cohort (0-6, 7-24 and 25+ months)."""
    cohort = segments.tenure_cohort().alias("cohort")
    rates_df = segments.compute_churn_rates(
        _load_accounts(spark, data_dir), ["contract", cohort]
    )
    return segments.with_share_of_churn(rates_df)


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly hazard rate and survival probability by contract type."""
    return segments.compute_survival_curves(
        _load_accounts(spark, data_dir), ["contract"]
    )


def inflation_cohort_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn rate and mean tenure for cohorts based on the price index at signup."""
    enriched_df = with_signup_index(
        _load_accounts(spark, data_dir), load(spark, data_dir, "price_index")
    )
    cohort = segments.price_cohort().alias("cohort")
    return segments.compute_churn_rates(
        enriched_df, [cohort], [exact_mean("tenure").alias("mean_tenure")]
    )


def overpayer_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn for accounts billed above their contract type's mean against the rest."""
    return segments.compute_overpayer_churn_rates(_load_accounts(spark, data_dir))


def fiber_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare fiber and DSL on price and churn within each contract type."""
    return segments.compare_fiber_to_dsl(_load_accounts(spark, data_dir))


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total, retained and lost recurring revenue."""
    return segments.summarize_revenue(_load_accounts(spark, data_dir))


def revenue_loss_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down lost MRR by each categorical attribute."""
    return segments.compute_revenue_loss(
        _load_accounts(spark, data_dir), CATEGORICAL_ATTRIBUTES
    )


def headline_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each contract type's churn rate, mean charges and revenue for a report."""
    return segments.format_report_labels(_load_accounts(spark, data_dir))


def charges_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of monthly charges per churn class."""
    return _compute_charges_box_stats(_load_accounts(spark, data_dir))


def charges_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts whose monthly charges are outliers within their churn class."""
    charges_df = _load_accounts(spark, data_dir).select(
        "customer_id", "churn", "monthly_charges"
    )
    return distributions.outliers(charges_df, "monthly_charges")


def approx_charge_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of monthly and total charges per churn class with single-pass sketches."""
    total_charges = lifetime_total(F.col("total_charges"))
    accounts = _load_accounts(spark, data_dir).withColumn(
        "total_charges", total_charges
    )
    return distributions.sketched_quartiles(
        accounts, ["monthly_charges", "total_charges"]
    )


def tenure_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per churn class in five-month tenure bins."""
    return _compute_tenure_histogram(_load_accounts(spark, data_dir))


def revenue_risk_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin churn and lost revenue by tenure and monthly charges to show high-risk combinations."""
    return distributions.tenure_bill_grid(_load_accounts(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small stratified sample, with weights, for plotting tenure against monthly charges."""
    points_df = _load_accounts(spark, data_dir).select(
        "customer_id", "churn", "tenure", "monthly_charges"
    )
    return sampling.sample_per_class(points_df.dropna(), SCATTER_POINTS_PER_CLASS)
