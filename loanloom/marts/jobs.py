"""Jobs that build the marts from a directory of star schema tables. Orphan fact rows are excluded."""

from pyspark.sql import DataFrame, SparkSession

from loanloom.marts import definitions, publishing
from loanloom.schema.star import FACT, STAR_TABLES
from loanloom.schema.tables import STAGING
from loanloom.sources.warehouse import Warehouse, open_tables


def application_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the 67-column view of applications joined to all their dimensions.

    One row per fact row. Adds a decision label, 0/1 flags and two affordability ratios based on customer income.
    """
    return definitions.build_application_view(open_tables(spark, tables_dir))


def kpis_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report volume, approval, exposure, 90-day default and fraud for each day.

    One row per calendar day that has applications. The default rate is computed over approved applications.
    """
    return definitions.KPIS_DAILY.from_star(open_tables(spark, tables_dir))


def risk_band_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare approval, default, fraud and exposure across the internal risk bands.

    One row per stored band value, including null. Shows whether the bands rank-order risk.
    """
    return definitions.RISK_BAND_ANALYSIS.from_star(open_tables(spark, tables_dir))


def fraud_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track confirmed fraud and digital risk signals by day, state and channel.

    One row per combination that has applications. Reports observed values only, with no model scoring.
    """
    return definitions.FRAUD_MONITORING.from_star(open_tables(spark, tables_dir))


def model_training_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Provide pre-decision features, targets and eligibility flags for the default and fraud models.

    One row per application. Rows that are ineligible for training are flagged, not dropped.
    """
    return definitions.build_training_dataset(application_360(spark, tables_dir))


def training_dataset_point_in_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the training dataset from staging, so that later customer data can't leak into it.

    One row per staged application, with the same columns as the dataset built from the star schema.
    """
    return definitions.build_point_in_time_dataset(
        open_tables(spark, tables_dir)[STAGING]
    )


def target_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the class balance and eligible sample counts of the training dataset.

    One row per combination of decision and outcomes, with null treated as a separate value.
    """
    return definitions.compute_class_balance(
        definitions.build_application_view(
            open_tables(spark, tables_dir), dimensions=()
        )
    )


def publish_marts(
    spark: SparkSession, tables_dir: str, schema: str = "analytics_preview"
) -> DataFrame:
    """Publish the five marts as catalog views over the star schema and list their sizes.

    One row per view. The views are created in a separate schema to avoid overwriting a warehouse's live views.
    """
    warehouse = Warehouse.in_scratch(spark).start_from(
        open_tables(spark, tables_dir), *STAR_TABLES
    )
    publishing.publish(warehouse, schema, layers=False)
    return publishing.list_views(warehouse[FACT], schema)
