"""Schemas and readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillmark.sources import filesystem

MONEY_TYPE = "decimal(18,2)"

SCHEMAS = {
    "daily_sales": f"""
        sale_date date, sku_id bigint, store_id bigint, vendor_id bigint, amount {MONEY_TYPE}, units bigint,
        return_amount {MONEY_TYPE}, return_units bigint, ly_amount {MONEY_TYPE}, ly_units bigint, load_date date""",
    "promotions": f"""
        promo_id bigint, sku_id bigint, store_id bigint, promo_price {MONEY_TYPE}, promo_name string,
        promo_type string, short_desc string, long_desc string, begin_ts timestamp_ntz,
        end_ts timestamp_ntz, markdown_amount {MONEY_TYPE}, markdown_pct double, effective_price {MONEY_TYPE},
        effective_begin_ts timestamp_ntz, effective_end_ts timestamp_ntz, updated_ts timestamp_ntz,
        clearance boolean, deleted boolean, deleted_date date""",
    "products": """
        sku_id bigint, description string, created_date date, sub_subclass_id bigint, subclass_id bigint,
        category_id bigint, category_name string, class_id bigint, merch_dept_id bigint, dept_id bigint""",
    "stores": """
        store_id bigint, city string, market_id bigint, market_name string, district_id bigint,
        region_id bigint, division_id bigint, division_name string, status_division string,
        office_id bigint, office_name string, lon double, lat double""",
    "vendor_users": """
        user_id string, vendor_id bigint, vendor_name string, parent_id bigint, parent_name string,
        vendor_flag string""",
    "assortment": f"""
        sku_id bigint, store_id bigint, vendor_id bigint, dept_id bigint, created_date date,
        channel string, status string, strategy string, price {MONEY_TYPE}, previous_price {MONEY_TYPE},
        proposed_price decimal(18,4), msrp {MONEY_TYPE}, assorted boolean, promoted boolean, begin_date date,
        end_date date, on_hand bigint, on_order bigint, run_ts timestamp_ntz, updated_ts timestamp_ntz""",
    "price_ladder": f"price {MONEY_TYPE}, approved_price {MONEY_TYPE}",
    "anomalies": """
        grain string, week_end date, week_index int, sku_id bigint, store_id bigint, units bigint,
        deviation double, consecutive_count int, increase boolean""",
    "alert_documents": "alert_week string, user_id string, payload string",
    "tracts": """
        tract_id string, lon double, lat double,
        shapes array<struct<dim: int, rings: array<array<struct<lon: double, lat: double>>>>>""",
    "tracking": """
        play string, entity_id string, step int, sample_ts timestamp_ntz, field_role string, jersey int,
        x double, y double, speed double, distance double, direction double, orientation double,
        acceleration double, sa double""",
    "contact_labels": "contact_id string, step int, entity_1 string, entity_2 string, contact int",
}
SCHEMAS["promotion_changes"] = f"change_id bigint, load_no int, {SCHEMAS['promotions']}"

# Corrupt or missing files must fail the job, even if the cluster is configured to ignore them.
STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}

# A very large partition size prevents file splitting, and an equal open cost prevents packing files together.
_FILE_PER_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a column declared in its schema."""


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path: either a single Parquet file or an optionally partitioned directory."""
    return f"{data_dir}/{name}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read Parquet with an optional schema, raising on missing columns that Spark would silently fill with nulls."""
    reader = spark.read.options(**STRICT_READ_OPTIONS)
    if schema is None:
        return reader.parquet(path)
    df = reader.schema(schema).parquet(path)
    actual_columns = {
        column.lower()
        for column in filesystem.read_parquet_column_names(df) or df.columns
    }
    if missing_columns := [
        column for column in df.columns if column.lower() not in actual_columns
    ]:
        raise MissingColumnError(
            f"{path} lacks the columns {', '.join(missing_columns)}"
        )
    return df


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir``, inferring its schema if none is declared."""
    return read_parquet(spark, table_path(data_dir, name), SCHEMAS.get(name))


def read_one_file_per_partition(scan: DataFrame) -> DataFrame:
    """Re-read a plain Parquet scan with one partition per file, regardless of the number of cores.

    This requires session-level settings, so the result uses a cloned session to avoid affecting other reads.
    """
    if not (files := sorted(scan.inputFiles())):
        return scan
    session = scan.sparkSession.newSession()
    base_conf = dict(
        scan.sparkSession.conf.getAll.items() - session.conf.getAll.items()
    )
    for key, value in (
        base_conf
        | _FILE_PER_PARTITION_CONF
        | {"spark.sql.files.maxPartitionNum": len(files)}
    ).items():
        session.conf.set(key, value)
    return (
        session.read.options(**STRICT_READ_OPTIONS).schema(scan.schema).parquet(*files)
    )
