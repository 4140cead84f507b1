"""Parse alert documents and flatten them into a table of alerts.

A payload contains ``notification_count`` and the array ``sales_alert``, whose entries have no fixed schema.
Payloads are parsed as variants. A variant serialises with sorted keys and no trailing zeros in its
numbers, so equal alerts produce the same JSON regardless of their original formatting.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, count_if, expr

from tillmark.operators.frames import join_skewed
from tillmark.sources.documents import DOCUMENT_KEY, has_payload
from tillmark.sources.payloads import with_parsed_body

ENVELOPE_COLUMNS = ["alert_week", "user_id", "notification_count"]
ALERT_COLUMNS = [*ENVELOPE_COLUMNS, "sku_id", "deviation_pct"]

# 7 and 7.0 serialise to the same record, but only 7 parses as an integer, so max() keeps the non-null value.
DISTINCT_ALERTS_SQL = """
    SELECT alert_week, user_id, max(notification_count) AS notification_count, max(sku_id) AS sku_id,
           max(deviation_pct) FILTER (WHERE abs(deviation_pct) < DOUBLE('Infinity')) AS deviation_pct, record
    FROM {rows} GROUP BY record, alert_week, user_id"""


def active_vendor_users(vendor_users: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the distinct users employed by a vendor that appears in ``sales``."""
    staff = vendor_users.filter("vendor_flag = 'Y' AND user_id IS NOT NULL")
    active_staff = join_skewed(
        staff, sales.select("vendor_id").distinct(), ["vendor_id"], "left_semi"
    )
    return active_staff.select("user_id").distinct()


def parse_documents(documents: DataFrame) -> DataFrame:
    """Parse each document's payload and assign a ``status``, without a shuffle.

    'ok' documents get ``notification_count``, ``alert_count`` and ``alerts``. 'rejected' documents keep their
    raw text in ``rejected_payload``. The rest are 'empty'.
    """
    decoded = with_parsed_body(documents).withColumn("filled", has_payload())
    extracted = decoded.selectExpr(
        "*",
        "try_variant_get(body, '$.notification_count') AS stated_count",
        "try_variant_get(body, '$.sales_alert', 'array<variant>') AS entries",
    )
    is_valid = """
        schema_of_variant(stated_count) = 'BIGINT' AND try_cast(stated_count AS INT) IS NOT NULL
        AND forall(entries, entry -> try_cast(entry AS STRUCT<sku_id: VARIANT>) IS NOT NULL)"""
    return extracted.withColumn("ok", expr(is_valid)).selectExpr(
        *DOCUMENT_KEY,
        "CASE WHEN ok THEN 'ok' WHEN filled THEN 'rejected' ELSE 'empty' END AS status",
        "IF(ok, try_cast(stated_count AS INT), NULL) AS notification_count",
        "IF(ok, size(entries), NULL) AS alert_count",
        "IF(ok, entries, NULL) AS alerts",
        "IF(filled AND ok IS NOT TRUE, payload, NULL) AS rejected_payload",
    )


def document_statuses(parsed: DataFrame) -> DataFrame:
    """Return the distinct documents with their status, notification count and alert count."""
    return parsed.select(
        *DOCUMENT_KEY, "status", "notification_count", "alert_count"
    ).distinct()


def rejected_documents(parsed: DataFrame) -> DataFrame:
    """Return the distinct rejected documents with their raw payloads."""
    return (
        parsed.filter("status = 'rejected'")
        .selectExpr(*DOCUMENT_KEY, "rejected_payload AS payload")
        .distinct()
    )


def _cast_field_sql(
    key: str, sql_type: str, *, numbers: str | None = None, text: str | None = None
) -> str:
    """Build SQL that casts ``fields[key]`` if its type matches ``numbers`` or it is a string matching ``text``."""
    value = f"fields['{key}']"
    value_type = f"schema_of_variant({value})"
    string_value = f"try_cast({value} AS STRING)"
    cases = []
    if numbers:
        cases.append(
            f"WHEN {value_type} RLIKE '^({numbers})' THEN try_cast({value} AS {sql_type})"
        )
    if text is not None:
        cases.append(
            f"WHEN {value_type} = 'STRING' AND {string_value} RLIKE r'{text}' THEN try_cast({string_value} AS {sql_type})"
        )
    return f"CASE {' '.join(cases)} END AS {key}"


def explode_alerts(parsed: DataFrame, *, with_rejects: bool = False) -> DataFrame:
    """Return one row per alert, including duplicates, with typed ``ALERT_COLUMNS`` and the full JSON in ``record``.

    An alert inherits week, user and count from its document unless it overrides them. A value of the
    wrong type is null in its typed column but preserved in ``record``. ``with_rejects`` adds a row for
    each rejected document; only these rows have a non-null ``rejected`` column.
    """
    envelope_sql = ", ".join(
        f"'{key}', CAST({key} AS VARIANT)" for key in ENVELOPE_COLUMNS
    )
    rejected_sql = f"IF(status = 'rejected', struct({', '.join(DOCUMENT_KEY)}, rejected_payload AS payload), NULL)"
    entries_sql = (
        "nvl2(rejected, array(CAST(NULL AS VARIANT)), alerts)"
        if with_rejects
        else "alerts"
    )
    return (
        parsed.selectExpr(
            f"{rejected_sql} AS rejected", f"map({envelope_sql}) AS envelope", "alerts"
        )
        .selectExpr("rejected", "envelope", f"explode({entries_sql}) AS alert")
        .selectExpr(
            "rejected", "envelope", "CAST(alert AS MAP<STRING, VARIANT>) AS own"
        )
        .selectExpr(
            "rejected",
            "map_concat(map_filter(envelope, (key, _) -> own[key] IS NULL), own) AS fields",
        )
        .selectExpr(
            _cast_field_sql(
                "alert_week", "DATE", text=r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
            ),
            _cast_field_sql("user_id", "STRING", text=""),
            _cast_field_sql("notification_count", "INT", numbers="BIGINT"),
            _cast_field_sql("sku_id", "BIGINT", numbers="BIGINT", text=r"^[0-9]+\z"),
            _cast_field_sql("deviation_pct", "DOUBLE", numbers="BIGINT|DECIMAL|DOUBLE"),
            "to_json(to_variant_object(fields)) AS record",
            "rejected",
        )
    )


def flatten(parsed: DataFrame) -> DataFrame:
    """Return the output of ``explode_alerts``, deduplicated on all alert keys and values."""
    return parsed.sparkSession.sql(DISTINCT_ALERTS_SQL, rows=explode_alerts(parsed))


def collect_alert_keys(alerts: DataFrame) -> list[str]:
    """Collect the distinct keys of the flattened alerts: envelope keys first, then the rest sorted."""
    key_rows = (
        alerts.selectExpr("explode(json_object_keys(record))").distinct().collect()
    )
    return ENVELOPE_COLUMNS + sorted(
        {row[0] for row in key_rows} - set(ENVELOPE_COLUMNS)
    )


def to_string_maps(alerts: DataFrame) -> DataFrame:
    """Convert each flattened alert to a map of strings, with nested values as JSON."""
    return alerts.selectExpr("from_json(record, 'map<string, string>') AS fields")


def profile_alert_keys(parsed: DataFrame) -> DataFrame:
    """For each top-level key, count the alerts that contain it, its non-null values and the documents that use it."""
    entries = parsed.selectExpr(
        *DOCUMENT_KEY, "posexplode(alerts) AS (position, alert)"
    ).selectExpr(
        *DOCUMENT_KEY,
        "position",
        "explode(CAST(alert AS MAP<STRING, VARIANT>)) AS (alert_key, value)",
    )
    # Including the position deduplicates copies of a document but keeps duplicate alerts within one array.
    deduplicated = entries.selectExpr(
        "* EXCEPT (value)", "NOT is_variant_null(value) AS filled"
    ).distinct()
    total_alerts = document_statuses(parsed).selectExpr("sum(alert_count)").scalar()
    counts = deduplicated.groupBy("alert_key").agg(
        count("*").alias("alert_count"),
        count_if("filled").alias("filled_count"),
        count_distinct(*DOCUMENT_KEY).alias("document_count"),
    )
    return counts.withColumn("alert_share", col("alert_count") / total_alerts)


def find_conflicting_skus(alerts: DataFrame) -> DataFrame:
    """Return the SKUs, including null, that have different deviations within the same week."""
    sku_weeks = alerts.groupBy("sku_id", "alert_week").agg(
        expr("min(deviation_pct) < max(deviation_pct) AS differ")
    )
    return sku_weeks.filter("differ").select("sku_id").distinct()


def drop_conflicting_alerts(alerts: DataFrame) -> DataFrame:
    """Drop alerts for conflicting SKUs, following the null semantics of SQL's ``NOT IN``.

    A null SKU could be any SKU, so any conflict also removes alerts with a null SKU, and a conflict on
    the null SKU removes all alerts. Spark would plan ``NOT IN`` as a broadcast regardless of size, so this
    uses a plain anti join and applies the two null rules as a filter.
    """
    conflicts = find_conflicting_skus(alerts)
    conflict_counts = conflicts.selectExpr(
        "struct(count(*) AS skus, count(sku_id) AS known)"
    ).scalar()
    return (
        join_skewed(alerts, conflicts, ["sku_id"], "left_anti")
        .withColumn("_conflicts", conflict_counts)
        .filter(
            "_conflicts.skus = 0 OR (sku_id IS NOT NULL AND _conflicts.known = _conflicts.skus)"
        )
        .drop("_conflicts")
    )
