"""Queries that load and validate raw CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.plans.ingest import run_ingest
from holdfast.sources.csv_lines import ParsedLines
from holdfast.sources.deliveries import load_deliveries
from holdfast.sources.tables import read_table, write_table
from holdfast.sources.workspace import scratch_folder


def _fields_sql(source_table: str) -> str:
    """Build SQL that parses each CSV record into `fields` (null on malformed quoting) and adds its file's `header`."""
    return f"""
SELECT *, regexp_extract(file_path, '(churn_labels|app_usage|web_visits|claims)\\.csv$', 1) AS table_name,
       line_no = min(line_no) OVER file AS is_header, first_value(fields) OVER (file ORDER BY line_no) AS header
FROM (SELECT *, CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",]*))+') THEN
                [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                 FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] END AS fields
      FROM {source_table})
WINDOW file AS (PARTITION BY drop_id, file_path)
"""


TYPED_LINES_SQL = f"""
WITH cleaned AS (
    SELECT *, [if(f IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None', '<NA>', '#N/A'), NULL, f)
               FOR f IN fields] AS cells
    FROM ({_fields_sql("csv_lines")}) WHERE NOT is_header AND line_text <> '' AND table_name <> ''
), named AS (
    SELECT *, cells[list_position(header, 'member_id')] AS member_text,
           if(table_name = 'churn_labels', cells[list_position(header, 'churn')], NULL) AS churn_text,
           if(table_name = 'churn_labels', cells[list_position(header, 'outreach')], NULL) AS outreach_text,
           if(table_name = 'churn_labels', cells[list_position(header, 'signup_date')], NULL) AS signup_text,
           if(table_name = 'claims', cells[list_position(header, 'diagnosis_date')], NULL) AS diagnosis_text,
           if(table_name IN ('app_usage', 'web_visits'), cells[list_position(header, 'timestamp')], NULL) AS time_text,
           cells[list_position(header, 'url')] AS url, cells[list_position(header, 'title')] AS title,
           cells[list_position(header, 'description')] AS description,
           cells[list_position(header, 'event_type')] AS event_type,
           cells[list_position(header, 'icd_code')] AS icd_code
    FROM cleaned
), typed AS (
    SELECT *, if(regexp_full_match(member_text, '-?[0-9]+'), try_cast(member_text AS BIGINT), NULL) AS member_id,
           if(regexp_full_match(churn_text, '-?[0-9]+'), try_cast(churn_text AS INT), NULL) AS churn,
           if(regexp_full_match(outreach_text, '-?[0-9]+'), try_cast(outreach_text AS INT), NULL) AS outreach,
           if(regexp_full_match(signup_text, '\\d{{4}}-\\d\\d-\\d\\d'),
              try_cast(signup_text AS DATE), NULL) AS signup_date,
           if(regexp_full_match(diagnosis_text, '\\d{{4}}-\\d\\d-\\d\\d'),
              try_cast(diagnosis_text AS DATE), NULL) AS diagnosis_date,
           if(regexp_full_match(time_text, '\\d{{4}}-\\d\\d-\\d\\d[ T]\\d\\d:\\d\\d:\\d\\d'),
              try_strptime(replace(time_text, 'T', ' '), '%Y-%m-%d %H:%M:%S'), NULL) AS "timestamp"
    FROM named
), checked AS (
    SELECT *, CASE WHEN churn_text IS NOT NULL AND churn IS NULL THEN 'churn'
                   WHEN diagnosis_text IS NOT NULL AND diagnosis_date IS NULL THEN 'diagnosis_date'
                   WHEN member_text IS NOT NULL AND member_id IS NULL THEN 'member_id'
                   WHEN outreach_text IS NOT NULL AND outreach IS NULL THEN 'outreach'
                   WHEN signup_text IS NOT NULL AND signup_date IS NULL THEN 'signup_date'
                   WHEN time_text IS NOT NULL AND "timestamp" IS NULL THEN 'timestamp' END AS failing
    FROM typed
)
SELECT *, CASE WHEN fields IS NULL OR header IS NULL THEN 'bad_quoting'
               WHEN len(fields) > len(header) THEN 'extra_fields'
               WHEN failing IS NOT NULL THEN 'bad_value' END AS reason
FROM checked
"""


def _load_typed_rows(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    parsed = ParsedLines.of(read_table(spark, data_dir, "csv_lines"), [table_name])
    return parsed.write(scratch_folder(spark, table_name)).rows(table_name)


def csv_scan_web_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all web visit CSV files into one typed table, quarantining invalid rows."""
    return _load_typed_rows(spark, data_dir, "web_visits")


DELIVERED_WEB_VISITS_SQL = f"""
SELECT drop_id, file_path, line_no, member_id, url, title, description, "timestamp" FROM ({TYPED_LINES_SQL})
WHERE table_name = 'web_visits' AND reason IS NULL
"""


def csv_scan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all label CSV files. `churn` is null for scoring-only files."""
    return _load_typed_rows(spark, data_dir, "churn_labels")


DELIVERED_LABELS_SQL = f"""
SELECT drop_id, file_path, line_no, member_id, signup_date, churn, outreach FROM ({TYPED_LINES_SQL})
WHERE table_name = 'churn_labels' AND reason IS NULL
"""


def csv_scan_app_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid rows of all app usage CSV files into one typed table."""
    return _load_typed_rows(spark, data_dir, "app_usage")


DELIVERED_APP_USAGE_SQL = f"""
SELECT drop_id, file_path, line_no, member_id, event_type, "timestamp" FROM ({TYPED_LINES_SQL})
WHERE table_name = 'app_usage' AND reason IS NULL
"""


def csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the quarantine table of invalid CSV lines and their rejection reasons."""
    parsed = ParsedLines.of(read_table(spark, data_dir, "csv_lines"))
    return write_table(
        parsed.rejects(), scratch_folder(spark, "validation"), "quarantine"
    )


REJECTED_LINES_SQL = f"""
SELECT drop_id, file_path, line_no, reason, if(reason = 'bad_value', failing, NULL) AS bad_column, line_text
FROM ({TYPED_LINES_SQL}) WHERE reason IS NOT NULL
"""


def split_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the train and test splits of each delivery, and report each table's source file and load status."""
    deliveries = load_deliveries(
        read_table(spark, data_dir, "csv_lines"), scratch_folder(spark, "deliveries")
    )
    return deliveries.report.drop("loaded_rows", "rejected_rows")


LOAD_REPORT_SQL = f"""
WITH counted AS (
    SELECT *, length(line_text) - length(replace(line_text, '"', '')) AS quotes,
           (sum(quotes) OVER (PARTITION BY drop_id, file_path ORDER BY line_no) - quotes) % 2 = 0
           OR row_number() OVER (PARTITION BY drop_id, file_path ORDER BY line_no) = 2 AS starts_record
    FROM csv_lines
), records AS (
    SELECT drop_id, file_path, min(line_no) AS line_no, string_agg(line_text, chr(10) ORDER BY line_no) AS line_text
    FROM (SELECT *, count_if(starts_record) OVER (PARTITION BY drop_id, file_path ORDER BY line_no) AS n FROM counted)
    GROUP BY drop_id, file_path, n
), files AS (
    SELECT drop_id, file_path, any_value(header) AS header,
           count(*) FILTER (NOT is_header AND line_text <> '') AS lines,
           bool_or(fields IS NULL OR len(fields) > len(header)) AS is_broken
    FROM ({_fields_sql("records")}) GROUP BY ALL
), wanted AS (
    SELECT *, if(split = 'train', ['train/' || table_name || '.csv', table_name || '.csv'],
                 ['test/test_' || table_name || '.csv', 'test_' || table_name || '.csv', table_name || '.csv']) AS paths
    FROM (SELECT *, unnest(['churn_labels', 'app_usage', 'web_visits', 'claims']) AS table_name,
                 unnest([NULL, 'timestamp', 'timestamp', 'diagnosis_date']) AS date_column
          FROM (SELECT DISTINCT drop_id, unnest(['train', 'test']) AS split FROM files))
), chosen AS (
    SELECT w.drop_id, split, table_name, file_path, lines,
           CASE WHEN file_path IS NULL THEN 'missing'
                WHEN is_broken OR NOT list_contains(header, date_column) THEN 'unreadable' ELSE 'loaded' END AS status
    FROM wanted w LEFT JOIN files f ON w.drop_id = f.drop_id AND list_contains(paths, file_path)
    QUALIFY row_number() OVER (PARTITION BY w.drop_id, split, table_name ORDER BY list_position(paths, file_path)) = 1
)
SELECT drop_id, split, table_name, file_path, status, if(status = 'loaded', lines, NULL) AS data_rows FROM chosen
"""


def export_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all export directories and union the four typed tables by name, filling missing columns with null."""
    ingested = run_ingest(
        read_table(spark, data_dir, "export_lines"),
        output_dir or scratch_folder(spark, "ingest"),
    )
    table_dfs = [
        df.selectExpr(
            "drop_id",
            "split",
            f"'{name}' AS table_name",
            "* EXCEPT (drop_id, split, file_path)",
        )
        for name, df in ingested.tables.items()
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    trailing_cols = ["timestamp", "icd_code", "diagnosis_date"]
    return union_df.select(
        *[name for name in union_df.columns if name not in trailing_cols],
        *trailing_cols,
    )
