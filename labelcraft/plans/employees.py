"""Employee records: render, parse, look up and append.

The records service of the original work listed, fetched and added
employees over HTTP.  Here its data work runs as batch jobs over the stored
``employees`` table and the ``employee_requests`` bodies: records rendered
as JSON, request bodies parsed and validated, lookups as a semi-join, and
valid requests appended to the store with no uniqueness check while bad
bodies go to a quarantine table with the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labelcraft.functions.json import parsed_body, records_from_json, records_to_json, string_field
from labelcraft.operators.tables import lookup_by_key
from labelcraft.session import dataset_home, fresh_dir, read_table
from labelcraft.sources.sinks import append_records, write_table

FIELDS = ("id", "name", "title")
STORE_COLUMNS = "id string, name string, title string, origin string, request_id bigint"


def employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employees")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "employee_requests")


def invalid_reason(body: Column | str) -> Column:
    """Why a request body is rejected, or null when it is valid."""
    b = F.col(body) if isinstance(body, str) else body
    value = parsed_body(b)
    reason = F.when(b.isNull(), F.lit("null body")).when(value.isNull(), F.lit("not one complete JSON object"))
    for key in FIELDS:
        reason = reason.when(string_field(value, key).isNull(), F.lit(f"missing or non-string {key}"))
    return reason


def parse_requests(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``id, name, title, valid`` and ``reason`` parsed from the body."""
    return df.select("*", *records_from_json(body, FIELDS), invalid_reason(body).alias("reason"))


def ingest_requests(parsed: DataFrame, store: str, quarantine: str) -> None:
    """Append valid requests to the store and bad ones to the quarantine."""
    valid = parsed.where(F.col("valid")).select(
        *FIELDS, F.lit("request").alias("origin"), F.col("request_id").cast("long")
    )
    append_records(valid, store)
    bad = parsed.where(~F.col("valid")).select("request_id", "received_at", "body", "reason")
    append_records(bad, quarantine)


def records_to_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return employees(spark, data_dir).select("id", records_to_json(*FIELDS).alias("json"))


def records_from_json_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests(spark, data_dir).select("request_id", *records_from_json("body", FIELDS))


def employee_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records whose id was requested by any request body that holds
    a string id (exact comparison)."""
    asked = requests(spark, data_dir).select(string_field(parsed_body("body"), "id").alias("id"))
    return lookup_by_key(employees(spark, data_dir), "id", asked.where(F.col("id").isNotNull()), "id").select(*FIELDS)


def employee_request_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed a new store with the stored employees, append every valid request
    (no uniqueness check), quarantine the rest, and return the store."""
    run = fresh_dir(spark, data_dir, "employee_store")
    store, quarantine = f"{run}/store", f"{run}/quarantine"
    seed = employees(spark, data_dir).select(
        *FIELDS, F.lit("store").alias("origin"), F.lit(None).cast("long").alias("request_id")
    )
    append_records(seed, store)
    ingest_requests(parse_requests(requests(spark, data_dir)), store, quarantine)
    return spark.read.schema(STORE_COLUMNS).parquet(store)


def merged_records(stored: DataFrame, requests: DataFrame) -> DataFrame:
    """``id, name, title, origin``: exactly one current record for each id.

    ``requests(id, name, title, received_at, request_id)`` replace stored
    records; the latest counts, and of equally late ones the one with the larger
    ``request_id``. Of several stored records the first by name and title
    counts, nulls last. Merging the same requests again changes nothing.
    """
    record = F.struct("name", "title")
    first = F.struct(F.col("name").isNull(), "name", F.col("title").isNull(), "title", record.alias("record"))
    last = F.struct("received_at", "request_id", record.alias("record"))
    newest = requests.groupBy("id").agg(F.max(last)["record"].alias("requested"))
    kept = stored.groupBy("id").agg(F.min(first)["record"].alias("stored"))
    both = kept.join(newest, "id", "full")
    current = F.coalesce("requested", "stored")
    return both.select(
        "id", current["name"].alias("name"), current["title"].alias("title"),
        F.when(F.col("requested").isNotNull(), "request").otherwise("store").alias("origin"),
    )


def employee_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid requests into the stored employees, write the merged
    store to a table that each run replaces, and read it back."""
    merged = merged_records(employees(spark, data_dir), parse_requests(requests(spark, data_dir)).where(F.col("valid")))
    return write_table(merged, f"{dataset_home(spark, data_dir)}/tables/employees")


# ------------------------------------------------------- expected results
# DuckDB statements over the input tables (as views under their own names)
# that state the exact result of the jobs above; the tests compare them.

RECORD_JSON_SQL = "SELECT id, CAST(json_object('id', id, 'name', name, 'title', title) AS VARCHAR) AS json FROM employees"

_CHECKED_BODIES_SQL = """
SELECT request_id, CASE WHEN json_valid(body) THEN body END AS j FROM employee_requests
"""


def _string_value_sql(key: str) -> str:
    return f"CASE WHEN json_type(j) = 'OBJECT' AND json_type(j, '$.{key}') = 'VARCHAR' THEN j ->> '$.{key}' END"


PARSED_REQUESTS_SQL = f"""
SELECT request_id, {_string_value_sql('id')} AS id, {_string_value_sql('name')} AS name,
       {_string_value_sql('title')} AS title,
       coalesce(({_string_value_sql('id')}) IS NOT NULL AND ({_string_value_sql('name')}) IS NOT NULL
         AND ({_string_value_sql('title')}) IS NOT NULL, false) AS valid
FROM ({_CHECKED_BODIES_SQL})
"""

REQUESTED_RECORDS_SQL = f"""
SELECT id, name, title FROM employees
WHERE id IN (SELECT {_string_value_sql('id')} FROM ({_CHECKED_BODIES_SQL}))
"""

STORE_AFTER_APPEND_SQL = f"""
SELECT id, name, title, 'store' AS origin, CAST(NULL AS BIGINT) AS request_id FROM employees
UNION ALL
SELECT id, name, title, 'request', request_id FROM ({PARSED_REQUESTS_SQL}) WHERE valid
"""

CURRENT_RECORDS_SQL = f"""
WITH r AS (SELECT p.id, p.name, p.title FROM ({PARSED_REQUESTS_SQL}) p JOIN employee_requests q USING (request_id) WHERE p.valid
           QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY q.received_at DESC, request_id DESC) = 1),
s AS (SELECT id, name, title FROM employees
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, title NULLS LAST) = 1)
SELECT id, name, title, 'request' AS origin FROM r
UNION ALL SELECT id, name, title, 'store' FROM s WHERE id NOT IN (SELECT id FROM r)
"""
