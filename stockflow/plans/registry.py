"""Jobs on the client registry: bulk registration and name-quality reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import customers as cust
from stockflow.plans.common import Run, Tables
from stockflow.sources.tables import (AppendableTable, BatchStore, claim_batch, load_table, save_table,
                                      table_path, write_new)

#: Clients whose last purchase, or else registration, lies before this day are inactive: three years to 2026-05-31.
INACTIVE_BEFORE = date(2023, 6, 1)


def registry(spark: SparkSession, data_dir: str, run: Run) -> AppendableTable:
    """The client registry of a data folder, with this run's registrations appended."""
    return AppendableTable(spark, "persons", table_path(data_dir, "persons"),
                           run.path("persons_added"))


def run_registration(spark: SparkSession, persons: AppendableTable, requests: DataFrame,
                     run: Run, batch: str) -> tuple[DataFrame, DataFrame]:
    """Decide one batch, store its outcomes, append the new clients to the registry.

    ``batch`` names these requests for good; other requests under a used name are refused.
    All outcomes are written first, as one table, so they and the numbering are fixed once;
    the registry append then copies the written rows. A run that finds a decided batch
    missing from the registry appends it before it decides its own, so no name and no id is
    given twice. A rerun of the batch returns the same outcomes. The same requests under a
    new name register nobody, since every name they added is then registered.
    """
    claim_batch(BatchStore(spark, run.path("sign_ups")), requests, batch)
    decisions = BatchStore(spark, run.path("sign_up_decisions"))
    for earlier in sorted(decisions.batches().keys() - persons.batches().keys()):
        persons.append(cust.as_registry_rows(_added(decisions.read(earlier))), earlier)
    if batch not in decisions.batches():
        added, rejected = cust.register_customers(persons.current(), requests)
        decisions.write_once(added.unionByName(rejected, allowMissingColumns=True), batch)
    decided = decisions.read(batch)
    persons.append(cust.as_registry_rows(_added(decided)), batch)
    return _added(decided), decided.filter("reason IS NOT NULL").select("request_id", "reason")


def _added(decided: DataFrame) -> DataFrame:
    return decided.filter("reason IS NULL").drop("reason")


def register_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the new clients of a batch of sign-up requests."""
    t = Tables(spark, data_dir)
    run = Run(spark, "register-customers")
    added, _ = run_registration(spark, registry(spark, data_dir, run), t.person_requests, run, "requests")
    return added


_OUTCOME_SQL = """
WITH req AS (
    SELECT *, trim(name, ' ' || chr(9) || chr(13) || chr(10)) AS tname FROM person_requests
), reg AS (
    SELECT DISTINCT trim(name, ' ' || chr(9) || chr(13) || chr(10)) AS tname FROM persons
), firsts AS (
    SELECT tname, MIN(request_id) AS request_id FROM req
    WHERE tname IS NOT NULL AND tname <> '' AND tname NOT IN (SELECT tname FROM reg)
    GROUP BY tname
), outcomes AS (
    SELECT r.request_id, r.tname, r.phone, r.requested_at,
           CASE WHEN r.tname IS NULL OR r.tname = '' THEN 'invalid_name'
                WHEN r.tname IN (SELECT tname FROM reg) THEN 'already_exists'
                WHEN f.request_id IS NULL THEN 'duplicate_request'
                ELSE 'added' END AS outcome
    FROM req r LEFT JOIN firsts f ON f.request_id = r.request_id
)"""

REGISTER_CUSTOMERS_SQL = _OUTCOME_SQL + """
SELECT CAST((SELECT COALESCE(MAX(customer_id), 0) FROM persons)
            + ROW_NUMBER() OVER (ORDER BY request_id) AS BIGINT) AS customer_id,
       request_id, tname AS name, phone, requested_at AS registered_at
FROM outcomes WHERE outcome = 'added'"""


def register_customers_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up requests the bulk registration turns down, with the reason."""
    t = Tables(spark, data_dir)
    return cust.rejected_requests(cust.registration_outcomes(t.persons, t.person_requests))


REGISTER_CUSTOMERS_REJECTED_SQL = _OUTCOME_SQL + """
SELECT request_id, outcome AS reason FROM outcomes WHERE outcome <> 'added'"""


def signup_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of sign-up requests by registration outcome."""
    t = Tables(spark, data_dir)
    return cust.signup_daily_summary(cust.registration_outcomes(t.persons, t.person_requests))


SIGNUP_DAILY_SUMMARY_SQL = _OUTCOME_SQL + """
SELECT CAST(requested_at AS DATE) AS day, COUNT(*) AS requests,
       COUNT(*) FILTER (WHERE outcome = 'added') AS added,
       COUNT(*) FILTER (WHERE outcome = 'invalid_name') AS invalid_name,
       COUNT(*) FILTER (WHERE outcome = 'already_exists') AS already_exists,
       COUNT(*) FILTER (WHERE outcome = 'duplicate_request') AS duplicate_request
FROM outcomes GROUP BY 1"""


def customer_name_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of clients whose names match up to case and spacing."""
    return cust.customer_name_duplicates(Tables(spark, data_dir).persons)


_NAME_KEY_SQL = "lower(regexp_replace(trim(nfc_normalize(name)), '\\s+', ' ', 'g'))"

CUSTOMER_NAME_DUPLICATES_SQL = f"""
SELECT name_key, COUNT(*) AS clients, list_sort(list(customer_id)) AS customer_ids
FROM (SELECT customer_id, {_NAME_KEY_SQL} AS name_key FROM persons)
GROUP BY 1 HAVING COUNT(*) >= 2"""


def merge_duplicate_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge clients entered more than once and move their purchases to the one that stays."""
    t, run = Tables(spark, data_dir), Run(spark, "merge-clients")
    clients, replaced = cust.merged_clients(t.persons)
    clients = spark.read.parquet(write_new(clients, run.path("merged")))
    replaced = spark.read.parquet(write_new(replaced, run.path("replaced_ids")))
    orders = t.placed_orders.join(replaced.toDF("merged_id", "stays"), F.col("customer_id") == F.col("merged_id"), "left") \
        .withColumn("customer_id", F.coalesce("stays", "customer_id"))
    save_table(orders, "placed_orders", run.path("placed_orders"))
    save_table(clients, "persons", run.path("persons"))
    counts = load_table(spark, run.path("placed_orders"), "placed_orders").groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("orders"))
    return clients.join(counts, "customer_id", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))


MERGE_DUPLICATE_CLIENTS_SQL = f"""
WITH k AS (SELECT *, {_NAME_KEY_SQL} AS name_key FROM persons),
g AS (SELECT *, MIN(customer_id) OVER (PARTITION BY CASE WHEN COALESCE(name_key, '') = ''
                                       THEN ' ' || CAST(customer_id AS VARCHAR) ELSE name_key END) AS stays FROM k),
o AS (SELECT g.stays, COUNT(*) AS orders FROM placed_orders p JOIN g ON g.customer_id = p.customer_id GROUP BY 1)
SELECT g.stays AS customer_id, arg_min(name, customer_id) AS name,
       arg_min(phone, customer_id) FILTER (WHERE phone IS NOT NULL) AS phone,
       arg_min(email, customer_id) FILTER (WHERE email IS NOT NULL) AS email, MIN(registered_at) AS registered_at,
       COALESCE(list_sort(list(customer_id) FILTER (WHERE customer_id <> g.stays)), []) AS merged_ids,
       COALESCE(MAX(o.orders), 0) AS orders
FROM g LEFT JOIN o ON o.stays = g.stays GROUP BY g.stays"""


def write_anonymised(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    """Write the client table without the personal data of inactive clients into the folder of ``run``.

    The ids of these clients are written first, alone, and the table is made from them, so
    nothing that is written holds removed data.
    """
    t = Tables(spark, data_dir)
    inactive = spark.read.parquet(write_new(
        cust.inactive_clients(t.persons, t.placed_orders, INACTIVE_BEFORE), run.path("anonymised_ids")))
    save_table(cust.anonymised(t.persons, inactive), "persons", run.path("persons"))
    return cust.anonymised(load_table(spark, run.path("persons"), "persons"), inactive)


def anonymise_inactive_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove name, phone and email of clients who bought nothing for three years."""
    return write_anonymised(spark, data_dir, Run(spark, "anonymise-clients"))


ANONYMISE_INACTIVE_CLIENTS_SQL = """
WITH judged AS (SELECT p.*, registered_at < DATE '2023-06-01' AND NOT EXISTS (
                           SELECT 1 FROM placed_orders o WHERE o.customer_id = p.customer_id
                           AND o.ordered_at >= DATE '2023-06-01') AS anonymised FROM persons p)
SELECT customer_id, CASE WHEN anonymised THEN '' ELSE name END AS name, CASE WHEN NOT anonymised THEN phone END AS phone,
       CASE WHEN NOT anonymised THEN email END AS email, registered_at, anonymised FROM judged"""


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of clients whose names are one typing error apart."""
    return cust.similar_customer_names(Tables(spark, data_dir).persons)


# Brute force over pairs of keys, by the definition in code points: equal
# length and equal except at one position, or one code point longer and equal
# once that code point is removed. (DuckDB's levenshtein counts bytes.)
SIMILAR_CUSTOMER_NAMES_SQL = f"""
WITH k AS (SELECT customer_id, name, {_NAME_KEY_SQL} AS name_key FROM persons)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, a.name AS name_a, b.name AS name_b
FROM k a JOIN k b ON a.customer_id < b.customer_id AND a.name_key <> b.name_key
 AND abs(length(a.name_key) - length(b.name_key)) <= 1
WHERE EXISTS (
    SELECT 1 FROM range(1, greatest(length(a.name_key), length(b.name_key)) + 1) t(i)
    WHERE (length(a.name_key) = length(b.name_key)
           AND substr(a.name_key, 1, CAST(i AS INTEGER) - 1) = substr(b.name_key, 1, CAST(i AS INTEGER) - 1)
           AND substr(a.name_key, CAST(i AS INTEGER) + 1) = substr(b.name_key, CAST(i AS INTEGER) + 1))
       OR (length(a.name_key) = length(b.name_key) + 1
           AND substr(a.name_key, 1, CAST(i AS INTEGER) - 1) || substr(a.name_key, CAST(i AS INTEGER) + 1) = b.name_key)
       OR (length(b.name_key) = length(a.name_key) + 1
           AND substr(b.name_key, 1, CAST(i AS INTEGER) - 1) || substr(b.name_key, CAST(i AS INTEGER) + 1) = a.name_key))"""


def goods_catalog_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-keeping codes shared by several products once case and spaces are ignored."""
    from stockflow.functions.columns import sku_key
    goods = Tables(spark, data_dir).goods
    return goods.groupBy(sku_key("sku").alias("sku_key")).agg(
        F.count(F.lit(1)).alias("products"),
        F.array_sort(F.collect_list("product_id")).alias("product_ids")) \
        .filter(F.col("products") >= 2)


GOODS_CATALOG_AUDIT_SQL = """
SELECT upper(trim(sku, ' ' || chr(9) || chr(13) || chr(10))) AS sku_key, COUNT(*) AS products,
       list_sort(list(product_id)) AS product_ids
FROM goods GROUP BY 1 HAVING COUNT(*) >= 2"""
