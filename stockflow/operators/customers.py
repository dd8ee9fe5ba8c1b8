"""The client registry: bulk registration and name-quality reports.

Registration is set-based: a whole batch of sign-up requests is decided by
joins against the registry and a first-request-per-name aggregate, and new
ids are numbered by a balanced ordered scan, so no step needs the batch in one
task or on the driver.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import day_of, name_key, trimmed_name
from stockflow.functions.scan import running_sum
from stockflow.session import shared_dir

ADDED = "added"
INVALID_NAME = "invalid_name"
ALREADY_EXISTS = "already_exists"
DUPLICATE_REQUEST = "duplicate_request"
OUTCOMES = (ADDED, INVALID_NAME, ALREADY_EXISTS, DUPLICATE_REQUEST)


def registration_outcomes(persons: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request with its trimmed name and outcome.

    The outcome is the first that applies: ``invalid_name`` (null or empty once
    trimmed), ``already_exists`` (the trimmed name of a registered client),
    ``duplicate_request`` (a lower request_id asked for the same trimmed
    name), otherwise ``added``. Names are compared exactly.
    """
    req = requests.withColumn("_name", trimmed_name("name"))
    invalid = F.col("_name").isNull() | (F.col("_name") == F.lit(""))
    registered = persons.select(trimmed_name("name").alias("_name")).distinct() \
        .withColumn("_registered", F.lit(True))
    candidates = req.filter(~invalid).join(registered, "_name", "left_anti")
    firsts = candidates.groupBy("_name").agg(F.min("request_id").alias("request_id")) \
        .select("request_id", F.lit(True).alias("_first"))
    labeled = req.join(registered, "_name", "left").join(firsts, "request_id", "left")
    outcome = (F.when(invalid, F.lit(INVALID_NAME))
               .when(F.col("_registered"), F.lit(ALREADY_EXISTS))
               .when(F.col("_first").isNull(), F.lit(DUPLICATE_REQUEST))
               .otherwise(F.lit(ADDED)))
    return labeled.select("request_id", F.col("_name").alias("name"), "phone", "channel",
                          "requested_at", outcome.alias("outcome"))


def next_customer_id(persons: DataFrame) -> int:
    """First free id: one above the registry's highest id (1 for an empty registry)."""
    top = persons.agg(F.max("customer_id")).first()[0]
    return int(top or 0) + 1


def number_added(outcomes: DataFrame, first_id: int) -> DataFrame:
    """Added requests with consecutive customer ids in request_id order."""
    added = outcomes.filter(F.col("outcome") == F.lit(ADDED))
    seq = running_sum(added, [], [F.col("request_id")], F.lit(1), "_seq")
    return seq.select((F.col("_seq") + F.lit(first_id - 1)).cast("bigint").alias("customer_id"),
                      "request_id", "name", "phone",
                      F.col("requested_at").alias("registered_at"))


def register_customers(persons: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(added, rejected)`` for one batch of sign-up requests.

    ``added``: ``customer_id, request_id, name, phone, registered_at``.
    ``rejected``: ``request_id, reason``. Every request is in exactly one.
    Replaying the batch against the registry with ``added`` appended adds
    nothing, since every added name is then registered.
    """
    outcomes = registration_outcomes(persons, requests)
    return number_added(outcomes, next_customer_id(persons)), rejected_requests(outcomes)


def numbered_outcomes(persons: DataFrame, requests: DataFrame) -> DataFrame:
    """The outcome of every request, and the new ``customer_id`` where it is ``added``.

    The same decisions as :func:`register_customers`, in one table that is worked out once.
    """
    outcomes = registration_outcomes(persons, requests)
    is_added = F.col("outcome") == F.lit(ADDED)
    counted = running_sum(outcomes, [], [F.col("request_id")], is_added.cast("bigint"), "_seq")
    before = F.lit(next_customer_id(persons) - 1)
    return counted.withColumn("customer_id", F.when(is_added, before + F.col("_seq"))).drop("_seq")


def rejected_requests(outcomes: DataFrame) -> DataFrame:
    """``request_id, reason`` of every request that was turned down."""
    return outcomes.filter(F.col("outcome") != F.lit(ADDED)) \
        .select("request_id", F.col("outcome").alias("reason"))


def as_registry_rows(added: DataFrame) -> DataFrame:
    """Added registrations in the shape of the client registry."""
    return added.select("customer_id", "name", "phone", F.lit(None).cast("string").alias("email"),
                        "registered_at")


def signup_daily_summary(outcomes: DataFrame) -> DataFrame:
    """Requests per calendar day of ``requested_at``, split by outcome."""
    counts = [F.count(F.when(F.col("outcome") == F.lit(o), F.lit(1))).alias(o) for o in OUTCOMES]
    return outcomes.groupBy(F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"), *counts)


def keyed_names(persons: DataFrame) -> DataFrame:
    """``customer_id, name, name_key`` for every registered client."""
    return persons.select("customer_id", "name", name_key(F.col("name")).alias("name_key"))


def customer_name_duplicates(persons: DataFrame) -> DataFrame:
    """Groups of clients whose names are equal up to case and spacing."""
    return keyed_names(persons).groupBy("name_key").agg(
        F.count(F.lit(1)).alias("clients"),
        F.array_sort(F.collect_list("customer_id")).alias("customer_ids")) \
        .filter(F.col("clients") >= 2)


def merged_clients(persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clients, replaced)`` after merging clients whose names match up to case and spacing.

    A group keeps its lowest id and that id's name, its first known phone and email by id, and its
    earliest registration. ``replaced`` maps each id that goes (``merged_id``) to ``customer_id``.
    A client with an empty name is merged with nobody.
    """
    own = F.concat(F.lit(" "), F.col("customer_id").cast("string"))
    keyed = keyed_names(persons).select("customer_id", F.when(F.coalesce(F.col("name_key"), F.lit("")) == "", own)
                                        .otherwise(F.col("name_key")).alias("_group"))
    first = lambda c: F.min_by(c, F.when(F.col(c).isNotNull(), F.col("customer_id"))).alias(c)
    groups = persons.join(keyed, "customer_id").groupBy("_group").agg(
        F.array_sort(F.collect_list("customer_id")).alias("_ids"), F.min_by("name", "customer_id").alias("name"),
        first("phone"), first("email"), F.min("registered_at").alias("registered_at"))
    clients = groups.select(F.col("_ids")[0].alias("customer_id"), "name", "phone", "email", "registered_at",
                            F.slice("_ids", 2, F.greatest(F.size("_ids") - 1, F.lit(0))).alias("merged_ids"))
    return clients, clients.select(F.explode("merged_ids").alias("merged_id"), "customer_id")


def _deletions(keys: DataFrame) -> DataFrame:
    """``key, pos, variant``: the key with its ``pos``-th code point removed."""
    variants = F.expr("transform(sequence(1, char_length(key)), "
                      "i -> concat(substring(key, 1, i - 1), substring(key, i + 1)))")
    return keys.filter(F.char_length("key") > 0) \
        .select("key", F.posexplode(variants).alias("pos", "variant"))


def similar_customer_names(persons: DataFrame) -> DataFrame:
    """Pairs of clients whose name keys differ and are one edit apart.

    One edit (insert, delete or replace a code point) is found exactly through
    deletion variants: two keys of equal length that differ in one position
    share the variant without that position; a key one code point longer has
    the shorter key among its variants. Each join group holds only keys that
    do pair up, so the work follows the size of the answer.
    """
    # The name key needs Python (Unicode NFC); compute it once for all three uses.
    shared_dir(persons.sparkSession)
    named = keyed_names(persons).checkpoint(eager=True)
    keys = named.select(F.col("name_key").alias("key")).distinct().filter(F.col("key").isNotNull())
    dels = _deletions(keys)
    a, b = dels.alias("a"), dels.alias("b")
    replaced = a.join(b, (F.col("a.pos") == F.col("b.pos")) & (F.col("a.variant") == F.col("b.variant"))
                      & (F.col("a.key") < F.col("b.key"))) \
        .select(F.col("a.key").alias("k1"), F.col("b.key").alias("k2"))
    inserted = dels.join(keys.withColumnRenamed("key", "shorter"),
                         F.col("variant") == F.col("shorter")) \
        .select(F.col("key").alias("k1"), F.col("shorter").alias("k2"))
    key_pairs = replaced.unionByName(inserted).distinct()
    left = named.select(F.col("customer_id").alias("c1"), F.col("name").alias("n1"),
                        F.col("name_key").alias("k1"))
    right = named.select(F.col("customer_id").alias("c2"), F.col("name").alias("n2"),
                         F.col("name_key").alias("k2"))
    pairs = key_pairs.join(left, "k1").join(right, "k2")
    first = F.col("c1") < F.col("c2")
    return pairs.select(
        F.when(first, F.col("c1")).otherwise(F.col("c2")).alias("customer_a"),
        F.when(first, F.col("c2")).otherwise(F.col("c1")).alias("customer_b"),
        F.when(first, F.col("n1")).otherwise(F.col("n2")).alias("name_a"),
        F.when(first, F.col("n2")).otherwise(F.col("n1")).alias("name_b"))


def inactive_clients(persons: DataFrame, placed_orders: DataFrame, since: date) -> DataFrame:
    """``customer_id`` of clients who registered before ``since`` and haven't bought anything from then on."""
    start = F.lit(since)
    buyers = placed_orders.filter(day_of("ordered_at") >= start).select("customer_id").distinct()
    return persons.filter(day_of("registered_at") < start).select("customer_id").distinct() \
        .join(buyers, "customer_id", "left_anti")


def anonymised(persons: DataFrame, inactive: DataFrame) -> DataFrame:
    """``persons`` with ``anonymised``; those in ``inactive`` lose name, phone and email, and keep their id."""
    gone = F.coalesce("_gone", F.lit(False))
    return persons.join(inactive.select("customer_id", F.lit(True).alias("_gone")), "customer_id", "left").select(
        "customer_id", F.when(gone, F.lit("")).otherwise(F.col("name")).alias("name"),
        *(F.when(~gone, F.col(c)).alias(c) for c in ("phone", "email")), "registered_at", gone.alias("anonymised"))
