"""Mistyped provisioning codes: services without a router, and routers without a service, one character apart.

Codes are compared through a deletion index.  Two codes that differ in one replaced character agree once that
character is taken out of both.  If one has a character more, taking it out gives the other.  So every code is listed under
what is left without each of its characters, and pairs meet in one equi-join.  The entries of one key are at most as many as
there are characters, since codes are distinct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_taken_out(code: str) -> Column:
    """An array of (at, rest): the code without its character at each place, counted in code points from 1."""
    text, length = F.col(code), F.char_length(code)
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.struct(i.alias("at"), F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, length)).alias("rest")))


def one_character_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """(a, b): codes of ``left`` and ``right`` (one column ``code``, distinct) that one insertion, deletion or replacement makes equal.

    Equal codes are no pair; callers leave them out.
    """

    def entries(codes: DataFrame, name: str, whole: int, shortened: int) -> DataFrame:
        key = lambda kind, text: F.struct(kind.cast("int").alias("kind"), text.alias("text"))
        # Kind 0 is the whole code of one side against shortened ones of the other, -1 the reverse.
        keys = F.flatten(F.array(
            F.array(key(F.lit(whole), F.col("code"))),
            F.transform("cut", lambda c: key(F.lit(shortened), c["rest"])),
            F.transform("cut", lambda c: key(c["at"], c["rest"])),
        ))
        return codes.withColumn("cut", one_taken_out("code")).select(F.col("code").alias(name), F.explode(keys).alias("key"))

    return entries(left, "a", 0, -1).join(entries(right, "b", -1, 0), "key").select("a", "b").distinct()


def near_code_matches(services: DataFrame, routers: DataFrame) -> DataFrame:
    """(SERVICE_ID, PROVISIONING_CODE, PROVCODE_ID, SAME_CUSTOMER) of unmatched services and unmatched routers one character apart.

    ``services`` has service_id, customer_id, code and ``routers`` has customer_id, code, with upper-cased codes; rows with a
    NULL code are ignored.  ``SAME_CUSTOMER`` tells whether any row of the service and any row of the router name the same customer.
    """
    s = services.where(F.col("code").isNotNull()).distinct()
    r = routers.where(F.col("code").isNotNull()).distinct()
    service_codes, router_codes = s.select("code").distinct(), r.select("code").distinct()
    pairs = one_character_apart(service_codes.join(router_codes, "code", "left_anti"), router_codes.join(service_codes, "code", "left_anti"))
    owners = r.where(F.col("customer_id").isNotNull()).select(F.col("code").alias("b"), F.col("customer_id").alias("owner"))
    found = pairs.join(s.withColumnRenamed("code", "a"), "a")
    same = (F.col("p.b") == F.col("o.b")) & (F.col("customer_id") == F.col("owner"))
    return (
        found.alias("p").join(owners.alias("o"), same, "left")
        .groupBy(F.col("service_id").alias("SERVICE_ID"), F.col("a").alias("PROVISIONING_CODE"), F.col("p.b").alias("PROVCODE_ID"))
        .agg((F.count("owner") > 0).alias("SAME_CUSTOMER"))
    )
