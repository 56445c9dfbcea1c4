"""Dimension lookups and the guard against repeated lookup keys.

A lookup is a left equi-join of the fact rows with a dimension. The dimension
is broadcast only after its rows and bytes have been checked against bounds. A
larger dimension goes through a shuffle join that salts hot keys: keys that
hold more than a set share of the fact rows (one hotel or country can hold a
third of all bookings) are spread over several salt values on the fact side,
and their few dimension rows are replicated once per salt value, so no single
task receives a hot key's rows. Adaptive execution can split what remains.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.
MAX_BROADCAST_ROWS = 1_000_000
# Largest dimension, in bytes of its values as text, that is broadcast to every task.
MAX_BROADCAST_BYTES = 128 << 20
# A key holding more than this share of the fact rows is salted in a shuffle join.
HOT_KEY_SHARE = 0.01
# Salt values a hot key's fact rows are spread over.
SALT_BUCKETS = 64

_KEY = "__lookup_key"


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows and MAX_BROADCAST_BYTES bytes.

    Reads at most max_rows + 1 rows.
    """
    width = F.octet_length(F.concat_ws("", *[F.col(f"`{c}`").cast("string") for c in df.columns]))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    return rows <= max_rows and (size or 0) <= MAX_BROADCAST_BYTES


def sized_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its checked size allows, else unchanged."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def lookup(
    fact: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    attributes: dict[str, str],
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join adding ``attributes`` (dimension column -> new name) to each fact row.

    Matching is exact; unmatched rows get nulls; a key present k times in the
    dimension repeats the fact row k times. The dimension key is not carried.
    """
    side = dim.select(F.col(dim_key).alias(_KEY), *[F.col(src).alias(dst) for src, dst in attributes.items()])
    side = side.filter(F.col(_KEY).isNotNull())
    if fits_broadcast(side, max_broadcast_rows):
        return fact.join(F.broadcast(side), fact[fact_key] == side[_KEY], "left").drop(_KEY)
    if fact.isStreaming:  # the hot keys of a stream cannot be counted beforehand
        return fact.join(side, fact[fact_key] == side[_KEY], "left").drop(_KEY)
    return salted_lookup(fact, side, fact_key)


_SALT = "__lookup_salt"


def hot_keys(fact: DataFrame, key: str, share: float = HOT_KEY_SHARE) -> list:
    """Keys holding more than ``share`` of the rows that have a key: at most 1 / share.

    One pass over the key column; partial aggregation keeps hot keys cheap.
    """
    total = Observation()
    counts = fact.filter(F.col(key).isNotNull()).groupBy(F.col(key).alias(_KEY)).agg(F.count(F.lit(1)).alias("__n"))
    largest = counts.observe(total, F.sum("__n").alias("rows")).orderBy(F.desc("__n")).limit(int(1 / share)).collect()
    return [row[_KEY] for row in largest if row["__n"] > share * total.get["rows"]]


def salted_lookup(
    fact: DataFrame, side: DataFrame, fact_key: str, buckets: int = SALT_BUCKETS, share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Shuffle left join of ``fact`` with ``side`` (keyed by the lookup key) that
    spreads each hot key's fact rows over ``buckets`` salt values.

    The salt of a fact row is a hash of its content, so a recomputed task
    assigns the same salts. The hot keys, at most 1 / share, are found once and
    become part of the plan, so later actions do not count them again. Dimension
    rows of hot keys are replicated once per salt.
    """
    hot = hot_keys(fact, fact_key, share)

    def is_hot(key: Column) -> Column:
        return key.isin(hot) if hot else F.lit(False)

    content = F.xxhash64(*[F.col(c) for c in fact.columns])
    salt = F.when(is_hot(F.col(fact_key)), F.pmod(content, F.lit(buckets))).otherwise(F.lit(0))
    salted_fact = fact.withColumn(_SALT, salt.cast("int"))
    salts = F.when(is_hot(F.col(_KEY)), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
    salted_side = side.withColumn("__side_salt", F.explode(salts))
    cond = (salted_fact[fact_key] == salted_side[_KEY]) & (salted_fact[_SALT] == salted_side["__side_salt"])
    return salted_fact.join(salted_side, cond, "left").drop(_KEY, _SALT, "__side_salt")


def enrich_countries(df: DataFrame, countries: DataFrame, **kw) -> DataFrame:
    """Add country_name and continent on country = country_code."""
    return lookup(df, countries, "country", "country_code", {"country_name": "country_name", "continent": "continent"}, **kw)


def enrich_hotels(df: DataFrame, hotels: DataFrame, **kw) -> DataFrame:
    """Add hotel_city, hotel_star_rating and hotel_opened_year on hotel = hotel_name."""
    attrs = {"city": "hotel_city", "star_rating": "hotel_star_rating", "opened_year": "hotel_opened_year"}
    return lookup(df, hotels, "hotel", "hotel_name", attrs, **kw)


def repeated_keys(dim: DataFrame, key: str, dimension: str) -> DataFrame:
    """Non-null key values occurring in more than one row of ``dim``."""
    return (
        dim.filter(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(F.lit(dimension).alias("dimension"), "key", "occurrences")
    )


def lookup_key_guard(countries: DataFrame, hotels: DataFrame) -> DataFrame:
    """Lookup keys that would multiply bookings: (dimension, key, occurrences)."""
    return repeated_keys(countries, "country_code", "countries").unionByName(
        repeated_keys(hotels, "hotel_name", "hotels")
    )


class RepeatedLookupKeys(ValueError):
    """Raised when a guarded lookup finds keys that would multiply bookings."""


def assert_unique_keys(countries: DataFrame, hotels: DataFrame) -> None:
    """Fail, naming every such key, when either dimension repeats a lookup key."""
    found = lookup_key_guard(countries, hotels).orderBy("dimension", "key").collect()
    if found:
        names = ", ".join(f"{r.dimension}:{r.key!r} x{r.occurrences}" for r in found)
        raise RepeatedLookupKeys(f"lookup keys repeat and would multiply bookings: {names}")
