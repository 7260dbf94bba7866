"""Domain list operators: distinct domains, URL variants, canonical spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logosift.functions.urls import URL_VARIANT_PREFIXES
from logosift.operators.ordering import with_global_rank


def distinct_domains(domain_list: DataFrame, limit: int | None = None) -> DataFrame:
    """Each non-null domain string once, with its first record id and position.

    ``seq`` is the smallest ``record_id`` of the exact string, ``rank`` its
    1-based position by ``seq``, ``n_records`` the rows holding it.  With a
    ``limit`` only the first ``limit`` domains are kept.
    """
    grouped = (domain_list.where(F.col("domain").isNotNull())
               .groupBy("domain")
               .agg(F.min("record_id").alias("seq"), F.count(F.lit(1)).alias("n_records")))
    ranked = with_global_rank(grouped, ["seq"], "rank")
    if limit is not None:
        ranked = ranked.where(F.col("rank") <= F.lit(int(limit)))
    return ranked.select("domain", "seq", "rank", "n_records")


def url_variants(domain_list: DataFrame) -> DataFrame:
    """Four probe URLs per distinct domain string, in probing order."""
    domains = domain_list.where(F.col("domain").isNotNull()).select("domain").distinct()
    urls = F.array(*[F.concat(F.lit(p), F.col("domain")) for p in URL_VARIANT_PREFIXES])
    return domains.select("domain", F.posexplode(urls).alias("variant_rank", "url")).select(
        "domain", F.col("variant_rank").cast("int").alias("variant_rank"), "url")


def canonical_domain(domain: Column) -> Column:
    """Canonical spelling: stripped, lower-cased, without scheme, path, one 'www.' and trailing dots."""
    d = F.lower(F.regexp_replace(domain, r"^[\s]+|[\s]+$", ""))
    d = F.regexp_replace(d, r"^https?://", "")
    d = F.substring_index(d, "/", 1)
    d = F.regexp_replace(d, r"^www\.", "")
    return F.regexp_replace(d, r"\.+$", "")


def canonical_domains(domain_list: DataFrame) -> DataFrame:
    """Merge spellings of the same site: one row per canonical domain."""
    canon = (domain_list.where(F.col("domain").isNotNull())
             .select("record_id", "domain", canonical_domain(F.col("domain")).alias("canonical"))
             .where(F.col("canonical") != ""))
    # Pre-aggregate per (canonical, spelling) so a hot site costs one row per spelling.
    spellings = canon.groupBy("canonical", "domain").agg(
        F.min("record_id").alias("first_record_id"), F.count(F.lit(1)).alias("records"))
    return spellings.groupBy("canonical").agg(
        F.min("first_record_id").alias("first_record_id"),
        F.sum("records").cast("long").alias("records"),
        F.count(F.lit(1)).alias("spellings"),
    )


def approx_distinct_domains(domain_list: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of raw and canonical distinct domains."""
    d = domain_list.where(F.col("domain").isNotNull())
    canon = canonical_domain(F.col("domain"))
    return d.agg(
        F.approx_count_distinct("domain", rsd).cast("long").alias("raw_domains"),
        F.approx_count_distinct(F.when(canon != "", canon), rsd).cast("long").alias("canonical_domains"),
    )


def domain_seq(domain_list: DataFrame) -> DataFrame:
    """(domain, seq) for every distinct non-null domain string."""
    return (domain_list.where(F.col("domain").isNotNull())
            .groupBy("domain").agg(F.min("record_id").alias("seq")))

