"""What changed between two states of the crawl: stopped searches, replaced logos and aliases of one site."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logosift.functions.urls import URL_VARIANT_PREFIXES
from logosift.operators.domains import canonical_domain, canonical_domains
from logosift.operators.graph import connected_components
from logosift.operators.pages import resolve_logo_url, scan_picks
from logosift.operators.probes import chosen_probes, resolve_base_urls

DEFAULT_STOP_TIME = datetime(2026, 3, 15)


def next_probes(domain_list: DataFrame, probe_log: DataFrame) -> DataFrame:
    """(domain, variant_rank, url): the next URL variant to probe of each listed domain whose search hasn't ended.

    A search goes through the variants in order.  It ends at the first terminal probe or after the last variant.
    """
    known = chosen_probes(probe_log.select("probe_id", "domain", "variant_rank", "final_url", "error_kind", "head_status",
                                           "status_code", "body_length", "body_head", "fetched_at"))
    state = known.groupBy("domain").agg(F.collect_set("variant_rank").alias("seen"),
                                        F.min(F.when(F.col("terminal"), F.col("variant_rank"))).alias("ended_at"))
    last = len(URL_VARIANT_PREFIXES)
    ranks = F.array(*[F.lit(i) for i in range(last)])
    following = F.coalesce(F.array_min(F.array_except(ranks, F.coalesce("seen", F.array().cast("array<int>")))), F.lit(last))
    domains = domain_list.select("domain").where(F.col("domain").isNotNull()).distinct()
    found = domains.join(state, "domain", "left").select("domain", following.alias("variant_rank"), "ended_at").where(
        (F.col("variant_rank") < last) & (F.col("ended_at").isNull() | (F.col("ended_at") > F.col("variant_rank"))))
    prefix = F.array(*[F.lit(p) for p in URL_VARIANT_PREFIXES])[F.col("variant_rank")]
    return found.select("domain", "variant_rank", F.concat(prefix, "domain").alias("url"))


def logo_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """(domain, change, old_logo_url, new_logo_url) for each domain of two tables of scrape results, one row per domain each."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select("domain", F.col("status").alias(f"{name}_status"),
                         F.when(F.col("status") == "success", F.col("logo_url")).alias(f"{name}_logo_url"))
    old, new = F.col("old_logo_url"), F.col("new_logo_url")

    def unseen(name: str) -> Column:
        return ~F.col(f"{name}_status").isin("success", "no_logo_found")
    change = (F.when(F.col("old_status").isNull(), "new_site").when(F.col("new_status").isNull(), "dropped_site")
              .when(unseen("old") | unseen("new"), "unknown").when(old.isNull() & new.isNull(), "none")
              .when(old.isNull(), "gained").when(new.isNull(), "lost").when(old == new, "same").otherwise("changed"))
    return side(earlier, "old").join(side(current, "new"), "domain", "full").select(
        "domain", change.alias("change"), "old_logo_url", "new_logo_url")


def home_page_refetches(site_pages: DataFrame, page_refetches: DataFrame) -> DataFrame:
    """How the logo on each domain's home page changed over its successful fetches; domains with at least two.

    Pages are read where they lie; only the logo URLs are sorted by domain.
    """
    def logos(pages: DataFrame, id_col: str, later: int) -> DataFrame:
        whole = pages.where((F.col("status_code") == 200) & F.col("html").isNotNull()).withColumnRenamed(id_col, "page_id")
        picks = scan_picks(whole).select("page_id", F.when(F.col("ref").isNotNull(), resolve_logo_url(
            F.col("url"), F.col("ref"))).alias("logo"))
        return picks.join(whole.select("page_id", "domain", "fetched_at"), "page_id").withColumn("later", F.lit(later))
    fetches = logos(site_pages, "page_id", 0).unionByName(logos(page_refetches, "refetch_id", 1))
    place = F.struct("fetched_at", "later", "page_id")
    order = Window.partitionBy("domain").orderBy("fetched_at", "later", "page_id")
    changed = (F.row_number().over(order) > 1) & ~F.col("logo").eqNullSafe(F.lag("logo").over(order))
    found = fetches.withColumn("changed", changed).groupBy("domain").agg(
        F.count(F.lit(1)).alias("fetches"), F.min_by("logo", place).alias("first_logo_url"),
        F.max_by("logo", place).alias("last_logo_url"), F.count_if("changed").alias("changes"),
        F.min(F.when(F.col("changed"), F.col("fetched_at"))).alias("first_change_at")).where("fetches > 1")
    stale = F.col("first_logo_url").isNotNull() & ~F.col("first_logo_url").eqNullSafe(F.col("last_logo_url"))
    return found.withColumn("stale", stale)


def merge_site_aliases(domain_list: DataFrame, probe_log: DataFrame) -> DataFrame:
    """(canonical, site, names): listed names that lead to the same website, under the smallest of them.

    A site without any redirect keeps its own name.  Names that reach one further host belong together even if that host
    isn't listed.
    """
    names = canonical_domains(domain_list).select("canonical")
    reached = resolve_base_urls(probe_log).where(F.col("base_url").isNotNull()).select(
        canonical_domain(F.col("domain")).alias("src"), canonical_domain(F.col("base_url")).alias("dst"))
    linked = connected_components(None, reached.where((F.col("src") != "") & (F.col("dst") != "")))
    known = names.join(linked.withColumnRenamed("node", "canonical"), "canonical", "left").withColumn(
        "component", F.coalesce("component", "canonical"))
    sites = known.groupBy("component").agg(F.min("canonical").alias("site"), F.count(F.lit(1)).alias("names"))
    return known.join(sites, "component").select("canonical", "site", "names")
