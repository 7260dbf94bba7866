"""Structured Streaming forms of the incremental jobs.

Each ``run_*`` function starts a streaming query over a table's files, writes
its keyed results with :mod:`logosift.streaming.upserts` and keeps its
progress in ``checkpoint``.  Started again with the same paths, it resumes
where it stopped: committed batches are not redone, and a batch cut short is
redone into the same partition.  ``available_now`` processes what is there
and stops, which suits scheduled runs; without it the query keeps running.

The ``stream_*`` functions run one query from scratch into fresh folders
under the session's checkpoint folder and return the final results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logosift.functions.hashes import max_bits_for
from logosift.functions.urls import URL_VARIANT_PREFIXES
from logosift.operators import assets as asx
from logosift.operators import probes as pr
from logosift.operators.hamming import cross_hash_pairs
from logosift.operators.vectors import is_valid_vector_row
from logosift.session import scratch_path
from logosift.sources import tables as tb
from logosift.streaming import upserts

BASE_URLS = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("base_url", T.StringType()),
    T.StructField("reason", T.StringType()), T.StructField("decided_rank", T.IntegerType()),
])
HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("verdict", T.StringType()),
    T.StructField("probes", T.LongType()),
])
FIRSTS = T.StructType([
    T.StructField("domain", T.StringType()), T.StructField("logo_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("fetch_id", T.LongType()),
    T.StructField("storable", T.BooleanType()), T.StructField("reject_reason", T.StringType()),
])
BODIES = T.StructType([T.StructField("fetch_id", T.LongType()), T.StructField("content", T.BinaryType())])
STORE = T.StructType([
    T.StructField("filename", T.StringType()), T.StructField("domain", T.StringType()),
    T.StructField("ext", T.StringType()), T.StructField("logo_url", T.StringType()),
    T.StructField("fetch_id", T.LongType()), T.StructField("deleted", T.BooleanType()),
])
SEEN = T.StructType([
    T.StructField("vector_id", T.LongType()), T.StructField("filename", T.StringType()),
    T.StructField("phash", T.LongType()), T.StructField("extracted_at", T.TimestampType()),
])
MATCH_DELTAS = T.StructType([
    T.StructField("vector_id", T.LongType()), T.StructField("filename", T.StringType()),
    T.StructField("delta", T.LongType()),
    T.StructField("candidate", T.StructType([
        T.StructField("extracted_at", T.TimestampType()), T.StructField("vector_id", T.LongType()),
        T.StructField("filename", T.StringType())])),
])


def _run(stream: DataFrame, sink, checkpoint: str, available_now: bool, output_mode: str = "append"):
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- base URLs ------------------------------------------------------------------

def base_url_state(probes: DataFrame) -> DataFrame:
    """Per domain, the earliest probe of each URL variant (state kept by the streaming aggregation).

    ``min`` of a struct led by (fetched_at, probe_id) picks the earliest probe
    whatever order records arrive in, and exact copies change nothing.
    """
    classified = pr.with_verdict(probes.select(
        "probe_id", "domain", "variant_rank", "final_url", "error_kind", "head_status", "status_code",
        "body_head", "body_length", "fetched_at"))
    slot = F.struct("fetched_at", "probe_id", "terminal", "verdict", "final_url")
    return classified.groupBy("domain").agg(*[
        F.min(F.when(F.col("variant_rank") == r, slot)).alias(f"v{r}") for r in range(len(URL_VARIANT_PREFIXES))])


def decide_base_urls(state: DataFrame) -> DataFrame:
    """The first terminal variant in rank order decides, as in batch resolution."""
    ranks = range(len(URL_VARIANT_PREFIXES))
    first = F.coalesce(*[F.when(F.col(f"v{r}.terminal"), F.struct(
        F.lit(r).alias("rank"), F.col(f"v{r}.verdict").alias("verdict"), F.col(f"v{r}.final_url").alias("url")))
        for r in ranks])
    d = state.select("domain", first.alias("d"))
    v = F.col("d.verdict")
    return d.select(
        "domain",
        F.when(v.isin("ok", "spa"), F.col("d.url")).alias("base_url"),
        F.when(v.isNull(), F.lit(pr.REASON_NONE)).when(v == "broken", F.lit(pr.REASON_BROKEN))
         .when(v == "spa", F.lit(pr.REASON_SPA)).alias("reason"),
        F.col("d.rank").cast("int").alias("decided_rank"))


def run_base_urls(spark: SparkSession, root: str, results: str, checkpoint: str, max_files: int | None = None,
                  available_now: bool = True):
    """Resolve base URLs as probe records arrive; each batch upserts the domains it changed."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upserts.write_batch(decide_base_urls(batch), results, batch_id)

    state = base_url_state(tb.read_stream(spark, root, "probe_log", max_files))
    return _run(state, sink, checkpoint, available_now, output_mode="update")


def stream_base_urls(spark: SparkSession, root: str) -> DataFrame:
    """Base URLs resolved from the probe log read as a stream; the final table equals the batch resolution."""
    results, checkpoint = scratch_path(spark, "base-urls"), scratch_path(spark, "base-urls-ckpt")
    upserts.start_table(spark, results, BASE_URLS)
    run_base_urls(spark, root, results, checkpoint)
    return upserts.read_latest(spark, results, BASE_URLS, ["domain"]).select("domain", "base_url", "reason", "decided_rank")


# ---- hourly verdict counts --------------------------------------------------------

def hourly_verdicts(probes: DataFrame) -> DataFrame:
    """Distinct probes per UTC hour of fetched_at and verdict.

    Copies are dropped by probe_id without a watermark, so a record however
    late still counts once in its own hour.  The deduplication state grows
    with the number of probes; a session on a cluster should use the RocksDB
    state store.
    """
    distinct = probes.dropDuplicates(["probe_id"])
    classified = pr.with_verdict(distinct)
    counts = classified.groupBy(F.window("fetched_at", "1 hour"), "verdict").agg(F.count(F.lit(1)).alias("probes"))
    return counts.select(F.col("window.start").alias("window_start"), "verdict", "probes")


def run_probe_counts_hourly(spark: SparkSession, root: str, results: str, checkpoint: str,
                            max_files: int | None = None, available_now: bool = True):
    """Count probe verdicts per hour as records arrive; each batch upserts the hours it changed."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upserts.write_batch(batch, results, batch_id)

    stream = tb.read_stream(spark, root, "probe_log", max_files).select(
        "probe_id", "error_kind", "head_status", "status_code", "body_head", "body_length", "fetched_at")
    return _run(hourly_verdicts(stream), sink, checkpoint, available_now, output_mode="update")


def stream_probe_counts_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Distinct probes per UTC hour and verdict from the probe log read as a stream."""
    results, checkpoint = scratch_path(spark, "hourly"), scratch_path(spark, "hourly-ckpt")
    upserts.start_table(spark, results, HOURLY)
    run_probe_counts_hourly(spark, root, results, checkpoint)
    return upserts.read_latest(spark, results, HOURLY, ["window_start", "verdict"]).select("window_start", "verdict", "probes")


# ---- asset store -----------------------------------------------------------------

def run_store_assets(spark: SparkSession, root: str, scrapes: DataFrame, paths: dict[str, str], checkpoint: str,
                     max_files: int | None = None, available_now: bool = True):
    """Store validated logo files as fetch records arrive, each filename once.

    ``paths`` names three keyed tables: ``firsts`` (earliest fetch per
    (domain, logo_url)), ``bodies`` (bytes of storable fetches) and ``store``
    (the asset per filename).  A batch rewrites only the filenames whose
    winning fetch changed, so a stored file is written once unless a late,
    earlier fetch displaces it.
    """
    targets = asx.download_targets(scrapes).select("row_no", "domain", "logo_url", "ext", "filename")
    keys = ["domain", "logo_url"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = asx.first_fetch_rows(batch)
            current = upserts.read_latest(spark, paths["firsts"], FIRSTS, keys, before=batch_id, only=new)
            merged = (current.unionByName(new)
                      .groupBy(*keys).agg(F.min(F.struct("fetched_at", "fetch_id", "storable", "reject_reason")).alias("f"))
                      .select(*keys, "f.*"))
            changed = merged.join(current, [*keys, "fetch_id"], "left_anti")
            upserts.write_batch(changed.select(*FIRSTS.fieldNames()), paths["firsts"], batch_id)
            changed = upserts.read_batch(spark, paths["firsts"], FIRSTS, batch_id)
            bodies = (batch.where((F.col("status_code") == 200) & F.col("content").isNotNull())
                      .select("fetch_id", "content").dropDuplicates(["fetch_id"]))
            upserts.write_batch(bodies, paths["bodies"], batch_id)
            touched = targets.join(changed.select(*keys), keys, "left_semi").select("filename").distinct()
            touched_targets = targets.join(touched, "filename")
            firsts = upserts.read_latest(spark, paths["firsts"], FIRSTS, keys, only=touched_targets)
            cands = touched_targets.join(firsts, keys, "left")
            winners = (cands.where(F.col("storable")).groupBy("filename")
                       .agg(F.min(F.struct("row_no", "domain", "logo_url", "ext", "fetch_id")).alias("w"))
                       .select("filename", "w.domain", "w.ext", "w.logo_url", "w.fetch_id"))
            rows = (touched.join(winners, "filename", "left")
                    .withColumn("deleted", F.col("fetch_id").isNull()))
            stored = upserts.read_latest(spark, paths["store"], STORE, ["filename"], drop_deleted=False,
                                         before=batch_id, only=touched).select(
                "filename", F.col("fetch_id").alias("sf"), F.col("deleted").alias("sd"))
            cmp = rows.join(stored, "filename", "left")
            known = F.col("sd").isNotNull()
            # Only new files and files whose winning fetch changed are written.
            fresh = cmp.where((~known & ~F.col("deleted"))
                              | (known & ((F.col("sd") != F.col("deleted")) | ~F.col("fetch_id").eqNullSafe(F.col("sf")))))
            upserts.write_batch(fresh.select("filename", "domain", "ext", "logo_url", "fetch_id", "deleted"),
                                paths["store"], batch_id)
        finally:
            batch.unpersist()

    stream = tb.read_stream(spark, root, "logo_fetches", max_files)
    return _run(stream, sink, checkpoint, available_now)


def read_asset_store(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    store = upserts.read_latest(spark, paths["store"], STORE, ["filename"])
    bodies = upserts.read_all(spark, paths["bodies"], BODIES).dropDuplicates(["fetch_id"])
    return store.join(bodies, "fetch_id").select(
        "filename", "domain", "ext", "logo_url", "content", F.length("content").cast("long").alias("size"))


def stream_store_assets(spark: SparkSession, root: str) -> DataFrame:
    """The asset store built as fetch records stream in; the final store equals the batch download job."""
    paths = {name: scratch_path(spark, f"assets-{name}") for name in ("firsts", "bodies", "store")}
    for name, schema in (("firsts", FIRSTS), ("bodies", BODIES), ("store", STORE)):
        upserts.start_table(spark, paths[name], schema)
    run_store_assets(spark, root, tb.scrape_export(spark, root), paths, scratch_path(spark, "assets-ckpt"))
    return read_asset_store(spark, paths)


# ---- logo matches --------------------------------------------------------------------

def _earlier_counts(queries: DataFrame, rows: DataFrame) -> DataFrame:
    """For each query (qid, h, at, vid): rows of hash h strictly earlier than (at, vid), and the earliest one.

    A running count over rows sorted by time within (hash, hour) partitions,
    plus per-hash counts of earlier hours, so one hash held by a third of all
    rows is spread over many tasks.
    """
    hour = F.date_trunc("hour", F.col("at"))
    r = rows.select(F.col("phash").alias("h"), F.col("extracted_at").alias("at"), F.col("vector_id").alias("vid"),
                    "filename").withColumn("hr", hour)
    q = queries.withColumn("hr", hour)
    per_hour = r.groupBy("h", "hr").agg(F.count(F.lit(1)).alias("n"))
    before = (q.select("h", "hr").distinct().join(per_hour.withColumnRenamed("hr", "phr"), "h")
              .where(F.col("phr") < F.col("hr")).groupBy("h", "hr").agg(F.sum("n").alias("prior")))
    both = (r.select("h", "hr", "at", "vid", F.lit(None).cast("long").alias("qid"), F.lit(0).alias("kind"))
            .unionByName(q.select("h", "hr", "at", "vid", "qid", F.lit(1).alias("kind"))))
    w = (Window.partitionBy("h", "hr").orderBy("at", "vid", F.col("kind").desc())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = both.withColumn("c", F.sum(1 - F.col("kind")).over(w)).where(F.col("kind") == 1)
    first = r.groupBy("h").agg(F.min(F.struct("at", "vid", "filename")).alias("f"))
    out = (within.join(before, ["h", "hr"], "left").join(first, "h")
           .select("qid", "h", (F.col("c") + F.coalesce("prior", F.lit(0))).cast("long").alias("n"),
                   F.when(F.struct(F.col("f.at"), F.col("f.vid")) < F.struct("at", "vid"),
                          F.struct(F.col("f.at").alias("extracted_at"), F.col("f.vid").alias("vector_id"),
                                   F.col("f.filename").alias("filename"))).alias("candidate")))
    return out


def match_deltas(new: DataFrame, seen: DataFrame, threshold: float = 0.90) -> DataFrame:
    """Changes to (matches, first_match) caused by ``new`` rows, given all ``seen`` rows (new included).

    New rows count their earlier near rows among all seen rows; older rows
    count the new rows that are near and earlier than them (late arrivals).
    Hashes are compared after collapsing identical values.
    """
    bits = max_bits_for(threshold)
    hn = new.select(F.col("phash").alias("h")).distinct()
    hs = seen.select(F.col("phash").alias("h")).distinct()
    # Near pairs between new and seen hashes only, in both directions (a pair of two new hashes is found
    # both ways, hence the distinct), plus each new hash with itself.
    hp = cross_hash_pairs(hn.withColumnRenamed("h", "phash"), hs.withColumnRenamed("h", "phash"), bits)
    links = (hp.unionByName(hp.select(F.col("b").alias("a"), F.col("a").alias("b")))
             .unionByName(hn.select(F.col("h").alias("a"), F.col("h").alias("b"))).distinct())
    # New rows against every seen row.
    q_new = new.select(F.col("vector_id").alias("qid"), F.col("phash").alias("own"), F.col("extracted_at").alias("at"),
                       F.col("vector_id").alias("vid")).join(links.withColumnRenamed("a", "own"), "own") \
        .select("qid", F.col("b").alias("h"), "at", "vid")
    for_new = _earlier_counts(q_new, seen)
    # Older rows against the new rows only.
    new_ids = new.select("vector_id")
    old = seen.join(new_ids, "vector_id", "left_anti")
    q_old = (old.select(F.col("vector_id").alias("qid"), F.col("phash").alias("own"), F.col("extracted_at").alias("at"),
                        F.col("vector_id").alias("vid"))
             .join(links.withColumnRenamed("a", "own").join(hn.withColumnRenamed("h", "b"), "b"), "own")
             .select("qid", F.col("b").alias("h"), "at", "vid"))
    for_old = _earlier_counts(q_old, new)
    deltas = for_new.unionByName(for_old).groupBy("qid").agg(
        F.sum("n").alias("delta"), F.min("candidate").alias("candidate"))
    names = seen.select(F.col("vector_id").alias("qid"), "filename")
    base = new.select(F.col("vector_id").alias("qid"), "filename", F.lit(0).cast("long").alias("delta"),
                      F.lit(None).cast(MATCH_DELTAS["candidate"].dataType).alias("candidate"))
    return (deltas.join(names, "qid").unionByName(base)
            .select(F.col("qid").alias("vector_id"), "filename", "delta", "candidate"))


def run_logo_matches(spark: SparkSession, root: str, seen_path: str, deltas_path: str, checkpoint: str,
                     max_files: int | None = None, available_now: bool = True):
    """Report, for each arriving valid embedding, its earlier near-identical logos."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        valid = (batch.where(F.coalesce(is_valid_vector_row(), F.lit(False)))
                 .select("vector_id", "filename", "phash", "extracted_at").dropDuplicates(["vector_id"]))
        before = upserts.read_all(spark, seen_path, SEEN, before=batch_id)
        new = valid.join(before.select("vector_id"), "vector_id", "left_anti")
        upserts.write_batch(new.select(*SEEN.fieldNames()), seen_path, batch_id)
        arrived = upserts.read_batch(spark, seen_path, SEEN, batch_id)
        seen = upserts.read_all(spark, seen_path, SEEN)
        upserts.write_batch(match_deltas(arrived, seen), deltas_path, batch_id)

    stream = tb.read_stream(spark, root, "logo_vectors", max_files)
    return _run(stream, sink, checkpoint, available_now)


def read_logo_matches(spark: SparkSession, deltas_path: str) -> DataFrame:
    d = upserts.read_all(spark, deltas_path, MATCH_DELTAS)
    return d.groupBy("vector_id").agg(F.first("filename").alias("filename"), F.sum("delta").alias("matches"),
                                      F.min("candidate").alias("c")).select(
        "vector_id", "filename", F.col("matches").cast("long").alias("matches"),
        F.col("c.filename").alias("first_match"))


def stream_logo_matches(spark: SparkSession, root: str) -> DataFrame:
    """Per arriving valid embedding: earlier embeddings within 6 hash bits, and the earliest of them."""
    seen, deltas = scratch_path(spark, "matches-seen"), scratch_path(spark, "matches-deltas")
    upserts.start_table(spark, seen, SEEN)
    upserts.start_table(spark, deltas, MATCH_DELTAS)
    run_logo_matches(spark, root, seen, deltas, scratch_path(spark, "matches-ckpt"))
    return read_logo_matches(spark, deltas)
