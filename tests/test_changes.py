"""Jobs that compare states of the crawl and of the store, against plain Python over the tables or small made-up rows."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from logosift.operators import changes, families
from logosift.operators.probes import resolve_base_urls
from logosift.plans import jobs, runs
from logosift.sources import tables as tb


@pytest.mark.parametrize("stop", [datetime(2026, 3, 2), datetime(2026, 3, 15), datetime(2027, 1, 1)])
def test_resumed_searches(spark, table_root, stop):
    root = table_root("odd")
    found = {r.domain: (r.variant_rank, r.url) for r in runs.resume_crawl(spark, root, stop_time=stop).collect()}
    log = tb.probe_log(spark, root)
    known = log.where(F.col("fetched_at") < F.lit(stop))
    terminal = {(r.domain, r.variant_rank): r.terminal for r in changes.chosen_probes(known).collect()}
    expected = {}
    for (domain,) in tb.domain_list(spark, root).select("domain").where("domain is not null").distinct().collect():
        for rank, prefix in enumerate(("https://www.", "https://", "http://", "http://www.")):
            if (domain, rank) not in terminal:
                expected[domain] = rank, prefix + domain
                break
            if terminal[domain, rank]:
                break
    assert found == expected
    before, after = ({r.domain: r for r in resolve_base_urls(t).collect()} for t in (known, log))
    listed = {r.domain for r in tb.domain_list(spark, root).collect()}
    assert all(before[d] == after[d] for d in before if d in listed and d not in found)


def test_logo_changes_are_symmetric(spark):
    rows = [("success", "a"), ("success", "b"), ("no_logo_found", None), ("fail", None), ("success", None), None]
    old, new = [], []
    for i, a in enumerate(rows):
        for j, b in enumerate(rows):
            old += [(f"{i}-{j}", *a)] if a else []
            new += [(f"{i}-{j}", *b)] if b else []
    schema = "domain string, status string, logo_url string"
    old, new = spark.createDataFrame(old, schema), spark.createDataFrame(new, schema)
    found = {r.domain: r.change for r in changes.logo_changes(old, new).collect()}
    assert [found[f"0-{j}"] for j in range(6)] == ["same", "changed", "lost", "unknown", "lost", "dropped_site"]
    assert found["5-0"] == "new_site" and found["2-4"] == "none" and "5-5" not in found
    names = {"new_site": "dropped_site", "dropped_site": "new_site", "gained": "lost", "lost": "gained"}
    assert {r.domain: names.get(r.change, r.change) for r in changes.logo_changes(new, old).collect()} == found


def test_refetched_home_pages(spark):
    day = datetime(2026, 4, 1)

    def page(logo):
        return f'<link rel=icon href="{logo}">' if logo else "<p>none"
    fetches = {"a.example": ["/1.ico", "/1.ico", None, "/2.ico"], "b.example": ["/1.ico"], "c.example": [None, "/1.ico"]}
    rows = [(i, d, f"https://{d}/", 200, page(logo), day + timedelta(days=i)) for d, own in fetches.items()
            for i, logo in enumerate(own)]
    rows += [(9, "b.example", "https://b.example/", 404, page("/x.ico"), day), (10, "b.example", "https://b.example/", None, None, day)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)]
    schema = "{} long, domain string, url string, status_code int, html string, fetched_at timestamp"
    first = spark.createDataFrame([r for r in rows if r[5] == day and r[3] == 200], schema.format("page_id"))
    later = spark.createDataFrame([r for r in rows if r[5] != day or r[3] != 200], schema.format("refetch_id"))
    found = {r.domain: tuple(r)[1:] for r in changes.home_page_refetches(first, later).collect()}
    assert found == {"a.example": (4, "https://a.example/1.ico", "https://a.example/2.ico", 2, day + timedelta(days=2), True),
                     "c.example": (2, None, "https://c.example/1.ico", 1, day + timedelta(days=1), False)}


def test_aliases_share_a_site(spark, table_root):
    root = table_root("odd")
    found = {r.canonical: (r.site, r.names) for r in jobs.merge_site_aliases(spark, root).collect()}
    assert set(found) == {r.canonical for r in jobs.canonical_domains(spark, root).collect()}
    sizes = Counter(site for site, _ in found.values())
    assert all(site <= name and names == sizes[site] for name, (site, names) in found.items())


def components(state, near):
    root = {h: h for h in state.values()}

    def top(h):
        while root[h] != h:
            h = root[h]
        return h
    for a, b in near:
        if a in root and b in root:
            root[top(a)] = top(b)
    found = defaultdict(set)
    for name, h in state.items():
        found[top(h)].add(name)
    return {frozenset(s) for s in found.values()}


def test_no_refreshes_mean_no_drift(spark):
    current = spark.createDataFrame([("a.png", 1), ("b.png", None)], "filename string, phash long")
    none = spark.createDataFrame([], "rehash_id long, run_no int, filename string, phash long, hashed_at timestamp")
    assert families.hash_family_drift(current, none).count() == 0


def test_home_pages_are_stored_with_their_failures(spark, table_root, tmp_path):
    root = table_root("odd")
    answers = runs.fetch_home_pages(spark, root, str(tmp_path)).collect()
    bases = {r.domain: r.base_url for r in resolve_base_urls(tb.probe_log(spark, root)).where("base_url is not null").collect()}
    stored = {}
    for p in sorted(tb.site_pages(spark, root).collect(), key=lambda p: (p.fetched_at, p.page_id)):
        stored[p.url] = p
    assert {r.domain: r.url for r in answers} == bases and len(answers) == len(bases)
    for r in answers:
        page = stored.get(r.url)
        assert r.answered == (page is not None)
        assert (r.status_code, r.html, r.html_length) == ((page.status_code, page.html, len(page.html)) if page else (None,) * 3)
    failures = spark.read.parquet(str(tmp_path / "failures"))
    assert failures.where("error is not null").count() == sum(not r.answered for r in answers)


def test_a_folder_is_loaded_once(spark, table_root, tmp_path):
    root, folder, out = table_root("odd"), tmp_path / "files", str(tmp_path / "out")
    folder.mkdir()
    (folder / "sub").mkdir()
    made = {"new_site_example.PNG": b"\x89PNG", "_odd.ico": b"", "noext": b"x", ".hidden.png": b"y"}  # made-up files
    for name, content in made.items():
        (folder / name).write_bytes(content)
    del made[".hidden.png"]
    first = {r.filename: r for r in runs.load_logo_folder(spark, root, out, folder=str(folder)).collect()}
    assert {n: (r.size, r.ext, r.added) for n, r in first.items()} == {
        "new_site_example.PNG": (4, ".png", True), "_odd.ico": (0, ".ico", True), "noext": (1, "", True)}
    assert first["new_site_example.PNG"].domain == "new.site.example"
    store = spark.read.parquet(f"{out}/store")
    assert {r.filename: bytes(r.content) for r in store.collect() if r.filename in made} == made
    n = store.count()
    assert not any(r.added for r in runs.load_logo_folder(spark, root, out, folder=str(folder)).collect())
    assert spark.read.parquet(f"{out}/store").count() == n


def test_folder_listing_of_the_tables(spark, table_root):
    root = table_root("odd")
    stored = {r.filename for r in jobs.download_logos(spark, root).collect()}
    latest = {}
    for r in sorted(tb.logo_files(spark, root).collect(), key=lambda r: (r.modified_at, r.file_id)):
        latest[r.path] = r
    expected = {p: (len(r.content), p not in stored) for p, r in latest.items() if "/" not in p and p[:1] != "."}
    assert {r.filename: (r.size, r.added) for r in runs.load_logo_folder(spark, root).collect()} == expected
