"""Jobs without a SQL statement, checked against short Python definitions over the given tables."""

import hashlib
import os
from urllib.parse import urljoin

import numpy as np
import pyarrow.parquet as pq
import pytest

from logosift.plans import jobs

FOLDERS = ["sf0.001", "odd"]


def _rows(root, name):
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def _verdict(p):
    body = p["body_head"] or b""
    if p["error_kind"] is not None:
        return "error"
    if p["head_status"] is not None and p["head_status"] >= 400:
        return "head_rejected"
    if b"<html" in body and p["status_code"] == 200:
        return "ok"
    if b"<html" in body:
        return "broken"
    if p["status_code"] == 200 and p["body_length"] is not None and p["body_length"] <= 46:
        return "spa"
    return "not_html"


def _ext(url):
    rest = url
    import re
    rest = re.sub(r"^([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?", "", rest)
    path = re.match(r"[^?#]*", rest).group(0)
    seg = path.split("/")[-1].split(";")[0]
    stripped = seg.lstrip(".")
    if "." not in stripped:
        return ".png"
    return "." + stripped.rsplit(".", 1)[1].lower()


@pytest.mark.parametrize("folder", FOLDERS)
def test_attempt_log(spark, table_root, folder):
    root = table_root(folder)
    probes = {p["probe_id"]: p for p in _rows(root, "probe_log")}
    chosen = {}
    for p in probes.values():
        k = (p["domain"], p["variant_rank"])
        if k not in chosen or (p["fetched_at"], p["probe_id"]) < (chosen[k]["fetched_at"], chosen[k]["probe_id"]):
            chosen[k] = p
    want = set()
    decided = {}
    for (d, r), p in chosen.items():
        v = _verdict(p)
        if v in ("ok", "broken", "spa") and (d not in decided or r < decided[d]):
            decided[d] = r
        if v == "head_rejected":
            continue
        body = p["body_head"] or b""
        snippet = None
        if len(body) > 0 and b"<html" not in body:
            snippet = body.decode("utf-8", errors="replace")[:200].replace("\n", " ").strip()
        notes = {"connect_timeout": "Connection timeout", "read_timeout": "Read timeout"}.get(p["error_kind"])
        if notes is None and p["error_kind"] is not None:
            notes = "HTTP error"
        if notes is None and v == "spa":
            notes = "Possible SPA (Single Page Application) or heavily client-rendered site"
        chain = p["redirect_chain"] if p["redirect_chain"] is not None and len(p["redirect_chain"]) > 1 else None
        want.add((d, r, p["url"], p["status_code"], p["final_url"], v == "ok", p["error"], snippet,
                  tuple(chain) if chain else None, notes))
    for d in {p["domain"] for p in probes.values()} - set(decided):
        want.add((d, None, "All variants exhausted", None, None, False, None, None, None, "No working URL found"))
    got = {tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in jobs.attempt_log(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_resolve_logo_urls_follow_urljoin(spark, table_root, folder):
    root = table_root(folder)
    pages = {p["page_id"]: p["url"] for p in _rows(root, "site_pages")}
    picks = {r.page_id: r.ref for r in jobs.pick_logo(spark, root).collect() if r.ref is not None}
    got = {r.page_id: r.logo_url for r in jobs.resolve_logo_urls(spark, root).collect()}
    assert set(got) == set(picks)
    for pid, ref in picks.items():
        if ref != ref.strip():
            continue  # surrounding white space is left as it is
        want = ref if ref.startswith("http") else urljoin(pages[pid], ref)
        assert got[pid] == want, (pages[pid], ref)


@pytest.mark.parametrize("folder", FOLDERS)
def test_asset_checks(spark, table_root, folder):
    root = table_root(folder)
    fetches = {f["fetch_id"]: f for f in _rows(root, "logo_fetches")}
    valid = {r.fetch_id: (r.ext, r.valid, r.reason) for r in jobs.validate_assets(spark, root).collect()}
    sniff = {r.fetch_id: (r.format, r.mismatch) for r in jobs.sniff_formats(spark, root).collect()}
    want_valid, want_sniff = {}, {}
    for f in fetches.values():
        c = f["content"]
        if f["status_code"] != 200 or c is None:
            continue
        ext = _ext(f["logo_url"])
        ok, reason = True, None
        if ext == ".svg":
            text = c.decode("utf-8", errors="replace").lower()
            ok = "<svg" in text and "<?xml" in text[:100]
            reason = None if ok else "bad_svg"
        elif ext == ".ico":
            ok = c[:4] == b"\x00\x00\x01\x00"
            reason = None if ok else "bad_ico"
        want_valid[f["fetch_id"]] = (ext, ok, reason)
        if len(c) == 0:
            continue
        if c[:8] == b"\x89PNG\r\n\x1a\n":
            fmt = "png"
        elif c[:4] == b"\x00\x00\x01\x00":
            fmt = "ico"
        elif c[:3] == b"\xff\xd8\xff":
            fmt = "jpeg"
        elif c[:4] == b"RIFF" and c[8:12] == b"WEBP":
            fmt = "webp"
        else:
            head = c.lstrip(b" \t\n\r\x0b\x0c").lower()
            if head.startswith(b"<?xml") or head.startswith(b"<svg"):
                fmt = "svg"
            elif head.startswith(b"<!doctype html") or head.startswith(b"<html"):
                fmt = "html"
            else:
                fmt = "unknown"
        named = {".png": "png", ".ico": "ico", ".jpg": "jpeg", ".jpeg": "jpeg", ".webp": "webp", ".svg": "svg"}
        want_sniff[f["fetch_id"]] = (fmt, None if ext not in named else fmt != named[ext])
    assert valid == want_valid
    assert sniff == want_sniff


def _download(scrapes, fetches):
    first = {}
    for f in fetches.values():
        k = (f["domain"], f["logo_url"])
        if k not in first or (f["fetched_at"], f["fetch_id"]) < (first[k]["fetched_at"], first[k]["fetch_id"]):
            first[k] = f
    store = {}
    for s in sorted(scrapes, key=lambda s: s["row_no"]):
        if s["status"] != "success" or s["domain"] is None or s["logo_url"] is None:
            continue
        ext = _ext(s["logo_url"])
        name = s["domain"].replace(".", "_") + ext
        f = first.get((s["domain"], s["logo_url"]))
        if name in store or f is None or f["status_code"] != 200 or f["content"] is None:
            continue
        c = f["content"]
        if ext == ".svg":
            text = c.decode("utf-8", errors="replace").lower()
            if not ("<svg" in text and "<?xml" in text[:100]):
                continue
        if ext == ".ico" and c[:4] != b"\x00\x00\x01\x00":
            continue
        store[name] = (s["domain"], ext, s["logo_url"], c)
    return store


@pytest.mark.parametrize("folder", FOLDERS)
def test_download_family(spark, table_root, folder):
    import datetime

    root = table_root(folder)
    scrapes = _rows(root, "scrape_export")
    fetches = {f["fetch_id"]: f for f in _rows(root, "logo_fetches")}
    store = _download(scrapes, fetches)
    got = {r.filename: (r.domain, r.ext, r.logo_url, bytes(r.content), r.size) for r in
           jobs.download_logos(spark, root).collect()}
    assert got == {k: (*v, len(v[3])) for k, v in store.items()}
    dims = {r.filename: (r.format, r.width, r.height) for r in jobs.image_dimensions(spark, root).collect()}
    for name, (_, _, _, c) in store.items():
        if c[:8] == b"\x89PNG\r\n\x1a\n" and len(c) >= 24:
            want = ("png", int.from_bytes(c[16:20], "big"), int.from_bytes(c[20:24], "big"))
        elif c[:4] == b"\x00\x00\x01\x00" and len(c) >= 8:
            want = ("ico", c[6] or 256, c[7] or 256)
        else:
            want = (None, None, None)
        assert dims[name] == want
    digests = {}
    for name, (d, _, _, c) in store.items():
        digests.setdefault(hashlib.sha256(c).hexdigest(), []).append((name, d))
    want_same = {h: (len(v), len({d for _, d in v}), min(n for n, _ in v)) for h, v in digests.items() if len(v) >= 2}
    got_same = {r.digest: (r.files, r.domains, r.first_filename) for r in jobs.identical_logo_bytes(spark, root).collect()}
    assert got_same == want_same
    stop = datetime.datetime(2026, 3, 22)
    before = {k: f for k, f in fetches.items()
              if f["fetched_at"].replace(tzinfo=None) < stop}
    stored_before = _download(scrapes, before)
    pending = {}
    for s in sorted(scrapes, key=lambda s: s["row_no"]):
        if s["status"] != "success" or s["domain"] is None or s["logo_url"] is None:
            continue
        name = s["domain"].replace(".", "_") + _ext(s["logo_url"])
        if name not in stored_before and name not in pending:
            pending[name] = (s["domain"], s["logo_url"])
    got_pending = {r.filename: (r.domain, r.logo_url) for r in jobs.resume_downloads(spark, root).collect()}
    assert got_pending == pending


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_jobs_within_bounds(spark, table_root, folder):
    root = table_root(folder)
    doms = [d["domain"] for d in _rows(root, "domain_list") if d["domain"] is not None]
    exact_raw = len(set(doms))
    exact_canon = jobs.canonical_domains(spark, root).count()
    r = jobs.approx_distinct_domains(spark, root).first()
    assert abs(r.raw_domains - exact_raw) <= 0.05 * exact_raw
    assert abs(r.canonical_domains - exact_canon) <= 0.05 * exact_canon
    elapsed = {}
    for p in {p["probe_id"]: p for p in _rows(root, "probe_log")}.values():
        elapsed.setdefault(_verdict(p), []).append(p["elapsed_s"])
    for row in jobs.approx_elapsed_quantiles(spark, root).collect():
        vals = sorted(elapsed[row.verdict])
        n = len(vals)
        assert row.rows == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = np.searchsorted(vals, got, side="left") + 1
            hi = np.searchsorted(vals, got, side="right")
            assert got in vals
            assert lo - 1 - 0.01 * n <= q * n <= hi + 0.01 * n + 1


def test_nearest_logos_match_brute_force(spark, table_root):
    root = table_root("sf0.001")
    z = {r.filename: np.array(r.z) for r in jobs.standardize(spark, root).collect()}
    names = sorted(z)
    got = {}
    for r in jobs.nearest_logos(spark, root).collect():
        got.setdefault(r.filename, []).append((r.rank, r.neighbor, r.distance))
    for f in names:
        dists = sorted((float(np.linalg.norm(z[f] - z[g])), g) for g in names if g != f)[:5]
        mine = sorted(got[f])
        assert [n for _, n, _ in mine] == [g for _, g in dists]
        np.testing.assert_allclose([d for _, _, d in mine], [d for d, _ in dists], rtol=1e-9)


def test_cluster_numbering_is_consistent(spark, table_root):
    root = table_root("sf0.01")
    labels = {r.filename: (r.label, r.size) for r in jobs.cluster_average(spark, root).collect()}
    numbers = {r.filename: r.cluster_id for r in jobs.number_clusters(spark, root).collect()}
    order = sorted({lab for lab, _ in labels.values()})
    assert numbers == {f: order.index(lab) for f, (lab, _) in labels.items()}
    for f, (lab, size) in labels.items():
        assert sum(1 for g in labels.values() if g[0] == lab) == size
    cuts = {}
    for r in jobs.cut_tree(spark, root).collect():
        cuts.setdefault(r.threshold, {})[r.filename] = r.label
    assert {f: lab for f, (lab, _) in labels.items()} == cuts[5.0]
    for small, large in ((4.0, 5.0), (5.0, 6.0), (6.0, 8.0)):
        for f, g in ((f, g) for f in cuts[small] for g in cuts[small] if cuts[small][f] == cuts[small][g]):
            assert cuts[large][f] == cuts[large][g]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_pca_by_variance_matches_numpy(spark, table_root, folder):
    root = table_root(folder)
    z = {r.filename: np.array(r.z) for r in jobs.standardize(spark, root).collect()}
    names = sorted(z)
    x = np.stack([z[f] for f in names])
    values, vectors = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(values)[::-1]
    ratios = np.cumsum(values[order]) / values.sum()
    k = int(np.searchsorted(ratios, 0.90, side="right") + 1)
    proj = x @ vectors[:, order[:k]]
    got = {r.filename: (r.k, np.array(r.coords)) for r in jobs.pca_by_variance(spark, root).collect()}
    assert all(g[0] == k for g in got.values())
    coords = np.stack([got[f][1] for f in names])
    want_d = np.linalg.norm(proj[:, None, :] - proj[None, :, :], axis=2)
    got_d = np.linalg.norm(coords[:, None, :] - coords[None, :, :], axis=2)
    np.testing.assert_allclose(got_d, want_d, rtol=1e-6, atol=1e-9)


def test_crawl_coverage_agrees_with_stage_jobs(spark, table_root):
    root = table_root("odd")
    first = {}
    for d in _rows(root, "domain_list"):
        if d["domain"] is not None and (d["domain"] not in first or d["record_id"] < first[d["domain"]][0]):
            first[d["domain"]] = (d["record_id"], d["added_at"].date())
    probed = {p["domain"] for p in _rows(root, "probe_log")}
    resolved = {r.domain for r in jobs.resolve_base_urls(spark, root).collect() if r.base_url is not None}
    found = {r.domain for r in jobs.discover_logos(spark, root).collect() if r.status == "success"}
    stored = {r.domain for r in jobs.download_logos(spark, root).collect()}
    want = {}
    for dom, (_, day) in first.items():
        c = want.setdefault(day, [0, 0, 0, 0, 0])
        for i, flag in enumerate((True, dom in probed, dom in resolved, dom in found, dom in stored)):
            c[i] += int(flag)
    got = {r.day: [r.listed, r.probed, r.resolved, r.logo_found, r.stored] for r in jobs.crawl_coverage(spark, root).collect()}
    assert got == want


def _current_rows(root, model="resnet34-avgpool"):
    best = {}
    for r in _rows(root, "logo_vectors"):
        if r["vector"] is None or len(r["vector"]) != 512 or r["phash"] is None or r["model"] != model:
            continue
        k = r["filename"]
        if k not in best or (r["extracted_at"], r["vector_id"]) > (best[k]["extracted_at"], best[k]["vector_id"]):
            best[k] = r
    return [best[k] for k in sorted(best)]


def _average_labels(x, names, t):
    clusters = [[i] for i in range(len(x))]
    dist = np.linalg.norm(x[:, None, :] - x[None, :, :], axis=2)
    while len(clusters) > 1:
        best = None
        for p in range(len(clusters)):
            for q in range(p + 1, len(clusters)):
                d = dist[np.ix_(clusters[p], clusters[q])].mean()
                if best is None or d < best[0]:
                    best = (d, p, q)
        if best[0] >= t:
            break
        clusters[best[1]] += clusters.pop(best[2])
    return {names[i]: min(names[j] for j in c) for c in clusters for i in c}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_group_logo_vectors_end_to_end(spark, table_root, folder):
    root = table_root(folder)
    rows = _current_rows(root)
    kept, rep = [], {}
    for r in rows:
        near = [k for k in kept if bin((k["phash"] ^ r["phash"]) & ((1 << 64) - 1)).count("1") <= 6]
        if near:
            rep[r["filename"]] = near[0]["filename"]
        else:
            kept.append(r)
            rep[r["filename"]] = r["filename"]
    bits = lambda h: [((h >> (63 - i)) & 1) for i in range(64)]
    x = np.array([list(map(float, r["vector"])) + bits(r["phash"]) for r in kept])
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    values, vectors = np.linalg.eigh(np.cov(z, rowvar=False))
    order = np.argsort(values)[::-1]
    k = int(np.searchsorted(np.cumsum(values[order]) / values.sum(), 0.90, side="right") + 1)
    labels = _average_labels(z @ vectors[:, order[:k]], [r["filename"] for r in kept], 5.0)
    ids = {lab: i for i, lab in enumerate(sorted(set(labels.values())))}
    want = {r["filename"]: (r["domain"], ids[labels[rep[r["filename"]]]], rep[r["filename"]] == r["filename"])
            for r in rows}
    got = {r.filename: (r.domain, r.cluster_id, r.kept) for r in jobs.group_logo_vectors(spark, root).collect()}
    assert got == want
    out = [(r.filename, r.domain, r.cluster_id) for r in jobs.write_assignments(spark, root).collect()]
    assert out == sorted(((f, d if d is not None else f.split(".")[0].replace("_", ".").strip(), c)
                          for f, (d, c, _) in want.items()), key=lambda r: (r[2], r[0]))
    funnel = {r.stage: r.n for r in jobs.stage_funnel(spark, root).collect()}
    assert funnel == {"downloaded": jobs.download_logos(spark, root).count(), "extracted": len(rows),
                      "duplicates_removed": sum(1 for v in want.values() if not v[2]),
                      "clusters": len({v[1] for v in want.values()})}


@pytest.mark.parametrize("folder", FOLDERS)
def test_crawl_reports_agree_with_discovery(spark, table_root, folder):
    root = table_root(folder)
    res = jobs.discover_logos(spark, root).collect()
    reasons = {r.domain: r.reason for r in jobs.resolve_base_urls(spark, root).collect()}
    counters = {r.counter: r.n for r in jobs.scrape_counters(spark, root).collect()}
    assert counters == {
        "base_url_found": sum(r.base_url is not None for r in res),
        "base_url_not_found": sum(r.base_url is None for r in res),
        "spa_suspected": sum(reasons.get(r.domain) == "spa_suspected" for r in res),
        "logo_found": sum(r.status == "success" for r in res),
        "logo_not_found": sum(r.status == "no_logo_found" for r in res),
        "exception": sum(r.status == "exception" for r in res)}
    mix = {}
    for r in res:
        if r.status in ("success", "no_logo_found"):
            mix[r.logo_type or "none"] = mix.get(r.logo_type or "none", 0) + 1
    assert {r.logo_type: r.domains for r in jobs.logo_type_mix(spark, root).collect()} == mix
    pages = {p["page_id"]: p for p in _rows(root, "site_pages")}
    latest = {}
    for p in pages.values():
        k = p["domain"]
        if k not in latest or (p["fetched_at"], p["page_id"]) > (latest[k]["fetched_at"], latest[k]["page_id"]):
            latest[k] = p
    snaps = {}
    import re
    for r in res:
        if r.status != "no_logo_found":
            continue
        page = latest[r.domain]
        name = re.search(r"://([^/?#]*)", r.base_url).group(1).replace(".", "_") + ".html"
        if name not in snaps or (page["fetched_at"], page["page_id"]) > snaps[name][0]:
            snaps[name] = ((page["fetched_at"], page["page_id"]), r.domain, page["html"])
    got = {r.name: (r.domain, r.html) for r in jobs.no_logo_snapshots(spark, root).collect()}
    assert got == {k: (v[1], v[2]) for k, v in snaps.items()}


def test_cluster_reports_agree_with_numbering(spark, table_root):
    root = table_root("sf0.01")
    numbers = {r.filename: r.cluster_id for r in jobs.number_clusters(spark, root).collect()}
    domains = {r.filename: r.domain for r in jobs.refresh_logo_vectors(spark, root).collect()}
    members = {}
    for f, c in numbers.items():
        members.setdefault(c, []).append(f)
    got = {r.cluster_id: (r.size, list(r.members), r.domains) for r in jobs.cluster_members(spark, root).collect()}
    assert got == {c: (len(m), sorted(m), len({domains[f] for f in m if domains[f] is not None}))
                   for c, m in members.items()}
    profile = {}
    for m in members.values():
        profile[len(m)] = profile.get(len(m), 0) + 1
    assert {r.size: (r.clusters, r.logos) for r in jobs.cluster_size_profile(spark, root).collect()} == {
        s: (n, s * n) for s, n in profile.items()}
    grouped = {r.filename: r.cluster_id for r in jobs.group_logo_vectors(spark, root).collect()}
    stored = {r.filename: r.size for r in jobs.download_logos(spark, root).collect()}
    folders = {r.filename: (r.cluster_id, r.size) for r in jobs.write_cluster_folders(spark, root).collect()}
    assert folders == {f: (c, stored[f]) for f, c in grouped.items() if f in stored}


def test_added_reports(spark, table_root):
    root = table_root("sf0.01")
    grouped = jobs.group_logo_vectors(spark, root).collect()
    per = {}
    for r in grouped:
        c = per.setdefault(r.cluster_id, [0, set(), r.filename])
        c[0] += 1
        if r.domain is not None:
            c[1].add(r.domain)
        c[2] = min(c[2], r.filename)
    want = {k: (v[0], len(v[1]), v[2]) for k, v in per.items() if len(v[1]) >= 2}
    got = {r.cluster_id: (r.files, r.domains, r.first_filename) for r in jobs.multi_site_clusters(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("job", ["validate_assets", "sniff_formats"])
def test_image_bytes_are_not_shuffled(spark, table_root, job):
    plan = getattr(jobs, job)(spark, table_root("odd"))._jdf.queryExecution().executedPlan().toString()
    exchanges = [i for i, line in enumerate(plan.splitlines()) if "Exchange" in line]
    scans = [line for line in plan.splitlines() if "content#" in line and "FileScan" not in line]
    assert exchanges and all("Exchange" not in line and "HashAggregate" not in line for line in scans)
