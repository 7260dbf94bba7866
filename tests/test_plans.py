"""Plan properties that keep the jobs scalable: pruned scans, no single-partition steps, no pair-everything joins."""

import pytest

from logosift.plans import jobs


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", ["distinct_domains", "resolve_base_urls", "discover_logos", "download_logos",
                                  "near_duplicate_pairs", "sites_sharing_logo", "number_clusters", "attempt_log"])
def test_no_cartesian_or_single_partition_steps(spark, table_root, capsys, name):
    plan = _plan(getattr(jobs, name)(spark, table_root("sf0.001")), capsys)
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in plan, bad
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            # Only the global numbering gathers rows in one partition: one count per partition.
            assert "_part" in lines[i - 1] and "_n" in lines[i - 1], lines[i - 1]


def test_scans_read_only_needed_columns(spark, table_root, capsys):
    plan = _plan(jobs.resolve_base_urls(spark, table_root("sf0.001")), capsys)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert schemas and all("error:" not in s and "redirect_chain" not in s and "url:" not in s.replace("final_url", "")
                           for s in schemas)
    plan = _plan(jobs.latest_pages(spark, table_root("sf0.001")), capsys)
    assert "status_code" not in "".join(line for line in plan.splitlines() if line.startswith("ReadSchema"))
