"""Cluster numbers that outlive a new grouping."""

from datetime import datetime

from logosift.plans import regroup, runs

COLUMNS = "filename string, cluster_id long"


def table(spark, **clusters):
    return spark.createDataFrame([(f, int(c[1:])) for c, files in clusters.items() for f in files], COLUMNS)


def numbers(df):
    return {r.filename: (r.cluster_id, r.old_cluster_id) for r in df.collect()}


def test_merged_split_and_new_clusters(spark):
    old = table(spark, c0="ab", c1="cdefg", c2="hi", c3="jk", c4="z")
    # 0 and 1 merge, 2 splits evenly, 3 stays, 4 is gone, and m and n are new.
    new = table(spark, c0="abcdefg", c1="h", c2="il", c3="jk", c4="n", c5="m")
    found = numbers(regroup.keep_numbers(new, old, highest=9))
    assert {f: c for f, (c, _) in found.items()} == (
        dict.fromkeys("abcdefg", 1) | {"h": 2, "i": 10, "l": 10} | dict.fromkeys("jk", 3) | {"m": 11, "n": 12})
    assert [found[f][1] for f in "aczhlm" if f in found] == [0, 1, 2, None, None]


def test_numbers_are_never_given_again(spark, tmp_path):
    first, second, third = (str(tmp_path / name) for name in ("first", "second", "third"))
    regroup.save_grouping(table(spark, c0="ab", c1="c"), first)
    assert numbers(regroup.regroup(spark, table(spark, c0="ab"), first, second)) == {"a": (0, 0), "b": (0, 0)}
    assert numbers(regroup.regroup(spark, table(spark, c0="ab", c1="d"), second, third))["d"] == (2, None)


def test_nothing_grouped_before_or_now(spark, tmp_path):
    none, some = table(spark, c0="a").limit(0), table(spark, c0="b", c1="a")
    regroup.save_grouping(none, str(tmp_path / "none"))
    assert numbers(regroup.regroup(spark, some, str(tmp_path / "none"), str(tmp_path / "some"))) == {"a": (0, None), "b": (1, None)}
    assert numbers(regroup.keep_numbers(none, some, 1)) == {}


def test_without_new_logos_all_numbers_stay(spark, table_root, tmp_path):
    root = table_root("odd")
    before = runs.regroup_logos(spark, root, str(tmp_path / "a"))
    found = numbers(before)
    again = numbers(runs.regroup_logos(spark, root, str(tmp_path / "b"), earlier=str(tmp_path / "a" / "current")))
    assert found and again == {f: (c, c) for f, (c, _) in found.items()}
    late = numbers(runs.regroup_logos(spark, root, cutoff=datetime(2100, 1, 1)))
    assert all(c == old for c, old in late.values())
