"""The hash tree against one built whole in memory."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from carelog.llm import merkle_tree as M


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def whole_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([hashed(*levels[-1][i:i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def siblings(levels, place):
    out = []
    for level in levels[:-1]:
        block = place // 8 * 8
        out += ["".join(level[block:place]), "".join(level[place + 1:block + 8])]
        place //= 8
    return out


def expected(rows):
    """(key, leaf, subroot, root, proof, version) of all rows (key, group, leaf, changed)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3] or "")):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: whole_tree([row[2] for row in groups[name]]) for name in names}
    top = whole_tree([trees[name][-1][0] for name in names])
    for n, name in enumerate(names):
        for place, (key, _, leaf, changed) in enumerate(groups[name]):
            proof = siblings(trees[name], place) + siblings(top, n)
            version = [changed] if changed else None
            for before, after in zip(proof[::2], proof[1::2]):
                if changed:
                    version.append(hashed(before, version[-1], after))
            yield key, leaf, trees[name][-1][0], top[-1][0], proof, version


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {None: 1, "": 8, "é": 9, "z": 65, "Z": 1}, {"a": 4096, "b": 4097, None: 3},
    {str(n): 2 for n in range(70)}, {}])
def test_tree_equals_one_built_whole(spark, sizes):
    rows = [(n if n else None, group, hashed(f"{group} {n}"), hashed(f"new {n}") if n % 3 else None)
            for group, size in sizes.items() for n in range(size)]
    rows += rows[:2]  # repeated rows
    df = spark.createDataFrame(rows, "root long, lang string, leaf string, changed string").repartition(5)
    found = M.with_versions(df, "root", "lang", "leaf", "changed").collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))


def test_leaf_digest_tells_rows_apart(spark):
    rows = [("a", "b"), ("ab", ""), (None, "ab"), ("-", "ab"), ("é", None), ("1:a", "b"), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string").select("*", M.leaf_digest("x", F.col("y")).alias("d"))
    found = {(r.x, r.y): r.d for r in df.collect()}
    assert len(set(found.values())) == len(rows)
    assert found["é", None] == hashed("2:é-")
