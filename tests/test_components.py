import pyarrow.parquet as pq

from pvflow.operators.components import bipartite_components
from pvflow.plans import installs
from tests.conftest import data_dir


def brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, d in pairs:
        a, b = find(("user", u)), find(("device", d))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = {}
    for members in groups.values():
        label = min(i for k, i in members if k == "user")
        for k, i in members:
            out[(k, i)] = (label, len(members))
    return out


def test_small_graph_with_chain_and_shared_device(spark):
    # Made-up links: a chain u3-d2-u2-d1-u1 and a separate pair.
    pairs = [("u3", "d2"), ("u2", "d2"), ("u2", "d1"), ("u1", "d1"), ("u9", "d9"), ("u1", "d1")]
    got = {(r.kind, r.id): (r.group_id, r.group_size)
           for r in bipartite_components(spark.createDataFrame(pairs, "user_id string, device_id string")).collect()}
    assert got == brute_force(pairs)


def test_install_groups_match_union_find(spark):
    d = data_dir("odd")
    t = pq.read_table(f"{d}/install_log.parquet", columns=["user_id", "device_id"]).to_pylist()
    pairs = [(r["user_id"], r["device_id"]) for r in t if r["user_id"] and r["device_id"]]
    got = {(r.kind, r.id): (r.group_id, r.group_size) for r in installs.device_identity_groups(spark, d).collect()}
    assert got == brute_force(pairs)
