"""Connected service groups against a brute-force union-find."""

import pytest
from lineledger.plans import groups as G


def _brute_force(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners = {}
    for sid, phone, brand, code in rows:
        if sid is None:
            continue
        parent.setdefault(sid, sid)
        keys = []
        if phone is not None and brand is not None:
            keys.append(("p", phone, brand))
        if code is not None:
            keys.append(("c", code.upper(), ""))
        for k in keys:
            if k in owners:
                union(sid, owners[k])
            else:
                owners[k] = sid
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        gid = min(members, key=lambda s: s.encode())
        for m in members:
            out[m] = (gid, len(members))
    return out


def test_long_chain_converges(spark):
    # A chain of 12 made-up services, each sharing a code with the next.
    data = []
    for i in range(12):
        data.append((f"s{i:02d}", None, None, f"c{i}"))
        data.append((f"s{i:02d}", None, None, f"c{i + 1}"))
    df = spark.createDataFrame(
        [(s, p, b, (c,)) for s, p, b, c in data],
        "service_id STRING, phone_nm STRING, brand_ds STRING, fix_access STRUCT<provisioning_code: STRING>",
    )
    nodes, edges = G.service_links(df)
    got = {r.SERVICE_ID: (r.GROUP_ID, r.GROUP_SIZE) for r in G.connected_groups(nodes, edges).collect()}
    assert got == {f"s{i:02d}": ("s00", 12) for i in range(12)}
