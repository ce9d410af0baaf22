import random

from tillwatch.operators.components import connected_components
from tillwatch.operators.txgroups import shared_tx_id_groups


def _by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    out = {}
    for start in sorted(near):
        if start in out:
            continue
        todo = [start]
        while todo:
            x = todo.pop()
            if x not in out:
                out[x] = start
                todo += near[x]
    return out


def test_components_equal_a_graph_search(spark):
    rng = random.Random(5)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)] + [(900, 900), (7, 7), (7, 7)]
    df = spark.createDataFrame(links + [(None, 3)], "a long, b long")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == _by_search(links)


def test_no_links_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_a_long_chain_of_shared_payments_is_one_group(spark):
    rows = [(o, "pay", f"tx-{t}") for o in range(300) for t in (o, o + 1)]
    rows += [(1000, "pay", "alone"), (1001, "create", "tx-5"), (1002, "pay", ""), (1003, "pay", None)]
    events = spark.createDataFrame(rows, "order_id long, event_type string, tx_id string")
    got = shared_tx_id_groups(events).collect()
    assert sorted(r.order_id for r in got) == list(range(300))
    assert {(r.group_id, r.group_size) for r in got} == {(0, 300)}
