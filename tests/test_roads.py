"""Routing against Dijkstra and union-find over the whole road tables, plus a made-up graph."""

import heapq
import os

import pandas as pd
import pytest

from almacen.operators import roads

HUB = 5_000_000_000_000


def dijkstra(adj, s, budget=None):
    d, h = {s: 0.0}, [(0.0, s)]
    while h:
        c, u = heapq.heappop(h)
        if c > d.get(u, float("inf")):
            continue
        for v, w in adj.get(u, ()):
            nc = c + w
            if budget is not None and nc > budget:
                continue
            if nc < d.get(v, float("inf")):
                d[v] = nc
                heapq.heappush(h, (nc, v))
    return d


def adjacency(a, weight, reverse=False):
    if weight:
        a = a[a[weight].notna() & (a[weight] >= 0)]
    out = {}
    ws = a[weight] if weight else [0.0] * len(a)
    for o, d, w in zip(a.nodo_origen, a.nodo_destino, ws):
        if reverse:
            o, d = d, o
        out.setdefault(int(o), []).append((int(d), float(w)))
    return out


@pytest.fixture(scope="module")
def graph(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    n = pd.read_parquet(f"{folder}/nodos.parquet")
    a = pd.read_parquet(f"{folder}/aristas.parquet")
    ids = set(int(i) for i in n.id)
    a = a[a.nodo_origen.isin(ids) & a.nodo_destino.isin(ids)]
    return spark.read.parquet(f"{folder}/nodos.parquet"), spark.read.parquet(f"{folder}/aristas.parquet"), ids, a


@pytest.mark.parametrize("tile_size", [4096, 7])
def test_shortest_paths(spark, graph, tile_size):
    nodos, aristas, _, a = graph
    got = {r.nodo_id: r.distancia for r in roads.shortest_paths(spark, nodos, aristas, HUB, tile_size).collect()}
    exp = dijkstra(adjacency(a, "distancia_metros"), HUB)
    assert got.keys() == exp.keys() and all(abs(got[k] - exp[k]) < 1e-6 for k in got)


def test_travel_times_both_ways(spark, graph):
    nodos, aristas, _, a = graph
    got = {r.nodo_id: (r.minutos_desde, r.minutos_hasta) for r in roads.road_travel_times(spark, nodos, aristas, HUB).collect()}
    f = dijkstra(adjacency(a, "tiempo_estimado"), HUB)
    b = dijkstra(adjacency(a, "tiempo_estimado", True), HUB)
    assert got.keys() == set(f) | set(b)
    for k, (x, y) in got.items():
        assert (x is None) == (k not in f) and (y is None) == (k not in b)
        assert x is None or abs(x - f[k]) < 1e-6
        assert y is None or abs(y - b[k]) < 1e-6


def test_isochrone_and_reachability(spark, graph):
    nodos, aristas, ids, a = graph
    got = {r.nodo_id: r.minutos for r in roads.isochrone_minutes(spark, nodos, aristas, HUB, 15.0).collect()}
    exp = {k: v for k, v in dijkstra(adjacency(a, "tiempo_estimado"), HUB, 15.0).items() if v <= 15.0}
    assert got.keys() == exp.keys()
    unreached = {r.nodo_id for r in roads.road_reachability(spark, nodos, aristas, HUB).collect()}
    assert unreached == ids - set(dijkstra(adjacency(a, None), HUB))


@pytest.mark.parametrize("tile_size", [4096, 5])
def test_components(spark, graph, tile_size):
    nodos, aristas, ids, a = graph
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, d in zip(a.nodo_origen, a.nodo_destino):
        ra, rb = find(int(o)), find(int(d))
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for i in ids:
        members.setdefault(find(i), []).append(i)
    exp = {i: (min(m), len(m)) for m in members.values() for i in m}
    got = {r.nodo_id: (r.componente, r.tamano) for r in roads.road_components(spark, nodos, aristas, tile_size).collect()}
    assert got == exp


def test_made_up_graph_with_parallel_segments_self_loops_and_bad_rows(spark):
    # A small invented network: parallel segments, a self-loop, a NULL and a dangling endpoint.
    nodos = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0), (3, 0.0, 0.0), (4, 0.0, 0.0)], "id long, latitud double, longitud double")
    aristas = spark.createDataFrame(
        [
            (1, 1, 2, 5.0, 1.0),
            (2, 1, 2, 3.0, 1.0),
            (3, 2, 2, 1.0, 1.0),
            (4, 2, 3, 4.0, 1.0),
            (5, 1, 3, 9.0, 1.0),
            (6, None, 3, 0.0, 1.0),
            (7, 3, 99, 1.0, 1.0),
            (8, 3, 4, None, 1.0),
        ],
        "id long, nodo_origen long, nodo_destino long, distancia_metros double, tiempo_estimado double",
    )
    for tile_size in (1, 2, 4096):
        got = {r.nodo_id: r.distancia for r in roads.shortest_paths(spark, nodos, aristas, 1, tile_size).collect()}
        assert got == {1: 0.0, 2: 3.0, 3: 7.0}
    comps = {r.nodo_id: (r.componente, r.tamano) for r in roads.road_components(spark, nodos, aristas, 1).collect()}
    assert comps == {1: (1, 4), 2: (1, 4), 3: (1, 4), 4: (1, 4)}


def check_routes(rows, nodos, aristas, source):
    """Every row must extend the row of the junction before it by a real segment."""
    ids = set(nodos.id)
    a = aristas[aristas.nodo_origen.isin(ids) & aristas.nodo_destino.isin(ids) & (aristas.tiempo_estimado >= 0)]
    segments = {int(r.id): r for r in a.itertuples()}
    found = {r.nodo_id: r for r in rows}
    assert len(found) == len(rows)
    least = dijkstra(adjacency(a, "tiempo_estimado"), source)
    assert found.keys() == least.keys()
    for node, r in found.items():
        assert abs(r.minutos - least[node]) < 1e-6
        if node == source:
            assert (r.minutos, r.tramos, r.arista_id, r.nodo_previo) == (0, 0, None, None)
            continue
        last, before = segments[r.arista_id], found[r.nodo_previo]
        assert (last.nodo_origen, last.nodo_destino) == (r.nodo_previo, node)
        assert abs(r.minutos - before.minutos - last.tiempo_estimado) < 1e-8 and r.tramos == before.tramos + 1


@pytest.mark.parametrize("tile_size", [4096, 7])
def test_fastest_routes_can_be_read_back(spark, graph, tile_size):
    nodos, aristas, _, _ = graph
    check_routes(roads.fastest_routes(spark, nodos, aristas, HUB, tile_size).collect(), nodos.toPandas(), aristas.toPandas(), HUB)


def test_segments_that_take_no_time_make_no_loop(spark):
    """An invented ring without travel time, parallel segments, sums that floating point would round."""
    nodos = pd.DataFrame({"id": range(1, 9)})
    ways = [(1, 2, 0.1), (2, 3, 0.0), (3, 4, 0.0), (4, 2, 0.0), (3, 2, 0.0), (2, 2, 0.0), (4, 5, 0.2), (1, 5, 0.3), (5, 1, 0.0), (1, 2, 0.1), (6, 7, 1.0), (5, 8, float("nan")), (5, 8, 1e7)]
    aristas = pd.DataFrame([(i, *w) for i, w in enumerate(ways, 1)], columns=["id", "nodo_origen", "nodo_destino", "tiempo_estimado"])
    for tile_size in (1, 4096):
        rows = roads.fastest_routes(spark, spark.createDataFrame(nodos), spark.createDataFrame(aristas), 1, tile_size).collect()
        check_routes(rows, nodos, aristas, 1)
        assert {r.nodo_id: r.tramos for r in rows} == {1: 0, 2: 1, 3: 2, 4: 3, 5: 1, 8: 2}
    assert roads.fastest_routes(spark, spark.createDataFrame(nodos), spark.createDataFrame(aristas), 99).count() == 0
