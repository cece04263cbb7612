"""Routing over the road network: least distance or travel time from a
junction, the routes themselves, reachability from the hub, isochrones and
connected networks.

Distances are found by a partition-centric relaxation: junctions are split
into tiles of bounded size, each round runs an exact Dijkstra inside every
tile that received better offers, and offers cross tile borders between
rounds.  Rounds stop when no offer improves a known value, so no hop limit is
imposed.  Each round's output is written to a table under the job's run
folder and read back, which cuts the lineage (a lost executor costs one
round, not the whole computation).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from almacen.operators.integrity import assign_serial_ids
from almacen.sources.workspace import new_run_folder


def usable_segments(aristas: DataFrame, nodos: DataFrame, weight: str | None) -> DataFrame:
    """(src, dst, w) for segments between existing junctions with a usable weight.

    With `weight` None every segment weighs 0 (reachability only).  Parallel
    segments are reduced to their lightest one.
    """
    ids = nodos.select("id").distinct()
    a = aristas.filter(F.col("nodo_origen").isNotNull() & F.col("nodo_destino").isNotNull())
    if weight is None:
        a = a.select("nodo_origen", "nodo_destino", F.lit(0.0).alias("w"))
    else:
        a = a.filter(F.col(weight).isNotNull() & (F.col(weight) >= 0)).select(
            "nodo_origen", "nodo_destino", F.col(weight).cast("double").alias("w")
        )
    a = a.join(ids.select(F.col("id").alias("nodo_origen")), "nodo_origen", "left_semi")
    a = a.join(ids.select(F.col("id").alias("nodo_destino")), "nodo_destino", "left_semi")
    return a.groupBy(F.col("nodo_origen").alias("src"), F.col("nodo_destino").alias("dst")).agg(F.min("w").alias("w"))


def reversed_segments(segments: DataFrame) -> DataFrame:
    return segments.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "w")


# Kinds of value rows: what a tile knows of its nodes, offers to nodes, and a mark that the tile's values are new.
KNOWN, OFFER, CHANGED = 0, 1, 2
VALUES = "tile int, node long, d {cost}, hops int, kind int"


def _tile_kernel(budget: float | None):
    """Per-tile step: exact multi-source Dijkstra over the tile's own segments.

    Input: the tile's segments (src, dst, w, dst_tile) and its values, KNOWN and
    OFFER.  Offers that beat the known values seed the search.  Output, if there
    are any: every value of the tile as KNOWN, and offers to nodes of other tiles
    reached across the border.  Of values of equal cost the one with fewer hops
    is less.
    """

    def run(key, edges, values):
        import heapq

        import pandas as pd

        tile = key[0]
        rows = list(zip(values["node"].tolist(), values["d"].tolist(), values["hops"].tolist(), values["kind"].tolist()))
        best = {node: (d, hops) for node, d, hops, kind in rows if kind == KNOWN}
        before = dict(best)
        heap = [(d, hops, node) for node, d, hops, kind in rows if kind == OFFER]
        heapq.heapify(heap)
        ways = {}
        for src, dst, w, dst_tile in zip(edges["src"].tolist(), edges["dst"].tolist(), edges["w"].tolist(), edges["dst_tile"].tolist()):
            ways.setdefault(src, []).append((dst, w, dst_tile))
        offers = {}
        while heap:
            d, hops, node = heapq.heappop(heap)
            if node in best and best[node] <= (d, hops):
                continue
            best[node] = (d, hops)
            for other, w, other_tile in ways.get(node, ()):
                value = (d + w, hops + 1)
                if budget is not None and value[0] > budget:
                    continue
                if other_tile != tile:
                    offers[other_tile, other] = min(value, offers.get((other_tile, other), value))
                elif other not in best or value < best[other]:
                    heapq.heappush(heap, (*value, other))
        found = []
        if best != before:
            found = [(tile, 0, 0, 0, CHANGED)]
            found += [(tile, node, *value, KNOWN) for node, value in best.items()]
            found += [(*to, *value, OFFER) for to, value in offers.items()]
        return pd.DataFrame(found, columns=["tile", "node", "d", "hops", "kind"])

    return run


def least_values(
    spark: SparkSession,
    segments: DataFrame,
    seeds: DataFrame,
    run: str,
    budget: float | None = None,
    tile_size: int = 4096,
) -> DataFrame:
    """(node, d, hops): the least seed value plus path weight over directed segments.

    `hops` is the number of segments on the path, the fewest among equally light
    paths.  Weights and seed values are both doubles or both longs.

    Junctions are range-partitioned by id into tiles of about `tile_size`
    nodes (neighbouring junctions tend to share a tile).  Each round runs, in
    every tile holding offers, an exact Dijkstra over the tile's own segments
    from the offers that beat the known values; offers across tile borders
    feed the next round.  Rounds therefore count border crossings of the
    best paths, not hops, and a task holds one tile.

    A tile's values are written anew in each round that improves them, and read
    from the last of those rounds only; tiles at rest are not touched.  A round
    is one job that starts from written tables, so a lost executor costs no more.
    """
    schema = VALUES.format(cost=segments.schema["w"].dataType.simpleString())
    nodes = (
        segments.select(F.col("src").alias("node"))
        .unionByName(segments.select(F.col("dst").alias("node")))
        .unionByName(seeds.select("node"))
        .distinct()
    )
    n = nodes.count()
    tiles = max(1, -(-n // tile_size))
    nodes.repartitionByRange(tiles, "node").select("node", F.spark_partition_id().alias("tile")).write.parquet(
        f"{run}/teselas"
    )
    tile_of = spark.read.parquet(f"{run}/teselas")
    src_t = tile_of.select(F.col("node").alias("src"), "tile")
    dst_t = tile_of.select(F.col("node").alias("dst"), F.col("tile").alias("dst_tile"))
    segments.join(src_t, "src").join(dst_t, "dst").select("tile", "src", "dst", "w", "dst_tile").write.parquet(
        f"{run}/tramos"
    )
    tiled_edges = spark.read.parquet(f"{run}/tramos")

    first = seeds.groupBy("node").agg(F.min("d").alias("d")).join(tile_of, "node")
    first.select("tile", "node", "d", F.lit(0).alias("hops"), F.lit(OFFER).alias("kind")).write.partitionBy("kind").parquet(f"{run}/valores/ronda=0")
    columns, rnd, offers = ["tile", "node", "d", "hops", "kind"], 0, 1
    while offers:
        written = spark.read.schema(f"{schema}, ronda int").parquet(f"{run}/valores")
        offered = written.filter((F.col("kind") == OFFER) & (F.col("ronda") == rnd)).select(*columns)
        active = offered.select("tile").distinct()
        values = offered.unionByName(_latest_values(written).join(active, "tile", "left_semi"))
        edges = tiled_edges.join(active, "tile", "left_semi")
        out = edges.groupBy("tile").cogroup(values.groupBy("tile")).applyInPandas(_tile_kernel(budget), schema)
        sent, rnd = Observation(), rnd + 1
        out.observe(sent, F.count_if(F.col("kind") == OFFER).alias("n")).write.partitionBy("kind").parquet(f"{run}/valores/ronda={rnd}")
        offers = sent.get["n"]
    return _latest_values(spark.read.schema(f"{schema}, ronda int").parquet(f"{run}/valores")).select("node", "d", "hops")


def _latest_values(written: DataFrame) -> DataFrame:
    """The known values of every tile, from the last round that changed them."""
    last = written.filter(F.col("kind") == CHANGED).groupBy("tile").agg(F.max("ronda").alias("ronda"))
    return written.filter(F.col("kind") == KNOWN).join(last, ["tile", "ronda"]).select("tile", "node", "d", "hops", "kind")


def least_costs(
    spark: SparkSession,
    segments: DataFrame,
    source: int,
    budget: float | None = None,
    folder: str | None = None,
    tile_size: int = 4096,
) -> DataFrame:
    """(nodo_id, costo): least total weight of a directed path from `source`.

    With a `budget`, offers above it are dropped during the search, so the
    search never leaves the budget's reach.
    """
    run = folder or new_run_folder(spark, "rutas")
    start = spark.range(1).select(F.lit(source).cast("long").alias("node"), F.lit(0.0).alias("d"))
    r = least_values(spark, segments, start, run, budget, tile_size)
    return r.select(F.col("node").alias("nodo_id"), F.col("d").alias("costo"))


def shortest_paths(
    spark: SparkSession, nodos: DataFrame, aristas: DataFrame, source: int, tile_size: int = 4096
) -> DataFrame:
    """Least road distance in metres from `source` to every junction it reaches."""
    seg = usable_segments(aristas, nodos, "distancia_metros")
    return least_costs(spark, seg, source, tile_size=tile_size).select("nodo_id", F.col("costo").alias("distancia"))


def road_travel_times(spark: SparkSession, nodos: DataFrame, aristas: DataFrame, hub: int) -> DataFrame:
    """Least minutes from the hub to each junction and from each junction back."""
    seg = usable_segments(aristas, nodos, "tiempo_estimado")
    out = least_costs(spark, seg, hub).select("nodo_id", F.col("costo").alias("minutos_desde"))
    back = least_costs(spark, reversed_segments(seg), hub).select("nodo_id", F.col("costo").alias("minutos_hasta"))
    return out.join(back, "nodo_id", "full")


def fastest_routes(
    spark: SparkSession, nodos: DataFrame, aristas: DataFrame, source: int, tile_size: int = 4096
) -> DataFrame:
    """The fastest route from `source` to every junction it reaches, as each junction's last segment.

    Following `nodo_previo` back from any junction reads its route street by
    street.  Routes are ordered by time, then by number of segments; a segment
    that takes no time still counts as one, so no junction leads back to itself.

    Times are added up as whole numbers of a small fraction of a minute, so that
    a route takes exactly as long as its parts, in any order.  The fraction is at
    most 2^-28 minutes for ten thousand million segments of a minute.
    """
    minutes = F.col("tiempo_estimado").cast("double")
    usable = aristas.filter(minutes.isNotNull() & ~F.isnan(minutes) & (minutes >= 0) & (minutes < float("inf")))
    for end in ("nodo_origen", "nodo_destino"):
        usable = usable.join(nodos.select(F.col("id").alias(end)), end, "left_semi")
    # No route is longer than all segments together, which must fit 62 bits.
    longest = usable.agg(F.sum(minutes)).first()[0] or 0.0
    scale = 2.0 ** min(40, 62 - math.frexp(longest + 1)[1])
    segments = usable.select("id", F.col("nodo_origen").alias("src"), F.col("nodo_destino").alias("dst"), F.round(minutes * scale).cast("long").alias("w"))

    start = nodos.filter(F.col("id") == source).select(F.col("id").alias("node"), F.lit(0).cast("long").alias("d")).distinct()
    reached = least_values(spark, segments.select("src", "dst", "w"), start, new_run_folder(spark, "rutas"), tile_size=tile_size)
    begin = reached.select(F.col("node").alias("src"), F.col("d").alias("d_src"), F.col("hops").alias("hops_src"))
    end = reached.select(F.col("node").alias("dst"), "d", "hops")
    on_route = (F.col("d_src") + F.col("w") == F.col("d")) & (F.col("hops_src") + 1 == F.col("hops"))
    last = segments.join(begin, "src").join(end, "dst").filter(on_route).groupBy("dst").agg(F.min(F.struct("id", "src")).alias("last"))
    return reached.join(last, F.col("node") == F.col("dst"), "left").select(
        F.col("node").alias("nodo_id"),
        (F.col("d") / scale).alias("minutos"),
        F.col("last.id").alias("arista_id"),
        F.col("last.src").alias("nodo_previo"),
        F.col("hops").alias("tramos"),
    )


def isochrone_minutes(
    spark: SparkSession, nodos: DataFrame, aristas: DataFrame, origen: int, limite: float
) -> DataFrame:
    """Junctions whose least travel time from `origen` is within `limite` minutes."""
    seg = usable_segments(aristas, nodos, "tiempo_estimado")
    r = least_costs(spark, seg, origen, budget=limite)
    return r.filter(F.col("costo") <= F.lit(limite)).select("nodo_id", F.col("costo").alias("minutos"))


def road_reachability(spark: SparkSession, nodos: DataFrame, aristas: DataFrame, hub: int) -> DataFrame:
    """Junctions with no directed path from the hub."""
    seg = usable_segments(aristas, nodos, None)
    reached = least_costs(spark, seg, hub).select(F.col("nodo_id").alias("id"))
    return nodos.select("id").distinct().join(reached, "id", "left_anti").select(F.col("id").alias("nodo_id"))


def road_components(spark: SparkSession, nodos: DataFrame, aristas: DataFrame, tile_size: int = 4096) -> DataFrame:
    """Connected road networks, ignoring direction: smallest member id and size.

    Every junction offers its place in id order as a label and labels spread
    over the undirected segments at no cost, so each junction ends with the
    first it is connected to: the same tiled search as for distances, with zero
    weights and every junction as a seed.  Places, unlike ids, are small enough
    to be exact as floating-point costs.
    """
    run = new_run_folder(spark, "componentes")
    seg = usable_segments(aristas, nodos, None)
    und = seg.select("src", "dst").unionByName(reversed_segments(seg).select("src", "dst"))
    und = und.filter(F.col("src") != F.col("dst")).distinct().select("src", "dst", F.lit(0.0).alias("w"))
    places = assign_serial_ids(nodos.select(F.col("id").alias("node")).distinct(), [F.asc("node")], out="place")
    found = least_values(spark, und, places.select("node", F.col("place").cast("double").alias("d")), run, tile_size=tile_size)
    firsts = places.select(F.col("node").alias("componente"), "place")
    labels = found.select(F.col("node").alias("nodo_id"), F.col("d").cast("long").alias("place")).join(firsts, "place").drop("place")
    sizes = labels.groupBy("componente").agg(F.count(F.lit(1)).alias("tamano"))
    return labels.join(sizes, "componente").select("nodo_id", "componente", "tamano")


def junction_degree_report(nodos: DataFrame, aristas: DataFrame) -> DataFrame:
    """In- and out-degree of every junction with its district.

    Counts segments between existing junctions (parallel segments each count,
    a self-loop counts both ways).  Junctions with no way out (`sin_salida`)
    or no way in (`sin_entrada`) are dead ends or traps for routing.  Both
    degrees come from aggregates with map-side partial steps, so a junction
    with many segments is not gathered in one task.
    """
    seg = usable_segments_all(aristas, nodos)
    out_deg = seg.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("salidas"))
    in_deg = seg.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("entradas"))
    n = nodos.select("id", "comuna").dropDuplicates(["id"])
    j = n.join(out_deg, "id", "left").join(in_deg, "id", "left")
    salidas = F.coalesce(F.col("salidas"), F.lit(0).cast("long"))
    entradas = F.coalesce(F.col("entradas"), F.lit(0).cast("long"))
    return j.select(
        F.col("id").alias("nodo_id"),
        "comuna",
        entradas.alias("entradas"),
        salidas.alias("salidas"),
        (salidas == 0).alias("sin_salida"),
        (entradas == 0).alias("sin_entrada"),
    )


def usable_segments_all(aristas: DataFrame, nodos: DataFrame) -> DataFrame:
    """Every segment (parallel ones kept) whose two endpoints are existing junctions."""
    ids = nodos.select("id").distinct()
    a = aristas.filter(F.col("nodo_origen").isNotNull() & F.col("nodo_destino").isNotNull())
    a = a.join(ids.select(F.col("id").alias("nodo_origen")), "nodo_origen", "left_semi")
    a = a.join(ids.select(F.col("id").alias("nodo_destino")), "nodo_destino", "left_semi")
    return a.select(F.col("nodo_origen").alias("src"), F.col("nodo_destino").alias("dst"))
