"""Runnable routing jobs over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from almacen.operators import roads
from almacen.schemas import HUB_NODE
from almacen.sources.tables import Store


def shortest_paths(spark: SparkSession, folder: str, source: int = HUB_NODE) -> DataFrame:
    s = Store(spark, folder)
    return roads.shortest_paths(spark, s.nodos, s.aristas, source)


def road_travel_times(spark: SparkSession, folder: str, hub: int = HUB_NODE) -> DataFrame:
    s = Store(spark, folder)
    return roads.road_travel_times(spark, s.nodos, s.aristas, hub)


def fastest_routes(spark: SparkSession, folder: str, source: int = HUB_NODE) -> DataFrame:
    s = Store(spark, folder)
    return roads.fastest_routes(spark, s.nodos, s.aristas, source)


def road_reachability(spark: SparkSession, folder: str, hub: int = HUB_NODE) -> DataFrame:
    s = Store(spark, folder)
    return roads.road_reachability(spark, s.nodos, s.aristas, hub)


def road_components(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return roads.road_components(spark, s.nodos, s.aristas)


def isochrone_minutes(spark: SparkSession, folder: str, origen: int = HUB_NODE, limite: float = 15.0) -> DataFrame:
    s = Store(spark, folder)
    return roads.isochrone_minutes(spark, s.nodos, s.aristas, origen, limite)


def junction_degree_report(spark: SparkSession, folder: str) -> DataFrame:
    s = Store(spark, folder)
    return roads.junction_degree_report(s.nodos, s.aristas)
