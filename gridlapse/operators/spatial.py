"""Exact planar spatial joins on `lat` and `lon`. Geometry expressions use SQL for readability.

Point-in-polygon and neighbor searches are equi-joins on grid cells, which Spark broadcasts or
shuffles depending on size. The nearest-site search has no distance limit, so each point scans an
array of all sites.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from gridlapse.runtime import get_parallelism

_POLYGON_CELL_DEGREES = 0.25
_SITES_PER_ARRAY = 10_000

# Cells are slightly wider than the search radius so that rounding errors cannot drop a neighbor.
_CELL_MARGIN = 1.000001

# Cell ID = row * _CELL_ROW_STRIDE + column.
_CELL_ROW_STRIDE = 1 << 32

_DISTANCE_SQL = (
    "sqrt((lat - site.lat) * (lat - site.lat) + (lon - site.lon) * (lon - site.lon))"
)

# Interpolate from the southern endpoint so polygons sharing an edge compute the same intersection.
_EDGE_IS_EAST_SQL = """
    south.lat <= lat AND north.lat > lat AND lon < south.lon
        + try_divide((lat - south.lat) * (north.lon - south.lon), north.lat - south.lat)
"""


def _grid_index_sql(coord_sql: str, cell_size: float) -> str:
    """Return SQL for a coordinate's grid row or column, clamping out-of-range values."""
    return f"floor(least(greatest({coord_sql} + 180, 0), 360) / {cell_size}D)"


def _cell_id_sql(cell_size: float) -> str:
    return f"{_grid_index_sql('lat', cell_size)} * {_CELL_ROW_STRIDE} + {_grid_index_sql('lon', cell_size)}"


def _sites_by_cell(
    sites: DataFrame, label_cols: Sequence[str], cell_size: float
) -> DataFrame:
    """Replicate each site, as a struct, to its own grid cell and the eight adjacent cells."""
    offsets = ", ".join(
        str(d_row * _CELL_ROW_STRIDE + d_col)
        for d_row in (-1, 0, 1)
        for d_col in (-1, 0, 1)
    )
    return sites.selectExpr("*", f"explode(array({offsets})) AS step").selectExpr(
        f"{_cell_id_sql(cell_size)} + step AS cell",
        f"struct(lat, lon, {', '.join(label_cols)}) AS site",
    )


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    label_cols: Sequence[str],
    wanted: Column | bool = True,
    sites_per_array: int = _SITES_PER_ARRAY,
) -> DataFrame:
    """Add a `nearest` struct (`distance_deg` and the site's `label_cols`) to each distinct point.

    Ties are broken by the lowest labels, and `nearest` is null unless `wanted` is true. Triggers a
    count of `sites`. If they fit in one array, it is sent to every task and the points are not
    shuffled. Otherwise they are split into arrays of about `sites_per_array` sites and matched to
    the points with a salted join.
    """
    fields = ", ".join(f"site.{name}" for name in label_cols)
    nearest_sql = f"array_min(transform(sites, site -> struct({_DISTANCE_SQL} AS distance_deg, {fields})))"
    nearest = when(lit(wanted), expr(nearest_sql))
    sites_agg = collect_list(struct("lat", "lon", *label_cols)).alias("sites")
    n_arrays = sites.count() // sites_per_array + 1
    if n_arrays == 1:
        points_with_sites = points.withColumn("sites", sites.agg(sites_agg).scalar())
        return points_with_sites.select(*points.columns, nearest.alias("nearest"))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def hash_to_bucket(n_buckets: int) -> Column:
        return pmod(F.hash("*"), n_buckets)

    n_salts = get_parallelism(points.sparkSession)
    site_arrays = (
        sites.withColumn("part", hash_to_bucket(n_arrays))
        .groupBy("part")
        .agg(sites_agg)
    )
    return (
        points.withColumn("salt", hash_to_bucket(n_salts))
        .withColumn("part", explode_buckets(n_arrays))
        .join(
            site_arrays.withColumn("salt", explode_buckets(n_salts)), ["part", "salt"]
        )
        .groupBy(*points.columns)
        .agg(F.min(nearest).alias("nearest"))
    )


def neighbor_pairs(sites: DataFrame, key: str, radius: float) -> DataFrame:
    """Return (`key`, `neighbor`) pairs of different keys within `radius` degrees, in both orders."""
    cell_size = radius * _CELL_MARGIN
    return (
        sites.withColumn("cell", expr(_cell_id_sql(cell_size)))
        .join(_sites_by_cell(sites, [key], cell_size), "cell")
        .where(f"{_DISTANCE_SQL} <= {radius}D AND {key} != site.{key}")
        .selectExpr(key, f"site.{key} AS neighbor")
        .distinct()
    )


def _edges_by_cell(
    polygons: DataFrame, label_cols: Sequence[str], cell_size: float
) -> DataFrame:
    """Index each finite, non-horizontal edge by the cells whose eastward rays must test it.

    A ray starting west of a closed polygon crosses it an even number of times, so those cells are
    skipped. Edges of an unclosed polygon (e.g. one with a missing coordinate) are indexed up to
    the western limit of the grid.
    """
    is_finite_sql = "abs({0}.lat + {0}.lon) < double('inf')".format
    is_closed_sql = f"""forall(array_compact(rings), ring ->
        get(ring, 0) <=> get(ring, size(ring) - 1) AND forall(ring, p -> {is_finite_sql("p")}))"""

    def explode_grid_range(low: str, high: str) -> str:
        return f"explode(sequence({_grid_index_sql(low, cell_size)}, {_grid_index_sql(high, cell_size)}))"

    polygon_cols = ["area", "outline", "west"]
    endpoints_sql = "struct(a.lat, a.lon), struct(b.lat, b.lon)"
    return (
        polygons.select(*label_cols, "rings")
        .distinct()
        .selectExpr(
            f"struct({', '.join(label_cols)}) AS area",
            "unhex(sha2(to_json(rings), 256)) AS outline",
            f"if({is_closed_sql}, array_min(flatten(array_compact(rings)).lon), double('-inf')) AS west",
            "rings",
        )
        .selectExpr(*polygon_cols, "explode(rings) AS ring")
        .selectExpr(
            *polygon_cols,
            "inline(arrays_zip(ring, slice(ring, 2, size(ring)))) AS (a, b)",
        )
        .where(f"{is_finite_sql('a')} AND {is_finite_sql('b')} AND a.lat != b.lat")
        .selectExpr(
            *polygon_cols,
            f"least({endpoints_sql}) AS south",
            f"greatest({endpoints_sql}) AS north",
        )
        .selectExpr("*", explode_grid_range("south.lat", "north.lat") + " AS cell_row")
        .selectExpr(
            "*",
            explode_grid_range("west", "greatest(south.lon, north.lon)")
            + " AS cell_column",
        )
        .selectExpr(
            f"cell_row * {_CELL_ROW_STRIDE} + cell_column AS cell",
            "area",
            "outline",
            "south",
            "north",
        )
    )


def with_containing_polygon(
    points: DataFrame,
    polygons: DataFrame,
    label_cols: Sequence[str],
    cell_degrees: float = _POLYGON_CELL_DEGREES,
) -> DataFrame:
    """Add the `label_cols` of the polygon (`rings`) containing each distinct point, or nulls.

    Uses ray casting: a point is inside if an eastward ray crosses an odd number of edges. Holes
    are therefore excluded, and a rectangle includes only its west and south borders. If polygons
    overlap, the one with the lowest labels is used.
    """
    ray_crosses_edge = expr(
        f"{_cell_id_sql(cell_degrees)} = cell AND {_EDGE_IS_EAST_SQL}"
    )
    return (
        points.distinct()
        .join(
            _edges_by_cell(polygons, label_cols, cell_degrees), ray_crosses_edge, "left"
        )
        .groupBy(*points.columns, "area", "outline")
        .agg(expr("count(*) % 2 = 1 AS inside"))
        .groupBy(*points.columns)
        .agg(expr("min(area) FILTER (WHERE inside) AS area"))
        .select(*points.columns, "area.*")
    )
