"""DuckDB SQL for the station tables, using brute-force spatial joins of stations to counties."""

from gridlapse.queries.fields_sql import parse_decimal, zero_pad

STATION_CATALOG_PARSE = f"""
SELECT line_no, nullif(trim(substr(line, 1, 11), ' '), '') AS station_id,
       {parse_decimal("substr(line, 13, 8)")} AS lat, {parse_decimal("substr(line, 22, 9)")} AS lon,
       nullif(trim(substr(line, 39, 2), ' '), '') AS state,
       station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AS valid
FROM station_catalog
"""

ACTIVE_STATIONS = f"""
SELECT station_id, lat, lon FROM ({STATION_CATALOG_PARSE})
WHERE valid
  AND station_id IN (SELECT station_id FROM weather_obs WHERE file_year BETWEEN 2014 AND 2023)
QUALIFY line_no = max(line_no) OVER (PARTITION BY station_id)
    AND bool_or(state = 'TX') OVER (PARTITION BY station_id)
"""

STATION_GEOCODE = f"""
WITH stations AS ({ACTIVE_STATIONS}),
rings AS (
    SELECT piece, {zero_pad("fips_code")} AS fips_code, county_name, unnest(rings) AS ring
    FROM (SELECT *, row_number() OVER () AS piece FROM county_polygons)
),
edges AS (SELECT * EXCLUDE (ring), unnest(ring) AS a, unnest(ring[2:]) AS b FROM rings),
containing AS (
    SELECT station_id, fips_code, county_name
    FROM stations s JOIN edges
      ON (a.lat > s.lat) <> (b.lat > s.lat)
     AND a.lon + (s.lat - a.lat) * (b.lon - a.lon) / (b.lat - a.lat) > s.lon
    GROUP BY station_id, piece, fips_code, county_name HAVING count(*) % 2 = 1
)
SELECT *, fips_code IS NOT NULL AS resolved
FROM stations LEFT JOIN containing USING (station_id)
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY fips_code, county_name) = 1
"""

STATION_NEAREST_CENTROID = f"""
SELECT s.*, nearest.* FROM ({ACTIVE_STATIONS}) s, LATERAL (
    SELECT {zero_pad("c.fips_code")} AS fips_code, name AS county_name,
           sqrt((s.lat - c.lat) * (s.lat - c.lat) + (s.lon - lng) * (s.lon - lng)) AS distance_deg
    FROM county_centroids c
    WHERE isfinite(c.lat) AND isfinite(lng) AND starts_with({zero_pad("c.fips_code")}, '48')
    ORDER BY 3, 1, 2 LIMIT 1
) nearest
"""

STATION_COUNTY_MAP = f"""
WITH inside AS (SELECT * EXCLUDE (resolved) FROM ({STATION_GEOCODE}) WHERE resolved)
SELECT *, 'fcc' AS source FROM inside
UNION ALL
SELECT * EXCLUDE (distance_deg), 'centroid'
FROM ({STATION_NEAREST_CENTROID}) ANTI JOIN inside USING (station_id)
"""

PERIODS = (
    "SELECT range::VARCHAR AS period FROM range(2014, 2024) UNION ALL SELECT 'all'"
)

STATION_ACTIVITY_BY_YEAR = f"""
SELECT period, count(DISTINCT station_id) AS active_stations
FROM ({PERIODS}) LEFT JOIN (
    SELECT DISTINCT station_id, file_year
    FROM weather_obs SEMI JOIN ({ACTIVE_STATIONS}) USING (station_id)
    WHERE file_year BETWEEN 2014 AND 2023
) ON period IN (file_year::VARCHAR, 'all')
GROUP BY period
"""

CENTROID_DISTANCE_STATS = f"""
SELECT count(*) AS stations, median(distance_deg) AS median_deg, max(distance_deg) AS max_deg,
       median_deg * 111 AS median_km, max_deg * 111 AS max_km,
       count(*) FILTER (distance_deg > 0.5) AS beyond_half_degree
FROM ({STATION_NEAREST_CENTROID})
"""

_BOTH_METHODS = f"""
SELECT station_id, g.fips_code AS fips_code_fcc, n.fips_code AS fips_code_centroid, distance_deg
FROM ({STATION_GEOCODE}) g JOIN ({STATION_NEAREST_CENTROID}) n USING (station_id) WHERE resolved
"""

MAPPING_AGREEMENT = f"""
SELECT count(*) AS compared,
       count(*) FILTER (fips_code_fcc <> fips_code_centroid) AS disagreements,
       avg((fips_code_fcc = fips_code_centroid)::INT) * 100 AS agreement_pct
FROM ({_BOTH_METHODS})
"""

MAPPING_DISAGREEMENTS = (
    f"SELECT * FROM ({_BOTH_METHODS}) WHERE fips_code_fcc <> fips_code_centroid"
)

MAPPING_PROVENANCE = f"""
SELECT count(*) AS stations, count(*) FILTER (source = 'fcc') AS fcc_stations,
       count(*) FILTER (source = 'centroid') AS centroid_stations,
       count(DISTINCT fips_code) AS counties
FROM ({STATION_COUNTY_MAP})
"""
