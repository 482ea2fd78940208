"""DuckDB reference queries for the geospatial jobs, using brute-force pairwise comparison."""

from platewatch.functions import duckdb_sql as sql

GRID_FAIL_RATES = f"""
SELECT cells_per_degree, CAST(floor(latitude * cells_per_degree) AS INTEGER) AS cell_y,
       CAST(floor(longitude * cells_per_degree) AS INTEGER) AS cell_x, count(*) AS inspections,
       {sql.FAILURES} AS failures, count(DISTINCT license_) AS licenses, failures / inspections AS fail_rate
FROM published_inspections, (VALUES (16), (128), (1024)) levels (cells_per_degree)
WHERE {sql.IN_SCOPE} AND {sql.HAS_VALID_COORDINATES} GROUP BY 1, 2, 3
"""

HOTSPOTS = f"""
WITH RECURSIVE hot AS (
    SELECT CAST(floor(latitude * 256) AS INTEGER) AS cell_y, CAST(floor(longitude * 256) AS INTEGER) AS cell_x,
           count(*) AS inspections, {sql.FAILURES} AS failures
    FROM published_inspections WHERE {sql.HAS_VALID_COORDINATES} GROUP BY 1, 2
    QUALIFY failures >= 3 AND failures * sum(inspections) OVER () > inspections * sum(failures) OVER ()
), reached (cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM hot
    UNION
    SELECT reached.cell_y, reached.cell_x, hot.cell_y, hot.cell_x
    FROM reached JOIN hot ON hot.cell_y BETWEEN y - 1 AND y + 1 AND hot.cell_x BETWEEN x - 1 AND x + 1
)
SELECT hot.*, corner[1] AS hotspot_y, corner[2] AS hotspot_x, count(*) OVER spot AS hotspot_cells,
       CAST(sum(failures) OVER spot AS BIGINT) AS hotspot_failures
FROM hot JOIN (SELECT cell_y, cell_x, min([y, x]) AS corner FROM reached GROUP BY ALL) USING (cell_y, cell_x)
WINDOW spot AS (PARTITION BY corner)
"""

CENTROID_DISTANCES = f"""
WITH located AS (
    SELECT inspection_id, {sql.PADDED_ZIP} AS own_zip, latitude, longitude
    FROM published_inspections WHERE {sql.HAS_VALID_COORDINATES}
), distances AS (
    SELECT inspection_id, own_zip, zip, {sql.great_circle_m("located", "centroid")} AS metres
    FROM located LEFT JOIN zip_centroids centroid ON centroid.latitude IS NOT NULL AND centroid.longitude IS NOT NULL
)
SELECT inspection_id, own_zip, min(metres) FILTER (zip = own_zip) AS own_m,
       first(zip ORDER BY metres, zip) AS nearest_zip, min(metres) AS nearest_m
FROM distances GROUP BY ALL
"""

FAILING_NEIGHBOURS = f"""
WITH latest AS (
    SELECT license_, inspection_id, latitude, longitude, {sql.IS_FAILURE} AS failed FROM published_inspections
    WHERE {sql.HAS_VALID_COORDINATES} AND license_ IS NOT NULL AND inspection_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY license_ ORDER BY inspection_date DESC, inspection_id DESC) = 1
)
SELECT here.license_, here.inspection_id, count(there.license_) AS neighbors,
       count(*) FILTER (there.failed) AS failed_neighbors
FROM latest here LEFT JOIN latest there
    ON here.license_ <> there.license_ AND {sql.great_circle_m("here", "there")} <= 250
GROUP BY ALL
"""
