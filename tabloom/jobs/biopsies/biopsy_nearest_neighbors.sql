-- The 21 nearest diagnosed samples of each undiagnosed one, by brute force. (DuckDB)
WITH measured AS (
    SELECT *
    FROM biopsies UNPIVOT (value FOR measure IN (COLUMNS('_(mean|se|worst)$')))
    WHERE isfinite(value)
    QUALIFY count(*) OVER (PARTITION BY biopsy_id) = 30
), scaled AS (
    SELECT *, (value - min(value) OVER m) / nullif(max(value) OVER m - min(value) OVER m, 0) AS x
    FROM measured
    WINDOW m AS (PARTITION BY measure)
), points AS (
    SELECT
        biopsy_id,
        diagnosis,
        coalesce(diagnosis IN ('B', 'M'), false) AS is_known,
        list(coalesce(x, 0) ORDER BY measure) AS vector
    FROM scaled
    GROUP BY biopsy_id, diagnosis
), pairs AS (
    SELECT
        unknown.biopsy_id,
        known.biopsy_id AS neighbor_id,
        list_distance(unknown.vector, known.vector) AS distance,
        known.diagnosis AS neighbor_diagnosis
    FROM points AS unknown JOIN points AS known ON known.is_known AND NOT unknown.is_known
)
SELECT
    biopsy_id,
    row_number() OVER (PARTITION BY biopsy_id ORDER BY distance, neighbor_id)::INT AS neighbor_rank,
    neighbor_id,
    distance,
    neighbor_diagnosis
FROM pairs
QUALIFY neighbor_rank <= 21
