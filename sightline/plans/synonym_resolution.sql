WITH RECURSIVE walk(start, cur, nxt, hops, path) AS (
    SELECT taxonKey, taxonKey, acceptedTaxonKey, 0, [taxonKey] FROM taxonomy
    UNION ALL
    SELECT w.start, t.taxonKey, t.acceptedTaxonKey, w.hops + 1, list_append(w.path, t.taxonKey)
    FROM walk w JOIN taxonomy t ON t.taxonKey = w.nxt
    WHERE w.nxt IS NOT NULL AND w.nxt <> w.cur AND NOT list_contains(w.path, w.nxt)
),
last_step AS (
    SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY start ORDER BY hops DESC) = 1
),
classified AS (
    SELECT l.*, t.species,
           CASE WHEN l.nxt IS NULL OR l.nxt = l.cur THEN 'resolved'
                WHEN list_contains(l.path, l.nxt) THEN 'cycle'
                ELSE 'dangling' END AS status
    FROM last_step l JOIN taxonomy t ON t.taxonKey = l.cur
)
SELECT start AS taxonKey,
       CASE WHEN status <> 'cycle' THEN cur END AS resolved_key,
       CASE WHEN status <> 'cycle' THEN species END AS resolved_species,
       CAST(CASE WHEN status <> 'cycle' THEN hops ELSE hops + 1 END AS INTEGER) AS hops,
       status
FROM classified
