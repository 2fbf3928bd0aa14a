SELECT p.page, p.status, CAST(p.n_assessments AS BIGINT) AS n_assessments,
       (s.stop_page IS NULL OR p.page < s.stop_page) AS kept,
       (SELECT complete FROM fetch_complete) AS publishable
FROM page_counts p, first_stop s
