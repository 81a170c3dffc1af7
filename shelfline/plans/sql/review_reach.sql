-- Every product reachable through shared review ids (a recursive closure).
SELECT p, q FROM review_links
UNION
SELECT r.p, l.q FROM review_reach r JOIN review_links l ON l.p = r.q
