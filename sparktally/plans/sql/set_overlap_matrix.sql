-- Sizes, intersection and union sizes for every pair of the twelve shared sets.
WITH sets AS (SELECT DISTINCT set_name, k FROM key_members WHERE k IS NOT NULL), names AS (
    SELECT unnest(['active', 'flagged', 'evens_seen', 'vip', 'churned', 'trial', 'region_north',
                   'audited', 'legacy', 'beta_testers', 'blocked', 'referrers']) AS set_name
), sizes AS (
    SELECT n.set_name, count(s.k) AS n FROM names n LEFT JOIN sets s USING (set_name) GROUP BY n.set_name
), both_counts AS (
    SELECT x.set_name AS set_a, y.set_name AS set_b, count(*) AS n
    FROM sets x JOIN sets y ON x.k = y.k AND x.set_name < y.set_name
    GROUP BY 1, 2
)
SELECT a.set_name AS set_a, b.set_name AS set_b, a.n::BIGINT AS n_a, b.n::BIGINT AS n_b,
       coalesce(c.n, 0)::BIGINT AS n_both, (a.n + b.n - coalesce(c.n, 0))::BIGINT AS n_either
FROM sizes a JOIN sizes b ON a.set_name < b.set_name
LEFT JOIN both_counts c ON c.set_a = a.set_name AND c.set_b = b.set_name
