"""DuckDB reference queries for :mod:`riskloom.plans.explanation`.

Each leaf depends on at most three features. Padding to three with factors of 1 does not change the
Shapley values, and lets each feature's sum over subsets of the other two be expanded explicitly.
"""

from riskloom.plans.common_sql import pretrained_model_ctes

_ATTRIBUTIONS = f"""
WITH {pretrained_model_ctes("new_applications", "submission_id")},
games AS (
    SELECT *, coalesce(lead(passed) OVER leaf, lag(passed, 2) OVER leaf, 1) AS known_a,
           coalesce(lead(share) OVER leaf, lag(share, 2) OVER leaf, 1) AS unknown_a,
           coalesce(lag(passed) OVER leaf, lead(passed, 2) OVER leaf, 1) AS known_b,
           coalesce(lag(share) OVER leaf, lead(share, 2) OVER leaf, 1) AS unknown_b
    FROM players WINDOW leaf AS (PARTITION BY submission_id, leaf_id ORDER BY feature)),
attributions AS MATERIALIZED (
    SELECT submission_id, feature, value, coalesce(worth, 0) AS attribution
    FROM inputs LEFT JOIN (
        SELECT submission_id, feature,
               sum(leaf_value * (passed - share)
                   * (unknown_a * unknown_b / 3 + known_a * unknown_b / 6
                      + unknown_a * known_b / 6 + known_a * known_b / 3)) AS worth
        FROM games JOIN saved_model USING (leaf_id) GROUP BY ALL) USING (submission_id, feature)),
ranked AS (
    SELECT (row_number() OVER (ORDER BY avg(abs(attribution)) DESC, feature))::INTEGER AS rank,
           feature, avg(abs(attribution)) AS mean_abs,
           if(isfinite(corr(value, attribution)), corr(value, attribution), 0) AS dir_corr
    FROM attributions GROUP BY feature),
meanings AS (
    SELECT feature, coalesce(first(meaning ORDER BY length(term) DESC), '—') AS meaning
    FROM ranked LEFT JOIN feature_glossary
        ON term = feature OR ends_with(term, '_') AND starts_with(feature, term)
    GROUP BY feature)"""

TREE_ATTRIBUTIONS = f"""{_ATTRIBUTIONS},
reach AS (
    SELECT leaf_id, product(share) AS share FROM tests WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL)
SELECT *, (SELECT sum(leaf_value * coalesce(share, 1))
           FROM saved_model LEFT JOIN reach USING (leaf_id)) AS base_value
FROM attributions"""

TOP_RISK_DRIVERS = f"""{_ATTRIBUTIONS}
SELECT rank, feature, mean_abs, dir_corr, if(dir_corr >= 0, 'up', 'down') AS direction, meaning
FROM ranked JOIN meanings USING (feature) WHERE rank <= 15"""

DRIVER_DEPENDENCE_POINTS = f"""{_ATTRIBUTIONS}
SELECT submission_id, rank, feature, value, attribution
FROM attributions JOIN ranked USING (feature) WHERE rank <= 4"""

DECLINE_REASONS = f"""{_ATTRIBUTIONS}
SELECT submission_id, (row_number() OVER strongest_first)::INTEGER AS rank, probability_default,
       feature, attribution, meaning
FROM attributions JOIN chances USING (submission_id) JOIN meanings USING (feature)
WHERE probability_default >= 0.5 AND round(attribution, 9) > 0
WINDOW strongest_first AS (PARTITION BY submission_id ORDER BY round(attribution, 9) DESC, feature)
QUALIFY rank <= 3"""
